"""Slowly changing dimensions kept in step with full snapshots.

One algorithm serves every dimension. The members of a load are the distinct
match keys named by the snapshot, with their parents' current ids looked up.
A current member absent from the snapshot is expired at ``t - 1 µs``; a
member without a current row is inserted with a new id (a member that comes
back gets a new id too); every other row is left alone.

The schedule hierarchy keeps its seven dimensions in one stacked table (see
:mod:`snapline.plans.schedule`): a member's key is its full name path, so a
zone is scoped by its region, a venue by region, zone and cluster, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.functions.expressions import just_before, open_end, ts
from snapline.operators.keys import assign_surrogate_keys


# -- one row per name -------------------------------------------------------


def keyed_upsert(
    state: DataFrame,
    members: DataFrame,
    key_cols: Sequence[str],
    attrs: Sequence[str],
    id_col: str,
    load_ts,
    first_id: int,
    update_changed: bool,
) -> DataFrame:
    """One load of a dimension that keeps a single row per member key.

    ``members`` holds one row per key present in the load with its
    attributes. A new key is inserted with the next id; a key that returns
    after deactivation revives with its old id, the new attributes and
    ``valid_from = t``; a current key whose attributes differ is updated in
    place (``valid_from = t``) when ``update_changed``, else left alone; an
    absent current key is deactivated with ``valid_to = t``. The ``_action``
    column says what the load did to each row (``NONE`` when untouched).
    """
    m = members.select(*key_cols, *attrs).withColumn("_present", F.lit(True))
    s = state.select(*[F.col(c).alias(f"_o_{c}") for c in [id_col, *key_cols, *attrs, "valid_from", "valid_to", "is_current"]])
    j = s.join(m, [s[f"_o_{k}"].eqNullSafe(m[k]) for k in key_cols], "full")
    present = F.col("_present").isNotNull()
    existed = F.col(f"_o_{id_col}").isNotNull()
    was_current = F.coalesce(F.col("_o_is_current"), F.lit(False))
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_o_{a}"))
    revive = present & existed & ~was_current
    update = present & was_current & changed if update_changed else F.lit(False)
    refresh = ~existed | revive | update
    deactivate = ~present & was_current
    t = ts(load_ts)
    out = j.select(
        F.col(f"_o_{id_col}").alias(id_col),
        *[F.coalesce(F.col(f"_o_{k}"), F.col(k)).alias(k) for k in key_cols],
        *[F.when(refresh, F.col(a)).otherwise(F.col(f"_o_{a}")).alias(a) for a in attrs],
        F.when(refresh, t).otherwise(F.col("_o_valid_from")).alias("valid_from"),
        F.when(deactivate, t).when(refresh, open_end()).otherwise(F.col("_o_valid_to")).alias("valid_to"),
        F.when(present, F.lit(True)).when(deactivate, F.lit(False)).otherwise(F.col("_o_is_current")).alias("is_current"),
        F.when(~existed, F.lit("INSERT"))
        .when(revive, F.lit("REACTIVATE"))
        .when(update, F.lit("UPDATE"))
        .when(deactivate, F.lit("DEACTIVATE"))
        .otherwise(F.lit("NONE"))
        .alias("_action"),
    )
    new = out.where(F.col(id_col).isNull()).drop(id_col)
    numbered = assign_surrogate_keys(new, list(key_cols), id_col, start=first_id, sentinel=None)
    return out.where(F.col(id_col).isNotNull()).unionByName(numbered.select(*out.columns))


# -- several dimensions in one pass -----------------------------------------


def stacked_members(snapshot: DataFrame, layouts: dict[str, dict[str, Callable[[], Column]]], member_cols: Sequence[str], types: dict[str, T.DataType]) -> DataFrame:
    """Distinct members of every dimension named by a snapshot, in one scan.

    Each snapshot row yields one member tuple per dimension (``explode`` of
    an array of structs); the distinct is partially aggregated before the
    shuffle, so the shuffle carries members, not rows.
    """
    structs = []
    for dim, layout in layouts.items():
        fields = [F.lit(dim).alias("dimension")] + [
            (layout[c]() if c in layout else F.lit(None)).cast(types[c]).alias(c) for c in member_cols
        ]
        structs.append(F.struct(*fields))
    return snapshot.select(F.inline(F.array(*structs))).distinct()


def sync_stacked(
    state: DataFrame,
    members: DataFrame,
    member_cols: Sequence[str],
    load_ts,
    derived: dict[str, Callable[[], Column]] | None = None,
    sentinel: int | None = 99,
    start: int = 1,
) -> DataFrame:
    """New state of several dimensions kept in one table, after one load.

    ``state`` holds ``dimension, member_id``, the member columns (the full
    name path of a member, so a member's parents are part of its key),
    attributes and the validity columns. One null-safe full outer join of
    the current members with the load's members decides every row: absent
    current members expire at ``t - 1 µs``, members without a current row are
    inserted, the rest is untouched. Ids of inserted members continue above
    the largest id of their dimension (never reused) and step over
    ``sentinel``; they are unique but not dense, which keeps the load to a
    single pass with no global numbering.
    """
    key = ["dimension", *member_cols]
    cols = state.columns
    hist = state.where(~F.col("is_current"))
    cur = state.where(F.col("is_current")).withColumn("_cur", F.lit(True))
    present = members.select(*key).withColumn("_present", F.lit(True))
    r = present.select(*[F.col(c).alias(f"_r_{c}") for c in key], "_present")
    j = cur.join(r, [cur[c].eqNullSafe(r[f"_r_{c}"]) for c in key], "full")
    # One row per dimension: a fixed, tiny side.
    tops = state.groupBy("dimension").agg(F.max("member_id").alias("_top"))
    j = j.withColumn("_dim", F.coalesce(F.col("dimension"), F.col("_r_dimension")))
    j = j.join(F.broadcast(tops.withColumnRenamed("dimension", "_dim")), "_dim", "left")
    # The id sequence is taken once per row into its own column: every use
    # below must see the same value.
    j = j.withColumn("_seq", F.monotonically_increasing_id())
    is_cur = F.coalesce(F.col("_cur"), F.lit(False))
    is_present = F.coalesce(F.col("_present"), F.lit(False))
    inserted = ~is_cur & is_present
    expired = is_cur & ~is_present
    base = F.greatest(F.coalesce(F.col("_top") + 1, F.lit(start)), F.lit(start)).cast("bigint")
    raw = base + F.col("_seq")
    if sentinel is not None:
        raw = F.when((base <= sentinel) & (raw >= sentinel), raw + 1).otherwise(raw)
    derived = derived or {}
    t = ts(load_ts)
    out = []
    for c in cols:
        if c in key:
            value = F.coalesce(F.col(c), F.col(f"_r_{c}"))
        elif c == "member_id":
            value = F.when(inserted, raw).otherwise(F.col(c))
        elif c == "valid_from":
            value = F.when(inserted, t).otherwise(F.col(c))
        elif c == "valid_to":
            value = F.when(inserted, open_end()).when(expired, just_before(load_ts)).otherwise(F.col(c))
        elif c == "is_current":
            value = F.when(inserted, F.lit(True)).when(expired, F.lit(False)).otherwise(F.col(c))
        else:
            value = F.col(c)
        out.append(value.cast(state.schema[c].dataType).alias(c))
    stepped = j.select(*out)
    for c, expr in derived.items():
        fresh = stepped["valid_from"] == t
        stepped = stepped.withColumn(c, F.when(fresh & F.col(c).isNull(), expr()).otherwise(F.col(c)).cast(state.schema[c].dataType))
    return hist.select(*cols).unionByName(stepped.select(*cols))


def stacked_load_counts(state: DataFrame, loads: DataFrame) -> DataFrame:
    """Members expired and inserted per dimension by each load.

    ``state`` is the stacked history after the last load and ``loads`` one
    row per load (``version_code``, ``load_ts``). A load inserted the rows
    that start at its time and expired those that end one microsecond before
    it; every dimension of ``dimensions`` gets a row, zeros included.
    """
    per = state.select(
        "dimension",
        F.col("valid_from").alias("_inserted_at"),
        F.when(~F.col("is_current"), F.col("valid_to") + F.expr("INTERVAL 1 MICROSECOND")).alias("_expired_at"),
    )
    ins = per.groupBy("dimension", F.col("_inserted_at").alias("load_ts")).agg(F.count(F.lit(1)).alias("inserted"))
    exp = (
        per.where(F.col("_expired_at").isNotNull())
        .groupBy("dimension", F.col("_expired_at").alias("load_ts"))
        .agg(F.count(F.lit(1)).alias("expired"))
    )
    return ins.join(exp, ["dimension", "load_ts"], "full").join(loads, "load_ts")
