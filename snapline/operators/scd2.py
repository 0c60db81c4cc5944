"""Versioned session facts: one load of a snapshot into the current state.

A load is ``(current rows, snapshot, version v, time t) -> rows to store``.
Most sessions stay as they are from one version to the next. A load therefore
first compares digests of both sides (:func:`touched_sessions`); whole snapshot
rows are shuffled only for sessions that are new, changed or gone. These meet
their current rows in a full outer join. From that one joined frame two
projections are taken: the rows a load closes (changed or absent keys) and the
new current state. Closed rows never change again, so a load only reads the
current rows, not the history.

The rules of the three fact models:

- validity intervals (default): a changed key closes its row at ``t`` and
  opens a new one whose version array is the old array plus ``v``; an absent
  key is closed with ``current_version_code = v``; an unchanged key gets ``v``
  appended. ``tag_deletes`` also appends ``v`` to the rows it deletes;
  ``touch_unchanged=False`` leaves unchanged rows exactly as they were.
- in place (``in_place=True``): a changed key's row is overwritten, an
  unchanged row is not touched, an absent key is soft-deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.functions.expressions import differs, field_text, open_end, row_key, ts, version_array_add
from snapline.operators.joins import bounded_broadcast
from snapline.sources.schemas import FACT_STORE, SESSION_KEY, TRACKED

STORE_FIELDS = [f.name for f in FACT_STORE.fields]
ROW_FIELDS = STORE_FIELDS + ["is_current"]
SNAPSHOT_FIELDS = SESSION_KEY + ["subvenue_name"] + TRACKED + ["additional_attributes", "hash_key"]
# Fields of a full row image in the change log: the payload and the attributes.
LOG_FIELDS = ["date_start"] + TRACKED + ["additional_attributes"]

# So many session hashes (8 bytes each) may be broadcast; with more, rows are shuffled to them.
TOUCHED_HASHES = 4_000_000

# Cases of a load that its logs record.
CHANGES = ("INSERT", "UPDATE", "DELETE")


@dataclass(frozen=True)
class MergeRules:
    """How a load treats each case; see the module docstring."""

    match_on: str = "hash"  # "hash": one key-hash column; "columns": NULL-safe on the key columns, too
    tag_deletes: bool = False
    touch_unchanged: bool = True
    in_place: bool = False


SCD2 = MergeRules()
SCD2_TAG_DELETES = MergeRules(tag_deletes=True)
SCD2_NATURAL_KEY = MergeRules(match_on="columns", tag_deletes=True)
SCD2_AUDITED = MergeRules(tag_deletes=True, touch_unchanged=False)
UPSERT_IN_PLACE = MergeRules(in_place=True)


def session_hash(cols: Sequence[str] = SESSION_KEY) -> Column:
    return row_key(list(cols))


def prepare_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in fact shape with their key hash."""
    return snapshot.select(*SNAPSHOT_FIELDS[:-1], session_hash().alias("hash_key"))


def _digest(fields: Sequence[str]) -> Column:
    """128 bits that tell the values of ``fields`` apart, NULLs included (which ``xxhash64`` skips)."""
    values = [F.col(f).cast(_type(f)) for f in fields]
    nulls = [F.col(f).isNull() for f in fields]
    return F.struct(F.xxhash64(*values, *nulls), F.xxhash64(F.lit(1), *nulls, *reversed(values)))


def touched_sessions(current: DataFrame, snapshot: DataFrame, rules: MergeRules) -> DataFrame:
    """``hash_key`` of every session that is new in the snapshot, absent from it or changed.

    Only hashes and digests are shuffled.
    """
    fields = TRACKED + (SESSION_KEY if rules.match_on == "columns" else [])
    c = current.select(F.col("hash_key").alias("_c"), _digest(fields).alias("_c_digest"))
    s = snapshot.select(F.col("hash_key").alias("_s"), _digest(fields).alias("_s_digest"))
    met = c.join(s, F.col("_c") == F.col("_s"), "full").where(differs("_c_digest", "_s_digest"))
    return met.select(F.coalesce("_c", "_s").alias("hash_key"))


def merged_rows(current: DataFrame, snapshot: DataFrame, version: str, load_ts, rules: MergeRules) -> DataFrame:
    """What :func:`stored_rows` gives for both sides, joining only the sessions that the load touches."""
    touched = touched_sessions(current, snapshot, rules).checkpoint()
    hashes = touched.select(F.xxhash64("hash_key").alias("_hash"))
    # The broadcast leaves out most rows where they are read; the join on the whole key is exact.
    # As a merge join it reads the current rows in place, since they are stored by hash.
    few = bounded_broadcast(hashes, TOUCHED_HASHES)
    by_key = touched.hint("merge")

    def of_touched(rows: DataFrame) -> DataFrame:
        near = rows if few is hashes else rows.join(few, F.xxhash64("hash_key") == F.col("_hash"), "left_semi")
        return near.join(by_key, "hash_key", "left_semi")

    changed = stored_rows(join_states(of_touched(current), of_touched(snapshot), rules), version, load_ts, rules)
    rest = current.join(by_key, "hash_key", "left_anti")
    kept = _kept({f: F.col(f) for f in STORE_FIELDS} | {"is_current": F.lit(True)}, version, rules)
    return changed.unionByName(rest.select(*_project(kept)))


def _c(f: str) -> Column:
    return F.col(f"c_{f}")


def _s(f: str) -> Column:
    return F.col(f"s_{f}")


def join_states(current: DataFrame, snapshot: DataFrame, rules: MergeRules) -> DataFrame:
    """Full outer join of current rows (``c_*``) and snapshot rows (``s_*``) by key.

    Adds the case flags ``_new`` (no current row), ``_gone`` (absent from
    the snapshot) and ``_changed`` (a tracked column differs, NULL-safe).
    """
    c = current.select(*[F.col(f).alias(f"c_{f}") for f in STORE_FIELDS])
    s = snapshot.select(*[F.col(f).alias(f"s_{f}") for f in SNAPSHOT_FIELDS])
    cond = [c["c_hash_key"] == s["s_hash_key"]]
    if rules.match_on == "columns":
        # Equal columns have equal hashes, so the hash only says where rows meet. The columns are
        # compared as one count: as join keys of their own they would have the current rows,
        # which are stored by hash, shuffled as well.
        unequal = [differs(c[f"c_{k}"], s[f"s_{k}"]).cast("int") for k in SESSION_KEY]
        cond.append(sum(unequal[1:], unequal[0]) == 0)
    joined = c.join(s, cond, "full")
    new = _c("record_id").isNull()
    gone = _s("hash_key").isNull()
    changed = F.lit(False)
    for f in TRACKED:
        changed = changed | differs(_c(f), _s(f))
    return joined.select(
        "*",
        new.alias("_new"),
        gone.alias("_gone"),
        (~new & ~gone & changed).alias("_changed"),
    )


def changed_names() -> Column:
    """Sorted names of the tracked columns that differ between the sides."""
    return F.array_sort(F.array_compact(F.array(*[F.when(differs(_c(f), _s(f)), F.lit(f)) for f in TRACKED])))


def _project(values: dict[str, Column]) -> list[Column]:
    return [values[f].cast(_type(f)).alias(f) for f in ROW_FIELDS]


def _type(field: str):
    if field == "is_current":
        return "boolean"
    return FACT_STORE[field].dataType


def _kept(old: dict[str, Column], version: str, rules: MergeRules) -> dict[str, Column]:
    """A current row whose session the load leaves unchanged."""
    kept = dict(old, change_type=F.lit("UNCHANGED"), changed_fields=F.lit(None))
    if rules.touch_unchanged and not rules.in_place:
        v = F.lit(version)
        kept.update(current_version_code=v, version_array=version_array_add(old["version_array"], v))
    return kept


def stored_rows(joined: DataFrame, version: str, load_ts, rules: MergeRules) -> DataFrame:
    """Rows written by the load: closed revisions and the new current state.

    New revisions have a NULL ``record_id``; the caller numbers them.
    """
    v = F.lit(version)
    t = ts(load_ts)
    new, gone, changed = F.col("_new"), F.col("_gone"), F.col("_changed")
    arr = _c("version_array")
    old = {f: _c(f) for f in STORE_FIELDS}
    old["is_current"] = F.lit(True)
    fresh = {f: _s(f) for f in SNAPSHOT_FIELDS}
    fresh.update(
        record_id=F.lit(None),
        schedule_version_code=v,
        current_version_code=v,
        valid_from=t,
        valid_to=open_end(),
        is_current=F.lit(True),
        changed_fields=F.lit(None),
    )

    if rules.in_place:
        closed = dict(
            old,
            valid_to=t,
            is_current=F.lit(False),
            current_version_code=v,
            version_array=version_array_add(arr, v),
            change_type=F.lit("DELETE"),
            changed_fields=F.lit(None),
        )
        inserted = dict(fresh, version_array=F.array(v), change_type=F.lit("INSERT"))
        updated = dict(
            old,
            **{f: _s(f) for f in TRACKED},
            schedule_version_code=v,
            current_version_code=v,
            version_array=version_array_add(arr, v),
            valid_from=t,
            change_type=F.lit("UPDATE"),
            changed_fields=changed_names(),
        )
        closed_filter = gone
    else:
        closed = dict(
            old,
            valid_to=t,
            is_current=F.lit(False),
            current_version_code=F.when(gone, v).otherwise(_c("current_version_code")),
            version_array=(F.when(gone, version_array_add(arr, v)).otherwise(arr) if rules.tag_deletes else arr),
            change_type=F.when(gone, F.lit("DELETE")).otherwise(F.lit("EXPIRE")),
            changed_fields=F.lit(None),
        )
        inserted = dict(fresh, version_array=F.array(v), change_type=F.lit("INSERT"))
        updated = dict(fresh, version_array=version_array_add(arr, v), change_type=F.lit("UPDATE"), changed_fields=changed_names())
        closed_filter = changed | gone

    kept = _kept(old, version, rules)
    current = {f: F.when(new, inserted[f]).when(changed, updated[f]).otherwise(kept[f]) for f in ROW_FIELDS}
    # A row that is both closed and current gives two rows; the join is read once.
    parts = F.array_compact(F.array(F.when(closed_filter, F.lit(True)), F.when(~gone, F.lit(False))))
    rows = joined.select("*", F.explode(parts).alias("_closed"))
    return rows.select(*_project({f: F.when(F.col("_closed"), closed[f]).otherwise(current[f]) for f in ROW_FIELDS}))


# -- change records written by the same load --------------------------------


def _key() -> list[Column]:
    return [F.coalesce(_c(k), _s(k)).alias(k) for k in SESSION_KEY]


def _change_type() -> Column:
    return F.when(F.col("_new"), F.lit("INSERT")).when(F.col("_gone"), F.lit("DELETE")).when(F.col("_changed"), F.lit("UPDATE"))


def _image(side) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(f) for f in LOG_FIELDS]), F.array(*[field_text(side(f)) for f in LOG_FIELDS]))


def _diff_map(side) -> Column:
    return F.map_from_entries(
        F.array_compact(F.array(*[F.when(differs(_c(f), _s(f)), F.struct(F.lit(f), field_text(side(f)))) for f in TRACKED]))
    )


def written_changes(current: DataFrame, written: DataFrame) -> DataFrame:
    """The changes of an in-place load from the rows it wrote, in the shape of :func:`join_states`.

    ``current`` holds the rows before the load; only changed rows are looked up in it.
    """
    case = F.col("change_type")
    new = written.where(case.isin(*CHANGES)).select(
        F.col("hash_key").alias("_key"),
        *[F.when(case != "DELETE", F.col(f)).alias(f"s_{f}") for f in SNAPSHOT_FIELDS],
        (case == "INSERT").alias("_new"),
        (case == "DELETE").alias("_gone"),
        (case == "UPDATE").alias("_changed"),
    )
    old = current.select(*[F.col(f).alias(f"c_{f}") for f in STORE_FIELDS])
    return new.join(old, F.col("_key") == F.col("c_hash_key"), "left")


def change_log_rows(joined: DataFrame, version: str, load_ts) -> DataFrame:
    """Field-level change log of an in-place load.

    INSERT carries the full new image, UPDATE the differing tracked fields
    with new and previous values, DELETE the full previous image.
    """
    return joined.where(F.col("_new") | F.col("_gone") | F.col("_changed")).select(
        *_key(),
        _change_type().alias("change_type"),
        F.when(F.col("_new"), F.lit(version)).otherwise(_c("schedule_version_code")).alias("schedule_version_code"),
        F.lit(version).alias("load_version_code"),
        F.when(F.col("_new"), _image(_s)).when(F.col("_changed"), _diff_map(_s)).alias("changed_fields"),
        F.when(F.col("_gone"), _image(_c)).when(F.col("_changed"), _diff_map(_c)).alias("previous_values"),
        ts(load_ts).alias("change_timestamp"),
    )


def audit_rows(written: DataFrame, version: str, load_ts) -> DataFrame:
    """One audit row per inserted, updated or deleted key, from the rows a load wrote."""
    fields = (
        F.when(F.col("change_type") == "INSERT", F.array_sort(F.array(*[F.lit(c) for c in TRACKED])))
        .when(F.col("change_type") == "DELETE", F.array().cast("array<string>"))
        .otherwise(F.col("changed_fields"))
    )
    return written.where(F.col("change_type").isin(*CHANGES)).select(
        *SESSION_KEY,
        F.lit(version).alias("load_version_code"),
        "change_type",
        fields.alias("changed_fields"),
        ts(load_ts).alias("change_timestamp"),
    )
