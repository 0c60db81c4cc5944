"""Delivered planner rows: de-duplication, validation rules and the gate.

A delivery may repeat a row (equal in every column but ``received_at``).
Repeats count once everywhere; the clean layer keeps the earliest arrival and
the number of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.operators.repeats import split_repeats
from snapline.sources.schemas import DELIVERED_COLUMNS, SESSION_KEY

ROW_COLUMNS = [c for c in DELIVERED_COLUMNS if c != "received_at"]
VERSION_KEY = ["version_code", *SESSION_KEY]
# False on clean rows whose key no other row of their version has.
SHARED_KEY = "shared_key"

# Character limits of the staging columns (VARCHAR(n)).
LENGTH_LIMITS = {
    "sport_discipline": 100,
    "venue_name": 100,
    "subvenue_name": 100,
    "region_name": 100,
    "zone_name": 100,
    "cluster_name": 100,
    "competition_type": 1,
    "event_type": 15,
}

# Columns whose values may not be negative.
NON_NEGATIVE = ["net_seats", "est_sold_seats"]

# Every delivered column must be filled except the free-form attributes.
OPTIONAL = {"additional_attributes"}

MISSING = "Missing value"
OUT_OF_RANGE = "Out of range value"
TOO_LONG = "Value too long"
DUPLICATE_KEY = "Duplicate key"

ISSUE_TYPE = "array<struct<column_name:string,issue:string>>"


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """One row per distinct delivered row, with earliest arrival and copy count.

    Only rows that may have a repeat are shuffled, see :func:`~snapline.operators.repeats.split_repeats`.
    """
    return merged_deliveries(rows.withColumn("copies", F.lit(1).cast("bigint"))).drop(SHARED_KEY)


def merged_deliveries(*clean: DataFrame) -> DataFrame:
    """Distinct rows of several deliveries as one, with earliest arrival and all copies.

    Repeats share their session key, so they are looked for only among the rows that may
    share it. ``shared_key`` marks these rows for :func:`with_issues`.
    """
    columns = [*ROW_COLUMNS, "received_at", "copies"]
    alone, shared = split_repeats(reduce(DataFrame.unionByName, clean).select(*columns), VERSION_KEY)
    once, several = split_repeats(shared.checkpoint(), ROW_COLUMNS)
    folded = several.groupBy(*ROW_COLUMNS).agg(F.min("received_at").alias("received_at"), F.sum("copies").alias("copies"))
    shared = once.unionByName(folded.select(*columns))
    return alone.withColumn(SHARED_KEY, F.lit(False)).unionByName(shared.withColumn(SHARED_KEY, F.lit(True)))


def with_issues(deliveries: DataFrame) -> DataFrame:
    """Add ``issues``: one ``(column_name, issue)`` per failed rule of the row.

    Rules: a NULL in a required column, a negative seat count, a name longer
    than its column allows (in characters), and two distinct rows of one
    version sharing a session key (NULL key values compare equal). Rows marked by
    :func:`merged_deliveries` are not searched for shared keys again.
    """
    checks = [(F.col(c).isNull(), c, MISSING) for c in DELIVERED_COLUMNS if c not in OPTIONAL and c in deliveries.columns]
    checks += [(F.col(c) < 0, c, OUT_OF_RANGE) for c in NON_NEGATIVE]
    checks += [(F.char_length(F.col(c)) > limit, c, TOO_LONG) for c, limit in LENGTH_LIMITS.items()]
    # Duplicate keys: only rows whose key may occur again are shuffled. Among them
    # keys are counted with partial aggregation and flagged through a NULL-safe
    # join, so a hot key is folded before the shuffle and split in the join.
    key_cols = VERSION_KEY
    if SHARED_KEY in deliveries.columns:
        once, several = (deliveries.where(F.col(SHARED_KEY) == mark).drop(SHARED_KEY) for mark in (False, True))
    else:
        once, several = split_repeats(deliveries, key_cols)
    dup_keys = (
        several.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_d_{c}") for c in key_cols])
        .withColumn("_dup", F.lit(True))
    )
    cond = [several[c].eqNullSafe(dup_keys[f"_d_{c}"]) for c in key_cols]
    flagged = several.join(dup_keys, cond, "left").drop(*[f"_d_{c}" for c in key_cols])
    flagged = once.withColumn("_dup", F.lit(None).cast("boolean")).unionByName(flagged)
    checks.append((F.col("_dup"), "session_key", DUPLICATE_KEY))
    issues = [F.when(failed, F.struct(F.lit(c).alias("column_name"), F.lit(issue).alias("issue"))) for failed, c, issue in checks]
    # Most rows pass every rule; the list is put together only for the others.
    found = F.when(reduce(Column.__or__, [failed for failed, *_ in checks]), F.array_compact(F.array(*issues)))
    return flagged.withColumn("issues", F.coalesce(found.cast(ISSUE_TYPE), F.array().cast(ISSUE_TYPE))).drop("_dup")


def discrepancies(checked: DataFrame) -> DataFrame:
    """One row per (row, column, issue) of rows carrying ``issues``."""
    return checked.select(
        "version_code",
        *SESSION_KEY,
        "net_seats",
        "est_sold_seats",
        "workforce",
        F.inline("issues"),
    )


def gate(deliveries: DataFrame, found: DataFrame) -> DataFrame:
    """Accept or reject each version whole: rejected when any of its rows has a discrepancy in ``found``."""
    rows = deliveries.groupBy("version_code").agg(F.count(F.lit(1)).alias("rows"))
    issues = found.groupBy(F.col("version_code").alias("_v")).agg(F.count(F.lit(1)).alias("issues"))
    return rows.join(issues, F.col("version_code").eqNullSafe(F.col("_v")), "left").select(
        "version_code",
        "rows",
        F.coalesce("issues", F.lit(0).cast("bigint")).alias("issues"),
        F.when(F.col("issues").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def correct_and_flag(checked: DataFrame) -> DataFrame:
    """Fill a missing sport with 'Unknown' and flag rows that had any issue."""
    n = F.size("issues")
    cols = [c for c in DELIVERED_COLUMNS if c != "source_file"]
    return checked.select(
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) if c == "sport_discipline" else F.col(c) for c in cols],
        (n > 0).alias("flagged_for_review"),
        n.cast("int").alias("issues"),
    )


def discrepancy_report(found: DataFrame) -> DataFrame:
    """Discrepancies per column and issue, most frequent first."""
    return (
        found.groupBy("column_name", "issue")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "column_name", "issue")
    )
