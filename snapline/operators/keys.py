"""Surrogate keys that continue an existing numbering.

A global ``row_number()`` without ``PARTITION BY`` pulls every row into one
task. Instead rows are range-partitioned and sorted by their match key, each
partition numbers its rows locally, and a tiny table of per-partition counts
turns local numbers into global ones. The result equals a global row number
in key order, so it does not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "_rank") -> DataFrame:
    """Add a 0-based rank in ``order_cols`` order, computed without one big task.

    ``order_cols`` must identify rows (ties would be numbered arbitrarily).
    The ranked frame is checkpointed to the shared checkpoint folder so the
    numbering is computed once and survives lost executors.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    # One row per non-empty partition: bounded by the partition count.
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int = 1,
    sentinel: int | None = 99,
) -> DataFrame:
    """Give each row a new id: ``start``, ``start+1``, ... in ``order_cols`` order.

    The reserved ``sentinel`` id is never handed out; numbering steps over it,
    so the ids excluding the sentinel are one consecutive range.
    """
    ranked = global_rank(df, order_cols)
    raw = F.lit(start).cast("bigint") + F.col("_rank")
    if sentinel is not None and sentinel >= start:
        raw = F.when(raw >= F.lit(sentinel), raw + 1).otherwise(raw)
    return ranked.withColumn(id_col, raw).drop("_rank")


def next_id(df: DataFrame, id_col: str, start: int = 1) -> int:
    """First free id after the largest existing one (``start`` when empty)."""
    top = df.agg(F.max(id_col)).collect()[0][0]
    return start if top is None else max(int(top) + 1, start)
