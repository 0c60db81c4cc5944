"""Rows that may share their values with another row, told apart without shuffling whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.operators.joins import bounded_broadcast

# So many hashes (8 bytes each) may be broadcast; with more, both sides are shuffled.
REPEATED_HASHES = 4_000_000


def split_repeats(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose values in ``columns`` occur once, and all others.

    Only a hash of each row is shuffled to find those that occur again. Different
    values may share a hash, so the second part can hold a few rows without a
    repeat; the first never holds one with a repeat. NULLs are equal.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    again = bounded_broadcast(again, REPEATED_HASHES)
    return tuple(hashed.join(again, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
