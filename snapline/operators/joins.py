"""Join helpers.

A broadcast hint is only given to a side whose size has been checked: the
side is counted (up to the limit) first, and a side over the limit is
returned as it is, so the join falls back to a shuffle join that adaptive
execution can still convert or split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast by hint. Catalogue-sized sides
# (one row per version, per dimension or per partition) stay far below it.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
