"""Validity-interval history of a whole sequence of full snapshots, in one pass.

Loading snapshots one by one (:mod:`snapline.operators.scd2`) is how new
versions arrive. When all snapshots are at hand, the same history follows
from each key's presence per version: a revision starts where the key
appears after a version without it, or where its tracked values differ from
the previous version's. Its lineage is the versions of its presence run up to
its last version, and it ends at the next version's load time when the key
changes or disappears there. So the history is a few windows partitioned by
the key, each holding at most one row per version; no key's group can grow
with the data beyond the number of versions, and there is one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.functions.expressions import differs, open_end
from snapline.operators.joins import bounded_broadcast


def history_from_snapshots(
    rows: DataFrame,
    versions: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    carried_cols: Sequence[str] = (),
) -> DataFrame:
    """Revisions of every key over a sequence of snapshots.

    ``rows`` holds one row per key and version present (``version_code``,
    the key, tracked and carried columns). ``versions`` holds one row per
    version in load order: ``version_code``, ``seq`` (1, 2, ... without
    gaps) and ``load_ts``. Carried columns are kept from a revision's first
    row. The result has the key, tracked and carried columns and
    ``schedule_version_code``, ``current_version_code``, ``version_array``,
    ``valid_from``, ``valid_to`` and ``is_current``, with the rules of the
    validity-interval load.
    """
    key = list(key_cols)
    v = bounded_broadcast(versions.select("version_code", "seq", "load_ts"))
    r = rows.join(v, "version_code")
    w = Window.partitionBy(*key).orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_seq = F.lag("seq").over(w)
    new_run = prev_seq.isNull() | (prev_seq != F.col("seq") - 1)
    changed = F.lit(False)
    for c in tracked_cols:
        changed = changed | differs(F.col(c), F.lag(c).over(w))
    flagged = r.select("*", new_run.cast("int").alias("_new_run"), (new_run | changed).cast("int").alias("_new_rev"))
    numbered = flagged.select(
        "*",
        F.sum("_new_run").over(upto).alias("_run"),
        F.sum("_new_rev").over(upto).alias("_rev"),
    )
    run_w = Window.partitionBy(*key, "_run").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lineage = numbered.select("*", F.collect_list("version_code").over(run_w).alias("_arr"))
    first = F.min_by(F.struct(*tracked_cols, *carried_cols, F.col("version_code").alias("_first_v"), F.col("load_ts").alias("_from")), F.col("seq"))
    last = F.max_by(F.struct(F.col("version_code").alias("_last_v"), F.col("_arr"), F.col("seq").alias("_last_seq")), F.col("seq"))
    revs = lineage.groupBy(*key, "_rev").agg(first.alias("_f"), last.alias("_l")).select(*key, "_rev", "_f.*", "_l.*")
    rev_w = Window.partitionBy(*key).orderBy("_rev")
    revs = revs.select("*", F.lead("_from").over(rev_w).alias("_next_from"), F.lead("_rev").over(rev_w).alias("_next_rev"))
    after = v.select(F.col("seq").alias("_after_seq"), F.col("version_code").alias("_after_v"), F.col("load_ts").alias("_after_ts"))
    joined = revs.join(after, F.col("_after_seq") == F.col("_last_seq") + 1, "left")
    closed_by_change = F.col("_next_rev").isNotNull() & (F.col("_next_from") == F.col("_after_ts"))
    gone = F.col("_after_v").isNotNull() & ~closed_by_change
    return joined.select(
        *key,
        *tracked_cols,
        *carried_cols,
        F.col("_first_v").alias("schedule_version_code"),
        F.when(gone, F.col("_after_v")).otherwise(F.col("_last_v")).alias("current_version_code"),
        F.col("_arr").alias("version_array"),
        F.col("_from").alias("valid_from"),
        F.coalesce(F.col("_after_ts"), open_end()).alias("valid_to"),
        F.col("_after_v").isNull().alias("is_current"),
    )
