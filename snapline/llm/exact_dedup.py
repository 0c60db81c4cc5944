"""Exact de-duplication of texts, white space apart, with frequent copies handled map-side.

A text copied millions of times would send all its rows to one task. A
frequent-items sketch of bounded size (the mergeable form of the Misra-Gries
summary) names the digests that may be frequent; exact aggregation picks and
counts their winners, and these few rows are broadcast, so frequent copies are
settled where they are read. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.storage import stored, stored_with_row_key
from snapline.operators.joins import bounded_broadcast

# Digests that can be broadcast, and counters the sketch may hold: with n rows,
# every digest of more than about n / SKETCH_ITEMS copies is found if it is
# among the FREQUENT most frequent.
FREQUENT = 1_000
SKETCH_ITEMS = 10_000

# So many row keys (8 bytes each) may be broadcast to drop their rows.
BROADCAST_IDS = 4_000_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text (null: empty) without ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when they match after removing ASCII white space; null
    counts as empty. The longest original text stays, then the smallest
    ``doc_id`` (null last), then any one of fully repeated rows. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``;
    other columns are not read. An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            text_digest(F.col("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "digests",
    )
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_id")
    winners = [F.min_by(F.struct("doc_id", "row_id"), order).alias("winner"), F.count("*").alias("group_size")]

    top = rows.select(F.expr(f"approx_top_k(hex(digest), {FREQUENT}, {SKETCH_ITEMS})").alias("top"))
    candidates = top.select(F.inline("top")).where("count > 1").select(F.unhex("item").alias("digest"))
    frequent = stored(rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*winners), "frequent-digests")

    settled = rows.join(F.broadcast(frequent), "digest")
    rest = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    others = rest.join(rest.groupBy("digest").agg(*winners), "digest")
    return settled.unionByName(others).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("winner.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts.

    The longest original text stays, then the smallest ``doc_id`` (null last).
    Rows are told apart by a key of their own, so ids may be null or repeated.
    While the dropped rows are few enough to broadcast their keys, no text is
    shuffled.
    """
    rows = stored_with_row_key(docs, "__row", "rows-to-compare")
    groups = duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    dropped = stored(groups.where("not kept").select(F.col("doc_id").alias("__row")), "copies")
    return rows.join(bounded_broadcast(dropped, BROADCAST_IDS), "__row", "left_anti").select(docs.columns)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the row that stays of each."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
