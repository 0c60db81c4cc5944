"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.warehouse import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; nothing is created yet."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Cuts lineage (a lost executor costs no recomputation) and lets later steps
    read only the columns they need. The files stay, as Spark's own checkpoint
    files do, until the shared folder's retention rule takes them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with_row_key(docs: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` with a number in column ``key`` that no two rows share.

    It is the ``doc_id`` if that is an integer, never null and never repeated.
    Otherwise the rows are numbered and stored with their numbers, which so stay
    the same however often the result is read.
    """
    if docs.schema["doc_id"].dataType.typeName() in ("long", "integer"):
        n = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
        if n.rows == n.ids:
            return docs.withColumn(key, F.col("doc_id").cast("long"))
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), name)
