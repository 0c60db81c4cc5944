"""Readers and writers for the warehouse tables.

All reads use the declared schemas of :mod:`snapline.sources.schemas`; all
writes go to paths chosen by the caller. Nothing here deletes data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.sources.schemas import TABLES

# Of stored tables: keys, hashes and names take far less room than with Spark's default.
COMPRESSION = "zstd"
OPEN_FILES = 32
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default refuses to touch an existing path."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table (new files, existing files untouched)."""
    write_parquet(df, path, partition_by, mode="append")


def write_partitions(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` in folders by ``partition_by``, from where its rows are: they are neither shuffled nor sorted.

    Each task keeps a file open for every folder it has rows for; only with more
    than ``OPEN_FILES`` it sorts the rest. Meant for few folders.
    """
    spark = df.sparkSession
    previous = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        write_parquet(df, path, partition_by, mode)
    finally:
        spark.conf.set(OPEN_FILES_CONF, previous)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Uses Spark's dynamic partition overwrite, so reloading one version rewrites
    that version's directory and nothing else.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def with_defaults(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Coerce ``df`` to ``schema``: cast present columns, fill missing ones.

    Missing columns take the value from ``defaults`` or a typed NULL, the way a
    table's column defaults fill an insert that omits them.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def delivered_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file under ``paths``.

    Spark lists the files; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select("path", "length", "modificationTime")


def delivered_state(spark: SparkSession, *tables: str) -> str:
    """A digest of tables that changes when files are added, replaced or removed.

    ``tables`` are paths or patterns. Each table counts with its time, its number
    of files and their total length, which file systems give without listing files
    here; to tell which files are new, see :func:`delivered_files`.
    """
    jvm = spark.sparkContext._jvm
    found = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.globStatus(path) or []:
            content = fs.getContentSummary(status.getPath())
            found.append(f"{status.getPath()} {status.getModificationTime()} {content.getFileCount()} {content.getLength()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
