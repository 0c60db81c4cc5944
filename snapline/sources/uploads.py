"""Planners' CSV uploads: a form that loses nothing, and records that cannot be read.

NULL is an empty field and empty text a quoted one; quotes inside text are doubled,
and text may hold commas, backslashes, line breaks and blanks at either end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.sources.schemas import SCHEDULE_ROWS
from snapline.sources.tables import write_parquet, write_partitions

CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
COLUMNS = SCHEDULE_ROWS.fieldNames()
NEVER_NULL = ("version_code", "source_file", "received_at")
UNREADABLE = "_unreadable"
REJECTED = "file string, record string"


def write_uploads(rows: DataFrame, path: str) -> None:
    """Write schedule rows as CSV uploads from which every value can be read back.

    They are compressed: a task reads a whole file anyway, and as plain text they
    take many times the room of the rows in Parquet.
    """
    rows.select(*[F.col(c).cast("string") for c in COLUMNS]).write.options(**CSV_FORM, compression="gzip").csv(path)


def _fits(field: T.StructField) -> Column:
    """Whether a field's text is a value of its declared type, with no digit lost."""
    text, value = F.col(field.name), F.col(field.name).try_cast(field.dataType)
    if isinstance(field.dataType, T.DecimalType):
        value = F.when(text.try_cast("decimal(38,18)") == value, value)
    given = F.lit(False) if field.name in NEVER_NULL else text.isNull()
    return given | value.isNotNull()


def parsed_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Records of uploaded files with the declared columns and types.

    ``file`` names the upload. A record that has other columns than declared, a
    value of another type, or no version, source file or arrival time keeps its text
    in ``record``, which is NULL for all others. Quoted text may span lines, so one
    task reads a whole file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*COLUMNS, UNREADABLE]])
    # Empty fields are given a text of their own, so that they differ from quoted empty text.
    form = CSV_FORM | {"multiLine": True, "nullValue": uuid.uuid4().hex, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE}
    read = spark.read.schema(schema).options(**form).csv(path).select("*", F.col("_metadata.file_path").alias("file"))
    fits = F.col(UNREADABLE).isNull()
    for field in SCHEDULE_ROWS.fields:
        fits = fits & _fits(field)
    text = F.coalesce(UNREADABLE, F.to_csv(F.struct(*COLUMNS), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}))
    return read.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEDULE_ROWS.fields], "file", F.when(~fits, text).alias("record"))


def write_parsed(spark: SparkSession, uploads: str, path: str) -> None:
    """Parse uploads once: readable rows go to ``<path>/rows``, the others to ``<path>/rejects``."""
    write_partitions(parsed_uploads(spark, uploads).withColumn("readable", F.col("record").isNull()), f"{path}/parsed", partition_by=["readable"])
    parsed = spark.read.parquet(f"{path}/parsed")
    write_parquet(parsed.where("record is not null").select("file", "record"), f"{path}/rejects")
