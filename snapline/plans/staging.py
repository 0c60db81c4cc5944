"""Intake of delivered schedule rows: raw and clean layers, validation, the chain of versions.

Files are taken in once. Each intake takes what was delivered since the last one
as a *batch*:

``<root>/files/batch=<id>/``                    the files taken in
``<root>/raw/batch=<id>/``                      their rows as delivered
``<root>/clean/batch=<id>/version_code=<v>/``   distinct rows of the versions they touch, in two
                                                folders: ``shared_key`` tells rows that may share their key
``<root>/gate|discrepancies|rejects/batch=<id>/``  what validation found in those versions
``<root>/intake``, ``<root>/validated``         logs that name the finished batches

Rows that arrive late for a version are merged with its clean rows into the new
batch, so a version is always read from the latest batch that holds it, and the
other versions are not touched. When a file taken in before was replaced or
removed, everything is taken in anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.operators import deliveries as dlv
from snapline.operators.joins import bounded_broadcast
from snapline.sources.schemas import DELIVERED_COLUMNS, FACT_STORE, SCHEDULE_ROWS, SESSION_KEY
from snapline.sources.tables import delivered_files, delivered_state, read_table, write_parquet, write_partitions
from snapline.sources.warehouse import SmallLog, default_root, root_lock

CLEAN = T.StructType(
    SCHEDULE_ROWS.fields + [T.StructField("copies", T.LongType(), True), T.StructField(dlv.SHARED_KEY, T.BooleanType(), True)]
)

GATE = T.StructType(
    [
        T.StructField("version_code", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("issues", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

DISCREPANCY = T.StructType(
    [T.StructField("version_code", T.StringType(), True)]
    + [T.StructField(k, FACT_STORE[k].dataType, True) for k in SESSION_KEY]
    + [
        T.StructField("net_seats", T.IntegerType(), True),
        T.StructField("est_sold_seats", T.IntegerType(), True),
        T.StructField("workforce", T.IntegerType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("issue", T.StringType(), True),
    ]
)

BATCH = T.StructField("batch", T.StringType(), True)
FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        BATCH,
    ]
)
INTAKE = T.StructType(
    [
        T.StructField("commit", T.IntegerType(), True),
        BATCH,
        # True when this batch holds everything and earlier ones no longer count.
        T.StructField("whole", T.BooleanType(), True),
        T.StructField("versions", T.ArrayType(T.StringType()), True),
    ]
)
VALIDATED = T.StructType([T.StructField("commit", T.IntegerType(), True), BATCH])


@dataclass
class ChainEntry:
    version_code: str
    submitted_at: object
    description: str | None
    status: str
    batch: str


class Staging:
    """Raw and clean layers of the delivered schedule rows, plus validation.

    Shared by every fact model built from the same source folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None, rows_path: str | None = None):
        """``rows_path`` reads the delivered rows from another Parquet path
        instead of ``<source_dir>/schedule_rows.parquet``."""
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.rows_path = rows_path or f"{self.source_dir}/schedule_rows.parquet"
        self.root = (root or default_root(spark, source_dir, "staging")).rstrip("/")
        self._state: str | None = None
        self._chains: dict[tuple, list[ChainEntry]] = {}

    def _p(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "version_catalog")

    # -- intake ----------------------------------------------------------------
    def take_in(self) -> None:
        """Take in the files delivered since the last intake, if there are any."""
        state = delivered_state(self.spark, self.rows_path, f"{self.source_dir}/version_catalog.parquet")
        if state == self._state:
            return
        with root_lock(self.root):
            files = delivered_files(self.spark, self.rows_path)
            batches = self._batches()
            whole = not batches
            if not whole:
                taken = self._read("files", FILES).where(F.col("batch").isin(batches))
                keys = ["path", "length", "modificationTime"]
                whole = not taken.join(files, keys, "left_anti").isEmpty()
                if not whole:
                    files = files.join(taken, keys, "left_anti")
            self._take(files, whole)
            self._chains = {}
            self._state = state

    def _take(self, files: DataFrame, whole: bool) -> None:
        batch = f"{len(self._intake().rows()) + 1:05d}-{uuid.uuid4().hex[:8]}"
        write_parquet(files, self._p("files", f"batch={batch}"))
        # Names of files only: Spark's reader holds the same list.
        paths = [r["path"] for r in self._read("files", FILES).where(F.col("batch") == batch).select("path").collect()]
        if not paths:
            return
        delivered = self.spark.read.schema(SCHEDULE_ROWS).parquet(*paths)
        write_parquet(delivered.select(*DELIVERED_COLUMNS), self._p("raw", f"batch={batch}"))
        raw = self.spark.read.schema(SCHEDULE_ROWS).parquet(self._p("raw", f"batch={batch}"))
        clean = [raw.withColumn("copies", F.lit(1).cast("bigint"))]
        versions = [r[0] for r in raw.select("version_code").distinct().collect()]
        known = [] if whole else sorted(set(versions) & set(self._holders()))
        if known:
            clean.append(self.clean().where(F.col("version_code").isin(known)))
        write_partitions(dlv.merged_deliveries(*clean), self._p("clean", f"batch={batch}"), partition_by=["version_code", dlv.SHARED_KEY])
        self._intake().append(batch=batch, whole=whole, versions=sorted(versions))

    def _intake(self) -> SmallLog:
        return SmallLog(self.spark, self._p("intake"), INTAKE)

    def _batches(self) -> list[str]:
        """Batches that make up the present state, oldest first."""
        batches: list[str] = []
        for row in self._intake().rows():
            batches = [row["batch"]] if row["whole"] else [*batches, row["batch"]]
        return batches

    def _holders(self) -> dict[str, str]:
        """The batch that holds the rows of each delivered version."""
        live = set(self._batches())
        return {v: row["batch"] for row in self._intake().rows() if row["batch"] in live for v in row["versions"]}

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", self._p(name)).parquet(self._p(name))

    def _layer(self, name: str, schema: T.StructType) -> DataFrame:
        """A layer's rows of every version, each from the batch that holds it."""
        if self._state is None:
            self.take_in()
        holders = self._holders()
        if not holders:
            return self.spark.createDataFrame([], schema)
        held: dict[str, list[str]] = {}
        for version, batch in holders.items():
            held.setdefault(batch, []).append(version)
        conditions: list[Column] = []
        for row in self._intake().rows():
            if mine := held.get(row["batch"]):
                whole = F.col("batch") == row["batch"]
                conditions.append(whole if len(mine) == len(row["versions"]) else whole & F.col("version_code").isin(mine))
        rows = self._read(name, T.StructType([*schema.fields, BATCH]))
        return rows.where(reduce(Column.__or__, conditions)).select(*schema.fieldNames())

    def raw(self) -> DataFrame:
        """All rows as delivered."""
        if self._state is None:
            self.take_in()
        return self._read("raw", T.StructType([*SCHEDULE_ROWS.fields, BATCH])).where(F.col("batch").isin(self._batches())).drop("batch")

    def clean(self) -> DataFrame:
        """Distinct delivered rows with earliest arrival and copy count."""
        return self._marked().drop(dlv.SHARED_KEY)

    def _marked(self) -> DataFrame:
        return self._layer("clean", CLEAN).select(*DELIVERED_COLUMNS, "copies", dlv.SHARED_KEY)

    def derived(self, name: str) -> str:
        """Folder for a dataset built as a whole from the present rows and catalogue."""
        if self._state is None:
            self.take_in()
        return self._p("derived", f"{name}-{self._state}")

    # -- validation --------------------------------------------------------------
    def checked(self) -> DataFrame:
        return dlv.with_issues(self._marked())

    def _validate(self) -> None:
        """Write the discrepancy log, the gate and the reject area of batches not validated yet."""
        if self._state is None:
            self.take_in()
        log = SmallLog(self.spark, self._p("validated"), VALIDATED)
        with root_lock(self.root):
            done = {row["batch"] for row in log.rows()}
            for batch in self._batches():
                if batch not in done:
                    self._validate_batch(batch)
                    log.append(batch=batch)

    def _validate_batch(self, batch: str) -> None:
        # A validation that was cut short may have left rows; they are replaced.
        rows = self.spark.read.schema(CLEAN).parquet(self._p("clean", f"batch={batch}")).select(*DELIVERED_COLUMNS, "copies", dlv.SHARED_KEY)
        found = dlv.discrepancies(dlv.with_issues(rows).where(F.size("issues") > 0))
        write_parquet(found, self._p("discrepancies", f"batch={batch}"), mode="overwrite")
        found = self.spark.read.schema(DISCREPANCY).parquet(self._p("discrepancies", f"batch={batch}"))
        write_parquet(dlv.gate(rows, found).coalesce(1), self._p("gate", f"batch={batch}"), mode="overwrite")
        gate = self.spark.read.schema(GATE).parquet(self._p("gate", f"batch={batch}"))
        rejected = gate.where(F.col("status") == "rejected").select("version_code")
        # Rules look at one version at a time, so the rejected ones can be checked alone.
        rejects = dlv.with_issues(rows.join(bounded_broadcast(rejected), "version_code", "left_semi"))
        write_partitions(rejects, self._p("rejects", f"batch={batch}"), partition_by=["version_code"], mode="overwrite")

    def discrepancies(self) -> DataFrame:
        self._validate()
        return self._layer("discrepancies", DISCREPANCY)

    def gate(self) -> DataFrame:
        self._validate()
        return self._layer("gate", GATE)

    def accepted_versions(self) -> DataFrame:
        return self.gate().where(F.col("status") == "accepted").select("version_code")

    def accepted_rows(self) -> DataFrame:
        """Clean rows of accepted versions (the input of every load)."""
        return self.clean().join(bounded_broadcast(self.accepted_versions()), "version_code", "left_semi")

    # -- versions ----------------------------------------------------------------
    def chain(self, baseline_only: bool = True, include_rejected: bool = False) -> list[ChainEntry]:
        """Versions to load, in ``submitted_at`` order with ties by version code.

        The catalogue and the gate hold one row per version, so the list is
        small; it is collected once to drive the sequence of loads.
        """
        gate = self.gate().select("version_code", "status")
        if baseline_only not in self._chains:
            cat = self.catalog()
            if baseline_only:
                cat = cat.where(F.col("is_baseline"))
            rows = cat.select("version_code", "submitted_at", "description").join(gate, "version_code").orderBy("submitted_at", "version_code").collect()
            holders = self._holders()
            self._chains[baseline_only] = [
                ChainEntry(
                    r["version_code"],
                    r["submitted_at"],
                    r["description"].strip() if r["description"] else None,
                    r["status"],
                    holders[r["version_code"]],
                )
                for r in rows
            ]
        entries = self._chains[baseline_only]
        return list(entries) if include_rejected else [e for e in entries if e.status == "accepted"]

    def snapshot(self, version_code: str) -> DataFrame:
        """Distinct rows of one version (a single partition of the clean layer)."""
        return self.clean().where(F.col("version_code") == version_code).drop("copies")
