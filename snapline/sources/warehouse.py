"""On-disk layout of a schedule warehouse and its version register.

Parquet files cannot be updated in place, so every load writes new
directories and the register row is appended last:

``<root>/facts/load=<id>/is_current=<b>/``  rows written by one fact load
``<root>/dims/<name>/load=<id>/``         full dimension table after a load
``<root>/register/``                      one row per load

A load that fails before its register row is written leaves no visible trace:
readers only follow loads named in the register. A row takes the place of all
earlier rows with its number or a higher one, so history can be loaded again
from any version on, and readers keep the old state until then. One writer per
root is assumed; within a process a lock serialises loads of the same root.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapline.sources.schemas import OPEN_END
from snapline.sources.tables import append_parquet, delivered_state, path_exists

REGISTER = T.StructType(
    [
        T.StructField("commit", T.IntegerType(), True),
        T.StructField("seq", T.IntegerType(), True),
        T.StructField("load_id", T.StringType(), True),
        T.StructField("version_code", T.StringType(), True),
        T.StructField("version_description", T.StringType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("next_record_id", T.LongType(), True),
        # The intake batch that held the version's rows.
        T.StructField("batch", T.StringType(), True),
        # The load's report travels in its register row: one append commits both.
        T.StructField("inserted", T.LongType(), True),
        T.StructField("expired", T.LongType(), True),
        T.StructField("deleted", T.LongType(), True),
        T.StructField("unchanged", T.LongType(), True),
        # Buckets (by session hash) of the load's stored rows.
        T.StructField("state_buckets", T.IntegerType(), True),
    ]
)

_LOCKS: dict[str, threading.Lock] = {}
# Small bookkeeping tables (registers, intake logs, publish pointers) read
# once per process; this process is the root's only writer, so it keeps them
# up to date as it appends.
_SMALL: dict[str, list] = {}
_LOCKS_GUARD = threading.Lock()


def root_lock(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: the library never picks a machine-local
    folder by itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


FORMAT = "w8"


ROOT_CONF = "snapline.warehouse.root"


def default_root(spark: SparkSession, source_dir: str, name: str, tables: Sequence[str] = ()) -> str:
    """Folder of the dataset ``name`` derived from the tables under ``source_dir``.

    The folder stays the same whatever is delivered; loads continue in it. A
    dataset that is always built as a whole names the ``tables`` it is made from:
    it gets another folder when files of these tables change.

    The base is the session setting ``snapline.warehouse.root`` when present,
    else a folder inside the shared checkpoint folder.
    """
    base = spark.conf.get(ROOT_CONF, None) or f"{shared_dir(spark)}/snapline-{FORMAT}"
    source = source_dir.rstrip("/")
    root = f"{base.rstrip('/')}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}/{name}"
    if tables:
        root += "/" + delivered_state(spark, *[f"{source}/{t}.parquet" for t in tables])
    return root


class SmallLog:
    """An append-only table of few rows, in order of their ``commit`` number.

    It is read once per process, which is the table's only writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def rows(self) -> list[dict]:
        if self.path not in _SMALL:
            found = path_exists(self.spark, self.path)
            stored = self.spark.read.schema(self.schema).parquet(self.path).orderBy("commit").collect() if found else []
            _SMALL[self.path] = [r.asDict() for r in stored]
        return [dict(r) for r in _SMALL[self.path]]

    def append(self, **values) -> dict:
        return self.append_all([values])[0]

    def append_all(self, rows: Sequence[dict]) -> list[dict]:
        """Append several rows in one file, so that readers see all of them or none."""
        before = self.rows()
        names = self.schema.fieldNames()
        new = [{f: r.get(f) for f in names} | {"commit": n} for n, r in enumerate(rows, start=len(before) + 1)]
        append_parquet(self.spark.createDataFrame([tuple(r.values()) for r in new], self.schema).coalesce(1), self.path)
        _SMALL[self.path] = before + new
        return new


def new_load_id(seq: int, version_code: str) -> str:
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in version_code)
    return f"{seq:05d}_{safe}_{uuid.uuid4().hex[:8]}"


def publish_once(spark: SparkSession, base: str, build) -> str:
    """Build a derived dataset once and return the folder it was published in.

    ``build(path)`` writes into a fresh attempt folder; only after it returns
    is the folder named in ``<base>/_published``. Later calls reuse the first
    published attempt; a failed attempt is never read.
    """
    pointer = f"{base}/_published"
    if pointer in _SMALL:
        return _SMALL[pointer][0]
    with root_lock(base):
        if pointer in _SMALL:
            return _SMALL[pointer][0]
        if path_exists(spark, pointer):
            row = spark.read.schema("path string, at timestamp").parquet(pointer).orderBy("at").first()
            if row is not None:
                _SMALL[pointer] = [row["path"]]
                return row["path"]
        path = f"{base}/attempt={uuid.uuid4().hex[:12]}"
        build(path)
        spark.createDataFrame([(path,)], "path string").select("path", F.current_timestamp().alias("at")).coalesce(
            1
        ).write.mode("append").parquet(pointer)
        _SMALL[pointer] = [path]
        return path


class Warehouse:
    """Paths and register of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def facts_path(self) -> str:
        return self.path("facts")

    def fact_load_path(self, load_id: str) -> str:
        return self.path("facts", f"load={load_id}")

    def dim_path(self, name: str) -> str:
        return self.path("dims", name)

    def dim_load_path(self, name: str, load_id: str) -> str:
        return self.path("dims", name, f"load={load_id}")

    # -- register ----------------------------------------------------------
    def _register(self) -> SmallLog:
        return SmallLog(self.spark, self.path("register"), REGISTER)

    def registered(self) -> list[dict]:
        """The loads that make up the present state, in order (one row per loaded version)."""
        loads: list[dict] = []
        for row in self._register().rows():
            loads = [r for r in loads if r["seq"] < row["seq"]]
            if row["load_id"] is not None:
                loads.append(row)
        return loads

    def append_register(self, **load) -> dict:
        """Commit a load: its register row, with the load's report counts."""
        return self._register().append(**load)

    def replace_from(self, seq: int, loads: Sequence[dict] = (), withdrawn: str | None = None) -> None:
        """Put ``loads`` in the place of load ``seq`` and all later ones, in one commit.

        ``withdrawn`` names a version that must not be loaded again.
        """
        self._register().append_all([{"seq": seq, "version_code": withdrawn}, *loads])

    def withdrawn(self) -> set[str]:
        """Versions taken out for good: register rows that name a version but no load."""
        return {r["version_code"] for r in self._register().rows() if r["load_id"] is None and r["version_code"] is not None}

    def version_register(self) -> DataFrame:
        """Register with validity intervals: each version is valid until the next load.

        The register holds one row per loaded version, so the unpartitioned
        window below runs over a handful of rows.
        """
        w = Window.orderBy("seq")
        reg = self.spark.createDataFrame([tuple(r[f] for f in REGISTER.fieldNames()) for r in self.registered()], REGISTER)
        return reg.select(
            "version_code",
            "version_description",
            "valid_from",
            F.coalesce(F.lead("valid_from").over(w), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        )
