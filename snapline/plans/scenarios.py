"""Scenario versions that share unchanged records: base, detail and bridge.

Every accepted version of every scenario is stored as

- ``base``: one row per session key (``event_id``), written once;
- ``details``: one row per distinct tracked payload of an event
  (``detail_id``), written once, keeping the attributes of its first load;
- ``bridge``: one row per version and session, pointing at the event and
  its detail, partitioned by version so one version reads one folder.

A load appends what its versions add to the three tables and changes nothing
that is stored; ids continue where the last load stopped. Only when rows arrive
for a stored version, or for one submitted before it, the tables are built anew.
Ids follow the key order of a load (see :mod:`snapline.operators.keys`),
so they do not depend on how the rows are split. A second, simpler model
keeps a full copy of each version (``snapshot_load``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.operators.joins import bounded_broadcast
from snapline.functions.expressions import differs, field_text
from snapline.operators.keys import assign_surrogate_keys, next_id
from snapline.plans.common import staging, table
from snapline.sources.schemas import SCHEDULE_ROWS, SESSION_KEY, TRACKED
from snapline.sources.tables import overwrite_partitions, write_parquet
from snapline.sources.warehouse import SmallLog, default_root, publish_once, root_lock

CATALOG_COLS = ["scenario_code", "version_number", "submitted_at", "submitted_by"]

_TYPES = {f.name: f.dataType for f in SCHEDULE_ROWS.fields}
_FIRST = T.StructField("first_version", T.StringType())  # the version that brought the row
_LOAD = T.StructField("load", T.StringType())
BASE = T.StructType([T.StructField("event_id", T.LongType())] + [T.StructField(k, _TYPES[k]) for k in SESSION_KEY] + [_FIRST])
DETAILS = T.StructType(
    [T.StructField("detail_id", T.LongType()), T.StructField("event_id", T.LongType())]
    + [T.StructField(c, _TYPES[c]) for c in TRACKED]
    + [T.StructField("additional_attributes", T.StringType()), _FIRST]
)
BRIDGE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("detail_id", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("added_by", T.StringType()),
        T.StructField("version_code", T.StringType()),
    ]
)
STORED = {"base": BASE, "details": DETAILS, "bridge": BRIDGE}


LOADS = T.StructType(
    [
        T.StructField("commit", T.IntegerType()),
        _LOAD,
        # True when this load holds everything and earlier ones no longer count.
        T.StructField("whole", T.BooleanType()),
        T.StructField("versions", T.ArrayType(T.StringType())),
        T.StructField("batches", T.ArrayType(T.StringType())),
        T.StructField("next_event", T.LongType()),
        T.StructField("next_detail", T.LongType()),
    ]
)


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of every accepted version with their catalogue entry.

    The catalogue is a small fixed table (one row per version).
    """
    rows = staging(spark, data_dir).accepted_rows()
    cat = table(spark, data_dir, "version_catalog").select("version_code", *CATALOG_COLS, "scenario_name", "status")
    return rows.join(bounded_broadcast(cat), "version_code")


class BridgeStore:
    """The stored base, detail and bridge tables of one source folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = default_root(spark, data_dir, "bridge")
        self.log = SmallLog(spark, f"{self.root}/loads", LOADS)

    def _live(self) -> list[dict]:
        loads: list[dict] = []
        for row in self.log.rows():
            loads = [row] if row["whole"] else [*loads, row]
        return loads

    def read(self, name: str) -> DataFrame:
        """A table as stored by the loads that count."""
        loads = [r["load"] for r in self._live()]
        schema = T.StructType([*STORED[name].fields, _LOAD])
        if not loads:
            return self.spark.createDataFrame([], STORED[name])
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).option("basePath", path).parquet(path).where(F.col("load").isin(loads)).drop("load")

    def load(self, until: str | None = None) -> None:
        """Append every accepted version that is not stored yet, up to ``until``."""
        entries = staging(self.spark, self.data_dir).chain(baseline_only=False)
        wanted = [(e.version_code, e.batch) for e in entries]
        if until is not None:
            wanted = wanted[: [v for v, _ in wanted].index(until) + 1]
        with root_lock(self.root):
            loads = self._live()
            stored = [pair for r in loads for pair in zip(r["versions"], r["batches"], strict=True)]
            shared = min(len(stored), len(wanted))
            whole = stored[:shared] != wanted[:shared]
            pending = wanted if whole else wanted[shared:]
            if pending:
                self._append(pending, whole or not loads)

    def _append(self, versions: list[tuple[str, str]], whole: bool) -> None:
        """One load: base rows for new keys, details for payloads new to their event, bridge rows for all."""
        last = None if whole else self._live()[-1]
        load = f"{len(self.log.rows()) + 1:05d}-{uuid.uuid4().hex[:8]}"
        codes = [v for v, _ in versions]
        sessions = self._sessions(codes, load)

        keys = sessions.groupBy(*SESSION_KEY).agg(F.min("first").alias("first"))
        keys = keys.select(*SESSION_KEY, _version(codes, F.col("first")).alias("first_version"))
        if last:
            keys = keys.join(self.read("base"), SESSION_KEY, "left_anti")
        next_event = last["next_event"] if last else 1
        base = self._store("base", load, assign_surrogate_keys(keys, SESSION_KEY, "event_id", start=next_event, sentinel=None))
        next_event = next_id(base, "event_id", start=next_event)
        with_event = sessions.join((base.unionByName(self.read("base")) if last else base).drop("first_version"), SESSION_KEY)

        payloads = with_event.select("event_id", *TRACKED, "additional_attributes", _version(codes, F.col("first")).alias("first_version"), "versions")
        listed = []
        if last:
            known = _renamed(self.read("details"))
            listed.append(payloads.join(known, _same_detail(payloads)).select("event_id", "detail_id", "versions"))
            payloads = payloads.join(known, _same_detail(payloads), "left_anti")
        next_detail = last["next_detail"] if last else 1
        numbered = assign_surrogate_keys(payloads, ["event_id", *TRACKED], "detail_id", start=next_detail, sentinel=None)
        details = self._store("details", load, numbered)
        next_detail = next_id(details, "detail_id", start=next_detail)

        listed.append(numbered.select("event_id", "detail_id", "versions"))
        cat = table(self.spark, self.data_dir, "version_catalog").select("version_code", "submitted_at", "submitted_by")
        members = reduce(DataFrame.unionByName, listed).select("event_id", "detail_id", F.explode("versions").alias("at"))
        bridge = members.select("event_id", "detail_id", _version(codes, F.col("at")).alias("version_code")).join(bounded_broadcast(cat), "version_code").select(
            "version_code",
            "event_id",
            "detail_id",
            F.lit(True).alias("is_active"),
            F.col("submitted_at").alias("added_at"),
            F.col("submitted_by").alias("added_by"),
        )
        write_parquet(bridge.hint("rebalance", "version_code"), f"{self.root}/bridge/load={load}", partition_by=["version_code"])
        batches = [b for _, b in versions]
        self.log.append(load=load, whole=whole, versions=codes, batches=batches, next_event=next_event, next_detail=next_detail)

    def _sessions(self, codes: list[str], load: str) -> DataFrame:
        """Each payload of each session once, with the numbers (from 1) of the ``codes`` that list it.

        Whole rows are shuffled here only. A session has at most one row per
        version, so its rows fit in one task. ``first`` is the first of ``versions``,
        whose attributes are kept.
        """
        rows = staging(self.spark, self.data_dir).accepted_rows().where(F.col("version_code").isin(codes))
        at = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("version_code")).cast("int").alias("at")
        rows = rows.select(at, *SESSION_KEY, *TRACKED, "additional_attributes").repartition(*SESSION_KEY)
        kept = F.min_by(F.struct("additional_attributes"), "at")["additional_attributes"].alias("additional_attributes")
        found = rows.groupBy(*SESSION_KEY, *TRACKED).agg(F.min("at").alias("first"), kept, F.collect_list("at").alias("versions"))
        path = f"{self.root}/sessions/load={load}"
        write_parquet(found, path)
        return self.spark.read.schema(found.schema).parquet(path)

    def _store(self, name: str, load: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/load={load}"
        write_parquet(rows.select(*STORED[name].fieldNames()), path)
        return self.spark.read.schema(STORED[name]).parquet(path)


def _version(codes: list[str], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in codes]), at)


def _renamed(details: DataFrame) -> DataFrame:
    return details.select("detail_id", *[F.col(c).alias(f"_d_{c}") for c in ["event_id", *TRACKED]])


def _same_detail(rows: DataFrame) -> list[Column]:
    """Rows match a renamed detail of the same event with the same payload, NULLs equal."""
    return [rows["event_id"] == F.col("_d_event_id")] + [rows[c].eqNullSafe(F.col(f"_d_{c}")) for c in TRACKED]


def bridge_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bridge, base and details with every accepted version stored."""
    store = BridgeStore(spark, data_dir)
    store.load()
    return store.read("bridge"), store.read("base").drop("first_version"), store.read("details").drop("first_version")


def _bridge_view(spark: SparkSession, bridge: DataFrame, base: DataFrame, details: DataFrame, data_dir: str) -> DataFrame:
    cat = table(spark, data_dir, "version_catalog").select("version_code", "scenario_code", "version_number")
    return (
        # A detail belongs to one event: joined first, both meet the many bridge rows at once.
        bridge.drop("event_id")
        .join(details.join(base, "event_id"), "detail_id")
        .join(bounded_broadcast(cat), "version_code")
    )


BRIDGE_COLUMNS = ["version_code", "scenario_code", "version_number", *SESSION_KEY, *TRACKED, "additional_attributes", "event_id", "detail_id", "is_active"]


def bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted version of every scenario as seen through the bridge."""
    bridge, base, details = bridge_tables(spark, data_dir)
    return _bridge_view(spark, bridge, base, details, data_dir).select(*BRIDGE_COLUMNS)


def load_scenario_version(spark: SparkSession, data_dir: str, version_code: str = "HEAT-01") -> DataFrame:
    """Load one scenario version on the stored tables and return its bridge rows.

    Versions submitted before it are stored first. ``new_event`` and ``new_detail``
    tell the sessions and payloads that no earlier version had. A version that
    validation rejected gives no rows.
    """
    store = BridgeStore(spark, data_dir)
    codes = [e.version_code for e in staging(spark, data_dir).chain(baseline_only=False)]
    if version_code in codes:
        if at := codes.index(version_code):
            store.load(until=codes[at - 1])
        store.load(until=version_code)
    mine = store.read("bridge").where(F.col("version_code") == version_code)
    base = store.read("base").withColumnRenamed("first_version", "event_from")
    details = store.read("details").withColumnRenamed("first_version", "detail_from")
    return _bridge_view(spark, mine, base, details, data_dir).select(
        *BRIDGE_COLUMNS[:-1],
        (F.col("event_from") == version_code).alias("new_event"),
        (F.col("detail_from") == version_code).alias("new_detail"),
        "is_active",
    )


def event_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bridge row with its scenario, version, base session and details."""
    cat = table(spark, data_dir, "version_catalog").select("version_code", "scenario_name", "status", "submitted_at")
    return bridge_load(spark, data_dir).join(bounded_broadcast(cat), "version_code").select(
        "scenario_code",
        "scenario_name",
        "version_code",
        "version_number",
        "status",
        "submitted_at",
        *SESSION_KEY,
        *TRACKED,
        "event_id",
        "detail_id",
        "is_active",
    )


def _next_version(spark: SparkSession, data_dir: str, version_code: str) -> str | None:
    """The accepted version delivered after ``version_code`` in its scenario.

    Reads the catalogue and the gate, one row per version each.
    """
    st = staging(spark, data_dir)
    cat = table(spark, data_dir, "version_catalog").join(st.accepted_versions(), "version_code", "left_semi")
    rows = cat.select("version_code", "scenario_code", "submitted_at").orderBy("submitted_at", "version_code").collect()
    mine = [r for r in rows if r["version_code"] == version_code]
    if not mine:
        return None
    later = [r["version_code"] for r in rows if r["scenario_code"] == mine[0]["scenario_code"] and r["submitted_at"] > mine[0]["submitted_at"]]
    return later[0] if later else None


def bridge_reload(spark: SparkSession, data_dir: str, version_code: str = "BASE-01", snapshot_version: str | None = None) -> DataFrame:
    """Bridge rows of ``version_code`` after reloading it from another delivery.

    Sessions of the new delivery are active and point at the detail of their
    payload (a new detail when the event never had it, a new event when the
    key is new); sessions no longer listed are deactivated, detail kept.
    """
    bridge, base, details = bridge_tables(spark, data_dir)
    source = snapshot_version or _next_version(spark, data_dir, version_code)
    snap = staging(spark, data_dir).accepted_rows().where(F.col("version_code") == F.lit(source)).select(*SESSION_KEY, *TRACKED)
    old = bridge.where(F.col("version_code") == version_code)
    # Events: existing ids for known keys, new ids after the largest for the rest.
    known = snap.join(base, SESSION_KEY, "left")
    fresh_keys = known.where(F.col("event_id").isNull()).select(*SESSION_KEY).distinct()
    fresh_keys = assign_surrogate_keys(fresh_keys, SESSION_KEY, "event_id", start=next_id(base, "event_id"), sentinel=None)
    all_base = base.unionByName(fresh_keys.select("event_id", *SESSION_KEY))
    s = snap.join(all_base, SESSION_KEY)
    # Details: existing id for a seen (event, payload), new ids for the rest.
    d = details.select("detail_id", *[F.col(c).alias(f"_d_{c}") for c in ["event_id", *TRACKED]])
    cond = [s["event_id"] == d["_d_event_id"]] + [s[c].eqNullSafe(d[f"_d_{c}"]) for c in TRACKED]
    matched = s.join(d, cond, "left").select("event_id", *TRACKED, "detail_id")
    unseen = matched.where(F.col("detail_id").isNull()).drop("detail_id")
    unseen = assign_surrogate_keys(unseen, ["event_id", *TRACKED], "detail_id", start=next_id(details, "detail_id"), sentinel=None)
    new_details = unseen.select("detail_id", "event_id", *TRACKED, F.lit(None).cast("string").alias("additional_attributes"))
    s_rows = matched.where(F.col("detail_id").isNotNull()).unionByName(unseen.select("event_id", *TRACKED, "detail_id"))
    listed = s_rows.select("event_id", "detail_id", F.lit(True).alias("is_active"))
    gone = old.join(listed.select("event_id"), "event_id", "left_anti").select("event_id", "detail_id", F.lit(False).alias("is_active"))
    reloaded = listed.unionByName(gone).withColumn("version_code", F.lit(version_code))
    view = _bridge_view(spark, reloaded, all_base, details.unionByName(new_details), data_dir)
    return view.select("version_code", *SESSION_KEY, *TRACKED, "event_id", "detail_id", "is_active")


def compare_versions(spark: SparkSession, data_dir: str, version_a: str = "BASE-01", version_b: str = "HEAT-01") -> DataFrame:
    """Sessions added, removed or modified between two scenario versions.

    The two bridge partitions are compared by their ids alone: a session is modified
    when its detail id differs. Keys and payloads are fetched only for what differs,
    and the payload columns that differ are listed with old and new text values.
    """
    bridge, base, details = bridge_tables(spark, data_dir)

    def side(version: str, name: str) -> DataFrame:
        rows = bridge.where((F.col("version_code") == version) & F.col("is_active"))
        return rows.select("event_id", F.col("detail_id").alias(f"{name}_detail"))

    def payload(name: str) -> DataFrame:
        return details.select(F.col("detail_id").alias(f"{name}_detail"), *[F.col(c).alias(f"{name}_{c}") for c in TRACKED])

    differing = side(version_a, "a").join(side(version_b, "b"), "event_id", "full").where(~F.col("a_detail").eqNullSafe(F.col("b_detail")))
    j = differing.join(base, "event_id").join(payload("a"), "a_detail", "left").join(payload("b"), "b_detail", "left")
    in_a, in_b = F.col("a_detail").isNotNull(), F.col("b_detail").isNotNull()
    values = [F.struct(field_text(F.col(f"a_{c}")).alias("old"), field_text(F.col(f"b_{c}")).alias("new")) for c in TRACKED]
    entries = [
        F.when(differs(F.col(f"a_{c}"), F.col(f"b_{c}")), F.struct(F.lit(c).alias("k"), v.alias("v"))) for c, v in zip(TRACKED, values, strict=True)
    ]
    return j.select(
        *SESSION_KEY,
        F.when(in_a & in_b, F.lit("MODIFIED")).when(in_b, F.lit("ADDED")).otherwise(F.lit("REMOVED")).alias("change_type"),
        F.when(in_a & in_b, F.map_from_entries(F.array_compact(F.array(*entries)))).alias("changed_fields"),
    )


SNAPSHOT_COLUMNS = ["scenario_code", "version_number", "version_code", *SESSION_KEY, "subvenue_name", *TRACKED, "additional_attributes", "created_at", "created_by"]


def write_snapshots(spark: SparkSession, data_dir: str, path: str, versions: list[str] | None = None) -> None:
    """Write full copies of accepted versions, replacing only their partitions."""
    rows = scenario_rows(spark, data_dir)
    if versions is not None:
        rows = rows.where(F.col("version_code").isin(versions))
    out = rows.select(
        *[c for c in SNAPSHOT_COLUMNS if c not in ("created_at", "created_by")],
        F.col("submitted_at").alias("created_at"),
        F.col("submitted_by").alias("created_by"),
    )
    overwrite_partitions(out, path, ["scenario_code", "version_code"])


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full copy of the session facts for every accepted scenario version."""
    root = publish_once(spark, staging(spark, data_dir).derived("snapshots"), lambda p: write_snapshots(spark, data_dir, f"{p}/facts"))
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("scenario_code", "version_code")]
        + [T.StructField("version_number", T.IntegerType())]
        + [T.StructField(c, _TYPES[c]) for c in [*SESSION_KEY, "subvenue_name", *TRACKED, "additional_attributes"]]
        + [T.StructField("created_at", T.TimestampNTZType()), T.StructField("created_by", T.StringType())]
    )
    return spark.read.schema(schema).parquet(f"{root}/facts").select(*SNAPSHOT_COLUMNS)
