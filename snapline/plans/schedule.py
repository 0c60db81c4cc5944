"""The schedule warehouse: ingest, validate, refresh dimensions, load facts.

:class:`ScheduleWarehouse` runs the load of every version of the baseline
chain against one warehouse root. Each load

1. reads its snapshot from the clean layer (one partition per version),
2. refreshes the seven dimensions, parents before children, each written in
   full to a new directory,
3. merges the snapshot into the current facts in one full outer join and
   writes the load's rows to a new directory,
4. appends the version's register row last.

A version already in the register is skipped, so a run can be repeated or
resumed after a failure; the register only ever names complete loads.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.operators.joins import bounded_broadcast
from snapline.functions.expressions import day_name
from snapline.operators import dimensions as dims
from snapline.operators import scd2
from snapline.plans.staging import ChainEntry, Staging
from snapline.sources.schemas import (
    FACT_COLUMNS,
    FACT_STORE,
    NOT_APPLICABLE,
    SCHEDULE_ROWS,
    SENTINEL_ID,
    SESSION_KEY,
)
from snapline.sources.tables import COMPRESSION, path_exists, write_parquet
from snapline.sources.warehouse import Warehouse, default_root, new_load_id, root_lock

_c = F.col

VENUE_PATH = ("venue_name", "region_name", "zone_name", "cluster_name")

# The seven schedule dimensions live in one stacked member table: one column
# per name a member can carry, the dimension's own id in ``member_id`` and
# the ids of its parents. A load refreshes all seven in a single pass.
MEMBER_COLS = [
    "region_name",
    "zone_name",
    "cluster_name",
    "venue_name",
    "subvenue_name",
    "sport_discipline",
    "event_day",
    "competition_type",
    "actual_date",
]
ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("area_sqkm", T.DecimalType(20, 6)),
    ("length_km", T.DecimalType(20, 6)),
    ("geometry", T.StringType()),
    ("status_id", T.LongType()),
    ("latitude", T.DecimalType(21, 4)),
    ("longitude", T.DecimalType(21, 4)),
    ("capacity", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("model_date", T.DateType()),
]
_MEMBER_TYPES = {f.name: f.dataType for f in SCHEDULE_ROWS.fields} | {"actual_date": T.DateType()}

DIM_STORE = T.StructType(
    [T.StructField("member_id", T.LongType(), True)]
    + [T.StructField(c, _MEMBER_TYPES[c], True) for c in MEMBER_COLS]
    + [T.StructField(c, t, True) for c, t in ATTRIBUTES]
    + [
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
        T.StructField("is_current", T.BooleanType(), True),
        T.StructField("dimension", T.StringType(), True),
    ]
)


def _names(*cols: str) -> dict:
    return {c: (lambda c=c: _c(c)) for c in cols}


# Dimension -> how its members are read from a snapshot row (the match key).
LAYOUTS: dict[str, dict] = {
    "regions": _names("region_name"),
    "zones": _names("zone_name", "region_name"),
    "clusters": _names("cluster_name", "region_name", "zone_name"),
    "venues": _names(*VENUE_PATH),
    "subvenues": _names("subvenue_name", *VENUE_PATH),
    "sports": _names("sport_discipline", *VENUE_PATH),
    "calendar": {**_names("event_day", "competition_type"), "actual_date": lambda: _c("date_start")},
}

DERIVED = {
    "day_of_week": lambda: F.when(_c("dimension") == "calendar", day_name("actual_date")),
}

# Dimension -> (id column, published columns besides id and validity).
OUTPUTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "regions": ("region_id", ("region_name", "area_sqkm", "length_km", "geometry")),
    "zones": ("zone_id", ("zone_name", "region_name", "geometry")),
    "clusters": ("cluster_id", ("cluster_name", "region_name", "zone_name")),
    "venues": ("venue_id", VENUE_PATH + ("status_id", "latitude", "longitude", "capacity")),
    "subvenues": ("subvenue_id", ("subvenue_name",) + VENUE_PATH + ("capacity",)),
    "sports": ("sport_id", ("sport_discipline",) + VENUE_PATH),
    "calendar": ("day_id", ("event_day", "competition_type", "actual_date", "day_of_week", "model_date")),
}
DIMENSION_NAMES = list(LAYOUTS)

MODELS: dict[str, tuple[scd2.MergeRules, bool]] = {
    # model name -> (merge rules, refresh dimensions with each load)
    "scd2": (scd2.SCD2, True),
    "scd2_tag_deletes": (scd2.SCD2_TAG_DELETES, False),
    "scd2_natural_key": (scd2.SCD2_NATURAL_KEY, False),
    "scd2_audited": (scd2.SCD2_AUDITED, False),
    "upsert_in_place": (scd2.UPSERT_IN_PLACE, False),
}

AUDIT = T.StructType(
    [T.StructField(k, FACT_STORE[k].dataType, True) for k in SESSION_KEY]
    + [
        T.StructField("load_version_code", T.StringType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("changed_fields", T.ArrayType(T.StringType(), True), True),
        T.StructField("change_timestamp", T.TimestampNTZType(), True),
    ]
)

CHANGE_LOG = T.StructType(
    [T.StructField(k, FACT_STORE[k].dataType, True) for k in SESSION_KEY]
    + [
        T.StructField("change_type", T.StringType(), True),
        T.StructField("schedule_version_code", T.StringType(), True),
        T.StructField("load_version_code", T.StringType(), True),
        T.StructField("changed_fields", T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("previous_values", T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("change_timestamp", T.TimestampNTZType(), True),
    ]
)

LOAD_REPORT = "seq int, version_code string, status string, inserted bigint, expired bigint, deleted bigint, unchanged bigint"


def _with_load_times(entries: list[ChainEntry]) -> list[ChainEntry]:
    """Entries with their load times: loads are told apart by their time, so a version
    submitted at the moment of the one before is loaded just after it."""
    out: list[ChainEntry] = []
    for entry in entries:
        if out and entry.submitted_at <= out[-1].submitted_at:
            entry = replace(entry, submitted_at=out[-1].submitted_at + timedelta(microseconds=1))
        out.append(entry)
    return out


def _holds(load: dict, entry: ChainEntry) -> bool:
    """Whether a stored load still is what loading ``entry`` would give."""
    return (load["version_code"], load["valid_from"], load["batch"]) == (entry.version_code, entry.submitted_at, entry.batch)


class ScheduleWarehouse:
    """One fact model loaded over the baseline chain of a source folder."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        model: str = "scd2",
        root: str | None = None,
        staging: Staging | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.model = model
        self.rules, self.refresh_dims = MODELS[model]
        self.wh = Warehouse(spark, root or default_root(spark, source_dir, model))
        self.staging = staging or Staging(spark, source_dir)
        self._ran = False

    def _loaded(self) -> None:
        """Load on first use; later reads see the state of the last run."""
        if not self._ran:
            self.run()

    # -- reading the stored state -------------------------------------------
    def _fact_files(self) -> DataFrame:
        schema = T.StructType(
            FACT_STORE.fields + [T.StructField("load", T.StringType()), T.StructField("is_current", T.BooleanType())]
        )
        if not path_exists(self.spark, self.wh.facts_path()):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.wh.facts_path()).parquet(self.wh.facts_path())

    def stored_facts(self, upto_seq: int | None = None) -> DataFrame:
        """Fact rows with bookkeeping, as they stood after load ``upto_seq``.

        Closed rows of every load up to it plus that load's current rows;
        both filters are on partition columns, so only those folders are read.
        """
        self._loaded()
        reg = self.wh.registered()
        if upto_seq is not None:
            reg = [r for r in reg if r["seq"] <= upto_seq]
        files = self._fact_files()
        if not reg:
            return files.where(F.lit(False))
        loads = [r["load_id"] for r in reg]
        return files.where(
            (F.col("load").isin(loads) & ~F.col("is_current")) | ((F.col("load") == loads[-1]) & F.col("is_current"))
        )

    def facts(self, upto_seq: int | None = None) -> DataFrame:
        """The versioned fact table (public columns)."""
        return self.stored_facts(upto_seq).select(*FACT_COLUMNS)

    def loads(self) -> list[dict]:
        """Registered loads in order (version code, load time, sequence)."""
        self._loaded()
        return self.wh.registered()

    def load_rows(self) -> DataFrame:
        """Every row written by each load, tagged with the loading version."""
        self._loaded()
        reg = self.spark.createDataFrame(
            [(r["load_id"], r["version_code"], r["seq"], r["valid_from"]) for r in self.wh.registered()],
            "load string, load_version_code string, seq int, load_ts timestamp_ntz",
        )
        # One row per registered version: a small, bounded side.
        return self._fact_files().join(bounded_broadcast(reg), "load")

    def current_store(self, load_id: str | None) -> DataFrame:
        p = self.wh.fact_load_path(load_id) + "/is_current=true" if load_id else None
        if p is None or not path_exists(self.spark, p):
            return self.spark.createDataFrame([], FACT_STORE).withColumn("is_current", F.lit(True))
        return self.spark.read.schema(FACT_STORE).parquet(p).withColumn("is_current", F.lit(True))

    @contextmanager
    def bucketed_current(self, last: dict | None):
        """The current rows of the last load, read as a table bucketed by session hash.

        The load wrote its rows bucketed by ``hash_key``; declaring its
        current folder as an external bucketed table lets the next merge join
        on ``hash_key`` shuffle only the snapshot side. The table definition
        lives only for the merge; dropping it keeps the files.
        """
        buckets = last.get("state_buckets") if last else None
        folder = self.wh.fact_load_path(last["load_id"]) + "/is_current=true" if last else None
        if not buckets or not path_exists(self.spark, folder):
            yield self.current_store(last["load_id"] if last else None)
            return
        name = f"snapline_state_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_STORE.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (hash_key) SORTED BY (hash_key) "
            f"INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )
        try:
            yield self.spark.table(name).withColumn("is_current", F.lit(True))
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def dim_store(self, load_id: str | None) -> DataFrame:
        """The stacked dimension table after a load (all seven dimensions)."""
        if load_id is None:
            return self.spark.createDataFrame([], DIM_STORE)
        return self.spark.read.schema(DIM_STORE).parquet(self.wh.path("dims", f"load={load_id}"))

    def dimension(self, name: str, version_code: str | None = None) -> DataFrame:
        """A dimension's full history after the last load (or after ``version_code``)."""
        reg = self.loads()
        if version_code is not None:
            reg = [r for r in reg if r["version_code"] == version_code]
        id_col, cols = OUTPUTS[name]
        store = self.dim_store(reg[-1]["load_id"] if reg else None).where(F.col("dimension") == name)
        return store.select(F.col("member_id").alias(id_col), *cols, "valid_from", "valid_to", "is_current")

    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        """A per-load log, read from the folders of registered loads only."""
        p = self.wh.path(name)
        loaded = [r["load_id"] for r in self.loads()]
        if not loaded or not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("load", T.StringType())])
        logs = self.spark.read.schema(full).option("basePath", p).parquet(p)
        return logs.where(F.col("load").isin(loaded)).drop("load")

    def audit(self) -> DataFrame:
        return self._log("audit", AUDIT)

    def change_log(self) -> DataFrame:
        return self._log("change_log", CHANGE_LOG)

    def dimension_counts(self) -> DataFrame:
        """Members expired and inserted per dimension by each registered load.

        Read from the dimension history after the last load: a load inserted
        the members that start at its time and expired those that end just
        before it. The register and the dimension list are small.
        """
        reg = self.loads()
        loads = self.spark.createDataFrame(
            [(r["version_code"], r["valid_from"], r["seq"]) for r in reg], "version_code string, load_ts timestamp_ntz, seq int"
        )
        # One row per registered version and dimension: a handful of rows.
        grid = self.spark.createDataFrame(
            [(r["version_code"], r["valid_from"], d) for r in reg for d in DIMENSION_NAMES],
            "version_code string, load_ts timestamp_ntz, dimension string",
        )
        counts = dims.stacked_load_counts(self.dim_store(reg[-1]["load_id"] if reg else None), loads.select("load_ts"))
        return grid.join(counts, ["dimension", "load_ts"], "left").select(
            "version_code",
            "dimension",
            F.coalesce(F.col("expired"), F.lit(0)).cast("bigint").alias("expired"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        )

    # -- loading -------------------------------------------------------------
    def run(self, until: str | None = None) -> DataFrame:
        """Take in what was delivered, load what is new and return the load report.

        Versions of the baseline chain load one after another on the stored
        state; rejected ones load nothing. A version already registered is
        skipped, so repeating or resuming a run adds no rows. When rows have
        arrived since for a registered version, or for one submitted before it,
        history is loaded again from there on. With ``until`` the run stops
        after that version.
        """
        self.staging.take_in()
        self._ran = True
        chain = self.staging.chain(include_rejected=True)
        codes = [e.version_code for e in chain]
        chain = chain[: codes.index(until) + 1] if until in codes else chain
        with root_lock(self.wh.root):
            self._follow(chain, whole=until is None)
        return self._report(chain)

    def withdraw(self, version_code: str) -> None:
        """Take a loaded version out of the stored state, as if it had never been delivered.

        Earlier loads stay as they are. Later versions load again without it, facts and
        dimensions, and one register commit puts them in the place of the old loads: a
        withdrawal that fails leaves the state as it was. Later runs skip the version.
        """
        self.run()
        if version_code in self.wh.withdrawn():
            return
        if version_code not in [r["version_code"] for r in self.wh.registered()]:
            raise ValueError(f"version {version_code} is not loaded")
        with root_lock(self.wh.root):
            self._follow(self.staging.chain(), withdraw=version_code)

    def _follow(self, chain: list[ChainEntry], whole: bool = True, withdraw: str | None = None) -> None:
        """Load what ``chain`` has and the stored state lacks.

        New versions are committed one by one. Loads that take the place of stored ones
        are committed together at the end. ``whole`` says that nothing follows ``chain``.
        """
        registered = self.wh.registered()
        skipped = self.wh.withdrawn() | {withdraw}
        # Times are set before versions are left out, so that the others keep theirs.
        planned = [e for e in _with_load_times([e for e in chain if e.status == "accepted"]) if e.version_code not in skipped]
        valid = 0
        while valid < min(len(registered), len(planned)) and _holds(registered[valid], planned[valid]):
            valid += 1
        last = registered[valid - 1] if valid else None
        replacing = valid < len(registered)
        loads = []
        for entry in planned[valid:]:
            last = self._load((last["seq"] + 1) if last else 1, entry, last)
            if replacing:
                loads.append(last)
            else:
                self.wh.append_register(**last)
        if replacing and (loads or whole):
            self.wh.replace_from(registered[valid]["seq"], loads, withdraw)

    def _report(self, chain: list[ChainEntry]) -> DataFrame:
        """One row per version of ``chain``; rejected and withdrawn ones have loaded nothing."""
        loads = {r["version_code"]: r for r in self.wh.registered()}
        withdrawn = self.wh.withdrawn()
        rows = []
        for seq, entry in enumerate(chain, start=1):
            load = loads.get(entry.version_code, {})
            status = "loaded" if load else "withdrawn" if entry.version_code in withdrawn else "rejected"
            rows.append((seq, entry.version_code, status, *[load.get(c, 0) for c in ("inserted", "expired", "deleted", "unchanged")]))
        return self.spark.createDataFrame(rows, LOAD_REPORT)

    def _load(self, seq: int, entry: ChainEntry, last: dict | None) -> dict:
        """Write one version's facts and dimensions and return its register row."""
        v, t = entry.version_code, entry.submitted_at
        load_id = new_load_id(seq, v)
        prev_id = last["load_id"] if last else None
        snapshot = self.staging.snapshot(v)
        if self.refresh_dims:
            self.refresh_dimensions(snapshot, t, load_id, prev_id, v)
        next_record = last["next_record_id"] if last else 1
        counts, next_record = self._merge_facts(snapshot, v, t, load_id, last, next_record)
        return dict(
            seq=seq,
            load_id=load_id,
            version_code=v,
            version_description=entry.description,
            valid_from=t,
            next_record_id=next_record,
            batch=entry.batch,
            inserted=counts["INSERT"] + counts["UPDATE"],
            expired=counts["EXPIRE"],
            deleted=counts["DELETE"],
            unchanged=counts["UNCHANGED"],
            state_buckets=self.state_buckets(),
        )

    def refresh_dimensions(self, snapshot: DataFrame, t, load_id: str, prev_id: str | None, version: str) -> None:
        """Refresh all seven dimensions from one snapshot, written before the facts."""
        state = self.dim_store(prev_id).select(*[f.name for f in DIM_STORE.fields])
        members = dims.stacked_members(snapshot, LAYOUTS, MEMBER_COLS, _MEMBER_TYPES)
        new_state = dims.sync_stacked(state, members, MEMBER_COLS, t, DERIVED, sentinel=SENTINEL_ID)
        write_parquet(new_state, self.wh.path("dims", f"load={load_id}"), partition_by=["dimension"])

    def _merge_facts(self, snapshot: DataFrame, v: str, t, load_id: str, last: dict | None, next_record: int):
        """Merge one snapshot into the current facts and write the load's rows.

        A first load has nothing to compare with and takes the whole snapshot.
        New revisions are numbered ``next_record + monotonically_increasing_id``:
        unique without a global sort. One aggregate over the written rows gives
        the case counts and the next free record id.
        """
        with self.bucketed_current(last) as current:
            snapshot = scd2.prepare_snapshot(snapshot)
            if last:
                rows = scd2.merged_rows(current, snapshot, v, t, self.rules)
            else:
                rows = scd2.stored_rows(scd2.join_states(current, snapshot, self.rules), v, t, self.rules)
            return self._write_load(current, rows, v, t, load_id, next_record)

    def _write_load(self, current: DataFrame, rows: DataFrame, v: str, t, load_id: str, next_record: int):
        rows = rows.withColumn(
            "record_id", F.coalesce(F.col("record_id"), F.lit(next_record) + F.monotonically_increasing_id())
        )
        path = self.wh.fact_load_path(load_id)
        self._write_bucketed(rows, path)
        written = self.spark.read.schema(FACT_STORE).parquet(path)
        # Logs come from the written rows, so the merge itself runs once. They are appended as
        # one new folder per load; readers follow only registered loads, so a failed and
        # repeated load is logged once.
        if self.model == "scd2_audited":
            write_parquet(scd2.audit_rows(written, v, t), self.wh.path("audit", f"load={load_id}"))
        if self.model == "upsert_in_place":
            changes = scd2.written_changes(current, written)
            write_parquet(scd2.change_log_rows(changes, v, t), self.wh.path("change_log", f"load={load_id}"))
        stats = written.groupBy("change_type").agg(F.count(F.lit(1)).alias("n"), F.max("record_id").alias("top")).collect()
        counts = {k: 0 for k in ("INSERT", "UPDATE", "EXPIRE", "DELETE", "UNCHANGED")}
        top = next_record - 1
        for r in stats:
            counts[r["change_type"]] = int(r["n"])
            top = max(top, int(r["top"]))
        return counts, top + 1

    def state_buckets(self) -> int:
        """Buckets of stored fact rows: ``snapline.state.buckets``, else the shuffle partitions."""
        conf = self.spark.conf.get("snapline.state.buckets", None) or self.spark.conf.get("spark.sql.shuffle.partitions")
        return int(conf)

    def _write_bucketed(self, rows: DataFrame, path: str) -> None:
        """Write a load's rows by ``is_current``, bucketed and sorted by session hash.

        The table definition only serves the write and is dropped after it;
        the files stay where ``path`` says.
        """
        name = f"snapline_load_{uuid.uuid4().hex[:12]}"
        try:
            (
                rows.write.partitionBy("is_current")
                .bucketBy(self.state_buckets(), "hash_key")
                .sortBy("hash_key")
                .option("path", path)
                .option("compression", COMPRESSION)
                .saveAsTable(name)
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    # -- id lookups ----------------------------------------------------------
    def resolve_keys(self) -> DataFrame:
        """Each loaded snapshot with the ids of the members current after its load.

        One lookup per dimension covers every version: a member was current
        after the load at ``t`` when ``valid_from <= t <= valid_to`` (members
        expire one microsecond before the load that drops them), read from
        the dimension history after the last load.
        """
        reg = self.loads()
        if not reg:
            return self.spark.createDataFrame([], RESOLVED)
        loads = self.spark.createDataFrame(
            [(r["version_code"], r["valid_from"]) for r in reg], "version_code string, load_ts timestamp_ntz"
        )
        rows = (
            self.staging.clean()
            .join(bounded_broadcast(loads), "version_code")
            .select("version_code", "load_ts", *SESSION_KEY, "subvenue_name")
        )
        return resolve_ids(rows, self.dim_store(reg[-1]["load_id"])).drop("load_ts")


RESOLVED = T.StructType(
    [T.StructField("version_code", T.StringType(), True)]
    + [T.StructField(k, FACT_STORE[k].dataType, True) for k in SESSION_KEY]
    + [T.StructField(c, T.LongType(), True) for c in ("sport_id", "venue_id", "subvenue_id", "region_id", "zone_id", "cluster_id", "day_id")]
)


def resolve_ids(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Replace names by the ids of members current at each row's ``load_ts``.

    Every lookup is a left join on the dimension's whole match key, with the
    member's validity covering the load time; the match key is unique among
    members current at one time, so row counts never grow, and a miss gives
    NULL. The 'Not Applicable' subvenue maps to the sentinel id.
    """
    lookups = [
        ("regions", {"region_name": "region_name"}, "region_id"),
        ("zones", {"zone_name": "zone_name", "region_name": "region_name"}, "zone_id"),
        ("clusters", {"cluster_name": "cluster_name", "region_name": "region_name", "zone_name": "zone_name"}, "cluster_id"),
        ("venues", {n: n for n in VENUE_PATH}, "venue_id"),
        ("subvenues", {"subvenue_name": "subvenue_name", **{n: n for n in VENUE_PATH}}, "subvenue_id"),
        ("sports", {"sport_discipline": "sport_discipline", **{n: n for n in VENUE_PATH}}, "sport_id"),
        ("calendar", {"event_day": "event_day", "competition_type": "competition_type", "date_start": "actual_date"}, "day_id"),
    ]
    out = rows
    for dim, on, id_col in lookups:
        right = members.where(F.col("dimension") == dim).select(
            *[F.col(d).alias(f"_{dim}_{s}") for s, d in on.items()],
            F.col("member_id").alias(id_col),
            F.col("valid_from").alias("_vf"),
            F.col("valid_to").alias("_vt"),
        )
        cond = [out[s] == right[f"_{dim}_{s}"] for s in on] + [right["_vf"] <= out["load_ts"], out["load_ts"] <= right["_vt"]]
        out = out.join(right, cond, "left").drop(*[f"_{dim}_{s}" for s in on], "_vf", "_vt")
    out = out.withColumn(
        "subvenue_id",
        F.when(F.col("subvenue_name") == NOT_APPLICABLE, F.lit(SENTINEL_ID).cast("bigint")).otherwise(F.col("subvenue_id")),
    )
    return out.select(*[f.name for f in RESOLVED.fields], "load_ts")
