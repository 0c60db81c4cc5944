"""Load jobs: the baseline chain into dimensions and versioned facts.

The baseline chain is the accepted versions of the baseline scenario in
``submitted_at`` order (ties by version code); each is loaded at its
``submitted_at``. The loads themselves live in
:class:`snapline.plans.schedule.ScheduleWarehouse`; the jobs here run them
(once per source folder) and return what each load wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.expressions import day_name
from snapline.operators.dimensions import keyed_upsert
from snapline.operators.keys import next_id
from snapline.plans.common import facts, model, staging, warehouse
from snapline.plans.schedule import OUTPUTS
from snapline.sources.schemas import SESSION_KEY
from snapline.sources.tables import path_exists, write_parquet
from snapline.sources.warehouse import publish_once

# The part of the session key that says where and when a session is held.
MOVABLE = ["venue_name", "region_name", "zone_name", "cluster_name", "event_day", "date_start"]


def staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of the baseline chain and report each load.

    Per version: validate (rejected versions load nothing), refresh the
    dimensions, merge the facts, register the version. Registered versions
    are skipped, so a repeated run adds nothing.
    """
    report = model(spark, data_dir).run()
    return report.orderBy("seq").select("version_code", "status", "inserted", "expired", "deleted", "unchanged")


def scd2_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored revision of the validity-interval fact table after the last load."""
    return facts(spark, data_dir, "scd2")


def load_next_version(spark: SparkSession, data_dir: str, version_code: str) -> DataFrame:
    """The validity-interval fact table after loading one newly delivered version.

    The version is validated, dimensions are refreshed before the facts, and the
    register closes its predecessor. Versions loaded by earlier runs are not touched
    and keep their ids; a version that is registered already loads nothing.
    """
    wh = warehouse(spark, data_dir)
    wh.run(until=version_code)
    return wh.facts()


def scd2_merge_tag_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-interval history where a delete also appends the deleting version."""
    return facts(spark, data_dir, "scd2_tag_deletes")


def scd2_merge_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-interval history matched on the key columns (NULL-safe), not a hash."""
    return facts(spark, data_dir, "scd2_natural_key")


def scd2_merge_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of a load that leaves unchanged rows untouched: one per change."""
    return model(spark, data_dir, "scd2_audited").audit()


def upsert_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live session, overwritten on change and soft-deleted when gone."""
    return facts(spark, data_dir, "upsert_in_place")


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level change log appended by the in-place loads."""
    return model(spark, data_dir, "upsert_in_place").change_log()


def register_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register of loaded versions; each is valid until the next load."""
    return model(spark, data_dir).wh.version_register()


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members expired and inserted per dimension by each load of the chain."""
    return model(spark, data_dir).dimension_counts()


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    id_col, cols = OUTPUTS[name]
    return model(spark, data_dir).dimension(name).select(id_col, *cols, "valid_from", "valid_to", "is_current")


def dim_regions_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension history, members matched by region name."""
    return _dimension(spark, data_dir, "regions")


def dim_zones_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension history, each zone scoped by its region."""
    return _dimension(spark, data_dir, "zones")


def dim_clusters_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dimension history, scoped by region and zone."""
    return _dimension(spark, data_dir, "clusters")


def dim_venues_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue dimension history, scoped by region, zone and cluster."""
    return _dimension(spark, data_dir, "venues")


def dim_subvenues_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subvenue dimension history, scoped by the venue member."""
    return _dimension(spark, data_dir, "subvenues")


def dim_sports_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sport-at-venue dimension history."""
    return _dimension(spark, data_dir, "sports")


def dim_calendar_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition-day calendar history."""
    return _dimension(spark, data_dir, "calendar")


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded snapshot with names replaced by current member ids."""
    return model(spark, data_dir).resolve_keys()


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each load wrote, with the case of the load that wrote them."""
    return model(spark, data_dir).load_rows()


def classify_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """INSERT, UPDATE, DELETE or UNCHANGED for every key touched by each load.

    Each load already wrote one row per key with its case (a changed key
    also wrote the expired row, which is not a case of its own).
    """
    rows = _load_cases(spark, data_dir).where(F.col("change_type") != "EXPIRE")
    return rows.select(F.col("load_version_code").alias("version_code"), *SESSION_KEY, "change_type")


def detect_reintroduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """NEW, MODIFIED, DELETED or REINTRODUCE for the keys each load changed.

    An insert is a reintroduction when an earlier load deleted the same key:
    a join on the key hash with a load-order condition; deletes carry one
    row per key and load, so the join does not fan out.
    """
    rows = _load_cases(spark, data_dir).where(F.col("change_type").isin("INSERT", "UPDATE", "DELETE"))
    deletes = rows.where(F.col("change_type") == "DELETE").select(
        F.col("hash_key").alias("_d_key"), F.col("seq").alias("_d_seq")
    )
    inserts = rows.where(F.col("change_type") == "INSERT")
    back = inserts.join(deletes, (inserts["hash_key"] == deletes["_d_key"]) & (deletes["_d_seq"] < inserts["seq"]), "left_semi")
    labelled = (
        rows.join(back.select("hash_key", "seq").withColumn("_back", F.lit(True)), ["hash_key", "seq"], "left")
        .withColumn(
            "change_type",
            F.when(F.col("_back"), F.lit("REINTRODUCE"))
            .when(F.col("change_type") == "INSERT", F.lit("NEW"))
            .when(F.col("change_type") == "UPDATE", F.lit("MODIFIED"))
            .otherwise(F.lit("DELETED")),
        )
    )
    return labelled.select(F.col("load_version_code").alias("version_code"), *SESSION_KEY, "change_type")


def moved_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that a load moved to another day or venue.

    Day and venue belong to the session key, so a load writes a move as one DELETE and
    one INSERT. The two are one session when they agree in sport, competition type,
    session number and event type, and no other session that came or went does. Each
    group is counted and paired by one aggregate, however many sessions share the values.
    """
    rows = _load_cases(spark, data_dir).where(F.col("change_type").isin("INSERT", "DELETE"))
    gone = F.col("change_type") == "DELETE"
    place = F.struct(*MOVABLE)
    pairs = (
        rows.groupBy(F.col("load_version_code").alias("version_code"), *[c for c in SESSION_KEY if c not in MOVABLE])
        .agg(
            F.count_if(gone).alias("n_old"),
            F.count_if(~gone).alias("n_new"),
            F.max(F.when(gone, place)).alias("old"),
            F.max(F.when(~gone, place)).alias("new"),
        )
        .where("n_old = 1 and n_new = 1")
    )

    def same(*cols: str) -> Column:
        return F.struct(*[F.col(f"old.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in cols]))

    return pairs.select(
        "version_code",
        *[c for c in SESSION_KEY if c not in MOVABLE],
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in MOVABLE],
        F.when(same(*MOVABLE[:4]), F.lit("day")).when(same(*MOVABLE[4:]), F.lit("venue")).otherwise(F.lit("both")).alias("moved"),
    )


def withdraw_version(spark: SparkSession, data_dir: str, version_code: str) -> DataFrame:
    """Take a published baseline version back out of the session facts and return them.

    The state is then what it would be had the version never been delivered, and later
    runs skip it.
    """
    wh = model(spark, data_dir)
    wh.withdraw(version_code)
    return wh.facts()


# -- dimensions with one row per member key ---------------------------------


def _keyed_chain(spark: SparkSession, data_dir: str, name: str, key_cols, attrs, id_col, members_of, empty_schema: str) -> str:
    """Run a one-row-per-key dimension over the baseline chain, once.

    After each load the state is written to its own folder and read back, so
    lineage never spans more than one load; per-load counts of each action
    are appended to ``counts``.
    """
    st = staging(spark, data_dir)

    def build(path: str) -> None:
        state = None
        for seq, entry in enumerate(st.chain(), start=1):
            members = members_of(st.snapshot(entry.version_code))
            if state is None:
                schema = members.select(*key_cols, *attrs).schema
                state = spark.createDataFrame([], schema).select(
                    F.lit(None).cast("bigint").alias(id_col),
                    *key_cols,
                    *attrs,
                    F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                    F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                    F.lit(None).cast("boolean").alias("is_current"),
                )
            first = next_id(state, id_col)
            out = keyed_upsert(state, members, key_cols, attrs, id_col, entry.submitted_at, first, update_changed=(name == "calendar"))
            target = f"{path}/state/load={seq:05d}"
            write_parquet(out, target)
            written = spark.read.parquet(target)
            counts = written.groupBy("_action").agg(F.count(F.lit(1)).alias("n")).where(F.col("_action") != "NONE")
            counts.select(F.lit(entry.version_code).alias("version_code"), F.col("_action").alias("action"), "n").coalesce(1).write.mode(
                "append"
            ).parquet(f"{path}/counts")
            state = written.drop("_action")
        if state is None:
            state = spark.createDataFrame([], empty_schema)
        write_parquet(state, f"{path}/final")

    path = publish_once(spark, st.derived(f"keyed_{name}"), build)
    return path


def dim_reactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue dimension with one row per name that deactivates and revives.

    A present name takes the smallest (region, zone, cluster) of its rows;
    an absent name is deactivated; a returning name keeps its id.
    """
    path = _keyed_chain(
        spark,
        data_dir,
        "venues",
        ["venue_name"],
        ["region_name", "zone_name", "cluster_name"],
        "venue_id",
        lambda snap: snap.groupBy("venue_name")
        .agg(F.min(F.struct("region_name", "zone_name", "cluster_name")).alias("_p"))
        .select("venue_name", "_p.*"),
        "venue_id bigint, venue_name string, region_name string, zone_name string, cluster_name string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    return spark.read.parquet(f"{path}/final").select(
        "venue_id", "venue_name", "region_name", "zone_name", "cluster_name", "valid_from", "valid_to", "is_current"
    )


def dim_calendar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keyed on (event_day, competition_type), its date updated in place."""
    path = _keyed_chain(
        spark,
        data_dir,
        "calendar",
        ["event_day", "competition_type"],
        ["actual_date", "model_date", "day_of_week"],
        "day_id",
        lambda snap: snap.groupBy("event_day", "competition_type")
        .agg(F.min("date_start").alias("actual_date"))
        .select("event_day", "competition_type", "actual_date", F.col("actual_date").alias("model_date"), day_name("actual_date").alias("day_of_week")),
        "day_id bigint, event_day int, competition_type string, actual_date date, model_date date, day_of_week string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    return spark.read.parquet(f"{path}/final").select(
        "day_id", "event_day", "competition_type", "actual_date", "model_date", "day_of_week", "valid_from", "valid_to", "is_current"
    )


def _keyed_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = publish_once(spark, staging(spark, data_dir).derived(f"keyed_{name}"), lambda p: None)
    schema = "version_code string, action string, n bigint"
    if not path_exists(spark, f"{path}/counts"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/counts")


def venue_reactivation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the chain: venue names inserted, reactivated and deactivated (``dim_reactivate``)."""
    dim_reactivate(spark, data_dir)
    return _keyed_counts(spark, data_dir, "venues")


def calendar_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the chain: days inserted, updated, reactivated and deactivated (``dim_calendar_upsert``)."""
    dim_calendar_upsert(spark, data_dir)
    return _keyed_counts(spark, data_dir, "calendar")
