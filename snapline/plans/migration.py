"""Migration of the legacy id-keyed warehouse, and checks of its tables.

The legacy tables are one large fact table (events) and small lookup tables
(venues grow slowly with the data, the rest are fixed). Every lookup is an
equi-join on an id; adaptive execution broadcasts the small sides at run time
and falls back to a shuffle join when a side turns out large, so no size is
assumed here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.expressions import business_key_hash as bk_hash
from snapline.functions.expressions import just_before, make_point, open_end, ts
from snapline.operators.deliveries import with_issues
from snapline.operators.facilities import FACILITY_KEY, FACILITY_STORE
from snapline.operators.keys import assign_surrogate_keys
from snapline.plans.common import table
from snapline.plans.schedule import ScheduleWarehouse
from snapline.plans.staging import ChainEntry
from snapline.sources.schemas import NOT_APPLICABLE
from snapline.sources.tables import write_parquet
from snapline.sources.warehouse import default_root, publish_once

# Default load time of migrated members.
MIGRATION_TIME = "2031-01-01 00:00:00"


def _validity(load_ts) -> list[Column]:
    return [ts(load_ts).alias("valid_from"), open_end().alias("valid_to"), F.lit(True).alias("is_current")]


def business_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity hash of each legacy event session."""
    ev = table(spark, data_dir, "legacy_events")
    return ev.select(
        "event_id",
        bk_hash("venue_id", "sport_id", "day_id", "session", "comp_id", "event_type_id", F.to_date("datetime_start")).alias("hash_key"),
    )


def sample_rows(spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of legacy events for development runs.

    Each row is kept when a hash of its id and the seed falls below the
    fraction, so the sample depends only on the seed and the rows, not on
    how the table is split into partitions.
    """
    ev = table(spark, data_dir, "legacy_events")
    u = (F.xxhash64(F.col("event_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return ev.where(u < F.lit(percent / 100.0)).select("event_id", "venue_id", "sport_id", "day_id", "datetime_start", "gross_seats")


def _time_text(c: str) -> Column:
    return F.date_format(F.col(c), "HH:mm:ss")


def event_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy events as name-keyed staging rows.

    Inner lookups drop events whose type, sport, venue, region, zone, cluster
    or day id points nowhere; the subvenue lookup is outer and falls back to
    'Not Applicable'. The staging table is replaced on each run.
    """
    ev = table(spark, data_dir, "legacy_events")
    types = table(spark, data_dir, "legacy_event_types").select("event_type_id")
    sports = table(spark, data_dir, "legacy_sports").select("sport_id", "sport_discipline")
    venues = table(spark, data_dir, "legacy_venues").select("venue_id", F.col("venue").alias("venue_name"))
    subs = table(spark, data_dir, "legacy_subvenues").select(
        F.col("subvenue_id").alias("_sid"), F.col("venue_id").alias("_svid"), F.col("subvenue").alias("_sub")
    )
    regions = table(spark, data_dir, "legacy_regions").select("region_id", F.col("region").alias("region_name"))
    zones = table(spark, data_dir, "legacy_zones").select("zone_id", F.col("zone").alias("zone_name"))
    clusters = table(spark, data_dir, "legacy_clusters").select("cluster_id", F.col("cluster").alias("cluster_name"))
    days = table(spark, data_dir, "legacy_calendar").select("day_id", F.col("day").cast("int").alias("event_day"))
    j = (
        ev.join(types, "event_type_id", "left_semi")
        .join(sports, "sport_id")
        .join(venues, "venue_id")
        .join(regions, "region_id")
        .join(zones, "zone_id")
        .join(clusters, "cluster_id")
        .join(days, "day_id")
    )
    j = j.join(subs, (j["subvenue_id"] == subs["_sid"]) & (j["venue_id"] == subs["_svid"]), "left")
    return j.select(
        "event_id",
        "sport_discipline",
        "venue_name",
        "region_name",
        "zone_name",
        "cluster_name",
        "event_day",
        F.col("comp_id").alias("competition_type"),
        F.to_date("datetime_start").alias("date_start"),
        F.col("session").cast("int").alias("session_id"),
        F.col("event_type_id").alias("event_type"),
        F.coalesce(F.col("_sub"), F.lit(NOT_APPLICABLE)).alias("subvenue_name"),
        _time_text("datetime_start").alias("start_time"),
        F.to_date("datetime_finish").alias("date_end"),
        _time_text("datetime_finish").alias("end_time"),
        F.col("gross_seats").cast("int").alias("gross_seats"),
        F.round(F.col("seat_kill").cast("decimal(20,10)"), 2).cast("decimal(5,2)").alias("seat_kill"),
        F.col("est_tickets_sold").cast("decimal(5,2)").alias("est_pct_ticksold"),
        F.col("net_seats").cast("int").alias("net_seats"),
        F.col("sold_seats").cast("int").alias("est_sold_seats"),
        F.col("workforce").cast("int").alias("workforce"),
        F.col("unticketed").cast("int").alias("unticketed"),
    )


def geography_members(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Legacy regions, zones and clusters as current geography members, ids kept."""
    r = table(spark, data_dir, "legacy_regions").select(
        F.lit("region").alias("dimension"),
        F.col("region_id").alias("member_id"),
        F.col("region").alias("member_name"),
        "region_id",
        F.lit(None).cast("bigint").alias("zone_id"),
        "geometry",
        F.col("area_sqkm").cast("decimal(20,6)").alias("area_sqkm"),
        F.col("length_km").cast("decimal(20,6)").alias("length_km"),
    )
    z = table(spark, data_dir, "legacy_zones").select(
        F.lit("zone").alias("dimension"),
        F.col("zone_id").alias("member_id"),
        F.col("zone").alias("member_name"),
        "region_id",
        F.lit(None).cast("bigint").alias("zone_id"),
        "geometry",
        F.lit(None).cast("decimal(20,6)").alias("area_sqkm"),
        F.lit(None).cast("decimal(20,6)").alias("length_km"),
    )
    c = table(spark, data_dir, "legacy_clusters").select(
        F.lit("cluster").alias("dimension"),
        F.col("cluster_id").alias("member_id"),
        F.col("cluster").alias("member_name"),
        "region_id",
        "zone_id",
        F.lit(None).cast("string").alias("geometry"),
        F.lit(None).cast("decimal(20,6)").alias("area_sqkm"),
        F.lit(None).cast("decimal(20,6)").alias("length_km"),
    )
    return r.unionByName(z).unionByName(c).select("*", *_validity(load_ts))


def venue_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seating capacity of each legacy venue summed over its subvenue rows."""
    venues = table(spark, data_dir, "legacy_venues").select("venue_id")
    subs = table(spark, data_dir, "legacy_subvenues")
    per = subs.groupBy("venue_id").agg(
        F.sum("capacity").cast("decimal(21,0)").alias("capacity"),
        F.count(F.lit(1)).alias("subvenue_rows"),
        F.max(F.col("subvenue").isNotNull()).alias("has_subvenue"),
    )
    return venues.join(per, "venue_id").select("venue_id", "capacity", "subvenue_rows")


def venue_members(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Legacy venues with subvenue rows as current venue members, capacity summed."""
    venues = table(spark, data_dir, "legacy_venues")
    subs = table(spark, data_dir, "legacy_subvenues")
    per = subs.groupBy("venue_id").agg(
        F.sum("capacity").cast("decimal(21,0)").alias("capacity"),
        F.max(F.col("subvenue").isNotNull()).alias("has_subvenue"),
    )
    return venues.join(per, "venue_id").select(
        "venue_id",
        F.col("venue").alias("venue_name"),
        "status_id",
        "region_id",
        "zone_id",
        "cluster_id",
        "has_subvenue",
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        "capacity",
        "geometry",
        *_validity(load_ts),
    )


def migrated_subvenues(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Named legacy subvenues as current subvenue members."""
    subs = table(spark, data_dir, "legacy_subvenues").where(F.col("subvenue").isNotNull())
    return subs.select(
        "subvenue_id",
        F.col("subvenue").alias("subvenue_name"),
        "venue_id",
        F.col("capacity").cast("int").alias("capacity"),
        *_validity(load_ts),
    )


def sport_members(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Sport-at-venue members: each legacy sport at the venues of its events."""
    sports = table(spark, data_dir, "legacy_sports").select("sport_id", "sport_discipline")
    ev = table(spark, data_dir, "legacy_events").select("sport_id", "venue_id").distinct()
    return ev.join(sports, "sport_id").select("sport_discipline", "venue_id").distinct().select("*", *_validity(load_ts))


def migrated_calendar(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Legacy calendar days as current calendar members, ids kept."""
    cal = table(spark, data_dir, "legacy_calendar")
    return cal.select(
        "day_id",
        F.col("day").cast("int").alias("event_day"),
        F.col("comp_id").alias("competition_type"),
        F.col("date").alias("actual_date"),
        "model_date",
        "day_of_week",
        *_validity(load_ts),
    )


def combine_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One geometry per legacy venue; several distinct values become a collection."""
    v = table(spark, data_dir, "legacy_venues")
    per = v.groupBy("venue_id").agg(F.array_sort(F.collect_set("geometry")).alias("_g"))
    stripped = F.transform("_g", lambda g: F.regexp_replace(g, r"^SRID=4326;", ""))
    return per.select(
        "venue_id",
        F.when(F.size("_g") == 0, F.lit(None).cast("string"))
        .when(F.size("_g") == 1, F.col("_g")[0])
        .otherwise(F.concat(F.lit("SRID=4326;GEOMETRYCOLLECTION("), F.array_join(F.array_sort(stripped), ", "), F.lit(")")))
        .alias("geometry"),
    )


def sport_venue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct venues of each legacy sport with the number of distinct sessions held there."""
    sports = table(spark, data_dir, "legacy_sports").select("sport_id", "sport_discipline")
    ev = table(spark, data_dir, "legacy_events").select("sport_id", "venue_id", "session", "comp_id", "event_type_id")
    return (
        ev.join(sports, "sport_id")
        .groupBy("sport_discipline", "venue_id")
        .agg(F.count_distinct(F.struct("session", "comp_id", "event_type_id")).alias("sessions"))
    )


def unticketed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unticketed attendance per sport, region and day from the legacy events.

    Low, medium and high are the smallest, mean and largest unticketed count
    of the sport's sessions in that region on that day; start and finish
    span those sessions.
    """
    ev = table(spark, data_dir, "legacy_events").where(F.col("unticketed").isNotNull())
    return ev.groupBy("sport_id", "region_id", "day_id").agg(
        F.min("datetime_start").alias("start"),
        F.max("datetime_finish").alias("finish"),
        F.min("unticketed").alias("low_attendance"),
        F.round(F.avg("unticketed")).cast("bigint").alias("medium_attendance"),
        F.max("unticketed").alias("high_attendance"),
        F.count(F.lit(1)).alias("sessions"),
    )


def unticketed_members(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Unticketed attendance estimates migrated as current dimension rows, with sport and region names."""
    est = unticketed_estimates(spark, data_dir)
    sports = table(spark, data_dir, "legacy_sports").select("sport_id", "sport_discipline")
    regions = table(spark, data_dir, "legacy_regions").select("region_id", F.col("region").alias("region_name"))
    return est.join(sports, "sport_id", "left").join(regions, "region_id", "left").select(
        "sport_id", "sport_discipline", "region_id", "region_name", "day_id", "start", "finish",
        "low_attendance", "medium_attendance", "high_attendance", "sessions", *_validity(load_ts),
    )


def facility_members(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Every delivered non-competition facility as a dimension row with a new id.

    Facilities are told apart by all their attributes, where missing details
    match empty ones. Each snapshot replaces the one submitted before it, so the
    facilities of the newest are current from ``load_ts``. Those found only in
    older snapshots stay as expired rows: they ended before ``load_ts``, and
    their start is not known. Unknown statuses and regions are kept as delivered.
    """
    submitted = table(spark, data_dir, "version_catalog").select("version_code", "submitted_at")
    staging = spark.read.parquet(f"{data_dir}/facility_staging.parquet").join(submitted, "version_code", "left")
    delivery = F.struct("submitted_at", "version_code")
    key = [F.coalesce("details", F.lit("")).alias("_details") if c == "details" else F.col(c) for c in FACILITY_KEY]
    found = staging.groupBy(*key).agg(F.min("details").alias("details"), F.max(delivery).alias("_last"))
    found = found.crossJoin(staging.agg(F.max(delivery).alias("_newest"))).withColumn("is_current", F.col("_last").eqNullSafe(F.col("_newest")))
    numbered = assign_surrogate_keys(found, ["_details" if c == "details" else c for c in FACILITY_KEY], "nc_fac_id")
    members = numbered.withColumns(
        {
            "geometry": make_point("longitude", "latitude"),
            "valid_from": F.when(F.col("is_current"), ts(load_ts)),
            "valid_to": F.when(F.col("is_current"), open_end()).otherwise(just_before(load_ts)),
        }
    )
    return members.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACILITY_STORE.fields])


def _geography(dimension: str):
    return lambda spark, data_dir, load_ts: geography_members(spark, data_dir, load_ts).where(F.col("dimension") == dimension)


# What the migration writes, each table by a function of (spark, data_dir, load_ts).
# A pattern, as tables that are not delivered are no error.
SOURCES = "{legacy_*,facility_staging,version_catalog}"

MIGRATED_TABLES = {
    "dim_regions": _geography("region"),
    "dim_zones": _geography("zone"),
    "dim_clusters": _geography("cluster"),
    "dim_venues": venue_members,
    "dim_subvenues": migrated_subvenues,
    "dim_sports": sport_members,
    "dim_calendar": migrated_calendar,
    "dim_unticketed": unticketed_members,
    "dim_non_comp_facs": facility_members,
    "staging_event_session": lambda spark, data_dir, load_ts: event_staging_rows(spark, data_dir),
}


def migrated(spark: SparkSession, data_dir: str, name: str, load_ts: str = MIGRATION_TIME, target: str | None = None) -> DataFrame:
    """One table of the migration, written once per delivery and load time.

    Only the legacy tables that it is made from have to exist.
    """
    root = target or default_root(spark, data_dir, "migration", [SOURCES])
    moment = "".join(c for c in load_ts if c.isdigit())
    path = publish_once(spark, f"{root}/{moment}/{name}", lambda p: write_parquet(MIGRATED_TABLES[name](spark, data_dir, load_ts), f"{p}/rows"))
    return spark.read.parquet(f"{path}/rows")


def run_migration(spark: SparkSession, data_dir: str, target: str | None = None, load_ts: str = MIGRATION_TIME) -> dict[str, DataFrame]:
    """Write all migrated dimensions and the staging table; return them by name."""
    return {name: migrated(spark, data_dir, name, load_ts, target) for name in MIGRATED_TABLES}


# -- the migration jobs ------------------------------------------------------


def migrate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of name-keyed sessions migrated from legacy events."""
    return migrated(spark, data_dir, "staging_event_session")


def migrate_geography(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Region, zone and cluster members, valid from ``load_ts``."""
    regions, zones, clusters = (migrated(spark, data_dir, f"dim_{d}s", load_ts) for d in ("region", "zone", "cluster"))
    return regions.unionByName(zones).unionByName(clusters)


def migrate_venues(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Venue members, valid from ``load_ts``."""
    return migrated(spark, data_dir, "dim_venues", load_ts)


def migrate_calendar_sports(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Sport-at-venue members, valid from ``load_ts``."""
    return migrated(spark, data_dir, "dim_sports", load_ts)


def migrate_facilities_unticketed(spark: SparkSession, data_dir: str, load_ts: str = MIGRATION_TIME) -> DataFrame:
    """Facilities and unticketed attendance members as of ``load_ts``.

    ``dimension`` is 'facility' or 'unticketed'; columns that only the other
    dimension has are NULL.
    """
    facilities = migrated(spark, data_dir, "dim_non_comp_facs", load_ts).select(F.lit("facility").alias("dimension"), "*")
    unticketed = migrated(spark, data_dir, "dim_unticketed", load_ts).select(F.lit("unticketed").alias("dimension"), "*")
    return facilities.unionByName(unticketed, allowMissingColumns=True)


class CheckedRows:
    """Stored rows of one version in the place of delivered ones: what a warehouse needs to load them."""

    def __init__(self, rows: DataFrame, version: ChainEntry):
        self.rows = rows
        self.version = version

    def take_in(self) -> None:
        """Nothing else arrives."""

    def chain(self, include_rejected: bool = False) -> list[ChainEntry]:
        return [self.version]

    def snapshot(self, version_code: str) -> DataFrame:
        return self.rows


def checked_migration(spark: SparkSession, data_dir: str, version_code: str = "LEGACY-01") -> str:
    """Folder of the distinct migrated events with the ``issues`` that validation finds in each."""

    def build(path: str) -> None:
        rows = migrated(spark, data_dir, "staging_event_session").drop("event_id").distinct()
        rows = rows.select(F.lit(version_code).alias("version_code"), "*", F.lit(None).cast("string").alias("additional_attributes"))
        checked = with_issues(rows).withColumn("set_aside", F.size("issues") > 0)
        write_parquet(checked, f"{path}/rows")

    return publish_once(spark, f"{default_root(spark, data_dir, 'checked_migration', [SOURCES])}/{version_code}", build) + "/rows"


def migrated_rows_set_aside(spark: SparkSession, data_dir: str, version_code: str = "LEGACY-01") -> DataFrame:
    """Migrated events that break a rule of validation, with their issues."""
    return spark.read.parquet(checked_migration(spark, data_dir, version_code)).where("set_aside").drop("set_aside")


def load_migrated_events(spark: SparkSession, data_dir: str, version_code: str = "LEGACY-01", load_ts: str = MIGRATION_TIME) -> DataFrame:
    """The fact table of a warehouse whose first version are the migrated legacy events.

    Rows that break a rule, all rows of a repeated session key among them, are set
    aside one by one; the others load, dimensions before facts.
    """
    path = checked_migration(spark, data_dir, version_code)
    rows = spark.read.parquet(path).where("not set_aside").drop("issues", "set_aside")
    version = ChainEntry(version_code, datetime.fromisoformat(load_ts), "Migrated legacy events", "accepted", path)
    root = f"{default_root(spark, data_dir, 'migrated_facts', [SOURCES])}/{version_code}"
    return ScheduleWarehouse(spark, data_dir, root=root, staging=CheckedRows(rows, version)).facts()
