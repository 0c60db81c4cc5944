"""Transport data of the schedule: places and modes by version, demand by mode, network links.

All of it arrives as full snapshots. Its history follows from each member's presence
in the snapshots (:mod:`snapline.operators.snapshot_history`), with windows that hold
at most one row per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.operators.snapshot_history import history_from_snapshots
from snapline.plans.common import facts, table
from snapline.sources.schemas import OPEN_END

VENUE = ["venue_name", "region_name", "zone_name", "cluster_name"]
MEMBER = ["dimension", "member_name", "region_name", "zone_name", "cluster_name"]
SHARES = "array<struct<main_mode:string,mode:string,mode_share:decimal(5,4),spectators:int>>"
LINK = ["link_id", "from_node", "to_node"]
LINK_VALUES = ["length", "link_type", "mode", "capacity", "travel_minutes"]


def _in_order(snapshots: DataFrame, at: str) -> DataFrame:
    """Number the snapshots of each ``dimension`` (a handful of rows) by their time."""
    order = Window.partitionBy("dimension").orderBy(at, "version_code")
    return snapshots.select("dimension", "version_code", F.row_number().over(order).alias("seq"), F.col(at).alias("load_ts"))


def transport_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the four transport dimensions in every snapshot, one row each.

    A venue's shares by mode are one set, so that it changes as a whole. Rows
    delivered twice count once; of two capacities or shares of one member in one
    snapshot the greater counts.
    """
    places = spark.read.parquet(f"{data_dir}/auxiliary_staging.parquet")
    none = F.lit(None).cast("string")
    places = places.groupBy("version_code", "dimension", "member_name").agg(F.max("capacity").alias("capacity")).select(
        "version_code", "dimension", "member_name", *[none.alias(c) for c in MEMBER[2:]], "capacity", F.lit(None).cast(SHARES).alias("shares")
    )
    shares = spark.read.parquet(f"{data_dir}/mode_share.parquet")
    shares = shares.groupBy("version_code", *VENUE, "main_mode", "mode").agg(F.max(F.struct("mode_share", "spectators")).alias("s"))
    one = F.struct("main_mode", "mode", "s.mode_share", "s.spectators")
    shares = shares.groupBy("version_code", *VENUE).agg(F.array_sort(F.collect_list(one)).cast(SHARES).alias("shares")).select(
        "version_code",
        F.lit("mode_share").alias("dimension"),
        F.col("venue_name").alias("member_name"),
        *VENUE[1:],
        F.lit(None).cast("int").alias("capacity"),
        "shares",
    )
    return places.unionByName(shares)


def auxiliary_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accommodation, park-and-ride sites, transport modes and mode shares as validity intervals.

    Follows the snapshots of baseline versions, each from the moment it was submitted.
    A snapshot covers the dimensions it has rows of: a version without park-and-ride
    rows leaves those sites as they are.
    """
    baseline = table(spark, data_dir, "version_catalog").where("is_baseline").select("version_code", "submitted_at")
    members = transport_members(spark, data_dir).join(baseline.select("version_code"), "version_code", "left_semi")
    history = None
    for dimension in ("accommodation", "park_and_ride", "transport_modes", "mode_share"):
        mine = members.where(F.col("dimension") == dimension)
        versions = _in_order(mine.select("dimension", "version_code").distinct().join(baseline, "version_code"), "submitted_at")
        # NULL and missing names are equal in a window, as they are here.
        part = history_from_snapshots(mine, versions, MEMBER, ["capacity", "shares"])
        history = part if history is None else history.unionByName(part)
    return history


def current_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current share of each transport mode, by venue."""
    current = auxiliary_dimensions(spark, data_dir).where("is_current and dimension = 'mode_share'")
    return current.select(F.col("member_name").alias("venue_name"), *VENUE[1:], F.inline("shares")).drop("spectators")


def travel_demand_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectators expected per day, region and transport mode over the current schedule.

    Sessions are summed by venue and day before they meet the venue's shares, so a
    venue with very many sessions sends one row a day. Without shares its spectators
    travel by mode 'Unknown'.
    """
    sessions = facts(spark, data_dir).where("is_current")
    by_venue = sessions.groupBy("date_start", *VENUE).agg(F.sum("est_sold_seats").alias("people"), F.count(F.lit(1)).alias("sessions"))
    demand = by_venue.join(current_shares(spark, data_dir), VENUE, "left")
    unknown = F.col("main_mode").isNull()
    share = F.when(unknown, F.lit(1)).otherwise(F.coalesce("mode_share", F.lit(0))).cast("decimal(5,4)")
    return (
        demand.select(
            "date_start",
            "region_name",
            F.coalesce("main_mode", F.lit("Unknown")).alias("main_mode"),
            F.when(unknown, F.lit("Unknown")).otherwise(F.col("mode")).alias("mode"),
            (F.coalesce("people", F.lit(0)).cast("decimal(16,0)") * share).alias("spectators"),
            "sessions",
        )
        .groupBy("date_start", "region_name", "main_mode", "mode")
        .agg(F.sum("spectators").cast("decimal(26,4)").alias("spectators"), F.sum("sessions").alias("sessions"))
    )


def link_history(links: DataFrame, releases: DataFrame) -> DataFrame:
    """Every link's values as validity intervals over the released networks.

    A link is told by its id and direction. Rows delivered twice count once, the one
    with the greater capacity if they differ. A link type written in other case is no
    change.
    """
    rows = links.groupBy(F.col("network_version").alias("version_code"), *LINK).agg(
        F.max(F.struct("capacity", *[c for c in LINK_VALUES if c != "capacity"])).alias("v")
    )
    rows = rows.select("version_code", *LINK, "v.*", F.lower("v.link_type").alias("type"))
    present = rows.select("version_code").distinct().withColumn("dimension", F.lit("links"))
    versions = _in_order(present.join(releases.select(F.col("version_name").alias("version_code"), "released_at"), "version_code"), "released_at")
    tracked = ["length", "type", "mode", "capacity", "travel_minutes"]
    return history_from_snapshots(rows, versions, LINK, tracked, ["link_type"]).drop("type")


def network_link_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links added, changed and removed by each released network, with new and previous values.

    The first release adds all its links. ``valid_from`` and ``valid_to`` say how long
    the new values hold; for a removed link both are the moment of removal.
    """
    history = link_history(spark.read.parquet(f"{data_dir}/network_links.parquet"), spark.read.parquet(f"{data_dir}/network_versions.parquet"))
    order = Window.partitionBy(*LINK).orderBy("valid_from")
    values = F.struct(*LINK_VALUES)
    nothing = F.lit(None)
    h = history.select(
        "*",
        F.when(F.lag("valid_to").over(order) == F.col("valid_from"), F.lag(values).over(order)).alias("before"),
        F.lead("valid_from").over(order).alias("next_from"),
    )
    begun = F.struct(
        F.when(F.col("before").isNull(), F.lit("ADDED")).otherwise(F.lit("CHANGED")).alias("change_type"),
        F.col("schedule_version_code").alias("network_version"),
        values.alias("new_values"),
        F.col("before").alias("previous_values"),
        "valid_from",
        "valid_to",
    )
    ended = F.struct(
        F.lit("REMOVED").alias("change_type"),
        F.col("current_version_code").alias("network_version"),
        nothing.alias("new_values"),
        values.alias("previous_values"),
        F.col("valid_to").alias("valid_from"),
        "valid_to",
    )
    is_end = (F.col("valid_to") < F.lit(OPEN_END).cast("timestamp_ntz")) & ~F.coalesce(F.col("next_from") == F.col("valid_to"), F.lit(False))
    return h.select(*LINK, F.inline(F.array_compact(F.array(begun, F.when(is_end, ended)))))
