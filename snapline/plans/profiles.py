"""Histories rebuilt from whole sequences of snapshots in one pass.

- ``rebuild_fact_history`` recomputes the validity-interval session history
  from the clean layer and the baseline chain without replaying the loads,
  for backfills and for checking a stored history.
- ``venue_profile_versions`` versions, per venue, day and hourly time slot,
  the number of people arriving (sessions starting) and leaving (sessions
  ending) across the loaded schedule versions.
- ``venue_peak_load`` finds each venue's largest number of people at one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.operators.joins import bounded_broadcast
from snapline.operators.snapshot_history import history_from_snapshots
from snapline.plans.common import facts, model, staging
from snapline.plans.history import _snapshots_as_loaded
from snapline.sources.schemas import FACT_COLUMNS, SESSION_KEY, TRACKED

VENUE = ["venue_name", "region_name", "zone_name", "cluster_name"]
PROFILE_KEY = VENUE + ["profile_date", "time_slot"]


def _chain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted baseline versions in load order, one row each (catalogue-sized)."""
    chain = staging(spark, data_dir).chain()
    return spark.createDataFrame(
        [(e.version_code, i, e.submitted_at) for i, e in enumerate(chain, start=1)],
        "version_code string, seq int, load_ts timestamp_ntz",
    )


def rebuild_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validity-interval session history computed in one pass over all chain snapshots.

    Equal to the history the sequential loads store, apart from record ids,
    which are numbered here by key and validity start.
    """
    versions = _chain_versions(spark, data_dir)
    # One row per version: without the broadcast all rows would be shuffled to a few versions' tasks.
    rows = staging(spark, data_dir).accepted_rows().join(bounded_broadcast(versions.select("version_code")), "version_code", "left_semi")
    hist = history_from_snapshots(rows, versions, SESSION_KEY, TRACKED, ["subvenue_name", "additional_attributes"])
    return hist.withColumn("record_id", F.xxhash64(*SESSION_KEY, "valid_from")).select(*FACT_COLUMNS)


def venue_profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in and out per venue, day and hour across the loaded schedule versions.

    For every loaded version the schedule as it stood at its load time gives
    arrivals (expected tickets plus workforce of sessions starting in the
    hour) and departures (of sessions ending in the hour, on their end
    date). The per-version profiles are then kept as validity intervals: a
    slot gets a new revision when its counts change.
    """
    snaps = _snapshots_as_loaded(spark, data_dir)
    people = F.coalesce(F.col("est_sold_seats"), F.lit(0)) + F.coalesce(F.col("workforce"), F.lit(0))
    arrivals = snaps.select(
        "version_code",
        *VENUE,
        F.col("date_start").alias("profile_date"),
        F.concat(F.substring("start_time", 1, 2), F.lit(":00")).alias("time_slot"),
        people.alias("people_in"),
        F.lit(0).alias("people_out"),
    )
    departures = snaps.select(
        "version_code",
        *VENUE,
        F.col("date_end").alias("profile_date"),
        F.concat(F.substring("end_time", 1, 2), F.lit(":00")).alias("time_slot"),
        F.lit(0).alias("people_in"),
        people.alias("people_out"),
    )
    # Dealt out by slot once, which serves both the sums and the slots' histories.
    profile = (
        arrivals.unionByName(departures)
        .repartition(*PROFILE_KEY)
        .groupBy("version_code", *PROFILE_KEY)
        .agg(F.sum("people_in").cast("bigint").alias("people_in"), F.sum("people_out").cast("bigint").alias("people_out"))
    )
    reg = model(spark, data_dir).loads()
    versions = spark.createDataFrame(
        [(r["version_code"], i, r["valid_from"]) for i, r in enumerate(reg, start=1)],
        "version_code string, seq int, load_ts timestamp_ntz",
    )
    return history_from_snapshots(profile, versions, PROFILE_KEY, ["people_in", "people_out"])


# A time of day as HH:mm:ss.
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def peak_load(sessions: DataFrame) -> DataFrame:
    """The largest number of people at each venue at one time on each day, and when.

    A session holds its people from its start up to, but not including, its end.
    Sessions that do not end after they start, or whose times are not valid, do not
    count. Every session is cut at midnight; arrivals and departures are summed by
    second, and a running sum over the seconds of one venue and day gives its load.
    """

    def moment(day: str, time: str) -> Column:
        return F.when(F.col(time).rlike(CLOCK), F.concat_ws(" ", F.col(day).cast("string"), time)).cast("timestamp_ntz")

    people = sum((F.coalesce(c, F.lit(0)).cast("bigint") for c in ("est_sold_seats", "workforce", "unticketed")), F.lit(0).cast("bigint"))
    running = sessions.select(*VENUE, people.alias("people"), moment("date_start", "start_time").alias("start"), moment("date_end", "end_time").alias("end"))
    last_day = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    days = running.where(F.col("end") > F.col("start")).withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
    midnight = F.col("day").cast("timestamp_ntz")
    comes = F.struct(F.greatest("start", midnight).alias("at"), F.col("people").alias("change"), F.lit(1).alias("more"))
    goes = F.struct(F.col("end").alias("at"), (-F.col("people")).alias("change"), F.lit(-1).alias("more"))
    ends_today = F.col("end") < midnight + F.expr("interval 1 day")
    moves = days.select(*VENUE, "day", F.inline(F.array_compact(F.array(comes, F.when(ends_today, goes)))))
    # At most one row for each second of a day.
    seconds = moves.groupBy(*VENUE, "day", "at").agg(F.sum("change").alias("change"), F.sum("more").alias("more"))
    until_now = Window.partitionBy(*VENUE, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = seconds.select(*VENUE, "day", "at", F.sum("change").over(until_now).alias("people"), F.sum("more").over(until_now).alias("sessions"))
    top = F.min_by(F.struct("people", "at", "sessions"), F.struct(-F.col("people"), F.col("at")))
    peaks = load.where("sessions > 0").groupBy(*VENUE, "day").agg(top.alias("top"))
    return peaks.select(*VENUE, "day", F.col("top.people").alias("peak_people"), F.col("top.at").alias("peak_at"), F.col("top.sessions").alias("sessions"))


def venue_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak load of each venue and day over the current schedule."""
    return peak_load(facts(spark, data_dir).where("is_current"))
