"""Questions over the versioned session facts.

Everything here reads the stored fact table of a model (loaded once per
source folder) and is a plain DataFrame plan over it: filters on validity
columns, aggregates, and key-partitioned windows. Windows are partitioned by
the session key, whose groups hold at most one row per loaded version, so no
window task grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.operators.joins import bounded_broadcast
from snapline.functions.expressions import differs, field_text
from snapline.plans.common import as_of_rows, facts, load_time, load_times, model
from snapline.sources.schemas import SESSION_KEY, TRACKED

PAYLOAD = ["date_start"] + TRACKED


def _key_window() -> Window:
    return Window.partitionBy(*SESSION_KEY)


def _diff_map(new: str, old: str, cols=TRACKED, only_differing: bool = True) -> Column:
    """Map of columns to their ``new`` text value; NULL values left out.

    ``new`` and ``old`` are column-name prefixes of the two revisions.
    """
    entries = []
    for c in cols:
        keep = F.col(f"{new}{c}").isNotNull()
        if only_differing:
            keep = keep & differs(F.col(f"{new}{c}"), F.col(f"{old}{c}"))
        entries.append(F.when(keep, F.struct(F.lit(c).alias("k"), field_text(F.col(f"{new}{c}")).alias("v"))))
    return F.map_from_entries(F.array_compact(F.array(*entries)))


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


# -- current state and lineage ------------------------------------------------


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revision of every live session."""
    return facts(spark, data_dir).where(F.col("is_current"))


def current_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sessions whose venue and sport members are current.

    The two dimension lookups are semi joins on the member names; the
    dimensions hold one row per member, far fewer than the facts.
    """
    wh = model(spark, data_dir)
    venue_key = ["venue_name", "region_name", "zone_name", "cluster_name"]
    venues = wh.dimension("venues").where(F.col("is_current")).select(*venue_key)
    sports = wh.dimension("sports").where(F.col("is_current")).select("sport_discipline", *venue_key)
    cur = current_rows(spark, data_dir)
    cur = cur.join(venues, venue_key, "left_semi").join(sports, ["sport_discipline", *venue_key], "left_semi")
    return cur.select(*SESSION_KEY, "subvenue_name", *TRACKED)


def rows_in_version(spark: SparkSession, data_dir: str, version_code: str = "BASE-02") -> DataFrame:
    """Every revision whose version lineage contains ``version_code``."""
    return facts(spark, data_dir).where(F.array_contains("version_array", version_code))


def current_rows_in_version(spark: SparkSession, data_dir: str, version_code: str = "BASE-02") -> DataFrame:
    """Current revisions whose version lineage contains ``version_code``."""
    return rows_in_version(spark, data_dir, version_code).where(F.col("is_current"))


def _default_moment(spark: SparkSession, data_dir: str):
    """Default point in time: the load time of the second loaded version (or the only one)."""
    loads = load_times(spark, data_dir)
    if not loads:
        return "1970-01-01 00:00:00"
    return loads[min(1, len(loads) - 1)]["t"]


def as_of(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    """The schedule as it stood at ``t``: the revision of each session valid then."""
    moment = t if t is not None else _default_moment(spark, data_dir)
    return as_of_rows(facts(spark, data_dir), moment)


def multi_version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that were part of more than one version, with the count."""
    return (
        facts(spark, data_dir)
        .withColumn("versions", F.size("version_array").cast("int"))
        .where(F.col("versions") > 1)
    )


def event_history(spark: SparkSession, data_dir: str, venue_name: str = "Harbourside Stadium") -> DataFrame:
    """Every revision of every session at one venue, in time order."""
    return (
        facts(spark, data_dir)
        .where(F.col("venue_name") == venue_name)
        .select(
            "schedule_version_code",
            "sport_discipline",
            "session_id",
            "date_start",
            "start_time",
            "end_time",
            "valid_from",
            "valid_to",
            "is_current",
        )
        .orderBy("valid_from", "sport_discipline", "date_start", "session_id")
    )


# -- rollups ------------------------------------------------------------------


def _tickets(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.sum("est_sold_seats").cast("bigint").alias("tickets"),
        F.count(F.lit(1)).alias("sessions"),
    )


def tickets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tickets and sessions per competition day, current schedule."""
    return _tickets(current_rows(spark, data_dir), ["date_start"])


def tickets_by_day_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tickets and sessions per day and region, current schedule."""
    return _tickets(current_rows(spark, data_dir), ["date_start", "region_name"])


def tickets_by_region_zone_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tickets and sessions per region, zone and cluster, current schedule."""
    return _tickets(current_rows(spark, data_dir), ["region_name", "zone_name", "cluster_name"])


def tickets_by_day_zone_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tickets and sessions per day, region, zone and cluster."""
    return _tickets(current_rows(spark, data_dir), ["date_start", "region_name", "zone_name", "cluster_name"])


def tickets_by_day_region_as_of(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    """Expected tickets per day and region as the schedule stood at ``t``."""
    return _tickets(as_of(spark, data_dir, t), ["date_start", "region_name"])


def _register_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded versions with their load time and order (one row per version)."""
    return spark.createDataFrame(
        [(r["version_code"], r["t"], i) for i, r in enumerate(load_times(spark, data_dir), start=1)],
        "version_code string, load_ts timestamp_ntz, seq int",
    )


def _snapshots_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version's snapshot as loaded: the revisions valid at its load time.

    Revisions start and end at load times, so two equi-lookups in the
    register give the first version a revision was valid in and the version
    that ended it; exploding that range emits the revision once per version
    it belonged to, with no comparison against the other versions.
    """
    f = facts(spark, data_dir)
    reg = _register_df(spark, data_dir)
    n = reg.count()
    starts = bounded_broadcast(reg.select(F.col("load_ts").alias("valid_from"), F.col("seq").alias("_first")))
    ends = bounded_broadcast(reg.select(F.col("load_ts").alias("valid_to"), F.col("seq").alias("_end")))
    spans = f.join(starts, "valid_from").join(ends, "valid_to", "left")
    last = F.coalesce(F.col("_end"), F.lit(n + 1)) - 1
    spans = spans.where(last >= F.col("_first")).withColumn("seq", F.explode(F.sequence(F.col("_first"), last)))
    return spans.drop("_first", "_end").join(bounded_broadcast(reg.select("seq", "version_code", "load_ts")), "seq")


def version_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and sessions per day for every loaded version, with the change from the previous one."""
    per = _tickets(_snapshots_as_loaded(spark, data_dir), ["version_code", "seq", "date_start"])
    # A day's rows hold at most one row per loaded version.
    w = Window.partitionBy("date_start").orderBy("seq")
    previous = F.when(F.lag("seq").over(w) == F.col("seq") - 1, F.lag("tickets").over(w))
    return per.select(
        "version_code",
        "date_start",
        "tickets",
        "sessions",
        (F.col("tickets") - previous).alias("change_from_previous"),
    )


def sales_delta(spark: SparkSession, data_dir: str, version_a: str = "BASE-01", version_b: str = "BASE-03") -> DataFrame:
    """Expected sales of each session in two loaded versions and their difference."""
    f = facts(spark, data_dir)
    ta, tb = load_time(spark, data_dir, version_a), load_time(spark, data_dir, version_b)
    if ta is None or tb is None:
        f = f.where(F.lit(False))
        ta = tb = "1970-01-01 00:00:00"
    a = as_of_rows(f, ta).select(*SESSION_KEY, F.col("est_sold_seats").alias("v1_sales"))
    b = as_of_rows(f, tb).select(*SESSION_KEY, F.col("est_sold_seats").alias("v2_sales"))
    return a.join(b, SESSION_KEY).select(
        *SESSION_KEY, "v1_sales", "v2_sales", (F.col("v2_sales") - F.col("v1_sales")).cast("int").alias("sales_difference")
    )


# -- revisions side by side ---------------------------------------------------


def revision_flags(spark: SparkSession, data_dir: str, m: int = 1, n: int = 2) -> DataFrame:
    """Revisions ``m`` and ``n`` of each session with a changed/unchanged flag per tracked field."""
    numbered = facts(spark, data_dir).withColumn("_rev", F.row_number().over(_key_window().orderBy("valid_from")))
    a = numbered.where(F.col("_rev") == m).select(*SESSION_KEY, *[F.col(c).alias(f"a_{c}") for c in TRACKED])
    b = numbered.where(F.col("_rev") == n).select(*SESSION_KEY, *[F.col(c).alias(f"b_{c}") for c in TRACKED])
    return a.join(b, SESSION_KEY).select(
        *SESSION_KEY,
        *[
            F.when(differs(F.col(f"a_{c}"), F.col(f"b_{c}")), F.lit("Changed")).otherwise(F.lit("Unchanged")).alias(f"{c}_flag")
            for c in TRACKED
        ],
    )


def _diff(old: DataFrame, new: DataFrame, skip_unchanged: bool) -> DataFrame:
    """INSERT / DELETE / UPDATE between two sets of revisions, one per key.

    ``changed_fields`` maps differing tracked columns to the new text value
    (NULL values left out); an insert lists every non-NULL tracked value, a
    delete has an empty map.
    """
    o = old.select(*SESSION_KEY, *[F.col(c).alias(f"o_{c}") for c in TRACKED], F.lit(True).alias("_in_o"))
    n = new.select(*SESSION_KEY, *[F.col(c).alias(f"n_{c}") for c in TRACKED], F.lit(True).alias("_in_n"))
    j = o.join(n, SESSION_KEY, "full")
    in_o, in_n = F.col("_in_o").isNotNull(), F.col("_in_n").isNotNull()
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
    out = j.select(
        *SESSION_KEY,
        F.when(in_o & in_n, F.lit("UPDATE")).when(in_n, F.lit("INSERT")).otherwise(F.lit("DELETE")).alias("change_type"),
        F.when(in_o & in_n, _diff_map("n_", "o_"))
        .when(in_n, _diff_map("n_", "o_", only_differing=False))
        .otherwise(_empty_map())
        .alias("changed_fields"),
        (in_o & in_n & ~changed).alias("_same"),
    )
    if skip_unchanged:
        out = out.where(~F.col("_same"))
    return out.drop("_same")


def changes_between_versions(
    spark: SparkSession, data_dir: str, version_a: str = "BASE-01", version_b: str = "BASE-02", basis: str = "born"
) -> DataFrame:
    """Sessions inserted, deleted or updated between two loaded versions.

    ``born`` compares the revisions each version created; ``snapshot``
    compares the schedule as it stood at the two load times and leaves out
    unchanged sessions.
    """
    f = facts(spark, data_dir)
    if basis == "born":
        return _diff(f.where(F.col("schedule_version_code") == version_a), f.where(F.col("schedule_version_code") == version_b), False)
    if basis != "snapshot":
        raise ValueError("basis is 'born' or 'snapshot'")
    ta, tb = load_time(spark, data_dir, version_a), load_time(spark, data_dir, version_b)
    a = as_of_rows(f, ta) if ta is not None else f.where(F.lit(False))
    b = as_of_rows(f, tb) if tb is not None else f.where(F.lit(False))
    return _diff(a, b, True)


def _latest(rows: DataFrame) -> DataFrame:
    """Latest revision per key (by ``valid_from``) of a set of revisions."""
    w = _key_window().orderBy(F.desc("valid_from"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def changes_in_date_range(
    spark: SparkSession, data_dir: str, start: str = "2031-03-01", end: str = "2031-05-01", basis: str = "born"
) -> DataFrame:
    """Session changes made in ``[start, end)``, against the state before ``start``."""
    f = facts(spark, data_dir)
    s = F.to_timestamp(F.lit(start)).cast("timestamp_ntz")
    e = F.to_timestamp(F.lit(end)).cast("timestamp_ntz")
    if basis == "born":
        new = _latest(f.where((F.col("valid_from") >= s) & (F.col("valid_from") < e)))
        old = _latest(f.where(F.col("valid_from") < s))
        return _diff(old, new, False)
    if basis != "snapshot":
        raise ValueError("basis is 'born' or 'snapshot'")
    old = f.where((F.col("valid_from") <= s) & (s < F.col("valid_to")))
    new = f.where((F.col("valid_from") <= e) & (e < F.col("valid_to")))
    return _diff(old, new, True)


def change_log_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired revisions logged as UPDATE when a later revision exists, else DELETE."""
    f = facts(spark, data_dir)
    w = _key_window().orderBy("valid_from")
    nxt = f.select(
        *SESSION_KEY,
        "valid_from",
        "is_current",
        *[F.col(c).alias(f"o_{c}") for c in TRACKED],
        *[F.lead(c).over(w).alias(f"n_{c}") for c in TRACKED],
        F.lead("valid_from").over(w).alias("_next_from"),
    ).where(~F.col("is_current"))
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
    has_next = F.col("_next_from").isNotNull()
    return nxt.where(~has_next | changed).select(
        *SESSION_KEY,
        "valid_from",
        F.when(has_next, F.lit("UPDATE")).otherwise(F.lit("DELETE")).alias("change_type"),
        F.when(has_next, _diff_map("n_", "o_")).otherwise(_empty_map()).alias("changed_fields"),
    )


def backfill_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update entries rebuilt by comparing each revision with its predecessor."""
    f = facts(spark, data_dir)
    w = _key_window().orderBy("valid_from")
    pairs = f.select(
        *SESSION_KEY,
        "valid_from",
        "schedule_version_code",
        *[F.col(c).alias(f"n_{c}") for c in TRACKED],
        *[F.lag(c).over(w).alias(f"o_{c}") for c in TRACKED],
        F.lag("valid_from").over(w).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull())
    return pairs.select(
        *SESSION_KEY,
        "valid_from",
        "schedule_version_code",
        _diff_map("n_", "o_").alias("new_values"),
        _diff_map("o_", "n_").alias("previous_values"),
    )


def log_staged_updates(spark: SparkSession, data_dir: str, version_code: str = "BASE-02") -> DataFrame:
    """New and previous values of differing fields for sessions matched in ``version_code``.

    The delivered snapshot of the version is matched against the current
    facts just before its load (the state after the previous load).
    """
    wh = model(spark, data_dir)
    loads = wh.loads()
    seqs = [r["seq"] for r in loads if r["version_code"] == version_code]
    snap = wh.staging.snapshot(version_code)
    if not seqs or seqs[0] == 1:
        current = wh.facts().where(F.lit(False))
    else:
        current = wh.facts(upto_seq=seqs[0] - 1).where(F.col("is_current"))
    s = snap.select(*SESSION_KEY, *[F.col(c).alias(f"n_{c}") for c in TRACKED])
    c = current.select(*SESSION_KEY, *[F.col(x).alias(f"o_{x}") for x in TRACKED])
    j = s.join(c, SESSION_KEY)
    return j.select(*SESSION_KEY, _diff_map("n_", "o_").alias("new_values"), _diff_map("o_", "n_").alias("previous_values"))


# -- change log reports -------------------------------------------------------


def changes_for_version(spark: SparkSession, data_dir: str, version_code: str = "BASE-03") -> DataFrame:
    """Change log entries written by the load of one version."""
    log = model(spark, data_dir, "upsert_in_place").change_log()
    return log.where(F.col("load_version_code") == version_code)


def event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log entries with their version's description and load time."""
    log = model(spark, data_dir, "upsert_in_place").change_log()
    reg = model(spark, data_dir).wh.version_register().select(
        F.col("version_code").alias("load_version_code"),
        "version_description",
        F.col("valid_from").alias("version_valid_from"),
    )
    # The register holds one row per loaded version: a bounded broadcast side.
    return log.join(bounded_broadcast(reg), "load_version_code").select(
        *SESSION_KEY,
        "change_type",
        "load_version_code",
        "changed_fields",
        "previous_values",
        "version_description",
        "version_valid_from",
    )




# -- wide table ---------------------------------------------------------------

REVISION_FIELDS = ["valid_from", "valid_to", "schedule_version_code", "current_version_code", "version_array", "subvenue_name", *TRACKED, "additional_attributes"]


def session_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per session: every revision as a struct, oldest first.

    Groups are session keys, which hold at most one revision per loaded
    version, so the collected arrays stay small whatever the data size; the
    aggregate is partial before the shuffle.
    """
    f = facts(spark, data_dir)
    rev = F.struct(*[F.col(c) for c in REVISION_FIELDS])
    return f.groupBy(*SESSION_KEY).agg(
        F.array_sort(F.collect_list(rev)).alias("revisions"),
        F.count(F.lit(1)).alias("revision_count"),
        F.max(F.col("is_current")).alias("is_live"),
    )
