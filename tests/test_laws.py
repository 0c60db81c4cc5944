"""Laws the fact models, dimensions and staging layers must keep."""

import tempfile

import pyspark.sql.functions as F
import pytest
from snapline.plans import history, intake, loads, scenarios
from snapline.plans.common import load_times
from snapline.sources.schemas import SESSION_KEY

DIRS = ["small_dir", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_copies_sum_to_delivered_rows(spark, data_dir):
    clean = intake.ingest_schedule_files(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/schedule_rows.parquet").count()
    assert clean.agg(F.sum("copies")).first()[0] == raw
    assert clean.where(F.col("copies") < 1).count() == 0


@pytest.mark.parametrize("job", [loads.scd2_fact_history, loads.scd2_merge_tag_deletes, loads.scd2_merge_natural_key, loads.upsert_in_place])
def test_one_current_row_per_key_and_no_overlaps(spark, data_dir, job):
    f = job(spark, data_dir)
    assert f.where("is_current").groupBy(*SESSION_KEY).count().where("count > 1").count() == 0
    a, b = f.alias("a"), f.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in SESSION_KEY]
    overlap = a.join(b, cond).where(
        (F.col("a.record_id") != F.col("b.record_id"))
        & (F.col("a.valid_from") < F.col("b.valid_to"))
        & (F.col("b.valid_from") < F.col("a.valid_to"))
    )
    assert overlap.count() == 0
    assert f.select("record_id").distinct().count() == f.count()


def test_variants_share_current_rows(spark, data_dir):
    cols = [*SESSION_KEY, "start_time", "net_seats", "valid_from"]
    base = loads.scd2_fact_history(spark, data_dir).where("is_current").select(*cols)
    for job in (loads.scd2_merge_tag_deletes, loads.scd2_merge_natural_key):
        other = job(spark, data_dir).where("is_current").select(*cols)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    natural = loads.scd2_merge_natural_key(spark, data_dir).drop("record_id")
    tagged = loads.scd2_merge_tag_deletes(spark, data_dir).drop("record_id")
    assert natural.exceptAll(tagged).count() == 0 and tagged.exceptAll(natural).count() == 0


def test_as_of_each_load_equals_its_snapshot(spark, data_dir):
    st_rows = intake.ingest_schedule_files(spark, data_dir)
    for load in load_times(spark, data_dir):
        snap = st_rows.where(F.col("version_code") == load["version_code"]).select(*SESSION_KEY, "net_seats", "end_time")
        state = history.as_of(spark, data_dir, load["t"]).select(*SESSION_KEY, "net_seats", "end_time")
        assert snap.exceptAll(state).count() == 0 and state.exceptAll(snap).count() == 0
    before = history.as_of(spark, data_dir, "1970-01-01 00:00:00")
    assert before.count() == 0


def test_rerun_adds_nothing(spark, data_dir):
    before = loads.scd2_fact_history(spark, data_dir).count()
    report = loads.staging_to_fact(spark, data_dir).collect()
    assert len({r["version_code"] for r in report}) == len(report)
    assert loads.scd2_fact_history(spark, data_dir).count() == before


def test_classify_counts_match_snapshot_keys(spark, data_dir):
    cls = loads.classify_snapshot(spark, data_dir)
    present = cls.where(F.col("change_type") != "DELETE").groupBy("version_code").count()
    clean = intake.ingest_schedule_files(spark, data_dir).groupBy("version_code").count()
    assert present.exceptAll(clean.join(present.select("version_code"), "version_code", "left_semi")).count() == 0
    chain = load_times(spark, data_dir)
    if not chain:
        assert cls.count() == 0
        return
    first = chain[0]["version_code"]
    assert {r[0] for r in cls.where(F.col("version_code") == first).select("change_type").distinct().collect()} == {"INSERT"}


def test_dimension_ids_unique_and_one_current_member(spark, data_dir):
    for job, id_col, key in [
        (loads.dim_regions_sync, "region_id", ["region_name"]),
        (loads.dim_venues_sync, "venue_id", ["venue_name", "region_name", "zone_name", "cluster_name"]),
        (loads.dim_subvenues_sync, "subvenue_id", ["subvenue_name", "venue_name", "region_name", "zone_name", "cluster_name"]),
        (loads.dim_calendar_sync, "day_id", ["event_day", "competition_type", "actual_date"]),
    ]:
        d = job(spark, data_dir)
        assert d.select(id_col).distinct().count() == d.count()
        assert d.where("is_current").groupBy(*key).count().where("count > 1").count() == 0
        assert d.where(F.col(id_col) == 99).count() == 0 or id_col != "subvenue_id"


def test_resolve_keys_never_multiplies_rows(spark, data_dir):
    resolved = loads.resolve_keys(spark, data_dir)
    assert resolved.groupBy("version_code", *SESSION_KEY).count().where("count > 1").count() == 0
    na = resolved.join(
        intake.ingest_schedule_files(spark, data_dir).where(F.col("subvenue_name") == "Not Applicable"),
        ["version_code", *SESSION_KEY],
        "left_semi",
    )
    assert na.where(F.col("subvenue_id") != 99).count() == 0


def test_register_intervals_touch(spark, data_dir):
    reg = sorted(loads.register_version(spark, data_dir).collect(), key=lambda r: r["valid_from"])
    for a, b in zip(reg, reg[1:]):
        assert a["valid_to"] == b["valid_from"]


def test_bridge_details_count_distinct_payloads(spark, data_dir):
    bridge = scenarios.bridge_load(spark, data_dir)
    payload = ["start_time", "date_end", "end_time", "gross_seats", "seat_kill", "est_pct_ticksold", "net_seats", "est_sold_seats", "workforce", "unticketed"]
    assert bridge.select("detail_id").distinct().count() == bridge.select(*SESSION_KEY, *payload).distinct().count()
    assert bridge.select("event_id").distinct().count() == bridge.select(*SESSION_KEY).distinct().count()


def test_compare_versions_swaps(spark, data_dir):
    ab = scenarios.compare_versions(spark, data_dir, "BASE-01", "HEAT-01")
    ba = scenarios.compare_versions(spark, data_dir, "HEAT-01", "BASE-01")
    swap = {"ADDED": "REMOVED", "REMOVED": "ADDED", "MODIFIED": "MODIFIED"}
    left = sorted((tuple(r[k] for k in SESSION_KEY[:6]), swap[r["change_type"]]) for r in ab.collect())
    right = sorted((tuple(r[k] for k in SESSION_KEY[:6]), r["change_type"]) for r in ba.collect())
    assert left == right


def test_snapshot_reload_replaces_one_version(spark, data_dir):
    from snapline.plans.scenarios import write_snapshots

    if intake.validation_gate(spark, data_dir).where(F.col("status") == "accepted").count() == 0:
        return
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    write_snapshots(spark, data_dir, path)
    before = spark.read.parquet(path).groupBy("version_code").count().collect()
    first = sorted(r["version_code"] for r in before)[0]
    write_snapshots(spark, data_dir, path, versions=[first])
    after = spark.read.parquet(path).groupBy("version_code").count().collect()
    assert sorted(before) == sorted(after)


def test_one_pass_history_equals_loaded_history(spark, data_dir):
    from snapline.plans.profiles import rebuild_fact_history

    loaded = loads.scd2_fact_history(spark, data_dir).drop("record_id")
    rebuilt = rebuild_fact_history(spark, data_dir).drop("record_id")
    assert loaded.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(loaded).count() == 0


def test_venue_profiles_sum_to_snapshot_people(spark, data_dir):
    from snapline.plans.profiles import venue_profile_versions

    prof = venue_profile_versions(spark, data_dir)
    for load in load_times(spark, data_dir):
        state = history.as_of(spark, data_dir, load["t"])
        people = state.select(F.sum(F.coalesce("est_sold_seats", F.lit(0)) + F.coalesce("workforce", F.lit(0)))).first()[0] or 0
        at = prof.where((F.col("valid_from") <= F.lit(load["t"])) & (F.lit(load["t"]) < F.col("valid_to")))
        got = at.agg(F.sum("people_in"), F.sum("people_out")).first()
        assert (got[0] or 0) == people and (got[1] or 0) == people
    key = ["venue_name", "region_name", "zone_name", "cluster_name", "profile_date", "time_slot"]
    assert prof.where("is_current").groupBy(*key).count().where("count > 1").count() == 0


def test_session_timelines_round_trip(spark, data_dir):
    from snapline.plans.history import REVISION_FIELDS, session_timelines

    wide = session_timelines(spark, data_dir)
    back = wide.select(*SESSION_KEY, F.explode("revisions").alias("r")).select(*SESSION_KEY, "r.*")
    f = loads.scd2_fact_history(spark, data_dir).select(*SESSION_KEY, *REVISION_FIELDS)
    assert back.exceptAll(f).count() == 0 and f.exceptAll(back).count() == 0
    assert wide.where(F.col("revision_count") != F.size("revisions")).count() == 0
    assert wide.where("is_live").count() == f.where(F.col("valid_to") == F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")).count()
    starts = wide.select(F.transform("revisions", lambda r: r["valid_from"]).alias("s")).collect()
    assert all(row["s"] == sorted(row["s"]) for row in starts)


def test_resolved_ids_are_members_current_after_each_load(spark, data_dir):
    from snapline.plans.common import model

    wh = model(spark, data_dir)
    resolved = loads.resolve_keys(spark, data_dir).join(
        intake.ingest_schedule_files(spark, data_dir).select("version_code", *SESSION_KEY, "subvenue_name"),
        ["version_code", *SESSION_KEY],
    ).collect()
    lookups = {
        "regions": (["region_name"], "region_id"),
        "zones": (["zone_name", "region_name"], "zone_id"),
        "clusters": (["cluster_name", "region_name", "zone_name"], "cluster_id"),
        "venues": (["venue_name", "region_name", "zone_name", "cluster_name"], "venue_id"),
        "sports": (["sport_discipline", "venue_name", "region_name", "zone_name", "cluster_name"], "sport_id"),
        "subvenues": (["subvenue_name", "venue_name", "region_name", "zone_name", "cluster_name"], "subvenue_id"),
        "calendar": (["event_day", "competition_type", "actual_date"], "day_id"),
    }
    for load in wh.loads():
        v = load["version_code"]
        rows = [r for r in resolved if r["version_code"] == v]
        for name, (key, id_col) in lookups.items():
            members = wh.dimension(name, v).where("is_current").collect()
            ids = {tuple(m[k] for k in key): m[id_col] for m in members}
            for r in rows:
                names = tuple(r["date_start"] if k == "actual_date" else r[k] for k in key)
                want = 99 if name == "subvenues" and names[0] == "Not Applicable" else ids.get(names)
                assert r[id_col] == want, (v, name, names)


def test_keyed_dimension_counts_add_up(spark, data_dir):
    venues = loads.dim_reactivate(spark, data_dir)
    counts = {(r["version_code"], r["action"]): r["n"] for r in loads.venue_reactivation_counts(spark, data_dir).collect()}
    assert sum(n for (_, a), n in counts.items() if a == "INSERT") == venues.count()
    deact = sum(n for (_, a), n in counts.items() if a == "DEACTIVATE")
    react = sum(n for (_, a), n in counts.items() if a == "REACTIVATE")
    assert deact - react == venues.where(~F.col("is_current")).count()
    days = loads.dim_calendar_upsert(spark, data_dir)
    day_counts = loads.calendar_upsert_counts(spark, data_dir).collect()
    assert sum(r["n"] for r in day_counts if r["action"] == "INSERT") == days.count()
