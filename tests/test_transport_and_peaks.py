"""Transport history and demand, and peak loads, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snapline.plans import history
from snapline.plans.profiles import peak_load, venue_peak_load
from snapline.plans.transport import auxiliary_dimensions, network_link_versions, travel_demand_by_mode

VENUE = ["venue_name", "region_name", "zone_name", "cluster_name"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_peaks_equal_a_count_at_every_start(spark, data_dir):
    sessions = defaultdict(list)
    for r in history.current_rows(spark, data_dir).collect():
        try:
            start, end = (dt.datetime.combine(d, dt.time.fromisoformat(t)) for d, t in ((r.date_start, r.start_time), (r.date_end, r.end_time)))
        except (TypeError, ValueError):
            continue
        if end > start:
            sessions[tuple(r[c] for c in VENUE)].append((start, end, r.est_sold_seats + r.workforce + r.unticketed))
    want = {}
    for venue, held in sessions.items():
        days = {s.date() + dt.timedelta(n) for s, e, _ in held for n in range((e.date() - s.date()).days + 1)}
        for day in days:
            midnight = dt.datetime.combine(day, dt.time())
            # The load changes at starts and ends only.
            moments = {midnight} | {t for s, e, _ in held for t in (s, e) if t.date() == day}
            loads = []
            for t in moments:
                now = [p for s, e, p in held if s <= t < e]
                if now:
                    loads.append((-sum(now), t, len(now)))
            if loads:
                people, at, n = min(loads)
                want[(*venue, day)] = (-people, at, n)
    got = {tuple(r[c] for c in [*VENUE, "day"]): (r.peak_people, r.peak_at, r.sessions) for r in venue_peak_load(spark, data_dir).collect()}
    assert got == want


def test_peak_of_overlapping_and_wrong_sessions(spark):
    day, next_day = dt.date(2031, 7, 21), dt.date(2031, 7, 22)
    rows = [
        ("A", day, "22:00:00", next_day, "01:00:00", 5),
        ("A", day, "23:00:00", next_day, "00:00:00", 5),  # does not touch the next day
        ("A", day, "10:00:00", day, "09:00:00", 100),  # ends before it starts
        ("A", day, "25:00:00", next_day, "09:00:00", 100),  # no valid time
    ]
    frame = spark.createDataFrame(rows, "venue_name string, date_start date, start_time string, date_end date, end_time string, workforce int")
    for c in VENUE[1:]:
        frame = frame.withColumn(c, F.lit("x"))
    frame = frame.withColumns({"est_sold_seats": F.lit(0), "unticketed": F.lit(None).cast("int")})
    got = {r.day: (r.peak_people, r.peak_at, r.sessions) for r in peak_load(frame).collect()}
    assert got == {day: (10, dt.datetime(2031, 7, 21, 23), 2), next_day: (5, dt.datetime(2031, 7, 22), 1)}


def test_members_follow_their_snapshots(spark, data_dir):
    members = auxiliary_dimensions(spark, data_dir)
    submitted = {r.version_code: r.submitted_at for r in spark.read.parquet(f"{data_dir}/version_catalog.parquet").where("is_baseline").collect()}
    for dimension in ("accommodation", "park_and_ride", "transport_modes"):
        delivered = spark.read.parquet(f"{data_dir}/auxiliary_staging.parquet").where(F.col("dimension") == dimension).collect()
        for version in {r.version_code for r in delivered} & set(submitted):
            want = {}
            for r in delivered:
                if r.version_code == version:
                    known = want.get(r.member_name)
                    want[r.member_name] = r.capacity if known is None else max(known, r.capacity or known)
            at = F.lit(submitted[version])
            then = members.where((F.col("dimension") == dimension) & (F.col("valid_from") <= at) & (at < F.col("valid_to"))).collect()
            assert len(then) == len(want) and {r.member_name: r.capacity for r in then} == want


def test_demand_adds_up_to_tickets(spark, data_dir):
    demand = travel_demand_by_mode(spark, data_dir)
    shares = {}
    for r in auxiliary_dimensions(spark, data_dir).where("is_current and dimension = 'mode_share'").collect():
        shares[(r.member_name, r.region_name, r.zone_name, r.cluster_name)] = r.shares
    want, sessions = Counter(), Counter()
    for r in history.current_rows(spark, data_dir).collect():
        for s in shares.get(tuple(r[c] for c in VENUE), [None]):
            key = (r.date_start, r.region_name, s.main_mode if s else "Unknown", s.mode if s else "Unknown")
            want[key] += r.est_sold_seats * ((s.mode_share or 0) if s else 1)
            sessions[key] += 1
    got = {(r.date_start, r.region_name, r.main_mode, r.mode): (r.spectators, r.sessions) for r in demand.collect()}
    assert got == {k: (want[k], sessions[k]) for k in sessions}
