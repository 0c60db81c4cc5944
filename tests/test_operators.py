"""Operators on small hand-built frames, checked against brute-force Python."""

import datetime as dt
import decimal
import hashlib

import pyspark.sql.functions as F
import pytest

from snapline.functions.expressions import business_key_hash, detail_hash
from snapline.operators import deliveries as dlv
from snapline.operators.dimensions import keyed_upsert
from snapline.operators.keys import assign_surrogate_keys
from snapline.plans import migration
from snapline.sources.schemas import DETAIL_FIELDS, SCHEDULE_ROWS


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_surrogate_keys_skip_sentinel_and_ignore_partitioning(spark):
    rows = [(f"v{i:03d}", i % 7) for i in range(250)]
    df = spark.createDataFrame(rows, "name string, grp int")
    one = assign_surrogate_keys(df.repartition(1), ["name", "grp"], "id", start=1, sentinel=99)
    many = assign_surrogate_keys(df.repartition(9), ["name", "grp"], "id", start=1, sentinel=99)
    a = {(r["name"], r["grp"]): r["id"] for r in one.collect()}
    b = {(r["name"], r["grp"]): r["id"] for r in many.collect()}
    assert a == b
    ids = sorted(a.values())
    assert 99 not in ids
    assert ids == [i for i in range(1, 252) if i != 99]
    # Numbers follow the key order.
    assert [a[k] for k in sorted(a)] == ids


def test_surrogate_keys_continue_from_start(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    got = sorted(r["id"] for r in assign_surrogate_keys(df, ["name"], "id", start=98, sentinel=99).collect())
    assert got == [98, 100, 101]


def test_business_key_hash_text(spark):
    schema = "venue_id bigint, sport_id bigint, day_id bigint, session double, comp string, et string, d date"
    rows = [
        (1, 2, 3, 4.0, "O", "FIN", dt.date(2031, 7, 21)),
        (None, 2, 3, 12.0, "P", "HEA", dt.date(2031, 8, 24)),
        (1, 2, 3, 4.0, None, "FIN", dt.date(2031, 7, 21)),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(business_key_hash("venue_id", "sport_id", "day_id", "session", "comp", "et", "d")).collect()]
    assert got[0] == md5("1-2-3-4-O-FIN-2031-07-21")
    assert got[1] == md5("NULL-2-3-12-P-HEA-2031-08-24")
    assert got[2] is None


def test_detail_hash_renders_scale_and_blanks(spark):
    row = {f.name: None for f in SCHEDULE_ROWS.fields}
    row.update(
        date_start=dt.date(2031, 7, 21),
        start_time="09:00:00",
        end_time="11:30:00",
        gross_seats=100,
        seat_kill=decimal.Decimal("0.10"),
        est_pct_ticksold=decimal.Decimal("0.50"),
        net_seats=90,
    )
    df = spark.createDataFrame([tuple(row[f.name] for f in SCHEDULE_ROWS.fields)], SCHEDULE_ROWS)
    got = df.select(detail_hash(DETAIL_FIELDS, "|")).first()[0]
    assert got == md5("2031-07-21|09:00:00||11:30:00|100|0.10|0.50|90|||")


def _delivered(spark, rows):
    base = {f.name: None for f in SCHEDULE_ROWS.fields}
    out = []
    for r in rows:
        full = dict(base)
        full.update(r)
        out.append(tuple(full[f.name] for f in SCHEDULE_ROWS.fields))
    return spark.createDataFrame(out, SCHEDULE_ROWS)


GOOD = dict(
    version_code="V1",
    source_file="f.csv",
    sport_discipline="Rowing",
    venue_name="Lake",
    subvenue_name="Not Applicable",
    region_name="North",
    zone_name="Z1",
    cluster_name="C1",
    event_day=1,
    session_id=1,
    date_start=dt.date(2031, 7, 21),
    start_time="09:00:00",
    date_end=dt.date(2031, 7, 21),
    end_time="10:00:00",
    competition_type="O",
    event_type="HEA",
    gross_seats=10,
    seat_kill=decimal.Decimal("0.10"),
    est_pct_ticksold=decimal.Decimal("0.50"),
    net_seats=9,
    est_sold_seats=5,
    workforce=2,
    unticketed=0,
    received_at=dt.datetime(2031, 3, 1, 9, 0),
)


def test_delivery_rules(spark):
    rows = [
        GOOD,
        dict(GOOD, received_at=dt.datetime(2031, 3, 2)),  # a repeat: counts once
        dict(GOOD, session_id=2, net_seats=-1),
        dict(GOOD, session_id=3, venue_name="é" * 100),  # 100 characters, 200 bytes: fine
        dict(GOOD, session_id=4, venue_name="x" * 101),
        dict(GOOD, session_id=5, competition_type=None, event_type="TOO-LONG-EVENT-TYPE"),
        dict(GOOD, session_id=6, workforce=7),
        dict(GOOD, session_id=6, workforce=8),
        dict(GOOD, session_id=7, additional_attributes=None),
    ]
    clean = dlv.distinct_deliveries(_delivered(spark, rows))
    assert clean.count() == 8
    assert clean.where(F.col("session_id") == 1).first()["copies"] == 2
    found = sorted((r["session_id"], r["column_name"], r["issue"]) for r in dlv.discrepancies(dlv.with_issues(clean)).collect())
    assert found == [
        (2, "net_seats", "Out of range value"),
        (4, "venue_name", "Value too long"),
        (5, "competition_type", "Missing value"),
        (5, "event_type", "Value too long"),
        (6, "session_key", "Duplicate key"),
        (6, "session_key", "Duplicate key"),
    ]


def test_duplicate_keys_compare_nulls_equal(spark):
    rows = [dict(GOOD, sport_discipline=None, workforce=1), dict(GOOD, sport_discipline=None, workforce=2)]
    issues = dlv.discrepancies(dlv.with_issues(dlv.distinct_deliveries(_delivered(spark, rows)))).collect()
    assert sorted(r["issue"] for r in issues) == ["Duplicate key", "Duplicate key", "Missing value", "Missing value"]


def test_keyed_upsert_revives_with_same_id(spark):
    schema = "name string, grp string"
    state = spark.createDataFrame([], schema).select(
        F.lit(None).cast("bigint").alias("id"),
        "name",
        "grp",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("boolean").alias("is_current"),
    )
    loads = [
        ("2031-01-01 00:00:00", [("a", "x"), ("b", "y")]),
        ("2031-02-01 00:00:00", [("b", "z")]),
        ("2031-03-01 00:00:00", [("a", "w"), ("b", "z"), ("c", "v")]),
    ]
    actions = []
    for t, members in loads:
        top = state.agg(F.max("id")).first()[0] or 0
        out = keyed_upsert(state, spark.createDataFrame(members, schema), ["name"], ["grp"], "id", t, top + 1, update_changed=False)
        out = spark.createDataFrame(out.collect(), out.schema)
        actions.append(sorted((r["name"], r["_action"]) for r in out.collect()))
        state = out.drop("_action")
    assert actions[1] == [("a", "DEACTIVATE"), ("b", "NONE")]
    assert actions[2] == [("a", "REACTIVATE"), ("b", "NONE"), ("c", "INSERT")]
    final = {r["name"]: r for r in state.collect()}
    assert final["a"]["id"] == 1 and final["a"]["grp"] == "w" and final["a"]["is_current"]
    assert final["a"]["valid_from"] == dt.datetime(2031, 3, 1)
    assert final["b"]["grp"] == "y"  # a current present name is untouched
    assert final["c"]["id"] == 3


def test_sample_is_seeded_and_binomial(spark, small_dir):
    a = migration.sample_rows(spark, small_dir, percent=30, seed=7)
    b = migration.sample_rows(spark, small_dir, percent=30, seed=7)
    c = migration.sample_rows(spark, small_dir, percent=30, seed=8)
    ids_a = sorted(r[0] for r in a.select("event_id").collect())
    assert ids_a == sorted(r[0] for r in b.select("event_id").collect())
    assert ids_a != sorted(r[0] for r in c.select("event_id").collect())
    n = spark.read.parquet(f"{small_dir}/legacy_events.parquet").count()
    mean, sd = n * 0.3, (n * 0.3 * 0.7) ** 0.5
    assert abs(len(ids_a) - mean) <= 4 * sd
    assert len(set(ids_a)) == len(ids_a)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_combine_geometry_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{data_dir}/legacy_venues.parquet").select("venue_id", "geometry").collect()
    want = {}
    for vid in {r[0] for r in rows}:
        values = sorted({r[1] for r in rows if r[0] == vid and r[1] is not None})
        if not values:
            want[vid] = None
        elif len(values) == 1:
            want[vid] = values[0]
        else:
            inner = sorted(v[len("SRID=4326;"):] if v.startswith("SRID=4326;") else v for v in values)
            want[vid] = "SRID=4326;GEOMETRYCOLLECTION(" + ", ".join(inner) + ")"
    got = {r[0]: r[1] for r in migration.combine_geometry(spark, data_dir).collect()}
    assert got == want


def test_with_defaults_fills_and_casts(spark):
    from pyspark.sql import types as T

    from snapline.sources.tables import with_defaults

    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("is_current", T.BooleanType())]
    )
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    out = with_defaults(df, schema, {"is_current": True})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "a", True), (2, None, True)]


def test_facility_sync_matches_seven_attributes(spark):
    from snapline.operators.facilities import empty_facilities, sync_facilities

    schema = "nc_fac_name string, nc_fac_code string, details string, status_id bigint, region_id bigint, latitude decimal(21,4), longitude decimal(21,4)"
    d = decimal.Decimal
    first = [
        ("Depot", "D1", None, 1, 10, d("-33.8000"), d("151.2000")),
        ("Hotel", "H1", "west wing", 1, 10, d("-33.9000"), d("151.1000")),
        ("Orphan", "O1", None, 7, 10, d("0.0000"), d("0.0000")),  # status 7 is not a current member: left out
    ]
    second = [
        ("Depot", "D1", "", 1, 10, d("-33.8000"), d("151.2000")),  # empty details match missing details
        ("Hotel", "H1", "east wing", 1, 10, d("-33.9000"), d("151.1000")),  # changed details: a new member
    ]
    statuses = spark.createDataFrame([(1,)], "status_id bigint")
    regions = spark.createDataFrame([(10,)], "region_id bigint")
    state = empty_facilities(spark)
    for t, rows in [("2031-01-01 00:00:00", first), ("2031-02-01 00:00:00", second)]:
        out = sync_facilities(state, spark.createDataFrame(rows, schema), statuses, regions, t)
        state = spark.createDataFrame(out.collect(), out.schema)
    got = sorted((r["nc_fac_name"], r["details"], r["is_current"], str(r["valid_to"])[:19]) for r in state.collect())
    assert got == [
        ("Depot", None, True, "9999-12-31 23:59:59"),
        ("Hotel", "east wing", True, "9999-12-31 23:59:59"),
        ("Hotel", "west wing", False, "2031-01-31 23:59:59"),
    ]
    ids = [r["nc_fac_id"] for r in state.collect()]
    assert len(set(ids)) == 3
    depot = [r for r in state.collect() if r["nc_fac_name"] == "Depot"][0]
    assert depot["geometry"] == "SRID=4326;POINT(151.2000 -33.8000)"
