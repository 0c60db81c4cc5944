"""CSV uploads, scenario versions loaded one by one, and migrated events as facts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from snapline.plans import intake, migration, scenarios
from snapline.sources.schemas import SCHEDULE_ROWS, SESSION_KEY, TRACKED
from snapline.sources.uploads import write_uploads


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_uploads_give_the_delivered_rows(spark, data_dir):
    uploads = new_folder() + "/uploads"
    write_uploads(spark.read.schema(SCHEDULE_ROWS).parquet(f"{data_dir}/schedule_rows.parquet"), uploads)
    assert same(intake.ingest_csv_uploads(spark, data_dir, uploads), intake.ingest_schedule_files(spark, data_dir))
    assert intake.rejected_uploads(spark, data_dir, uploads).isEmpty()


def test_every_text_comes_back_and_bad_records_are_kept(spark, small_dir):
    # Texts made up to be hard to write as CSV.
    texts = [None, "", " a ", '"', 'a"b', "a,b", "\\", '\\"', "a\\,b", "x\ny", "x\r\ny", "\r", "\n", "é—😀", "\\N", "null", '""', "'", "#x", "\t"]
    row = spark.read.schema(SCHEDULE_ROWS).parquet(f"{small_dir}/schedule_rows.parquet").limit(1)
    rows = row.drop("additional_attributes").crossJoin(spark.createDataFrame([(t,) for t in texts], "additional_attributes string"))
    rows = rows.withColumn("received_at", F.lit(dt.datetime(2031, 3, 1, 9, 0, 0, 123456)).cast("timestamp_ntz")).select(*SCHEDULE_ROWS.fieldNames())
    uploads = new_folder() + "/uploads"
    write_uploads(rows, uploads)
    header = ",".join(SCHEDULE_ROWS.fieldNames())
    good = rows.where("additional_attributes = 'null'").select(*[F.col(c).cast("string") for c in SCHEDULE_ROWS.fieldNames()]).first()
    values = good.asDict()
    bad = [values | {"event_day": "one"}, values | {"seat_kill": "0.123"}, values | {"version_code": ""}]
    lines = [",".join("" if v is None else f'"{v}"' if v else "" for v in b.values()) for b in bad] + ["too,short"]
    with open(f"{uploads}/more.csv", "w") as f:
        f.write("\n".join([header, *lines]) + "\n")
    got = intake.ingest_csv_uploads(spark, small_dir, uploads)
    assert same(got.drop("copies"), rows.select(*got.drop("copies").columns))
    rejects = [r.record for r in intake.rejected_uploads(spark, small_dir, uploads).collect()]
    assert len(rejects) == 4 and sum("too,short" in r for r in rejects) == 1 and sum(",0.123," in r for r in rejects) == 1


def test_scenario_versions_one_by_one_give_the_bridge(spark, data_dir):
    folder = new_folder()
    for name in ("schedule_rows", "version_catalog"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    codes = [r.version_code for r in intake.validation_gate(spark, folder).where("status = 'accepted'").collect()]
    order = [r.version_code for r in spark.read.parquet(f"{folder}/version_catalog.parquet").orderBy("submitted_at", "version_code").collect()]
    keys, payloads = set(), set()
    stored = None
    for version in [v for v in order if v in codes][:4]:
        loaded = scenarios.load_scenario_version(spark, folder, version).collect()
        assert loaded
        for r in loaded:
            key = tuple(r[c] for c in SESSION_KEY)
            assert r.new_event == (key not in keys)
            assert r.new_detail == ((key, *[r[c] for c in TRACKED]) not in payloads)
        keys |= {tuple(r[c] for c in SESSION_KEY) for r in loaded}
        payloads |= {(tuple(r[c] for c in SESSION_KEY), *[r[c] for c in TRACKED]) for r in loaded}
        now = {(r.version_code, r.event_id, r.detail_id) for r in scenarios.BridgeStore(spark, folder).read("bridge").collect()}
        assert stored is None or stored < now
        stored = now
    step = scenarios.bridge_load(spark, folder)
    once = scenarios.bridge_load(spark, data_dir)
    ids = ["event_id", "detail_id"]
    assert same(step.drop(*ids), once.drop(*ids))
    assert [step.select(i).distinct().count() for i in ids] == [once.select(i).distinct().count() for i in ids]
    assert scenarios.load_scenario_version(spark, folder, "no such version").isEmpty()


def test_migrated_events_load_or_are_set_aside(spark, data_dir):
    facts = migration.load_migrated_events(spark, data_dir)
    aside = migration.migrated_rows_set_aside(spark, data_dir)
    rows = migration.migrate_events(spark, data_dir).drop("event_id").distinct()
    assert same(facts.select(*rows.columns).unionByName(aside.select(*rows.columns)), rows)
    assert facts.groupBy(*SESSION_KEY).count().where("count > 1").isEmpty()
    assert facts.where("not is_current or schedule_version_code != 'LEGACY-01' or valid_from != timestamp_ntz'2031-01-01 00:00:00'").isEmpty()
    assert migration.load_migrated_events(spark, data_dir).count() == facts.count()
