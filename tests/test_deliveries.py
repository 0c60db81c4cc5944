"""Deliveries that arrive after the first load, and facility snapshots."""

import shutil

import pytest
from pyspark.sql import functions as F

from snapline.operators.facilities import FACILITY_KEY, empty_facilities, sync_facilities
from snapline.plans import facilities, history, intake, loads, migration


@pytest.fixture()
def delivery(spark, small_dir, tmp_path):
    """A folder of its own whose schedule rows arrive in parts."""
    for name in ("version_catalog", "legacy_regions", "legacy_zones", "legacy_clusters"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    rows = spark.read.parquet(f"{small_dir}/schedule_rows.parquet")
    first = F.col("version_code").isin("BASE-01", "BASE-02")
    return str(tmp_path), rows, first


def as_set(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_later_deliveries_are_loaded(spark, small_dir, delivery):
    folder, rows, first = delivery
    rows.where(first).write.parquet(f"{folder}/schedule_rows.parquet")
    assert {r.version_code for r in loads.staging_to_fact(spark, folder).collect()} == {"BASE-01", "BASE-02"}
    rows.where(~first).write.mode("append").parquet(f"{folder}/schedule_rows.parquet")
    assert as_set(loads.staging_to_fact(spark, folder)) == as_set(loads.staging_to_fact(spark, small_dir))
    assert as_set(loads.staging_to_fact(spark, folder)) == as_set(loads.staging_to_fact(spark, small_dir))
    assert as_set(intake.validation_gate(spark, folder)) == as_set(intake.validation_gate(spark, small_dir))
    assert as_set(history.tickets_by_day_region(spark, folder)) == as_set(history.tickets_by_day_region(spark, small_dir))


def test_versions_submitted_at_one_moment_both_load(spark, small_dir, delivery):
    folder, rows, first = delivery
    rows.where(first).write.parquet(f"{folder}/schedule_rows.parquet")
    catalog = spark.read.parquet(f"{small_dir}/version_catalog.parquet").where(first)
    moment = catalog.agg(F.min("submitted_at")).first()[0]
    catalog.withColumn("submitted_at", F.lit(moment).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{folder}/together")
    shutil.move(f"{folder}/version_catalog.parquet", f"{folder}/before")
    shutil.move(f"{folder}/together", f"{folder}/version_catalog.parquet")
    report = loads.staging_to_fact(spark, folder).collect()
    assert [r.version_code for r in report] == ["BASE-01", "BASE-02"]
    assert loads.register_version(spark, folder).count() == 2


def test_geography_migrates_alone_and_at_any_time(spark, delivery):
    folder, _, _ = delivery
    one, two = (migration.migrate_geography(spark, folder, t) for t in ("2030-01-01 00:00:00", "2030-02-01 00:00:00"))
    assert one.count() == two.count() > 0
    assert one.select("valid_from").distinct().collect() != two.select("valid_from").distinct().collect()


def test_missing_and_empty_details_are_one_facility(spark):
    rows = [("Depot", "D1", None, 1, 1, None, None), ("Depot", "D1", "", 1, 1, None, None), ("Depot", "D1", "north", 1, 1, None, None)]
    staging = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(FACILITY_KEY, ["string"] * 3 + ["long"] * 2 + ["decimal(21,4)"] * 2, strict=True)))
    known = spark.createDataFrame([(1, 1)], "status_id long, region_id long")
    state = empty_facilities(spark)
    for day in (1, 2, 3):
        state = sync_facilities(state, staging, known, known, f"2031-01-0{day} 00:00:00").cache()
        assert state.count() == state.select("nc_fac_id").distinct().count() == 2
        assert state.where("is_current").count() == 2


def test_facility_snapshots_load_in_turn(spark, small_dir):
    dim = facilities.dim_facilities_sync(spark, small_dir)
    assert dim.where("is_current").count() > 0
    assert dim.where("not is_current").count() > 0
    assert dim.select("nc_fac_id").distinct().count() == dim.count()
    assert dim.where("valid_from > valid_to").count() == 0
