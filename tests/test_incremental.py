"""Deliveries that arrive after a load: only what is new is loaded, on the stored state."""

import tempfile

import pytest
from pyspark.sql import functions as F

from snapline.plans import intake, loads
from snapline.plans.common import model, staging


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def source(spark, small_dir):
    """A folder of deliveries, empty but for the catalogue, and a function that delivers rows to it."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small_dir}/version_catalog.parquet").write.parquet(f"{folder}/version_catalog.parquet")
    rows = spark.read.parquet(f"{small_dir}/schedule_rows.parquet")

    def deliver(condition) -> None:
        rows.where(condition).coalesce(1).write.mode("append").parquet(f"{folder}/schedule_rows.parquet")

    return folder, deliver


def load_ids(spark, folder) -> list[str]:
    return [load["load_id"] for load in model(spark, folder).loads()]


def test_a_new_version_writes_one_load(spark, small_dir, source):
    folder, deliver = source
    deliver("version_code in ('BASE-01', 'BASE-02')")
    before = loads.scd2_fact_history(spark, folder).select("record_id", "schedule_version_code", "valid_from").collect()
    first = load_ids(spark, folder)
    spark.range(3).write.parquet(f"{folder}/unrelated.parquet")
    loads.staging_to_fact(spark, folder)
    assert load_ids(spark, folder) == first
    deliver("version_code not in ('BASE-01', 'BASE-02')")
    after = loads.scd2_fact_history(spark, folder)
    assert load_ids(spark, folder)[: len(first)] == first
    kept = after.select("record_id", "schedule_version_code", "valid_from").collect()
    assert set(before) <= set(kept)
    whole = loads.scd2_fact_history(spark, small_dir)
    assert same(after.drop("record_id"), whole.drop("record_id"))
    assert after.count() == after.select("record_id").distinct().count()
    assert same(intake.ingest_schedule_files(spark, folder), intake.ingest_schedule_files(spark, small_dir))
    assert same(loads.staging_to_fact(spark, folder), loads.staging_to_fact(spark, small_dir))
    regions = loads.dim_venues_sync(spark, folder).drop("venue_id")
    assert same(regions, loads.dim_venues_sync(spark, small_dir).drop("venue_id"))


def test_late_rows_load_history_again_from_their_version_on(spark, small_dir, source):
    folder, deliver = source
    late = "version_code = 'BASE-02' and session_id % 7 = 0"
    deliver(f"not ({late})")
    loads.staging_to_fact(spark, folder)
    first = load_ids(spark, folder)
    deliver(late)
    assert same(loads.scd2_fact_history(spark, folder).drop("record_id"), loads.scd2_fact_history(spark, small_dir).drop("record_id"))
    again = load_ids(spark, folder)
    assert again[0] == first[0] and not set(again[1:]) & set(first)
    assert same(intake.validation_gate(spark, folder), intake.validation_gate(spark, small_dir))
    assert intake.ingest_schedule_files(spark, folder).agg(F.sum("copies")).first()[0] == spark.read.parquet(f"{small_dir}/schedule_rows.parquet").count()
