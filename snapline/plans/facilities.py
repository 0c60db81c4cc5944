"""The non-competition facility dimension, loaded from facility staging snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from snapline.operators.facilities import FACILITY_KEY, FACILITY_STORE, empty_facilities, sync_facilities
from snapline.sources.tables import path_exists, read_table, write_parquet
from snapline.sources.warehouse import default_root, publish_once


def load_facilities(
    spark: SparkSession, staging: DataFrame, status_ids: DataFrame, region_ids: DataFrame, load_ts, target: str
) -> DataFrame:
    """Load one facility staging snapshot into the dimension stored under ``target``.

    Each load writes the whole dimension to a new folder ``<target>/load=<n>``
    and returns it; the previous load's folder is the starting state.
    """
    loads = 0
    while path_exists(spark, f"{target}/load={loads + 1:05d}"):
        loads += 1
    state = spark.read.schema(FACILITY_STORE).parquet(f"{target}/load={loads:05d}") if loads else empty_facilities(spark)
    out = sync_facilities(state, staging, status_ids, region_ids, load_ts)
    path = f"{target}/load={loads + 1:05d}"
    write_parquet(out, path)
    return spark.read.schema(FACILITY_STORE).parquet(path)


SOURCES = ("facility_staging", "version_catalog", "legacy_venues", "legacy_regions")


def dim_facilities_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility dimension after loading every delivered facility snapshot.

    Snapshots load in the order their versions were submitted, each at that
    moment. Statuses found on legacy venues and legacy regions count as known.
    """
    staging = spark.read.parquet(f"{data_dir}/facility_staging.parquet")
    catalog = read_table(spark, data_dir, "version_catalog").select("version_code", "submitted_at")
    # One row per version: a handful.
    order = catalog.join(staging.select("version_code").distinct(), "version_code").orderBy("submitted_at", "version_code").collect()
    statuses = read_table(spark, data_dir, "legacy_venues").select("status_id").distinct()
    regions = read_table(spark, data_dir, "legacy_regions").select("region_id")

    def build(path: str) -> None:
        for version in order:
            snapshot = staging.where(F.col("version_code") == version["version_code"]).select(*FACILITY_KEY)
            load_facilities(spark, snapshot, statuses, regions, version["submitted_at"], f"{path}/dim")

    path = publish_once(spark, default_root(spark, data_dir, "facilities", SOURCES), build)
    if not order:
        return empty_facilities(spark)
    return spark.read.schema(FACILITY_STORE).parquet(f"{path}/dim/load={len(order):05d}")
