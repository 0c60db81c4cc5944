"""Scenario tables are made from one shuffle of whole rows."""

import shutil

from pyspark.sql import functions as F

from snapline.plans.scenarios import BridgeStore
from snapline.sources.schemas import SESSION_KEY, TRACKED


def test_each_payload_is_kept_once_with_the_versions_that_list_it(spark, small_dir, tmp_path):
    for name in ("version_catalog", "schedule_rows"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    store = BridgeStore(spark, str(tmp_path))
    store.load()
    sessions = spark.read.parquet(f"{store.root}/sessions")
    assert sessions.count() == sessions.select(*SESSION_KEY, *TRACKED).distinct().count() == store.read("details").count() > 0
    assert sessions.agg(F.sum(F.size("versions"))).first()[0] == store.read("bridge").count()
    assert sessions.where("first <> array_min(versions)").isEmpty()
