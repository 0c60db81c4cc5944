"""Shared access to the staging layers and fact models of one source folder.

Every job takes the folder that holds the delivered tables. The staging
layers (raw, clean, validated) and each fact model are continued with what was
delivered since and then read back from the warehouse, so a report that runs
after a load reads stored Parquet instead of recomputing the chain.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.plans.schedule import ScheduleWarehouse
from snapline.plans.staging import Staging
from snapline.sources.schemas import SESSION_KEY
from snapline.sources.tables import read_table
from snapline.sources.warehouse import default_root

_GUARD = threading.Lock()
_STAGING: dict[tuple, Staging] = {}
_MODELS: dict[tuple, ScheduleWarehouse] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    return (id(spark), default_root(spark, data_dir, "staging"))


def staging(spark: SparkSession, data_dir: str) -> Staging:
    """The staging layers of ``data_dir``, with everything delivered so far."""
    k = _key(spark, data_dir)
    with _GUARD:
        found = _STAGING.setdefault(k, Staging(spark, data_dir))
    found.take_in()
    return found


def warehouse(spark: SparkSession, data_dir: str, name: str = "scd2") -> ScheduleWarehouse:
    """A fact model of ``data_dir`` as it is stored, without loading anything.

    ``name`` is one of ``scd2`` (validity intervals with dimension refresh),
    ``scd2_tag_deletes``, ``scd2_natural_key``, ``scd2_audited`` and
    ``upsert_in_place``.
    """
    k = (*_key(spark, data_dir), name)
    with _GUARD:
        if k not in _MODELS:
            st = _STAGING.setdefault(k[:2], Staging(spark, data_dir))
            _MODELS[k] = ScheduleWarehouse(spark, data_dir, model=name, staging=st)
        return _MODELS[k]


def model(spark: SparkSession, data_dir: str, name: str = "scd2") -> ScheduleWarehouse:
    """A fact model of ``data_dir`` with every delivered baseline version loaded."""
    wh = warehouse(spark, data_dir, name)
    wh.run()
    return wh


def facts(spark: SparkSession, data_dir: str, name: str = "scd2") -> DataFrame:
    """The versioned session fact table of a model, public columns only."""
    return model(spark, data_dir, name).facts()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_times(spark: SparkSession, data_dir: str) -> list[dict]:
    """Loaded versions of the validity-interval model in load order.

    The register holds one row per loaded version, a handful of rows.
    """
    return [
        {"version_code": r["version_code"], "t": r["valid_from"], "seq": r["seq"]}
        for r in model(spark, data_dir).loads()
    ]


def load_time(spark: SparkSession, data_dir: str, version_code: str):
    """Load time of a registered version, or None when it was never loaded."""
    for r in load_times(spark, data_dir):
        if r["version_code"] == version_code:
            return r["t"]
    return None


def as_of_rows(fact: DataFrame, t) -> DataFrame:
    """Revisions valid at ``t``: ``valid_from <= t < valid_to``."""
    ts = F.lit(t).cast("timestamp_ntz")
    return fact.where((F.col("valid_from") <= ts) & (ts < F.col("valid_to")))


def key_cols() -> list[str]:
    return list(SESSION_KEY)

