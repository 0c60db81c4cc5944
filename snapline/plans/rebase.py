"""Carry a scenario's changes over to the newest baseline schedule.

A scenario starts from the baseline version that was current when it was submitted. What
it changed since is applied to the newest baseline version, value by value, and what both
sides changed differently is reported as a conflict.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.plans.common import staging
from snapline.sources.schemas import SCHEDULE_ROWS, SESSION_KEY, TABLES, TRACKED
from snapline.sources.tables import with_defaults, write_parquet
from snapline.sources.warehouse import publish_once

VALUES = ["subvenue_name", *TRACKED, "additional_attributes"]
REBASED = T.StructType([SCHEDULE_ROWS[c] for c in [*SESSION_KEY, *VALUES]] + [T.StructField("conflicts", T.ArrayType(T.StringType()))])


def rebased(scenario: DataFrame, origin: DataFrame, newest: DataFrame) -> DataFrame:
    """``newest`` with the changes that ``scenario`` made to ``origin``, one row per session.

    ``conflicts`` names, sorted, the values that both sides changed, each in its own way;
    the scenario's value is kept. A session that one side changed and the other removed
    is kept with the conflict 'session'. NULLs are equal. The three snapshots meet in one
    shuffle, at most three rows to a session.
    """
    sides = {"ours": scenario, "origin": origin, "theirs": newest}
    rows = None
    for name, snapshot in sides.items():
        side = snapshot.select(*SESSION_KEY, F.lit(name).alias("side"), F.struct(*VALUES).alias("v"))
        rows = side if rows is None else rows.unionByName(side)
    met = rows.groupBy(*SESSION_KEY).agg(*[F.max(F.when(F.col("side") == name, F.col("v"))).alias(name) for name in sides])

    ours, origin_v, theirs = (F.col(name) for name in sides)
    both = ours.isNotNull() & theirs.isNotNull()
    one = F.coalesce(ours, theirs)
    untouched = origin_v.isNotNull() & one.eqNullSafe(origin_v)
    merged, conflicts = [], []
    for c in sorted(VALUES):
        we_changed = origin_v.isNull() | ~ours[c].eqNullSafe(origin_v[c])
        they_changed = origin_v.isNull() | ~theirs[c].eqNullSafe(origin_v[c])
        merged.append(F.when(both & ~we_changed, theirs[c]).otherwise(one[c]).alias(c))
        conflicts.append(F.when(we_changed & they_changed & ~ours[c].eqNullSafe(theirs[c]), F.lit(c)))
    found = (
        F.when(both, F.array_compact(F.array(*conflicts)))
        .when(origin_v.isNotNull(), F.array(F.lit("session")))
        .otherwise(F.array().cast("array<string>"))
    )
    kept = met.where(both | (one.isNotNull() & ~untouched))
    return kept.select(*SESSION_KEY, *merged, found.alias("conflicts")).select(*REBASED.fieldNames())


def write_delivery(spark: SparkSession, data_dir: str, merged: DataFrame, version_code: str, newest: str, path: str) -> None:
    """Write a merged schedule as a delivery: its rows and its catalogue entry.

    It is the next version of the scenario, named ``<version>-ON-<newest>`` and submitted
    just after all others. The folder can be loaded as it is, or its files added to the
    delivered tables. The catalogue has one row per version.
    """
    catalog = [r.asDict() for r in staging(spark, data_dir).catalog().collect()]
    mine = next(r for r in catalog if r["version_code"] == version_code)
    entry = mine | {
        "version_code": f"{version_code}-ON-{newest}",
        "version_number": 1 + max(r["version_number"] for r in catalog if r["scenario_code"] == mine["scenario_code"]),
        "status": "DRAFT",
        "description": f"{version_code} carried over to {newest}",
        "submitted_at": max(r["submitted_at"] for r in catalog) + timedelta(seconds=1),
    }
    schema = TABLES["version_catalog"]
    write_parquet(spark.createDataFrame([tuple(entry[c] for c in schema.fieldNames())], schema).coalesce(1), f"{path}/version_catalog.parquet")
    given = {"version_code": entry["version_code"], "source_file": f"{entry['version_code']}.parquet", "received_at": entry["submitted_at"]}
    write_parquet(with_defaults(merged, SCHEDULE_ROWS, given), f"{path}/schedule_rows.parquet")


def rebased_delivery(spark: SparkSession, data_dir: str, version_code: str = "HEAT-01") -> str | None:
    """Merge a scenario version with the newest baseline version, once, and return the folder.

    ``merged`` in it holds the schedule with its conflicts, ``delivery`` the same schedule
    as a delivery. None when validation rejected the version or it is a baseline version.
    """
    st = staging(spark, data_dir)
    chain = st.chain()
    accepted = {e.version_code: e for e in st.chain(baseline_only=False)}
    if version_code not in accepted or version_code in {e.version_code for e in chain}:
        return None
    before = [e.version_code for e in chain if e.submitted_at < accepted[version_code].submitted_at]
    newest = chain[-1].version_code if chain else None

    def build(path: str) -> None:
        def snapshot(version: str | None) -> DataFrame:
            return st.snapshot(version) if version else st.clean().where(F.lit(False))

        merged = rebased(snapshot(version_code), snapshot(before[-1] if before else None), snapshot(newest))
        write_parquet(merged, f"{path}/merged")
        stored = spark.read.schema(REBASED).parquet(f"{path}/merged")
        write_delivery(spark, data_dir, stored, version_code, newest or "NOTHING", f"{path}/delivery")

    return publish_once(spark, st.derived(f"rebased-{version_code}"), build)


def rebase_scenario(spark: SparkSession, data_dir: str, version_code: str = "HEAT-01") -> DataFrame:
    """The newest baseline schedule with a scenario's changes, and where both changed the same."""
    path = rebased_delivery(spark, data_dir, version_code)
    return spark.read.schema(REBASED).parquet(f"{path}/merged") if path else spark.createDataFrame([], REBASED)
