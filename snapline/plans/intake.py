"""Jobs over the delivered planner rows: intake, validation and catalogue.

These run before any load. They read the staging layers of
:mod:`snapline.plans.schedule` (raw rows as delivered, the clean layer with
repeats folded, the discrepancy log and the gate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.functions.expressions import detail_hash as detail_hash_expr
from snapline.operators import deliveries as dlv
from snapline.operators.keys import assign_surrogate_keys as number_members
from snapline.plans.common import staging, table
from snapline.plans.staging import Staging
from snapline.sources.schemas import DETAIL_FIELDS, SENTINEL_ID, SESSION_KEY
from snapline.sources.tables import delivered_state
from snapline.sources.uploads import REJECTED, write_parsed
from snapline.sources.warehouse import default_root, publish_once

VENUE_KEY = ["venue_name", "region_name", "zone_name", "cluster_name"]

# Dimension name -> match key columns, in refresh order (parents first).
MEMBER_KEYS = [
    ("region", ["region_name"]),
    ("zone", ["zone_name", "region_name"]),
    ("cluster", ["cluster_name", "region_name", "zone_name"]),
    ("venue", VENUE_KEY),
    ("subvenue", ["subvenue_name", *VENUE_KEY]),
    ("sport", ["sport_discipline", *VENUE_KEY]),
    ("day", ["event_day", "competition_type", "date_start"]),
]


def ingest_schedule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean layer: one row per distinct delivered row with earliest arrival and copies.

    The raw layer is written as delivered and the clean layer partitioned by
    version, both read with the declared schema.
    """
    return staging(spark, data_dir).clean()


def uploaded_staging(spark: SparkSession, data_dir: str, uploads: str) -> tuple[Staging, str]:
    """Staging layers of the CSV uploads in the folder ``uploads``, and the folder of their rejects.

    Uploads stay as delivered; each state of the folder is parsed once. The layers
    can be given to a :class:`~snapline.plans.schedule.ScheduleWarehouse` for loading.
    """
    root = default_root(spark, uploads, "uploads")
    parsed = publish_once(spark, f"{root}/{delivered_state(spark, uploads)}", lambda p: write_parsed(spark, uploads, p))
    return Staging(spark, data_dir, root=f"{root}/staging", rows_path=f"{parsed}/parsed/readable=true"), f"{parsed}/rejects"


def ingest_csv_uploads(spark: SparkSession, data_dir: str, uploads: str) -> DataFrame:
    """Clean layer of the planners' CSV uploads, as :func:`ingest_schedule_files` gives it.

    Records that do not fit the declared columns and types are in ``rejected_uploads``.
    """
    return uploaded_staging(spark, data_dir, uploads)[0].clean()


def rejected_uploads(spark: SparkSession, data_dir: str, uploads: str) -> DataFrame:
    """The unreadable records of CSV uploads: ``file`` and ``record``, its text."""
    return spark.read.schema(REJECTED).parquet(uploaded_staging(spark, data_dir, uploads)[1])


def validate_schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancy log: one row per delivered row, column and failed rule."""
    return staging(spark, data_dir).discrepancies()


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each delivered version whole."""
    return staging(spark, data_dir).gate().select("version_code", "rows", "issues", "status")


def correct_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with a missing sport set to 'Unknown' and a review flag."""
    return dlv.correct_and_flag(staging(spark, data_dir).checked())


def discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancies per column and issue, most frequent first."""
    return dlv.discrepancy_report(staging(spark, data_dir).discrepancies())


def detail_hash(spark: SparkSession, data_dir: str, sep: str = "|") -> DataFrame:
    """Payload hash of each accepted session: equal hashes mean equal details."""
    rows = staging(spark, data_dir).accepted_rows()
    return rows.select("version_code", *SESSION_KEY, detail_hash_expr(DETAIL_FIELDS, sep).alias("detail_hash"))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dimension members named by each accepted version.

    One pass over the accepted rows emits one member per dimension per row
    (``inline`` of an array of structs); the distinct folds repeats map-side,
    so the shuffle carries members rather than rows.
    """
    rows = staging(spark, data_dir).accepted_rows()
    members = F.array(
        *[
            F.struct(
                F.lit(dim).alias("dimension"),
                F.concat_ws(" / ", *[F.col(c).cast("string") for c in cols]).alias("member"),
            )
            for dim, cols in MEMBER_KEYS
        ]
    )
    return rows.select("version_code", F.inline(members)).distinct()


def scenario_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scenario and version catalogue with delivered row counts.

    The catalogue is a small fixed table; counts come from one aggregate over
    the clean layer, which is partitioned by version.
    """
    catalog = table(spark, data_dir, "version_catalog")
    counts = staging(spark, data_dir).clean().groupBy("version_code").agg(F.count(F.lit(1)).alias("rows_delivered"))
    same_number = Window.partitionBy("scenario_code", "version_number")
    return catalog.join(counts, "version_code", "left").select(
        "scenario_code",
        "scenario_name",
        "version_number",
        "version_code",
        F.coalesce(F.col("status"), F.lit("DRAFT")).alias("status"),
        "is_baseline",
        "priority",
        F.coalesce(F.col("rows_delivered"), F.lit(0)).cast("bigint").alias("rows_delivered"),
        (F.count(F.lit(1)).over(same_number) > 1).alias("duplicate_number"),
    )


def version_as_of(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Latest delivered version of each scenario submitted before ``day`` 00:00.

    Without ``day`` the cut-off is after the newest submission, so each
    scenario's latest delivered version is returned.
    """
    catalog = table(spark, data_dir, "version_catalog")
    delivered = staging(spark, data_dir).clean().select("version_code").distinct()
    cut = (
        F.to_timestamp(F.lit(day)).cast("timestamp_ntz")
        if day is not None
        else F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    )
    found = catalog.join(delivered, "version_code", "left_semi").where(F.col("submitted_at") < cut)
    return found.groupBy("scenario_code").agg(
        F.max_by(F.struct("version_code", "submitted_at"), F.struct("submitted_at", "version_number")).alias("_v")
    ).select("scenario_code", "_v.version_code", "_v.submitted_at")


def assign_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Number the distinct venue members of accepted versions from ``start``.

    Numbers follow the members' name order, so they do not depend on how the
    rows are split; the reserved sentinel id is skipped.
    """
    members = staging(spark, data_dir).accepted_rows().select(*VENUE_KEY).distinct()
    return number_members(members, VENUE_KEY, "venue_id", start=start, sentinel=SENTINEL_ID).select(*VENUE_KEY, "venue_id")

