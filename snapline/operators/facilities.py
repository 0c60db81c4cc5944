"""Non-competition facilities kept in step with a facility staging snapshot.

A facility is identified by all seven of its attributes: name, code,
details, status, region and coordinates, where missing details match empty
details. Members whose status or region is not a current member are left
out (inner lookups). As with the other dimensions, an absent current
facility expires at ``t - 1 µs`` and a facility without a current row is
inserted with a new id; its geometry is the EWKT point of its coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.functions.expressions import just_before, make_point, open_end, ts

FACILITY_KEY = ["nc_fac_name", "nc_fac_code", "details", "status_id", "region_id", "latitude", "longitude"]

FACILITY_STORE = T.StructType(
    [
        T.StructField("nc_fac_id", T.LongType()),
        T.StructField("nc_fac_name", T.StringType()),
        T.StructField("nc_fac_code", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("latitude", T.DecimalType(21, 4)),
        T.StructField("longitude", T.DecimalType(21, 4)),
        T.StructField("geometry", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def _match_cols(df: DataFrame, prefix: str) -> list:
    return [
        (F.coalesce(F.col(c), F.lit("")) if c == "details" else F.col(c)).alias(f"{prefix}{c}") for c in FACILITY_KEY
    ]


def sync_facilities(state: DataFrame, staging: DataFrame, status_ids: DataFrame, region_ids: DataFrame, load_ts) -> DataFrame:
    """New state of the facility dimension after loading ``staging`` at ``load_ts``.

    ``status_ids`` and ``region_ids`` hold the current ``status_id`` and
    ``region_id`` members. New ids continue above the largest existing id.
    """
    cols = [f.name for f in FACILITY_STORE.fields]
    members = (
        staging.join(status_ids.select("status_id"), "status_id", "left_semi")
        .join(region_ids.select("region_id"), "region_id", "left_semi")
        .select(*[F.col(f.name).cast(f.dataType) for f in FACILITY_STORE.fields if f.name in FACILITY_KEY])
        # Missing and empty details are the same facility; one that was delivered with empty ones keeps them.
        .groupBy(*[F.coalesce("details", F.lit("")).alias("_details") if c == "details" else c for c in FACILITY_KEY])
        .agg(F.min("details").alias("details"))
    )
    hist = state.where(~F.col("is_current")).select(*cols)
    cur = state.where(F.col("is_current")).select(*cols, *_match_cols(state, "_m_"))
    m = members.select(*[F.col(c).alias(f"_n_{c}") for c in FACILITY_KEY], *_match_cols(members, "_k_"), F.lit(True).alias("_present"))
    j = cur.join(m, [cur[f"_m_{c}"].eqNullSafe(m[f"_k_{c}"]) for c in FACILITY_KEY], "full")
    top = state.agg(F.max("nc_fac_id")).first()[0] or 0
    j = j.withColumn("_seq", F.monotonically_increasing_id())
    inserted = F.col("nc_fac_id").isNull()
    expired = F.col("nc_fac_id").isNotNull() & F.col("_present").isNull()
    t = ts(load_ts)
    out = []
    for c in cols:
        if c == "nc_fac_id":
            value = F.when(inserted, F.lit(top + 1) + F.col("_seq")).otherwise(F.col(c))
        elif c in FACILITY_KEY:
            value = F.when(inserted, F.col(f"_n_{c}")).otherwise(F.col(c))
        elif c == "geometry":
            value = F.when(inserted, make_point("_n_longitude", "_n_latitude")).otherwise(F.col(c))
        elif c == "valid_from":
            value = F.when(inserted, t).otherwise(F.col(c))
        elif c == "valid_to":
            value = F.when(inserted, open_end()).when(expired, just_before(load_ts)).otherwise(F.col(c))
        else:
            value = F.when(inserted, F.lit(True)).when(expired, F.lit(False)).otherwise(F.col(c))
        out.append(value.cast(FACILITY_STORE[c].dataType).alias(c))
    return hist.unionByName(j.select(*out))


def empty_facilities(spark) -> DataFrame:
    return spark.createDataFrame([], FACILITY_STORE)
