"""Shortest travel times over the transport network, one network version apart from another.

Places are reached in waves. A wave follows every link that leaves the places improved
by the wave before and keeps what is shorter than all routes known so far. Each wave is
written as its own folder, so a lost executor costs one wave at most, and a place that no
longer improves is not followed again. The number of waves is the number of links on the
longest of the shortest routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.tables import write_parquet
from snapline.sources.warehouse import default_root, publish_once

PLACE = ["network_version", "node"]
ROUTES = "network_version string, node bigint, minutes decimal(18,2), links int"


def _shortest(routes: DataFrame) -> DataFrame:
    """The shortest route to each place, of equally short ones that with fewest links."""
    return routes.groupBy(*PLACE).agg(F.min(F.struct("minutes", "links")).alias("r")).select(*PLACE, "r.*")


def write_routes(links: DataFrame, start: int, path: str) -> None:
    """Write routes from ``start`` to every place in reach to ``<path>/routes``, one folder for each wave.

    Links with a missing or negative time are not used. Of parallel links the fastest counts.
    """
    spark = links.sparkSession
    usable = links.where("travel_minutes >= 0 and from_node <> to_node")
    fastest = usable.groupBy("network_version", F.col("from_node").alias("node"), "to_node").agg(F.min("travel_minutes").alias("travel_minutes"))
    write_parquet(fastest, f"{path}/links")
    fastest = spark.read.parquet(f"{path}/links")

    here = links.where((F.col("from_node") == start) | (F.col("to_node") == start)).select("network_version").distinct()
    begin = here.select("network_version", F.lit(start).cast("bigint").alias("node"), F.lit(0).cast("decimal(18,2)").alias("minutes"), F.lit(0).alias("links"))
    wave = 0
    write_parquet(begin, f"{path}/routes/wave=0")
    while not (improved := spark.read.schema(ROUTES).parquet(f"{path}/routes/wave={wave}")).isEmpty():
        known = _shortest(spark.read.schema(ROUTES).parquet(f"{path}/routes"))
        further = improved.join(fastest, PLACE).select(
            "network_version",
            F.col("to_node").alias("node"),
            (F.col("minutes") + F.col("travel_minutes")).cast("decimal(18,2)").alias("minutes"),
            (F.col("links") + 1).alias("links"),
        )
        known = known.select(*PLACE, F.struct("minutes", "links").alias("known"))
        better = F.col("known").isNull() | (F.struct("minutes", "links") < F.col("known"))
        wave += 1
        write_parquet(_shortest(further).join(known, PLACE, "left").where(better).drop("known"), f"{path}/routes/wave={wave}")


def network_travel_times(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Least minutes from ``start`` to every place in reach, in each network version.

    ``links`` is the smallest number of links on a route that takes ``minutes``. Links
    lead one way. The routes are stored until the links change.
    """
    links = spark.read.parquet(f"{data_dir}/network_links.parquet")
    base = default_root(spark, data_dir, f"routes-from-{start}", ["network_links"])
    path = publish_once(spark, base, lambda p: write_routes(links, start, p))
    return _shortest(spark.read.schema(ROUTES).parquet(f"{path}/routes"))
