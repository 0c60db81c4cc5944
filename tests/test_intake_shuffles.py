"""Intake leaves rows where they are: only hashes and possible repeats are shuffled."""

from pyspark.sql import functions as F

from snapline.operators import deliveries as dlv
from snapline.operators.repeats import split_repeats
from snapline.sources.schemas import SCHEDULE_ROWS


def _delivered(spark, files=3, rows=40):
    """Rows of several files, one partition each; session 0 of every file is delivered twice."""
    known = {"source_file": F.concat(F.lit("file-"), F.floor(F.col("id") / rows)), "session_id": F.col("id") % rows, "version_code": F.lit("V1")}
    ids = spark.range(0, files * rows, 1, files)
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEDULE_ROWS.fields]
    return ids.select(F.explode(F.when(F.col("id") % rows == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))), "id").select(*columns)


def _places(rows):
    return {tuple(r) for r in rows.select("source_file", F.spark_partition_id()).distinct().collect()}


def test_rows_without_a_repeat_are_not_shuffled(spark):
    clean = dlv.distinct_deliveries(_delivered(spark))
    assert clean.count() == 120
    assert [r["copies"] for r in clean.where("session_id = 0").collect()] == [2, 2, 2]
    places = _places(clean.where("copies = 1"))
    assert len(places) == len({file for file, _ in places}) == len({part for _, part in places}) == 3


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = _delivered(spark).withColumn("event_type", F.col("source_file"))
    checked = dlv.with_issues(rows)
    doubled = F.exists("issues", lambda i: i["issue"] == dlv.DUPLICATE_KEY)
    assert {r["session_id"] for r in checked.where(doubled).collect()} == {0}
    assert checked.where(doubled).count() == 6
    assert len({part for _, part in _places(checked.where(~doubled))}) == 3


def test_nulls_count_as_equal_values(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, 1), (2, None)], "a int, b int")
    once, several = split_repeats(rows, ["a", "b"])
    assert (2, None) in [tuple(r) for r in once.collect()]
    assert [tuple(r) for r in several.collect()].count((1, None)) == 2
