"""The SQL views and functions return what the DataFrame jobs return."""


from compare import spark_rows
from snapline.plans import history, scenarios
from snapline.plans.sql_surface import register_sql


def same(a, b):
    assert a.columns == b.columns
    assert spark_rows(a)[1] == spark_rows(b)[1]


def test_sql_functions_match_jobs(spark, small_dir):
    names = register_sql(spark, small_dir)
    assert "get_event_history" in names
    same(spark.sql("SELECT * FROM get_records_for_version('BASE-02')"), history.current_rows_in_version(spark, small_dir, "BASE-02"))
    same(spark.sql("SELECT * FROM get_event_history('Harbourside Stadium')"), history.event_history(spark, small_dir))
    same(
        spark.sql("SELECT * FROM get_changes_between_versions('BASE-01', 'BASE-02')"),
        history.changes_between_versions(spark, small_dir, "BASE-01", "BASE-02"),
    )
    same(
        spark.sql("SELECT * FROM get_changes_in_date_range(DATE'2031-03-01', DATE'2031-05-01')"),
        history.changes_in_date_range(spark, small_dir, "2031-03-01", "2031-05-01"),
    )
    same(spark.sql("SELECT * FROM compare_versions('BASE-01', 'HEAT-01')"), scenarios.compare_versions(spark, small_dir, "BASE-01", "HEAT-01"))
    assert spark.sql("SELECT count(*) FROM vw_current_event_sessions").first()[0] == history.current_event_sessions(spark, small_dir).count()


def test_update_version_array(spark):
    rows = spark.sql(
        "SELECT update_version_array(array('A'), 'B') AS a, update_version_array(array('A', 'B'), 'B') AS b, "
        "update_version_array(CAST(NULL AS ARRAY<STRING>), 'C') AS c"
    ).first()
    assert rows["a"] == ["A", "B"] and rows["b"] == ["A", "B"] and rows["c"] == ["C"]
