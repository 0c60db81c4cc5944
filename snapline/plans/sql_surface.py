"""The warehouse as seen from Spark SQL: views, a scalar function and table functions.

:func:`register_sql` loads the baseline chain (if needed) and registers, for
the session,

- views ``fct_event_session`` (validity-interval facts),
  ``event_version_changes`` (change log of the in-place loads),
  ``dim_schedule_version`` (version register), ``vw_current_event_sessions``,
  ``vw_event_changes`` and ``vw_event_by_version``;
- the scalar function ``update_version_array(arr, v)``, which appends ``v``
  unless present;
- the table functions ``get_records_for_version(v)``,
  ``get_event_history(venue)``, ``get_changes_between_versions(a, b)``,
  ``get_changes_in_date_range(start, end)`` and ``compare_versions(a, b)``.

All of them are SQL over the registered views, so they plan like any other
query (filters reach the Parquet scans of the stored tables).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapline.plans import history, loads, scenarios
from snapline.sources.schemas import SESSION_KEY, TRACKED

_KEY = ", ".join(SESSION_KEY)
_KEY_TYPES = (
    "sport_discipline STRING, venue_name STRING, region_name STRING, zone_name STRING, cluster_name STRING, "
    "event_day INT, competition_type STRING, date_start DATE, session_id INT, event_type STRING"
)
_FACT_TYPES = (
    f"record_id BIGINT, {_KEY_TYPES}, subvenue_name STRING, start_time STRING, date_end DATE, end_time STRING, "
    "gross_seats INT, seat_kill DECIMAL(5,2), est_pct_ticksold DECIMAL(5,2), net_seats INT, est_sold_seats INT, "
    "workforce INT, unticketed INT, additional_attributes STRING, schedule_version_code STRING, "
    "current_version_code STRING, version_array ARRAY<STRING>, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
    "is_current BOOLEAN"
)


def _new_values_map(new: str, old: str) -> str:
    entries = ", ".join(
        f"CASE WHEN NOT ({new}.{c} <=> {old}.{c}) AND {new}.{c} IS NOT NULL THEN named_struct('k', '{c}', 'v', CAST({new}.{c} AS STRING)) END"
        for c in TRACKED
    )
    return f"map_from_entries(filter(array({entries}), x -> x IS NOT NULL))"


def _values_map(side: str) -> str:
    entries = ", ".join(
        f"CASE WHEN {side}.{c} IS NOT NULL THEN named_struct('k', '{c}', 'v', CAST({side}.{c} AS STRING)) END" for c in TRACKED
    )
    return f"map_from_entries(filter(array({entries}), x -> x IS NOT NULL))"


def _diff_sql(old: str, new: str) -> str:
    on = " AND ".join(f"o.{k} = n.{k}" for k in SESSION_KEY)
    return f"""
SELECT {', '.join(f'coalesce(o.{k}, n.{k}) AS {k}' for k in SESSION_KEY)},
       CASE WHEN o._in AND n._in THEN 'UPDATE' WHEN n._in THEN 'INSERT' ELSE 'DELETE' END AS change_type,
       CASE WHEN o._in AND n._in THEN {_new_values_map('n', 'o')}
            WHEN n._in THEN {_values_map('n')}
            ELSE map_from_entries(filter(array(named_struct('k', 'x', 'v', 'x')), x -> false)) END AS changed_fields
FROM ({old}) o FULL JOIN ({new}) n ON {on}"""


def _latest(condition: str) -> str:
    """Latest revision per session key among the facts meeting ``condition``."""
    return (
        f"SELECT * FROM (SELECT *, true AS _in, row_number() OVER (PARTITION BY {_KEY} ORDER BY valid_from DESC) AS _r "
        f"FROM fct_event_session WHERE {condition}) WHERE _r = 1"
    )


def _pair_map() -> str:
    entries = ", ".join(
        f"CASE WHEN NOT (a.{c} <=> b.{c}) THEN named_struct('k', '{c}', 'v', named_struct('old', CAST(a.{c} AS STRING), 'new', CAST(b.{c} AS STRING))) END"
        for c in TRACKED
    )
    return f"map_from_entries(filter(array({entries}), x -> x IS NOT NULL))"


def register_sql(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the views and functions for ``data_dir``; return their names."""
    loads.scd2_fact_history(spark, data_dir).createOrReplaceTempView("fct_event_session")
    loads.change_log(spark, data_dir).createOrReplaceTempView("event_version_changes")
    loads.register_version(spark, data_dir).createOrReplaceTempView("dim_schedule_version")
    history.current_event_sessions(spark, data_dir).createOrReplaceTempView("vw_current_event_sessions")
    history.event_changes(spark, data_dir).createOrReplaceTempView("vw_event_changes")
    scenarios.event_by_version(spark, data_dir).createOrReplaceTempView("vw_event_by_version")
    statements = [
        """CREATE OR REPLACE TEMPORARY FUNCTION update_version_array(arr ARRAY<STRING>, v STRING) RETURNS ARRAY<STRING>
        RETURN CASE WHEN array_contains(coalesce(arr, CAST(array() AS ARRAY<STRING>)), v) THEN arr
                    ELSE array_append(coalesce(arr, CAST(array() AS ARRAY<STRING>)), v) END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION get_records_for_version(v STRING) RETURNS TABLE ({_FACT_TYPES})
        RETURN SELECT * FROM fct_event_session WHERE is_current AND array_contains(version_array, v)""",
        """CREATE OR REPLACE TEMPORARY FUNCTION get_event_history(venue STRING) RETURNS TABLE (
            schedule_version_code STRING, sport_discipline STRING, session_id INT, date_start DATE, start_time STRING,
            end_time STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN)
        RETURN SELECT schedule_version_code, sport_discipline, session_id, date_start, start_time, end_time,
                      valid_from, valid_to, is_current
               FROM fct_event_session WHERE venue_name = venue
               ORDER BY valid_from, sport_discipline, date_start, session_id""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION get_changes_between_versions(a STRING, b STRING) RETURNS TABLE (
            {_KEY_TYPES}, change_type STRING, changed_fields MAP<STRING, STRING>)
        RETURN {_diff_sql("SELECT *, true AS _in FROM fct_event_session WHERE schedule_version_code = a",
                          "SELECT *, true AS _in FROM fct_event_session WHERE schedule_version_code = b")}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION get_changes_in_date_range(start_day DATE, end_day DATE) RETURNS TABLE (
            {_KEY_TYPES}, change_type STRING, changed_fields MAP<STRING, STRING>)
        RETURN {_diff_sql(
            _latest("valid_from < CAST(start_day AS TIMESTAMP_NTZ)"),
            _latest("valid_from >= CAST(start_day AS TIMESTAMP_NTZ) AND valid_from < CAST(end_day AS TIMESTAMP_NTZ)"))}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION compare_versions(va STRING, vb STRING) RETURNS TABLE (
            {_KEY_TYPES}, change_type STRING, changed_fields MAP<STRING, STRUCT<old: STRING, new: STRING>>)
        RETURN SELECT {', '.join(f'coalesce(a.{k}, b.{k}) AS {k}' for k in SESSION_KEY)},
                      CASE WHEN a.event_id IS NOT NULL AND b.event_id IS NOT NULL THEN 'MODIFIED'
                           WHEN b.event_id IS NOT NULL THEN 'ADDED' ELSE 'REMOVED' END AS change_type,
                      CASE WHEN a.event_id IS NOT NULL AND b.event_id IS NOT NULL THEN {_pair_map()} END AS changed_fields
               FROM (SELECT * FROM vw_event_by_version WHERE is_active AND version_code = va) a
               FULL JOIN (SELECT * FROM vw_event_by_version WHERE is_active AND version_code = vb) b ON a.event_id = b.event_id
               WHERE a.event_id IS NULL OR b.event_id IS NULL OR a.detail_id <> b.detail_id""",
    ]
    for stmt in statements:
        spark.sql(stmt)
    return [
        "fct_event_session",
        "event_version_changes",
        "dim_schedule_version",
        "vw_current_event_sessions",
        "vw_event_changes",
        "vw_event_by_version",
        "update_version_array",
        "get_records_for_version",
        "get_event_history",
        "get_changes_between_versions",
        "get_changes_in_date_range",
        "compare_versions",
    ]

