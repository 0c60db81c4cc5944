"""Reference SQL (DuckDB dialect) for the legacy migration and its checks.

Each statement reads the legacy tables registered as views under their own
names; the tests compare the jobs of :mod:`snapline.plans.migration` and
:mod:`snapline.plans.checks` with them.
"""

from __future__ import annotations

from snapline.plans.migration import MIGRATION_TIME

LEGACY_EVENT_HASH_SQL = """
SELECT event_id,
       md5(coalesce(CAST(venue_id AS VARCHAR), 'NULL') || '-' || coalesce(CAST(sport_id AS VARCHAR), 'NULL') || '-' ||
           coalesce(CAST(day_id AS VARCHAR), 'NULL') || '-' || CAST(CAST(trunc(session) AS BIGINT) AS VARCHAR) || '-' ||
           comp_id || '-' || event_type_id || '-' || strftime(CAST(datetime_start AS DATE), '%Y-%m-%d')) AS hash_key
FROM legacy_events
"""

VENUE_CAPACITY_SQL = """
SELECT v.venue_id, CAST(sum(s.capacity) AS DECIMAL(21,0)) AS capacity, count(*) AS subvenue_rows
FROM legacy_venues v JOIN legacy_subvenues s ON s.venue_id = v.venue_id
GROUP BY v.venue_id
"""

SPORT_VENUE_PAIRS_SQL = """
WITH held AS (
    SELECT DISTINCT s.sport_discipline, e.venue_id, e.session, e.comp_id, e.event_type_id
    FROM legacy_events e JOIN legacy_sports s ON s.sport_id = e.sport_id
)
SELECT sport_discipline, venue_id, count(*) AS sessions FROM held GROUP BY ALL
"""

_REFERENCES = [
    ("legacy_events", "event_id", "venue_id", "legacy_venues", "venue_id"),
    ("legacy_events", "event_id", "subvenue_id", "legacy_subvenues", "subvenue_id"),
    ("legacy_events", "event_id", "sport_id", "legacy_sports", "sport_id"),
    ("legacy_events", "event_id", "day_id", "legacy_calendar", "day_id"),
    ("legacy_events", "event_id", "region_id", "legacy_regions", "region_id"),
    ("legacy_events", "event_id", "zone_id", "legacy_zones", "zone_id"),
    ("legacy_events", "event_id", "cluster_id", "legacy_clusters", "cluster_id"),
    ("legacy_venues", "venue_id", "region_id", "legacy_regions", "region_id"),
    ("legacy_venues", "venue_id", "zone_id", "legacy_zones", "zone_id"),
    ("legacy_venues", "venue_id", "cluster_id", "legacy_clusters", "cluster_id"),
    ("legacy_subvenues", "subvenue_id", "venue_id", "legacy_venues", "venue_id"),
    ("legacy_zones", "zone_id", "region_id", "legacy_regions", "region_id"),
    ("legacy_clusters", "cluster_id", "region_id", "legacy_regions", "region_id"),
    ("legacy_clusters", "cluster_id", "zone_id", "legacy_zones", "zone_id"),
]

BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {pk} AS row_id, '{c}' AS column_name, {c} AS missing_id FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rid} FROM {ref} WHERE {rid} IS NOT NULL)"
    for t, pk, c, ref, rid in _REFERENCES
)

MIGRATED_EVENTS_SQL = """
SELECT e.event_id, s.sport_discipline, v.venue AS venue_name, r.region AS region_name, z.zone AS zone_name,
       c.cluster AS cluster_name, CAST(d.day AS INTEGER) AS event_day, e.comp_id AS competition_type,
       CAST(e.datetime_start AS DATE) AS date_start, CAST(trunc(e.session) AS INTEGER) AS session_id,
       e.event_type_id AS event_type, coalesce(sv.subvenue, 'Not Applicable') AS subvenue_name,
       strftime(e.datetime_start, '%H:%M:%S') AS start_time, CAST(e.datetime_finish AS DATE) AS date_end,
       strftime(e.datetime_finish, '%H:%M:%S') AS end_time, CAST(e.gross_seats AS INTEGER) AS gross_seats,
       CAST(round(CAST(e.seat_kill AS DECIMAL(20,10)), 2) AS DECIMAL(5,2)) AS seat_kill,
       CAST(e.est_tickets_sold AS DECIMAL(5,2)) AS est_pct_ticksold, CAST(e.net_seats AS INTEGER) AS net_seats,
       CAST(e.sold_seats AS INTEGER) AS est_sold_seats, CAST(e.workforce AS INTEGER) AS workforce,
       CAST(e.unticketed AS INTEGER) AS unticketed
FROM legacy_events e
JOIN legacy_sports s ON s.sport_id = e.sport_id
JOIN legacy_venues v ON v.venue_id = e.venue_id
JOIN legacy_regions r ON r.region_id = e.region_id
JOIN legacy_zones z ON z.zone_id = e.zone_id
JOIN legacy_clusters c ON c.cluster_id = e.cluster_id
JOIN legacy_calendar d ON d.day_id = e.day_id
LEFT JOIN legacy_subvenues sv ON sv.subvenue_id = e.subvenue_id AND sv.venue_id = e.venue_id
WHERE e.event_type_id IN (SELECT event_type_id FROM legacy_event_types)
"""

_VALIDITY = f"TIMESTAMP '{MIGRATION_TIME}' AS valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to, true AS is_current"

MIGRATED_SPORTS_SQL = f"""
SELECT DISTINCT s.sport_discipline, e.venue_id, {_VALIDITY}
FROM legacy_events e JOIN legacy_sports s ON s.sport_id = e.sport_id
"""

MIGRATED_VENUES_SQL = f"""
SELECT v.venue_id, v.venue AS venue_name, v.status_id, v.region_id, v.zone_id, v.cluster_id,
       bool_or(s.subvenue IS NOT NULL) AS has_subvenue, v.lat AS latitude, v.long AS longitude,
       CAST(sum(s.capacity) AS DECIMAL(21,0)) AS capacity, v.geometry, {_VALIDITY}
FROM legacy_venues v JOIN legacy_subvenues s ON s.venue_id = v.venue_id
GROUP BY v.venue_id, v.venue, v.status_id, v.region_id, v.zone_id, v.cluster_id, v.lat, v.long, v.geometry
"""

MIGRATED_GEOGRAPHY_SQL = f"""
SELECT 'region' AS dimension, region_id AS member_id, region AS member_name, region_id, CAST(NULL AS BIGINT) AS zone_id,
       geometry, CAST(area_sqkm AS DECIMAL(20,6)) AS area_sqkm, CAST(length_km AS DECIMAL(20,6)) AS length_km, {_VALIDITY}
FROM legacy_regions
UNION ALL
SELECT 'zone', zone_id, zone, region_id, NULL, geometry, NULL, NULL, {_VALIDITY} FROM legacy_zones
UNION ALL
SELECT 'cluster', cluster_id, cluster, region_id, zone_id, NULL, NULL, NULL, {_VALIDITY} FROM legacy_clusters
"""

COMBINED_GEOMETRY_SQL = """
WITH g AS (
  SELECT venue_id, list_sort(list_distinct(list(geometry) FILTER (WHERE geometry IS NOT NULL))) AS vals FROM legacy_venues GROUP BY venue_id
)
SELECT venue_id,
       CASE WHEN len(vals) = 0 THEN NULL
            WHEN len(vals) = 1 THEN vals[1]
            ELSE 'SRID=4326;GEOMETRYCOLLECTION(' ||
                 array_to_string(list_sort(list_transform(vals, lambda x: regexp_replace(x, '^SRID=4326;', ''))), ', ') || ')'
       END AS geometry
FROM g
"""

INVERTED_LEGACY_RANGES_SQL = """
SELECT 'legacy_events' AS source, CAST(event_id AS VARCHAR) AS row_key, datetime_start AS start_value, datetime_finish AS end_value
FROM legacy_events WHERE datetime_finish < datetime_start
"""

UNTICKETED_ESTIMATES_SQL = """
SELECT sport_id, region_id, day_id, min(datetime_start) AS start, max(datetime_finish) AS finish,
       min(unticketed) AS low_attendance, CAST(round(avg(unticketed)) AS BIGINT) AS medium_attendance,
       max(unticketed) AS high_attendance, count(*) AS sessions
FROM legacy_events WHERE unticketed IS NOT NULL
GROUP BY sport_id, region_id, day_id
"""

MIGRATED_UNTICKETED_SQL = f"""
WITH est AS ({UNTICKETED_ESTIMATES_SQL})
SELECT e.sport_id, s.sport_discipline, e.region_id, r.region AS region_name, e.day_id, e.start, e.finish,
       e.low_attendance, e.medium_attendance, e.high_attendance, e.sessions, {_VALIDITY}
FROM est e LEFT JOIN legacy_sports s ON s.sport_id = e.sport_id LEFT JOIN legacy_regions r ON r.region_id = e.region_id
"""

MIGRATED_FACILITIES_SQL = f"""
WITH newest AS (
  SELECT f.version_code FROM facility_staging f LEFT JOIN version_catalog c ON c.version_code = f.version_code
  ORDER BY c.submitted_at DESC NULLS LAST, f.version_code DESC LIMIT 1
), found AS (
  SELECT nc_fac_name, nc_fac_code, coalesce(details, '') AS filled, min(details) AS details, status_id, region_id,
         latitude, longitude, bool_or(version_code = (SELECT version_code FROM newest)) AS is_current
  FROM facility_staging GROUP BY nc_fac_name, nc_fac_code, filled, status_id, region_id, latitude, longitude
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY nc_fac_name NULLS FIRST, nc_fac_code NULLS FIRST, filled, status_id NULLS FIRST,
                               region_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS n
  FROM found
)
SELECT n + CAST(n >= 99 AS INT) AS nc_fac_id, nc_fac_name, nc_fac_code, details, status_id, region_id, latitude, longitude,
       'SRID=4326;POINT(' || longitude || ' ' || latitude || ')' AS geometry,
       CASE WHEN is_current THEN TIMESTAMP '{MIGRATION_TIME}' END AS valid_from,
       CASE WHEN is_current THEN TIMESTAMP '9999-12-31 23:59:59'
            ELSE TIMESTAMP '{MIGRATION_TIME}' - INTERVAL 1 MICROSECOND END AS valid_to, is_current
FROM numbered
"""

MIGRATED_FACILITIES_UNTICKETED_SQL = f"""
SELECT 'facility' AS dimension, * FROM ({MIGRATED_FACILITIES_SQL})
UNION ALL BY NAME
SELECT 'unticketed' AS dimension, * FROM ({MIGRATED_UNTICKETED_SQL})
"""
