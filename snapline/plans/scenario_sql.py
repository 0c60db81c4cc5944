"""Reference SQL (DuckDB dialect) for the catalogue, scenario and fact-model variants.

Built on the staging and chain statements of
:mod:`snapline.plans.reference_sql`; the tests compare the jobs of
:mod:`snapline.plans.intake`, :mod:`snapline.plans.scenarios`,
:mod:`snapline.plans.loads` and :mod:`snapline.plans.checks` with them.
"""

from __future__ import annotations

from snapline.plans.reference_sql import (
    FACT_HISTORY_CTE,
    KEY,
    KEYS,
    STAGING_CTE,
    TRACKED,
    _same_key,
    _text,
)

SNAPSHOT_COPIES_SQL = STAGING_CTE + f"""
SELECT v.scenario_code, v.version_number, a.version_code, {', '.join('a.' + k for k in KEYS)}, a.subvenue_name,
       {', '.join('a.' + c for c in TRACKED)}, a.additional_attributes, v.submitted_at AS created_at, v.submitted_by AS created_by
FROM accepted a JOIN version_catalog v USING (version_code)
"""

_PAIR_MAP = "map_from_entries(list_filter([" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN {{'k': '{c}', 'v': {{'old': {_text('a.' + c)}, 'new': {_text('b.' + c)}}}}} END"
    for c in TRACKED
) + "], lambda e: e IS NOT NULL))"

SCENARIO_DIFF_SQL = STAGING_CTE + f""",
a AS (SELECT *, true AS present FROM accepted WHERE version_code = 'BASE-01'),
b AS (SELECT *, true AS present FROM accepted WHERE version_code = 'HEAT-01')
SELECT {', '.join(f'coalesce(a.{k}, b.{k}) AS {k}' for k in KEYS)},
       CASE WHEN a.present AND b.present THEN 'MODIFIED' WHEN b.present THEN 'ADDED' ELSE 'REMOVED' END AS change_type,
       CASE WHEN a.present AND b.present THEN {_PAIR_MAP} END AS changed_fields
FROM a FULL JOIN b ON {_same_key('a', 'b')}
WHERE NOT (a.present AND b.present) OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in TRACKED)}
"""

_VALUES = ["subvenue_name", *TRACKED, "additional_attributes"]

# The newest baseline version (n) with the changes that HEAT-01 (s) made to the one before it (b).
REBASED_SCHEDULE_SQL = FACT_HISTORY_CTE + f""",
s AS (SELECT * FROM accepted WHERE version_code = 'HEAT-01'),
n AS (SELECT * FROM accepted WHERE version_code = (SELECT max_by(version_code, idx) FROM chain)),
b AS (SELECT * FROM accepted WHERE version_code = (
  SELECT max_by(version_code, idx) FROM chain WHERE t < (SELECT submitted_at FROM version_catalog WHERE version_code = 'HEAT-01')
)),
k AS (SELECT {KEY} FROM s UNION SELECT {KEY} FROM n)
SELECT {', '.join('k.' + c for c in KEYS)},
       {', '.join(f"""CASE WHEN n.version_code IS NULL THEN s.{c} WHEN s.version_code IS NULL THEN n.{c}
            WHEN b.version_code IS NULL OR s.{c} IS DISTINCT FROM b.{c} THEN s.{c} ELSE n.{c} END AS {c}""" for c in _VALUES)},
       CASE WHEN s.version_code IS NOT NULL AND n.version_code IS NOT NULL THEN list_filter([{', '.join(
           f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} AND (b.version_code IS NULL OR (s.{c} IS DISTINCT FROM b.{c} AND n.{c} IS DISTINCT FROM b.{c})) THEN '{c}' END"
           for c in sorted(_VALUES))}], lambda e: e IS NOT NULL)
            WHEN b.version_code IS NOT NULL THEN ['session'] ELSE [] END AS conflicts
FROM k LEFT JOIN s ON {_same_key('k', 's')} LEFT JOIN n ON {_same_key('k', 'n')} LEFT JOIN b ON {_same_key('k', 'b')}
WHERE EXISTS (SELECT 1 FROM s)
  AND ((s.version_code IS NOT NULL AND n.version_code IS NOT NULL) OR b.version_code IS NULL
       OR {' OR '.join(f'coalesce(s.{c}, n.{c}) IS DISTINCT FROM b.{c}' for c in _VALUES)})
"""

_MEMBERS = [
    ("region", ["region_name"]),
    ("zone", ["zone_name", "region_name"]),
    ("cluster", ["cluster_name", "region_name", "zone_name"]),
    ("venue", ["venue_name", "region_name", "zone_name", "cluster_name"]),
    ("subvenue", ["subvenue_name", "venue_name", "region_name", "zone_name", "cluster_name"]),
    ("sport", ["sport_discipline", "venue_name", "region_name", "zone_name", "cluster_name"]),
    ("day", ["event_day", "competition_type", "date_start"]),
]

MEMBERS_PER_VERSION_SQL = STAGING_CTE + "\nUNION\n".join(
    f"SELECT version_code, '{d}' AS dimension, concat_ws(' / ', {', '.join(_text(c) for c in cols)}) AS member FROM accepted"
    for d, cols in _MEMBERS
)

CATALOG_COUNTS_SQL = STAGING_CTE + """
SELECT v.scenario_code, v.scenario_name, v.version_number, v.version_code, coalesce(v.status, 'DRAFT') AS status,
       v.is_baseline, v.priority,
       (SELECT count(*) FROM clean c WHERE c.version_code = v.version_code) AS rows_delivered,
       count(*) OVER (PARTITION BY v.scenario_code, v.version_number) > 1 AS duplicate_number
FROM version_catalog v
"""

LATEST_DELIVERED_VERSION_SQL = STAGING_CTE + """
SELECT scenario_code, arg_max(version_code, (submitted_at, version_number)) AS version_code, max(submitted_at) AS submitted_at
FROM version_catalog WHERE version_code IN (SELECT version_code FROM clean)
GROUP BY scenario_code
"""


def _key_text(cols) -> str:
    return "concat_ws(' | ', " + ", ".join(f"coalesce({_text(c)}, 'NULL')" for c in cols) + ")"


REPEATED_KEYS_SQL = FACT_HISTORY_CTE + f"""
SELECT 'staging_session_key' AS check_name, {_key_text(['version_code'] + KEYS)} AS key_value, count(*) AS occurrences
FROM clean GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact_current_key', {_key_text(KEYS)}, count(*) FROM facts WHERE is_current GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'catalog_version_code', {_key_text(['version_code'])}, count(*) FROM version_catalog GROUP BY ALL HAVING count(*) > 1
"""

# Validity intervals where a delete also appends the deleting version.
TAGGED_FACT_HISTORY_SQL = FACT_HISTORY_CTE + f"""
SELECT {KEY}, subvenue_name, {', '.join(TRACKED)}, additional_attributes, schedule_version_code, current_version_code,
       CASE WHEN NOT is_current AND current_version_code <> last_seen THEN list_append(version_array, current_version_code)
            ELSE version_array END AS version_array,
       valid_from, valid_to, is_current
FROM (SELECT f.*, f.version_array[len(f.version_array)] AS last_seen FROM facts f)
"""

# One row per presence run of a key: the in-place model overwrites changes
# and keeps the row when the key disappears.
IN_PLACE_ROWS_SQL = FACT_HISTORY_CTE + f""",
runs AS (
  SELECT {KEY}, run_no,
         first(subvenue_name ORDER BY idx) AS subvenue_name,
         {', '.join(f'last({c} ORDER BY idx) AS {c}' for c in TRACKED)},
         first(additional_attributes ORDER BY idx) AS additional_attributes,
         list(version_code ORDER BY idx) FILTER (WHERE new_rev = 1) AS changed_in,
         last(version_code ORDER BY idx) FILTER (WHERE new_rev = 1) AS last_change,
         last(t ORDER BY idx) FILTER (WHERE new_rev = 1) AS last_change_t,
         max(idx) AS last_idx
  FROM lineage GROUP BY {KEY}, run_no
)
SELECT {', '.join('r.' + k for k in KEYS)}, r.subvenue_name, {', '.join('r.' + c for c in TRACKED)}, r.additional_attributes,
       r.last_change AS schedule_version_code,
       coalesce(nx.version_code, r.last_change) AS current_version_code,
       CASE WHEN nx.version_code IS NULL THEN r.changed_in ELSE list_append(r.changed_in, nx.version_code) END AS version_array,
       r.last_change_t AS valid_from,
       coalesce(nx.t, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       nx.version_code IS NULL AS is_current
FROM runs r LEFT JOIN chain nx ON nx.idx = r.last_idx + 1
"""


# -- dimension histories (ids are not fixed, so they are left out) -----------

DIMENSION_KEYS = {
    "regions": ["region_name"],
    "zones": ["zone_name", "region_name"],
    "clusters": ["cluster_name", "region_name", "zone_name"],
    "venues": ["venue_name", "region_name", "zone_name", "cluster_name"],
    "subvenues": ["subvenue_name", "venue_name", "region_name", "zone_name", "cluster_name"],
    "sports": ["sport_discipline", "venue_name", "region_name", "zone_name", "cluster_name"],
    "calendar": ["event_day", "competition_type", "date_start"],
}


def dimension_history_sql(dimension: str) -> str:
    """Members of one dimension as validity intervals: one row per presence run.

    A member is current after a load exactly when that load's snapshot names
    it, so each run of consecutive chain versions naming it is one row, valid
    from the run's first load until one microsecond before the load after it.
    """
    cols = DIMENSION_KEYS[dimension]
    named = ", ".join(cols)
    return FACT_HISTORY_CTE + f""",
present AS (SELECT DISTINCT idx, {named} FROM snap),
runs AS (
  SELECT *, idx - row_number() OVER (PARTITION BY {named} ORDER BY idx) AS run FROM present
),
spans AS (SELECT {named}, min(idx) AS first_idx, max(idx) AS last_idx FROM runs GROUP BY {named}, run)
SELECT {named}, a.t AS valid_from,
       coalesce(b.t - INTERVAL 1 MICROSECOND, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       b.t IS NULL AS is_current
FROM spans s JOIN chain a ON a.idx = s.first_idx LEFT JOIN chain b ON b.idx = s.last_idx + 1
"""


# One row per venue name: attributes and validity of its last activation.
REACTIVATED_VENUES_SQL = FACT_HISTORY_CTE + """,
present AS (
  SELECT idx, venue_name, min((region_name, zone_name, cluster_name)) AS p FROM snap GROUP BY idx, venue_name
),
runs AS (SELECT *, idx - row_number() OVER (PARTITION BY venue_name ORDER BY idx) AS run FROM present),
last_run AS (
  SELECT venue_name, min(idx) AS first_idx, max(idx) AS last_idx, arg_min(p, idx) AS p
  FROM runs GROUP BY venue_name, run
  QUALIFY row_number() OVER (PARTITION BY venue_name ORDER BY min(idx) DESC) = 1
)
SELECT r.venue_name, r.p[1] AS region_name, r.p[2] AS zone_name, r.p[3] AS cluster_name, a.t AS valid_from,
       coalesce(b.t, TIMESTAMP '9999-12-31 23:59:59') AS valid_to, b.t IS NULL AS is_current
FROM last_run r JOIN chain a ON a.idx = r.first_idx LEFT JOIN chain b ON b.idx = r.last_idx + 1
"""

# One row per (event_day, competition_type): its date and the time it was last
# inserted, revived or re-dated, and when it was deactivated.
UPSERTED_CALENDAR_SQL = FACT_HISTORY_CTE + """,
present AS (SELECT idx, event_day, competition_type, min(date_start) AS d FROM snap GROUP BY ALL),
day_marks AS (
  SELECT *, lag(idx) OVER w AS prev_idx, lag(d) OVER w AS prev_d
  FROM present WINDOW w AS (PARTITION BY event_day, competition_type ORDER BY idx)
),
touched AS (
  SELECT event_day, competition_type, max(idx) FILTER (WHERE prev_idx IS NULL OR prev_idx <> idx - 1 OR d <> prev_d) AS touch_idx,
         max(idx) AS last_idx, arg_max(d, idx) AS d
  FROM day_marks GROUP BY ALL
)
SELECT x.event_day, x.competition_type, x.d AS actual_date, x.d AS model_date, dayname(x.d) AS day_of_week,
       a.t AS valid_from, coalesce(b.t, TIMESTAMP '9999-12-31 23:59:59') AS valid_to, b.t IS NULL AS is_current
FROM touched x JOIN chain a ON a.idx = x.touch_idx LEFT JOIN chain b ON b.idx = x.last_idx + 1
"""

BRIDGED_ROWS_SQL = STAGING_CTE + f"""
SELECT a.version_code, v.scenario_code, v.version_number, {', '.join('a.' + k for k in KEYS)}, {', '.join('a.' + c for c in TRACKED)},
       first(b.additional_attributes ORDER BY w.submitted_at, b.version_code) AS additional_attributes, true AS is_active
FROM accepted a JOIN version_catalog v USING (version_code)
JOIN accepted b ON {_same_key('a', 'b')} AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in TRACKED)}
JOIN version_catalog w ON w.version_code = b.version_code
GROUP BY ALL
"""

EVENTS_BY_VERSION_SQL = STAGING_CTE + f"""
SELECT v.scenario_code, v.scenario_name, a.version_code, v.version_number, v.status, v.submitted_at,
       {', '.join('a.' + k for k in KEYS)}, {', '.join('a.' + c for c in TRACKED)}, true AS is_active
FROM accepted a JOIN version_catalog v USING (version_code)
"""

# BASE-01 reloaded from the next accepted version of its scenario.
RELOADED_BRIDGE_SQL = STAGING_CTE + f""",
nxt AS (
  SELECT v.version_code FROM version_catalog v JOIN version_catalog b ON b.version_code = 'BASE-01'
  WHERE v.scenario_code = b.scenario_code AND v.submitted_at > b.submitted_at
    AND v.version_code IN (SELECT version_code FROM accepted)
  ORDER BY v.submitted_at, v.version_code LIMIT 1
),
s AS (SELECT * FROM accepted WHERE version_code = (SELECT version_code FROM nxt)),
o AS (SELECT * FROM accepted WHERE version_code = 'BASE-01')
SELECT 'BASE-01' AS version_code, {', '.join('s.' + k for k in KEYS)}, {', '.join('s.' + c for c in TRACKED)}, true AS is_active FROM s
UNION ALL
SELECT 'BASE-01', {', '.join('o.' + k for k in KEYS)}, {', '.join('o.' + c for c in TRACKED)}, false
FROM o WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_same_key('s', 'o')})
"""
