"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements read the delivered tables registered as views under their
own names. They state results without the load machinery: the fact history,
for instance, follows from which chain versions list a session and whether
its tracked payload differs from the version before, so the whole history
is one window query. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

KEY = "sport_discipline, venue_name, region_name, zone_name, cluster_name, event_day, competition_type, date_start, session_id, event_type"
TRACKED = ["start_time", "date_end", "end_time", "gross_seats", "seat_kill", "est_pct_ticksold", "net_seats", "est_sold_seats", "workforce", "unticketed"]
ROW = (
    "version_code, source_file, " + KEY + ", subvenue_name, " + ", ".join(TRACKED) + ", additional_attributes"
)
REQUIRED = [c.strip() for c in ROW.split(",") if c.strip() != "additional_attributes"]
LIMITS = {
    "sport_discipline": 100,
    "venue_name": 100,
    "subvenue_name": 100,
    "region_name": 100,
    "zone_name": 100,
    "cluster_name": 100,
    "competition_type": 1,
    "event_type": 15,
}


def _issue_rows() -> str:
    parts = [
        f"SELECT *, '{c}' AS column_name, 'Missing value' AS issue FROM clean WHERE {c} IS NULL" for c in REQUIRED + ["received_at"]
    ]
    parts += [f"SELECT *, '{c}', 'Out of range value' FROM clean WHERE {c} < 0" for c in ("net_seats", "est_sold_seats")]
    parts += [f"SELECT *, '{c}', 'Value too long' FROM clean WHERE length({c}) > {n}" for c, n in LIMITS.items()]
    parts.append(
        "SELECT c.*, 'session_key', 'Duplicate key' FROM clean c JOIN dup_keys d ON c.version_code IS NOT DISTINCT FROM d.version_code AND "
        + " AND ".join(f"c.{k} IS NOT DISTINCT FROM d.{k}" for k in KEY.split(", "))
    )
    return "\nUNION ALL\n".join(parts)


# Distinct delivered rows, their discrepancies and the gate.
STAGING_CTE = f"""
WITH clean AS (
  SELECT {ROW}, min(received_at) AS received_at, count(*) AS copies
  FROM schedule_rows GROUP BY ALL
),
dup_keys AS (
  SELECT version_code, {KEY} FROM clean GROUP BY ALL HAVING count(*) > 1
),
issue_rows AS (
{_issue_rows()}
),
gate AS (
  SELECT c.version_code, count(*) AS rows,
         coalesce((SELECT count(*) FROM issue_rows i WHERE i.version_code = c.version_code), 0) AS issues
  FROM clean c GROUP BY c.version_code
),
accepted AS (
  SELECT c.* FROM clean c JOIN gate g USING (version_code) WHERE g.issues = 0
)
"""

INGESTED_ROWS_SQL = STAGING_CTE + f"SELECT {ROW}, received_at, copies FROM clean"

DISCREPANCY_LOG_SQL = STAGING_CTE + f"""
SELECT version_code, {KEY}, net_seats, est_sold_seats, workforce, column_name, issue FROM issue_rows
"""

VERSION_GATE_SQL = STAGING_CTE + """
SELECT version_code, rows, issues, CASE WHEN issues = 0 THEN 'accepted' ELSE 'rejected' END AS status FROM gate
"""

DISCREPANCY_COUNTS_SQL = STAGING_CTE + """
SELECT column_name, issue, count(*) AS count FROM issue_rows GROUP BY ALL ORDER BY count DESC, column_name, issue
"""

FLAGGED_ROWS_SQL = STAGING_CTE + f"""
SELECT version_code, coalesce(sport_discipline, 'Unknown') AS sport_discipline,
       {KEY.replace('sport_discipline, ', '')}, subvenue_name, {', '.join(TRACKED)}, additional_attributes, received_at,
       (SELECT count(*) FROM issue_rows i WHERE {' AND '.join(f'i.{c} IS NOT DISTINCT FROM c.{c}' for c in [x.strip() for x in ROW.split(',')])}) > 0 AS flagged_for_review,
       CAST((SELECT count(*) FROM issue_rows i WHERE {' AND '.join(f'i.{c} IS NOT DISTINCT FROM c.{c}' for c in [x.strip() for x in ROW.split(',')])}) AS INTEGER) AS issues
FROM clean c
"""

PAYLOAD_HASH_SQL = STAGING_CTE + f"""
SELECT version_code, {KEY},
       md5(concat_ws('|', {', '.join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in ['date_start'] + TRACKED)})) AS detail_hash
FROM accepted
"""

# The baseline chain and the validity-interval fact history built from it.
# A revision starts where a key appears after a version without it, or where
# its tracked payload differs from the previous version's; it keeps the
# subvenue and attributes of its first row and collects the versions of its
# presence run up to its last version.
FACT_HISTORY_CTE = STAGING_CTE + f""",
chain AS (
  SELECT v.version_code, v.submitted_at AS t,
         row_number() OVER (ORDER BY v.submitted_at, v.version_code) AS idx
  FROM version_catalog v
  WHERE v.is_baseline AND v.version_code IN (SELECT version_code FROM gate WHERE issues = 0)
),
snap AS (
  SELECT a.*, ch.idx, ch.t FROM accepted a JOIN chain ch USING (version_code)
),
marked AS (
  SELECT s.*,
         lag(idx) OVER w AS prev_idx,
         {', '.join(f'lag({c}) OVER w AS p_{c}' for c in TRACKED)}
  FROM snap s WINDOW w AS (PARTITION BY {KEY} ORDER BY idx)
),
flags AS (
  SELECT *,
         CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1 THEN 1 ELSE 0 END AS new_run,
         CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1 {' '.join(f'OR {c} IS DISTINCT FROM p_{c}' for c in TRACKED)} THEN 1 ELSE 0 END AS new_rev
  FROM marked
),
numbered AS (
  SELECT *,
         sum(new_run) OVER (PARTITION BY {KEY} ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run_no,
         sum(new_rev) OVER (PARTITION BY {KEY} ORDER BY idx ROWS UNBOUNDED PRECEDING) AS rev_no
  FROM flags
),
lineage AS (
  SELECT *, list(version_code) OVER (PARTITION BY {KEY}, run_no ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arr
  FROM numbered
),
revs AS (
  SELECT {KEY}, rev_no,
         first(subvenue_name ORDER BY idx) AS subvenue_name,
         {', '.join(f'first({c} ORDER BY idx) AS {c}' for c in TRACKED)},
         first(additional_attributes ORDER BY idx) AS additional_attributes,
         first(version_code ORDER BY idx) AS schedule_version_code,
         last(version_code ORDER BY idx) AS last_version,
         last(arr ORDER BY idx) AS version_array,
         min(t) AS valid_from,
         max(idx) AS last_idx
  FROM lineage GROUP BY {KEY}, rev_no
),
facts AS (
  SELECT r.{KEY.replace(', ', ', r.')}, r.subvenue_name, {', '.join('r.' + c for c in TRACKED)}, r.additional_attributes,
         r.schedule_version_code,
         CASE WHEN nr.rev_no IS NULL AND nx.version_code IS NOT NULL THEN nx.version_code ELSE r.last_version END AS current_version_code,
         r.version_array,
         r.valid_from,
         CASE WHEN nr.rev_no IS NOT NULL THEN nr.valid_from
              WHEN nx.version_code IS NOT NULL THEN nx.t
              ELSE TIMESTAMP '9999-12-31 23:59:59' END AS valid_to,
         nr.rev_no IS NULL AND nx.version_code IS NULL AS is_current
  FROM revs r
  LEFT JOIN revs nr ON {' AND '.join(f'nr.{k} = r.{k}' for k in KEY.split(', '))} AND nr.rev_no = r.rev_no + 1 AND nr.valid_from = (SELECT t FROM chain WHERE idx = r.last_idx + 1)
  LEFT JOIN chain nx ON nx.idx = r.last_idx + 1
)
"""

FACT_COLUMNS = f"{KEY}, subvenue_name, {', '.join(TRACKED)}, additional_attributes, schedule_version_code, current_version_code, version_array, valid_from, valid_to, is_current"

FACT_HISTORY_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS} FROM facts"

CURRENT_FACTS_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS} FROM facts WHERE is_current"

MULTI_VERSION_FACTS_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS}, CAST(len(version_array) AS INTEGER) AS versions FROM facts WHERE len(version_array) > 1"

FACTS_IN_VERSION_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS} FROM facts WHERE list_contains(version_array, 'BASE-02')"

CURRENT_FACTS_IN_VERSION_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS} FROM facts WHERE is_current AND list_contains(version_array, 'BASE-02')"

TICKETS_BY_DAY_SQL = FACT_HISTORY_CTE + """
SELECT date_start, CAST(sum(est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions FROM facts WHERE is_current GROUP BY ALL
"""

TICKETS_BY_DAY_REGION_SQL = FACT_HISTORY_CTE + """
SELECT date_start, region_name, CAST(sum(est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions FROM facts WHERE is_current GROUP BY ALL
"""

TICKETS_BY_REGION_ZONE_CLUSTER_SQL = FACT_HISTORY_CTE + """
SELECT region_name, zone_name, cluster_name, CAST(sum(est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions FROM facts WHERE is_current GROUP BY ALL
"""

TICKETS_BY_DAY_ZONE_CLUSTER_SQL = FACT_HISTORY_CTE + """
SELECT date_start, region_name, zone_name, cluster_name, CAST(sum(est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions
FROM facts WHERE is_current GROUP BY ALL
"""

VERSION_REGISTER_SQL = FACT_HISTORY_CTE + """
SELECT ch.version_code, trim(v.description) AS version_description, ch.t AS valid_from,
       coalesce(lead(ch.t) OVER (ORDER BY ch.idx), TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM chain ch JOIN version_catalog v USING (version_code)
"""

VERSION_TICKET_TREND_SQL = FACT_HISTORY_CTE + """,
per AS (
  SELECT ch.idx, ch.version_code, f.date_start, CAST(sum(f.est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions
  FROM chain ch JOIN facts f ON f.valid_from <= ch.t AND ch.t < f.valid_to GROUP BY ALL
)
SELECT p.version_code, p.date_start, p.tickets, p.sessions, p.tickets - q.tickets AS change_from_previous
FROM per p LEFT JOIN per q ON q.idx = p.idx - 1 AND q.date_start = p.date_start
"""

LOAD_REPORT_SQL = FACT_HISTORY_CTE + f""",
baseline AS (
  SELECT v.version_code, v.submitted_at, g.issues FROM version_catalog v JOIN gate g USING (version_code) WHERE v.is_baseline
),
cases AS (
  SELECT ch.version_code,
         count(*) FILTER (WHERE f.valid_from = ch.t) AS inserted,
         count(*) FILTER (WHERE f.valid_to = ch.t AND NOT f.is_current AND f.current_version_code <> ch.version_code) AS expired,
         count(*) FILTER (WHERE f.valid_to = ch.t AND f.current_version_code = ch.version_code) AS deleted,
         count(*) FILTER (WHERE f.valid_from < ch.t AND f.valid_to > ch.t) AS unchanged
  FROM chain ch LEFT JOIN facts f ON f.valid_from = ch.t OR f.valid_to = ch.t OR (f.valid_from < ch.t AND f.valid_to > ch.t)
  GROUP BY ch.version_code
)
SELECT b.version_code, CASE WHEN b.issues = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       coalesce(c.inserted, 0) AS inserted, coalesce(c.expired, 0) AS expired,
       coalesce(c.deleted, 0) AS deleted, coalesce(c.unchanged, 0) AS unchanged
FROM baseline b LEFT JOIN cases c USING (version_code)
"""


# -- history, diffs and change logs ------------------------------------------

KEYS = KEY.split(", ")
PAYLOAD = ["date_start"] + TRACKED


def _same_key(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in KEYS)


def _text(expr: str) -> str:
    return f"CAST({expr} AS VARCHAR)"


def _differs(a: str, b: str, cols=TRACKED) -> str:
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols) + ")"


def _map(entries) -> str:
    """A map from ``(name, condition, value)`` entries whose condition holds."""
    items = ", ".join(f"CASE WHEN {cond} THEN {{'k': '{name}', 'v': {val}}} END" for name, cond, val in entries)
    return f"map_from_entries(list_filter([{items}], lambda e: e IS NOT NULL))"


def _diff_map(new: str, old: str, cols=TRACKED, keep_null: bool = False) -> str:
    return _map(
        (c, f"{new}.{c} IS DISTINCT FROM {old}.{c}" + ("" if keep_null else f" AND {new}.{c} IS NOT NULL"), _text(f"{new}.{c}"))
        for c in cols
    )


def _values_map(side: str, cols=TRACKED) -> str:
    return _map((c, f"{side}.{c} IS NOT NULL", _text(f"{side}.{c}")) for c in cols)


def _image(side: str, cols) -> str:
    return "MAP([" + ", ".join(f"'{c}'" for c in cols) + "], [" + ", ".join(_text(f"{side}.{c}") for c in cols) + "])"


EMPTY_MAP = "map_from_entries(list_filter([{'k': 'x', 'v': 'x'}], lambda e: false))"

_SECOND_LOAD = "(SELECT t FROM chain WHERE idx = least(2, (SELECT max(idx) FROM chain)))"

AS_OF_FACTS_SQL = FACT_HISTORY_CTE + f"SELECT {FACT_COLUMNS} FROM facts WHERE valid_from <= {_SECOND_LOAD} AND {_SECOND_LOAD} < valid_to"

TICKETS_BY_DAY_REGION_AS_OF_SQL = FACT_HISTORY_CTE + f"""
SELECT date_start, region_name, CAST(sum(est_sold_seats) AS BIGINT) AS tickets, count(*) AS sessions
FROM facts WHERE valid_from <= {_SECOND_LOAD} AND {_SECOND_LOAD} < valid_to GROUP BY ALL
"""

VENUE_HISTORY_SQL = FACT_HISTORY_CTE + """
SELECT schedule_version_code, sport_discipline, session_id, date_start, start_time, end_time, valid_from, valid_to, is_current
FROM facts WHERE venue_name = 'Harbourside Stadium'
ORDER BY valid_from, sport_discipline, date_start, session_id
"""

CURRENT_SESSIONS_SQL = FACT_HISTORY_CTE + f"SELECT {KEY}, subvenue_name, {', '.join(TRACKED)} FROM facts WHERE is_current"


def _state_at(version: str, alias: str) -> str:
    return f"{alias} AS (SELECT f.* FROM facts f JOIN chain c ON c.version_code = '{version}' AND f.valid_from <= c.t AND c.t < f.valid_to)"


SALES_DELTA_SQL = FACT_HISTORY_CTE + f""", {_state_at('BASE-01', 'a')}, {_state_at('BASE-03', 'b')}
SELECT {', '.join('a.' + k for k in KEYS)}, a.est_sold_seats AS v1_sales, b.est_sold_seats AS v2_sales,
       CAST(b.est_sold_seats - a.est_sold_seats AS INTEGER) AS sales_difference
FROM a JOIN b ON {_same_key('a', 'b')}
"""

REVISION_FLAGS_SQL = FACT_HISTORY_CTE + f""",
revs_n AS (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from) AS rev FROM facts)
SELECT {', '.join('a.' + k for k in KEYS)},
       {', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN 'Changed' ELSE 'Unchanged' END AS {c}_flag" for c in TRACKED)}
FROM revs_n a JOIN revs_n b ON {_same_key('a', 'b')} AND a.rev = 1 AND b.rev = 2
"""


def _diff_sql(old: str, new: str, skip_unchanged: bool) -> str:
    return f"""
SELECT {', '.join(f'coalesce(o.{k}, n.{k}) AS {k}' for k in KEYS)},
       CASE WHEN o.present AND n.present THEN 'UPDATE' WHEN n.present THEN 'INSERT' ELSE 'DELETE' END AS change_type,
       CASE WHEN o.present AND n.present THEN {_diff_map('n', 'o')}
            WHEN n.present THEN {_values_map('n')}
            ELSE {EMPTY_MAP} END AS changed_fields
FROM (SELECT *, true AS present FROM {old}) o FULL JOIN (SELECT *, true AS present FROM {new}) n ON {_same_key('o', 'n')}
{'WHERE NOT (o.present AND n.present) OR ' + _differs('o', 'n') if skip_unchanged else ''}
"""


BORN_CHANGES_SQL = FACT_HISTORY_CTE + """,
a AS (SELECT * FROM facts WHERE schedule_version_code = 'BASE-01'),
b AS (SELECT * FROM facts WHERE schedule_version_code = 'BASE-02')
""" + _diff_sql("a", "b", False)

CHANGES_IN_RANGE_SQL = FACT_HISTORY_CTE + f""",
n_rows AS (SELECT * FROM facts WHERE valid_from >= TIMESTAMP '2031-03-01' AND valid_from < TIMESTAMP '2031-05-01'
           QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from DESC) = 1),
o_rows AS (SELECT * FROM facts WHERE valid_from < TIMESTAMP '2031-03-01'
           QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from DESC) = 1)
""" + _diff_sql("o_rows", "n_rows", False)

SUPERSEDED_LOG_SQL = FACT_HISTORY_CTE + f""",
paired AS (
  SELECT f.*, {', '.join(f'lead({c}) OVER w AS n_{c}' for c in TRACKED)}, lead(valid_from) OVER w AS next_from
  FROM facts f WINDOW w AS (PARTITION BY {KEY} ORDER BY valid_from)
)
SELECT {KEY}, valid_from,
       CASE WHEN next_from IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
       CASE WHEN next_from IS NULL THEN {EMPTY_MAP} ELSE {_map((c, f"n_{c} IS DISTINCT FROM {c} AND n_{c} IS NOT NULL", _text(f"n_{c}")) for c in TRACKED)} END AS changed_fields
FROM paired
WHERE NOT is_current AND (next_from IS NULL OR {' OR '.join(f'n_{c} IS DISTINCT FROM {c}' for c in TRACKED)})
"""

BACKFILLED_LOG_SQL = FACT_HISTORY_CTE + f""",
paired AS (
  SELECT f.*, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in TRACKED)}, lag(valid_from) OVER w AS prev_from
  FROM facts f WINDOW w AS (PARTITION BY {KEY} ORDER BY valid_from)
)
SELECT {KEY}, valid_from, schedule_version_code,
       {_map((c, f"{c} IS DISTINCT FROM p_{c} AND {c} IS NOT NULL", _text(c)) for c in TRACKED)} AS new_values,
       {_map((c, f"{c} IS DISTINCT FROM p_{c} AND p_{c} IS NOT NULL", _text(f"p_{c}")) for c in TRACKED)} AS previous_values
FROM paired WHERE prev_from IS NOT NULL
"""

STAGED_UPDATES_SQL = FACT_HISTORY_CTE + f""",
target AS (SELECT idx FROM chain WHERE version_code = 'BASE-02'),
before AS (SELECT f.* FROM facts f JOIN chain c ON c.idx = (SELECT idx FROM target) - 1 AND f.valid_from <= c.t AND c.t < f.valid_to)
SELECT {', '.join('n.' + k for k in KEYS)},
       {_diff_map('n', 'o')} AS new_values,
       {_diff_map('o', 'n')} AS previous_values
FROM snap n JOIN before o ON {_same_key('n', 'o')}
WHERE n.version_code = 'BASE-02'
"""

# Per load of the chain: the case of every key in the snapshot or current before it.
LOAD_CASES_CTE = FACT_HISTORY_CTE + f""",
cases AS (
  SELECT n.version_code, n.idx, {', '.join('n.' + k for k in KEYS)},
         CASE WHEN p.idx IS NULL THEN 'INSERT' WHEN {_differs('n', 'p')} THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type,
         EXISTS (SELECT 1 FROM snap e WHERE {_same_key('e', 'n')} AND e.idx < n.idx - 1) AS seen_before
  FROM snap n LEFT JOIN snap p ON p.idx = n.idx - 1 AND {_same_key('p', 'n')}
  UNION ALL
  SELECT c.version_code, c.idx, {', '.join('p.' + k for k in KEYS)}, 'DELETE', false
  FROM snap p JOIN chain c ON c.idx = p.idx + 1
  LEFT JOIN snap n ON n.idx = c.idx AND {_same_key('n', 'p')}
  WHERE n.idx IS NULL
)
"""

LOAD_CASES_SQL = LOAD_CASES_CTE + f"SELECT version_code, {KEY}, change_type FROM cases"

MOVED_SESSIONS_SQL = LOAD_CASES_CTE + """,
moving AS (
  SELECT *, count(*) OVER (PARTITION BY version_code, change_type, sport_discipline, competition_type, session_id, event_type) AS alike
  FROM cases WHERE change_type IN ('INSERT', 'DELETE')
)
SELECT n.version_code, n.sport_discipline, n.competition_type, n.session_id, n.event_type,
       o.venue_name AS old_venue_name, o.region_name AS old_region_name, o.zone_name AS old_zone_name,
       o.cluster_name AS old_cluster_name, o.event_day AS old_event_day, o.date_start AS old_date_start,
       n.venue_name AS new_venue_name, n.region_name AS new_region_name, n.zone_name AS new_zone_name,
       n.cluster_name AS new_cluster_name, n.event_day AS new_event_day, n.date_start AS new_date_start,
       CASE WHEN (o.venue_name, o.region_name, o.zone_name, o.cluster_name) = (n.venue_name, n.region_name, n.zone_name, n.cluster_name) THEN 'day'
            WHEN (o.event_day, o.date_start) = (n.event_day, n.date_start) THEN 'venue' ELSE 'both' END AS moved
FROM moving o JOIN moving n
  ON (o.version_code, o.sport_discipline, o.competition_type, o.session_id, o.event_type)
   = (n.version_code, n.sport_discipline, n.competition_type, n.session_id, n.event_type)
WHERE o.change_type = 'DELETE' AND n.change_type = 'INSERT' AND o.alike = 1 AND n.alike = 1
"""

REINTRODUCED_SQL = LOAD_CASES_CTE + f"""
SELECT version_code, {KEY},
       CASE WHEN change_type = 'INSERT' AND seen_before THEN 'REINTRODUCE'
            WHEN change_type = 'INSERT' THEN 'NEW'
            WHEN change_type = 'UPDATE' THEN 'MODIFIED'
            ELSE 'DELETED' END AS change_type
FROM cases WHERE change_type <> 'UNCHANGED'
"""

_MEMBER_KEYS = [
    ("regions", ["region_name"]),
    ("zones", ["zone_name", "region_name"]),
    ("clusters", ["cluster_name", "region_name", "zone_name"]),
    ("venues", ["venue_name", "region_name", "zone_name", "cluster_name"]),
    ("subvenues", ["subvenue_name", "venue_name", "region_name", "zone_name", "cluster_name"]),
    ("sports", ["sport_discipline", "venue_name", "region_name", "zone_name", "cluster_name"]),
    ("calendar", ["event_day", "competition_type", "date_start"]),
]

DIMENSION_COUNTS_SQL = FACT_HISTORY_CTE + ",\nmembers AS (\n" + "\nUNION\n".join(
    f"SELECT idx, '{d}' AS dimension, [{', '.join(_text(c) for c in cols)}] AS member FROM snap" for d, cols in _MEMBER_KEYS
) + f"""
),
dims AS (SELECT DISTINCT dimension FROM members UNION SELECT unnest({[d for d, _ in _MEMBER_KEYS]}))
SELECT c.version_code, d.dimension,
       (SELECT count(*) FROM members p WHERE p.idx = c.idx - 1 AND p.dimension = d.dimension
          AND NOT EXISTS (SELECT 1 FROM members n WHERE n.idx = c.idx AND n.dimension = d.dimension AND n.member = p.member)) AS expired,
       (SELECT count(*) FROM members n WHERE n.idx = c.idx AND n.dimension = d.dimension
          AND NOT EXISTS (SELECT 1 FROM members p WHERE p.idx = c.idx - 1 AND p.dimension = d.dimension AND p.member = n.member)) AS inserted
FROM chain c CROSS JOIN dims d
"""

AUDIT_SQL = LOAD_CASES_CTE + f"""
SELECT {', '.join('x.' + k for k in KEYS)}, x.version_code AS load_version_code, x.change_type,
       CASE WHEN x.change_type = 'INSERT' THEN {sorted(TRACKED)}
            WHEN x.change_type = 'DELETE' THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in TRACKED)}], lambda e: e IS NOT NULL))
       END AS changed_fields,
       c.t AS change_timestamp
FROM cases x JOIN chain c ON c.idx = x.idx
LEFT JOIN snap n ON n.idx = x.idx AND {_same_key('n', 'x')}
LEFT JOIN snap p ON p.idx = x.idx - 1 AND {_same_key('p', 'x')}
WHERE x.change_type <> 'UNCHANGED'
"""

# The in-place model's change log. The upserted row keeps the attributes of
# its insert and the version of its last insert or update.
IN_PLACE_LOG_CTE = FACT_HISTORY_CTE + f""",
runinfo AS (
  SELECT *,
         first_value(additional_attributes) OVER (PARTITION BY {KEY}, run_no ORDER BY idx) AS run_attrs,
         first_value(version_code) OVER (PARTITION BY {KEY}, rev_no ORDER BY idx) AS rev_version
  FROM lineage
),
log AS (
  SELECT {', '.join('n.' + k for k in KEYS)}, 'INSERT' AS change_type, n.version_code AS schedule_version_code,
         n.version_code AS load_version_code, {_image('n', PAYLOAD + ['additional_attributes'])} AS changed_fields,
         CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS previous_values, n.t AS change_timestamp
  FROM runinfo n WHERE n.new_run = 1
  UNION ALL
  SELECT {', '.join('n.' + k for k in KEYS)}, 'UPDATE', p.rev_version, n.version_code,
         {_diff_map('n', 'p', keep_null=True)}, {_diff_map('p', 'n', keep_null=True)}, n.t
  FROM runinfo n JOIN runinfo p ON p.idx = n.idx - 1 AND {_same_key('p', 'n')}
  WHERE n.new_run = 0 AND n.new_rev = 1
  UNION ALL
  SELECT {', '.join('p.' + k for k in KEYS)}, 'DELETE', p.rev_version, c.version_code,
         CAST(NULL AS MAP(VARCHAR, VARCHAR)),
         MAP([{', '.join(f"'{c}'" for c in PAYLOAD + ['additional_attributes'])}], [{', '.join(_text('p.' + c) for c in PAYLOAD)}, p.run_attrs]),
         c.t
  FROM runinfo p JOIN chain c ON c.idx = p.idx + 1
  LEFT JOIN runinfo n ON n.idx = c.idx AND {_same_key('n', 'p')}
  WHERE n.idx IS NULL
)
"""

IN_PLACE_LOG_SQL = IN_PLACE_LOG_CTE + "SELECT * FROM log"

IN_PLACE_LOG_FOR_VERSION_SQL = IN_PLACE_LOG_CTE + "SELECT * FROM log WHERE load_version_code = 'BASE-03'"

IN_PLACE_LOG_WITH_VERSION_SQL = IN_PLACE_LOG_CTE + f"""
SELECT {', '.join('l.' + k for k in KEYS)}, l.change_type, l.load_version_code, l.changed_fields, l.previous_values,
       trim(v.description) AS version_description, c.t AS version_valid_from
FROM log l JOIN chain c ON c.version_code = l.load_version_code JOIN version_catalog v ON v.version_code = l.load_version_code
"""
