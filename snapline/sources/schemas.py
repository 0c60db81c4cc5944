"""Declared schemas of the input and stored tables.

Tables are always read with these schemas: nothing is inferred, so a file that
drifts from its declared types fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns that identify a session within one snapshot.
SESSION_KEY = [
    "sport_discipline",
    "venue_name",
    "region_name",
    "zone_name",
    "cluster_name",
    "event_day",
    "competition_type",
    "date_start",
    "session_id",
    "event_type",
]

# The ten payload columns whose change makes a new revision of a session.
TRACKED = [
    "start_time",
    "date_end",
    "end_time",
    "gross_seats",
    "seat_kill",
    "est_pct_ticksold",
    "net_seats",
    "est_sold_seats",
    "workforce",
    "unticketed",
]

# Fields of the detail hash: the session's date followed by the tracked payload.
DETAIL_FIELDS = ["date_start"] + TRACKED

# Session columns carried into the facts besides key and payload.
CARRIED = ["subvenue_name", "additional_attributes"]

OPEN_END = "9999-12-31 23:59:59"
NOT_APPLICABLE = "Not Applicable"
SENTINEL_ID = 99

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_DEC52 = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEDULE_ROWS = _struct(
    ("version_code", _S),
    ("source_file", _S),
    ("sport_discipline", _S),
    ("venue_name", _S),
    ("subvenue_name", _S),
    ("region_name", _S),
    ("zone_name", _S),
    ("cluster_name", _S),
    ("event_day", _I),
    ("session_id", _I),
    ("date_start", _D),
    ("start_time", _S),
    ("date_end", _D),
    ("end_time", _S),
    ("competition_type", _S),
    ("event_type", _S),
    ("gross_seats", _I),
    ("seat_kill", _DEC52),
    ("est_pct_ticksold", _DEC52),
    ("net_seats", _I),
    ("est_sold_seats", _I),
    ("workforce", _I),
    ("unticketed", _I),
    ("additional_attributes", _S),
    ("received_at", _TS),
)

# Output column order of a delivered planner row.
DELIVERED_COLUMNS = (
    ["version_code", "source_file"]
    + SESSION_KEY
    + ["subvenue_name"]
    + TRACKED
    + ["additional_attributes", "received_at"]
)

VERSION_CATALOG = _struct(
    ("version_code", _S),
    ("scenario_code", _S),
    ("scenario_name", _S),
    ("version_number", _I),
    ("status", _S),
    ("is_baseline", _B),
    ("priority", _I),
    ("description", _S),
    ("submitted_at", _TS),
    ("submitted_by", _S),
)

LEGACY_EVENTS = _struct(
    ("event_id", _L),
    ("venue_id", _L),
    ("subvenue_id", _L),
    ("region_id", _L),
    ("cluster_id", _L),
    ("zone_id", _L),
    ("sport_id", _L),
    ("day_id", _L),
    ("event_type_id", _S),
    ("comp_id", _S),
    ("session", T.DoubleType()),
    ("seat_kill", T.DoubleType()),
    ("datetime_start", _TS),
    ("datetime_finish", _TS),
    ("gross_seats", _L),
    ("net_seats", _L),
    ("sold_seats", _L),
    ("workforce", _L),
    ("unticketed", _L),
    ("est_tickets_sold", _DEC52),
    ("update_timestamp", _TS),
)

LEGACY_VENUES = _struct(
    ("venue_id", _L),
    ("status_id", _L),
    ("region_id", _L),
    ("cluster_id", _L),
    ("zone_id", _L),
    ("venue", _S),
    ("geometry", _S),
    ("ga", T.DoubleType()),
    ("lat", T.DecimalType(21, 4)),
    ("long", T.DecimalType(21, 4)),
    ("mv_id", _L),
    ("update_timestamp", _TS),
)

LEGACY_SUBVENUES = _struct(
    ("subvenue_id", _L),
    ("venue_id", _L),
    ("subvenue", _S),
    ("capacity", T.DecimalType(11, 0)),
    ("update_timestamp", _TS),
)

LEGACY_REGIONS = _struct(
    ("region_id", _L),
    ("region", _S),
    ("geometry", _S),
    ("area_sqkm", T.DecimalType(22, 6)),
    ("length_km", T.DecimalType(22, 6)),
    ("update_timestamp", _TS),
)

LEGACY_ZONES = _struct(
    ("zone_id", _L),
    ("region_id", _L),
    ("zone", _S),
    ("geometry", _S),
    ("ga", T.DecimalType(5, 0)),
    ("update_timestamp", _TS),
)

LEGACY_CLUSTERS = _struct(
    ("cluster_id", _L),
    ("region_id", _L),
    ("zone_id", _L),
    ("cluster", _S),
    ("update_timestamp", _TS),
)

LEGACY_SPORTS = _struct(
    ("sport_id", _L),
    ("sport_discipline", _S),
    ("update_timestamp", _TS),
)

LEGACY_EVENT_TYPES = _struct(
    ("event_type_id", _S),
    ("event_type", _S),
)

LEGACY_CALENDAR = _struct(
    ("day_id", _L),
    ("day", T.DecimalType(7, 0)),
    ("model_date", _D),
    ("date", _D),
    ("day_of_week", _S),
    ("comp_id", _S),
    ("update_timestamp", _TS),
)

TABLES: dict[str, T.StructType] = {
    "schedule_rows": SCHEDULE_ROWS,
    "version_catalog": VERSION_CATALOG,
    "legacy_events": LEGACY_EVENTS,
    "legacy_venues": LEGACY_VENUES,
    "legacy_subvenues": LEGACY_SUBVENUES,
    "legacy_regions": LEGACY_REGIONS,
    "legacy_zones": LEGACY_ZONES,
    "legacy_clusters": LEGACY_CLUSTERS,
    "legacy_sports": LEGACY_SPORTS,
    "legacy_event_types": LEGACY_EVENT_TYPES,
    "legacy_calendar": LEGACY_CALENDAR,
}

# Stored session facts: the public columns plus the bookkeeping of the load
# that wrote the row (hash_key for matching, change_type and changed_fields of
# that load).
FACT_COLUMNS = (
    ["record_id"]
    + SESSION_KEY
    + ["subvenue_name"]
    + TRACKED
    + [
        "additional_attributes",
        "schedule_version_code",
        "current_version_code",
        "version_array",
        "valid_from",
        "valid_to",
        "is_current",
    ]
)

_SCHEDULE_TYPES = {f.name: f.dataType for f in SCHEDULE_ROWS.fields}


def column_type(name: str) -> T.DataType:
    """Type of a schedule column, or of a fact bookkeeping column."""
    extra = {
        "record_id": _L,
        "schedule_version_code": _S,
        "current_version_code": _S,
        "version_array": T.ArrayType(_S, True),
        "valid_from": _TS,
        "valid_to": _TS,
        "is_current": _B,
        "hash_key": _S,
        "change_type": _S,
        "changed_fields": T.ArrayType(_S, True),
    }
    return _SCHEDULE_TYPES.get(name) or extra[name]


FACT_STORE = T.StructType(
    [T.StructField(c, column_type(c), True) for c in FACT_COLUMNS if c != "is_current"]
    + [
        T.StructField("hash_key", _S, True),
        T.StructField("change_type", _S, True),
        T.StructField("changed_fields", T.ArrayType(_S, True), True),
    ]
)
