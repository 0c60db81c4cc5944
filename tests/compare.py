"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

VIEWS = [
    "schedule_rows",
    "version_catalog",
    "legacy_events",
    "legacy_venues",
    "legacy_subvenues",
    "legacy_regions",
    "legacy_zones",
    "legacy_clusters",
    "legacy_sports",
    "legacy_event_types",
    "legacy_calendar",
    "facility_staging",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1)) if v == v.to_integral_value() and v.as_tuple().exponent >= 0 else v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql, drop=()):
    cols, got = spark_rows(df, drop)
    want = sql_rows(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]} ({sum(got.values())} vs {sum(want.values())})"
