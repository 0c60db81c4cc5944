"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapline.sources.schemas import OPEN_END


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- hashes -----------------------------------------------------------------


def key_hash(parts: Sequence[str | Column], sep: str = "-", null_token_parts: Sequence[int] = ()) -> Column:
    """Lower-case hex MD5 of ``parts`` rendered as text and joined by ``sep``.

    Parts at the positions in ``null_token_parts`` render NULL as ``'NULL'``;
    a NULL in any other part makes the whole hash NULL (``concat`` semantics,
    not ``concat_ws``, which would skip it).
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        text = col_or(p).cast("string")
        if i in null_token_parts:
            text = F.coalesce(text, F.lit("NULL"))
        if i:
            pieces.append(F.lit(sep))
        pieces.append(text)
    return F.md5(F.concat(*pieces))


def business_key_hash(
    venue_id: str | Column,
    sport_id: str | Column,
    day_id: str | Column,
    session: str | Column,
    competition_type: str | Column,
    event_type: str | Column,
    event_date: str | Column,
) -> Column:
    """Identity hash of an id-keyed session.

    ``venue-sport-day-session-competition_type-event_type-date``; the three
    dimension ids render NULL as 'NULL', any other NULL gives a NULL hash.
    """
    return key_hash(
        [
            venue_id,
            sport_id,
            day_id,
            col_or(session).cast("bigint"),
            competition_type,
            event_type,
            F.date_format(col_or(event_date), "yyyy-MM-dd"),
        ],
        sep="-",
        null_token_parts=(0, 1, 2),
    )


def detail_hash(fields: Sequence[str], sep: str = "|") -> Column:
    """MD5 of the payload fields as text joined by ``sep``; NULL is ''.

    Dates render as yyyy-MM-dd and decimals keep their scale (0.10).
    """
    return F.md5(F.concat_ws(sep, *[F.coalesce(field_text(f), F.lit("")) for f in fields]))


def row_key(cols: Sequence[str]) -> Column:
    """Exact, separator-free identity of a tuple of columns (for matching).

    JSON of a struct names every field, so values containing any separator
    cannot collide; NULL fields are written explicitly.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}))


# -- text rendering ---------------------------------------------------------


def field_text(c: str | Column) -> Column:
    """Value as text: dates yyyy-MM-dd, decimals with their scale, integers plain."""
    return col_or(c).cast("string")


def joined_text(cols: Sequence[str], sep: str = " | ", null_text: str = "NULL") -> Column:
    """Values as text joined by ``sep`` with NULL written as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(field_text(c), F.lit(null_text)) for c in cols])


def day_name(c: str | Column) -> Column:
    """English day name of a date ('Monday'), not padded."""
    return F.date_format(col_or(c), "EEEE")


def make_point(longitude: str | Column, latitude: str | Column, srid: int = 4326) -> Column:
    """EWKT point ``SRID=<srid>;POINT(lon lat)``; NULL when a coordinate is NULL."""
    return F.concat(
        F.lit(f"SRID={srid};POINT("),
        col_or(longitude).cast("string"),
        F.lit(" "),
        col_or(latitude).cast("string"),
        F.lit(")"),
    )


# -- validity ---------------------------------------------------------------


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def ts(value) -> Column:
    """A load time as a ``timestamp_ntz`` literal."""
    return F.lit(value).cast("timestamp_ntz")


def just_before(value) -> Column:
    """One microsecond before a load time (dimension expiry)."""
    return ts(value) - F.expr("INTERVAL 1 MICROSECOND")


# -- comparisons and arrays -------------------------------------------------


def differs(left: str | Column, right: str | Column) -> Column:
    """NULL-safe inequality (``IS DISTINCT FROM``)."""
    return ~col_or(left).eqNullSafe(col_or(right))


def version_array_add(arr: str | Column, version: str | Column) -> Column:
    """Append ``version`` unless present; a NULL array counts as empty."""
    a = F.coalesce(col_or(arr), F.array().cast("array<string>"))
    v = col_or(version)
    return F.when(F.array_contains(a, v), a).otherwise(F.array_append(a, v))
