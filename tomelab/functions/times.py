"""Parsing review times: 'Sat Oct 07 00:00:00 -0700 2017' or ISO text, bad values to NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weekday name is skipped (it is not checked against the date); the rest must parse.
REVIEW_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# ISO text carries no offset; it is read as UTC whatever the session time zone is.
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss Z"
# A leading three-letter weekday name and one space.
WEEKDAY_PREFIX = r"^\p{L}{3} "


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_weekday_time(col: str | Column) -> Column:
    """Instant of 'EEE MMM dd HH:mm:ss Z yyyy' text (offset applied), else NULL."""
    c = _col(col)
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit(REVIEW_TIME_PATTERN))
    return F.when(c.rlike(WEEKDAY_PREFIX), parsed)


def parse_review_time(col: str | Column) -> Column:
    """Instant of a review time string (offset applied; ISO text taken as UTC), else NULL."""
    c = _col(col)
    return F.coalesce(
        parse_weekday_time(c),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(ISO_TIME_PATTERN)),
    )


def parses_as_review_time(col: str | Column) -> Column:
    """True when the text parses with the weekday-led review time pattern."""
    return F.coalesce(parse_weekday_time(col).isNotNull(), F.lit(False))


# DuckDB form of the same parse, for tests.
REVIEW_TIME_SQL = (
    "coalesce(CASE WHEN regexp_matches({c}, '^[A-Za-z]{{3}} ') THEN "
    "try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y')::TIMESTAMP END, "
    "try_strptime({c}, '%Y-%m-%dT%H:%M:%S'))"
)
