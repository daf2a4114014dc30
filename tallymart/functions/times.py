"""Helpers for UTC record timestamps and Tokyo business dates."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.text import as_column

# Tokyo has no daylight saving time, so a business day always starts at 15:00 UTC.
TOKYO_HOURS_AHEAD = 9

# Match only the agreed format; Spark's cast also accepts bare dates, fractional seconds and zones.
_TIME_LAYOUT = (
    r"^\p{IsWhite_Space}*+"
    r"((?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)"
    r"\p{IsWhite_Space}*+\z"
)
# Format variants in other exports: slashes, a T separator, fractional seconds and a UTC offset.
_FOREIGN_LAYOUT = (
    r"^\p{IsWhite_Space}*+"
    r"(\d{4})([-/])(\d\d?)\2(\d\d?)[ T](\d\d?:\d\d?:\d\d?)(?:\.\d++)?"
    r"(?:Z|([-+](?:(?:0\d|1[0-3]):[0-5]\d|14:00)))?"
    r"\p{IsWhite_Space}*+\z"
)


def parse_time(column: Column | str) -> Column:
    """Read ``2024-03-09 07:05:00``, padded or with one-digit fields; anything else is null."""
    text = F.regexp_extract(column, _TIME_LAYOUT, 1)
    return F.nullif(text, F.lit("")).try_cast("timestamp_ntz")


def repair_time(column: Column | str) -> Column:
    """Parse a timestamp to UTC, also accepting variants like ``2024/03/09T07:05:00.25+09:00``.

    Fractional seconds are truncated. Other formats and results outside years 1 to 9999 become null.
    """
    local_time = parse_time(F.regexp_replace(column, _FOREIGN_LAYOUT, "$1-$3-$4 $5"))
    offset = F.nullif(F.regexp_extract(column, _FOREIGN_LAYOUT, 6), F.lit(""))
    utc_time = local_time - F.coalesce(offset, F.lit("0:00")).cast(
        "interval hour to minute"
    )
    return F.when(F.year(utc_time).between(1, 9999), utc_time)


def business_date(utc_time: Column | str) -> Column:
    """Return the Tokyo date of a UTC timestamp."""
    return (as_column(utc_time) + F.expr(f"INTERVAL {TOKYO_HOURS_AHEAD} HOURS")).cast(
        "date"
    )


def business_month(utc_time: Column | str) -> Column:
    """Return the first day of the Tokyo month containing a UTC timestamp."""
    return F.trunc(business_date(utc_time), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, floored, regardless of session time zone."""
    return F.floor((end - start).cast("decimal(18, 6)")).cast("bigint")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal; a naive ``timestamp`` is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def business_today() -> date:
    """Return today's date in Tokyo."""
    return (utc_now() + timedelta(hours=TOKYO_HOURS_AHEAD)).date()


def business_day_end(day: date) -> datetime:
    """Return the exclusive end of a Tokyo business day, in UTC."""
    return datetime.combine(day, time(24 - TOKYO_HOURS_AHEAD))
