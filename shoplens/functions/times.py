"""Time parsing and truncation. All times are UTC instants (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a 'T' and a zone (Z, +hh:mm, +hhmm or +hh); seconds and fraction may be absent.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 instant with a zone; null if the text is not one.

    The pattern rejects a space for 'T', bare digits and missing zones; the cast rejects
    impossible dates and times such as February 30 or 25:61. Digits beyond microseconds are cut.
    """
    full = F.regexp_replace(text, r"T(\d{2}:\d{2})(?=[Z+-])", "T$1:00")
    full = F.regexp_replace(F.regexp_replace(full, r"(\.\d{6})\d+", "$1"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    full = F.regexp_replace(full, r"(T.*[+-]\d{2})$", "$1:00")
    common = text.rlike(r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
    return F.when(text.rlike(ISO_INSTANT), F.when(common, text).otherwise(full).try_cast("timestamp"))


def to_second(ts: Column) -> Column:
    """Truncate a timestamp to the whole second."""
    return F.date_trunc("second", ts)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC with the microsecond fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def whole_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp truncated to the second."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: Column) -> Column:
    """Year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))


def utc_literal(value) -> Column:
    """Timestamp literal of a datetime; a naive datetime is read as UTC."""
    import datetime as dt

    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
