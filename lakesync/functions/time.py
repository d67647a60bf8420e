"""Instants: literals, ISO-8601 text with offsets, and the "never loaded" sentinel."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The checkpoint value that means "never loaded": anything at or before it starts a full load.
NEVER_LOADED = datetime(1900, 1, 1, tzinfo=timezone.utc)

# Stage time text: local time with milliseconds, then a +HHMM or -HHMM offset.
STAGE_TS_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}\z"
STAGE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def as_utc(ts: datetime) -> datetime:
    """A datetime as an aware UTC value; naive values are taken as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime | None) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    if ts is None:
        return F.lit(None).cast("timestamp")
    return F.lit(as_utc(ts).isoformat()).cast("timestamp")


def ntz_lit(ts: datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the UTC wall-clock time of an instant."""
    return F.lit(as_utc(ts).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def parse_stage_ts(text: Column) -> Column:
    """Read stage time text as an instant; NULL for NULL or text of any other form."""
    return F.when(
        text.rlike(STAGE_TS_PATTERN), F.try_to_timestamp(text, F.lit(STAGE_TS_FORMAT))
    )


def unreadable(text: Column, parsed: Column) -> Column:
    """1 when a non-NULL text value could not be read, else 0."""
    return F.when(text.isNotNull() & parsed.isNull(), 1).otherwise(0)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 in UTC with offset ``+00:00``; six fraction digits only when the fraction is non-zero.

    Expects a UTC session time zone.
    """
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != F.lit("000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def stage_ts_text(ts: Column) -> Column:
    """Stage time text of an instant: UTC, milliseconds, offset ``+0000``. Expects a UTC session."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'")


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
