"""Timestamps on the wire and calendar fields in UTC.

All results are in UTC whatever the session time zone: instants are turned
into UTC wall-clock values before any calendar field is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of post times: 24-hour clock, milliseconds, literal Z.
WIRE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Parse pattern: the same fields followed by Z, +HH or +HHMM.
WIRE_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
# The accepted textual form, checked before parsing.
WIRE_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock value of an instant, as timestamp_ntz."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def format_wire(ts: Column | str, pattern: str = WIRE_PATTERN) -> Column:
    """Format an instant in UTC with ``pattern``; null stays null."""
    return F.date_format(utc_wall(ts), pattern)


def parse_wire(text: Column | str, pattern: str = WIRE_PARSE_PATTERN,
               form: str | None = WIRE_FORM) -> Column:
    """Parse wire text to an instant; text not in ``form`` or naming no real
    instant gives null."""
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    if form is None:
        return parsed
    return F.when(c.rlike(form), parsed)


def day_of_week(ts: Column | str) -> Column:
    """Weekday in UTC: 1 = Sunday .. 7 = Saturday; null stays null."""
    return F.dayofweek(utc_wall(ts)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Start of an instant's hour in UTC."""
    # Hours of UTC start at whole hours since 1970.
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall(ts))


def millis(ts: Column | str) -> Column:
    """An instant truncated to the millisecond."""
    return F.date_trunc("millisecond", _col(ts))
