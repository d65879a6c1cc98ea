"""Timestamp parsing and durations on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

# Accepted timestamp text: date, a space, time, and an optional fraction of
# up to six digits.  Anything else (other layouts, padding) is rejected.  The
# last part says that no character follows; "$" would allow a line feed.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(?![^0]|0)"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, shape: str = TIMESTAMP_SHAPE) -> Column:
    """Text to TIMESTAMP_NTZ; text of another shape or an impossible date is null.

    The shape check runs first, then ``try_cast`` rejects dates such as
    February 30.  No time zone is applied.
    """
    c = _col(c)
    return F.when(c.rlike(shape), c.try_cast(TimestampNTZType()))


def as_timestamp(df, name: str, shape: str = TIMESTAMP_SHAPE) -> Column:
    """Parse ``name`` if it holds text; pass an already typed column through."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(name, shape)
    return F.col(name).cast(TimestampNTZType())


def parse_timestamps(df, cols, shape: str = TIMESTAMP_SHAPE):
    """Replace each text column in ``cols`` by its parsed timestamp."""
    return df.withColumns({c: as_timestamp(df, c, shape) for c in cols})


def duration_seconds(start, end) -> Column:
    """Exact signed seconds from ``start`` to ``end`` as DECIMAL(20,6).

    Subtracting zone-less timestamps gives a day-time interval, which casts
    exactly to seconds; no session time zone or daylight-saving rule enters.
    """
    return (_col(end) - _col(start)).cast("decimal(20,6)")


def duration_days(start, end) -> Column:
    """Signed elapsed days as a double; null if either end is null."""
    return duration_seconds(start, end).cast("double") / F.lit(86400.0)


def duration_days_decimal(start, end) -> Column:
    """Signed elapsed days as an exact decimal, for half-up decimal rounding."""
    return duration_seconds(start, end) / F.lit(86400).cast("decimal(10,0)")


def duration_hours(start, end) -> Column:
    return duration_seconds(start, end).cast("double") / F.lit(3600.0)


def duration_minutes(start, end) -> Column:
    return duration_seconds(start, end).cast("double") / F.lit(60.0)


def hour_start(c) -> Column:
    """The zone-less timestamp truncated to its hour (no session time zone involved)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, as BIGINT."""
    epoch = F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())
    return (duration_seconds(epoch, _col(c)) * F.lit(1000000)).cast("bigint")
