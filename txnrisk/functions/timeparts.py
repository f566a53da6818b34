"""Column expressions for event times.

Event times are zone-less wall clock. They are parsed to ``timestamp_ntz`` and
turned into microseconds with interval arithmetic, which never consults the
session time zone, so results are the same in any zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date and time separated by a space or 'T',
# with an optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

DEFAULT_AS_OF = dt.datetime(2025, 4, 7, 0, 0, 0)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def strip_space(col: Column) -> Column:
    """Remove surrounding white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to ``timestamp_ntz``; junk, impossible dates and NULL give NULL."""
    # Like ``strip_space``, at a fraction of its cost: every job reads each payment's time.
    cleaned = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(cleaned.rlike(EVENT_TIME_PATTERN),
                  cleaned.try_cast("timestamp_ntz"))


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The fill-in time for rows without a usable event time."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def to_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    seconds = (ts_ntz - epoch).cast("decimal(24,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall clock of an instant to the second, whatever the session time zone."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def day_of(ts: Column) -> Column:
    return F.dayofmonth(ts)


def weekday_of(ts: Column) -> Column:
    """Weekday with Monday = 0 (``dayofweek`` would give Monday = 2)."""
    return F.weekday(ts)


def calendar_parts(ts: Column, prefix: str = "timestamp_", cast: str = "bigint") -> dict[str, Column]:
    """Hour, day of month and weekday of ``ts`` as named columns."""
    return {
        f"{prefix}hour": hour_of(ts).cast(cast),
        f"{prefix}day": day_of(ts).cast(cast),
        f"{prefix}weekday": weekday_of(ts).cast(cast),
    }
