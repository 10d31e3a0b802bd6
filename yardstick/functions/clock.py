"""Wall-clock time expressions on TIMESTAMP_NTZ columns.

They never pass through the session time zone, so 02:05 on a daylight-saving day stays 02:05.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def time_text(ts) -> Column:
    """``HH:mm:ss`` of a wall-clock timestamp, fraction dropped (not rounded)."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    Computed from the day-time interval of the subtraction, which is plain wall-clock arithmetic;
    ``timestamp_diff`` would move a time inside a daylight-saving gap of the session zone.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_micros(ts) -> Column:
    return micros_between(F.expr(_EPOCH), ts)


def floor_to(ts, unit_micros: int) -> Column:
    """Start of the ``unit_micros``-wide wall-clock bucket holding ``ts`` (minute, hour, ...)."""
    offset = F.pmod(epoch_micros(ts), F.lit(unit_micros))
    return F.timestamp_add("MICROSECOND", -offset, _col(ts))


def plus_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def week_start(day) -> Column:
    """Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
