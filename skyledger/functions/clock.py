"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and shift timestamps
that fall in a daylight saving gap, so the library uses these functions instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, floor, hour, minute, unix_date

from skyledger.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def to_local_date(time: ColumnOrName) -> Column:
    """Return the local date of a timestamp."""
    return as_column(time).cast("date")


def micros(time: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours."""
    return count_whole_periods(expr(_EPOCH), time, MICROSECOND)


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the period containing ``time``. ``duration`` must be whole minutes."""
    minutes = (
        unix_date(to_local_date(time)).cast("bigint") * 24 + hour(time)
    ) * 60 + minute(time)
    return floor(minutes / (duration // MINUTE))


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start time of the period with the given :func:`period_index`."""
    return expr(_EPOCH) + interval(duration) * as_column(index)


def floor_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Truncate ``time`` to the start of its period of length ``duration``."""
    return period_start(period_index(time, duration), duration)


def is_on_the_hour(time: ColumnOrName) -> Column:
    """Return whether minutes, seconds and fractional seconds are all zero."""
    return as_column(time) == floor_time(time, HOUR)


def count_whole_periods(
    start: ColumnOrName, end: ColumnOrName, duration: timedelta
) -> Column:
    """Count the whole periods of length ``duration`` between two timestamps."""
    return call_function("div", as_column(end) - as_column(start), interval(duration))
