"""Date and time expressions. All are epoch-based and independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column

MICROS_PER_MS = 1_000
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_EPOCH_DAY_BOUNDS = [(day - date(1970, 1, 1)).days for day in (date.min, date.max)]


def epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole milliseconds since the epoch."""
    return F.unix_millis(timestamp)


def floor_to(value: ColumnOrName, width: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``width``."""
    return as_column(value) - F.pmod(value, F.lit(width))


def day_of_ms(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date.

    Returns null outside the years 1 to 9999, which can happen when a source uses the wrong time unit.
    """
    epoch_day = F.floor(as_column(ms) / DAY_MS)
    return F.when(
        epoch_day.between(*_EPOCH_DAY_BOUNDS),
        F.date_from_unix_date(epoch_day.try_cast("int")),
    )


def day_of(timestamp: ColumnOrName) -> Column:
    return day_of_ms(epoch_ms(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def day_before(logical_time: ColumnOrName) -> Column:
    """Return the UTC date before ``logical_time``, which is the day loaded by a run at that time."""
    return F.date_sub(day_of(logical_time), 1)


def midnight_ms(day: ColumnOrName) -> Column:
    return F.unix_date(day).cast("bigint") * DAY_MS


def day_label(day: ColumnOrName) -> Column:
    """Format a date as a string, using ``none`` for null dates."""
    return F.coalesce(as_column(day).cast("string"), F.lit("none"))


def distance_ms(left_ms: ColumnOrName, right_ms: ColumnOrName) -> Column:
    return F.abs(as_column(left_ms) - as_column(right_ms))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string with second precision, matching the format used in extracts."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.substring_index(utc_ntz.cast("string"), ".", 1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp string, returning null for invalid input. This is the inverse of ``format_time``."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
