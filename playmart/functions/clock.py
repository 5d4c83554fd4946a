"""Date and time expressions: event time from epoch milliseconds, and its calendar fields.

The log's ``ts`` is read as local time in ``SOURCE_ZONE`` and converted to UTC. For EST, which
has no daylight saving time, this always adds five hours; pass ``"UTC"`` for no offset.

Spark's ``hour`` and ``date_format`` depend on the session time zone. The fields here use epoch
arithmetic instead, so the same input produces the same tables on every cluster.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, column
from playmart.functions.numbers import floor_div

SOURCE_ZONE = "EST"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Fixed-offset time zones are converted by addition, avoiding a per-row lookup of zone rules.
_FIXED_SHIFTS = {"UTC": 0, "EST": 5 * HOUR}

# Timestamps are 64-bit microseconds; milliseconds beyond this would overflow them.
_MAX_MILLIS = 9 * 10**15


def epoch_seconds(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1000)


def event_time(millis: ColumnOrName, source_zone: str = SOURCE_ZONE) -> Column:
    """Convert epoch milliseconds to a UTC timestamp with second precision; null if out of range."""
    millis = column(millis)
    seconds = F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), epoch_seconds(millis))
    if source_zone in _FIXED_SHIFTS:
        return F.timestamp_seconds(seconds + _FIXED_SHIFTS[source_zone])
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), source_zone)


def truncate_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch - F.pmod(epoch, seconds))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(timestamp), DAY).cast("int"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's ISO week."""
    return F.trunc(date_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the seconds since midnight, from 0 to 86399."""
    return F.pmod(F.unix_seconds(timestamp), DAY).cast("int")


def hour_of(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (second_of_day(timestamp) / HOUR).cast("int")


def clock_hour_12(timestamp: ColumnOrName) -> Column:
    """Return the hour in 12-hour format: 00:05 gives 12 and 13:05 gives 1."""
    return (hour_of(timestamp) + 11) % 12 + 1


def format_second_of_day(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as 24-hour HH:mm:ss."""
    seconds = column(seconds)
    parts = (seconds / HOUR, seconds % HOUR / MINUTE, seconds % MINUTE)
    formatted = F.concat_ws(":", *(_zero_pad(part.cast("int")) for part in parts))
    return F.when(seconds.isNotNull(), formatted)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 24-hour HH:mm:ss, without its date."""
    return format_second_of_day(second_of_day(timestamp))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.concat(F.year(day).cast("string"), F.lit("-"), _zero_pad(F.month(day)))


def year_month(timestamp: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``month`` partition columns used by the stored tables."""
    day = date_of(timestamp)
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def calendar_fields(timestamp: ColumnOrName) -> list[Column]:
    """Return ISO ``week``, calendar ``month`` and ``year``, and ``week_day`` with Sunday as 1.

    ``year`` is not the ISO week-based year: 2018-12-31 has week 1 and year 2018.
    """
    day = date_of(timestamp)
    return [
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.dayofweek(day).alias("week_day"),
    ]


def text_fields(timestamp: ColumnOrName) -> list[Column]:
    """Return ``start_time`` as HH:mm:ss, plus ``hour`` (12-hour) and ``day`` as unpadded strings."""
    return [
        time_of_day(timestamp).alias("start_time"),
        clock_hour_12(timestamp).cast("string").alias("hour"),
        F.dayofmonth(date_of(timestamp)).cast("string").alias("day"),
    ]


def month_pushdown_filter(millis: ColumnOrName, year: int, month: int) -> Column:
    """Build an epoch-millisecond range filter covering an event-time month in any source zone.

    Unlike a filter on the derived year and month, it can be pushed down to skip Parquet row groups.
    """
    first_day = (date(year, month, 1) - date(1970, 1, 1)).days
    return column(millis).between(
        (first_day - 1) * DAY * 1000, (first_day + 32) * DAY * 1000
    )


def _zero_pad(number: Column) -> Column:
    """Zero-pad 0 to 59 to two digits. A constant-folded array lookup is cheaper than formatting."""
    return F.get(F.split(F.lit(" ".join(f"{n:02d}" for n in range(60))), " "), number)
