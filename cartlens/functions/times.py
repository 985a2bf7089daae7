"""UTC timestamp arithmetic and parsing of raw log timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column

FIVE_MINUTES = 300
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Log timestamp format: date and time, followed by " UTC" or an offset such as "+05:30".
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r" UTC|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_LOG_TIMESTAMP_PATTERN = rf"\A{_DATETIME_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
_DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def hour_of_day(timestamp: ColumnLike) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")


def floor_time(timestamp: ColumnLike, seconds: int = FIVE_MINUTES) -> Column:
    """Round a timestamp down to the start of its interval of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_intervals(
    timestamp: ColumnLike, steps: ColumnLike, seconds: int = FIVE_MINUTES
) -> Column:
    """Add ``steps`` intervals of length ``seconds`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + as_column(steps).cast("bigint") * (seconds * 1_000_000)
    )


def to_utc_timestamp_ntz(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC date and time."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def parse_instant(text: ColumnLike, strict: bool = False) -> Column:
    """Parse a log timestamp, applying its time zone. Malformed input returns null, or fails the job if ``strict``."""
    text = as_column(text)
    timestamp = F.when(text.rlike(_LOG_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))


def parse_timestamp_ntz(text: ColumnLike) -> Column:
    """Parse a log timestamp as ``timestamp_ntz``, dropping its time zone without applying the offset."""
    text = as_column(text)
    return F.when(
        text.rlike(_LOG_TIMESTAMP_PATTERN),
        text.substr(1, _DATETIME_LENGTH).try_cast("timestamp_ntz"),
    )
