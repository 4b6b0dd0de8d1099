"""Date and timestamp expressions, all independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import is_full_match

UTC = "UTC"
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def exact_date(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd string as a date, or return null if invalid."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(is_full_match(column, _DATE_PATTERN), column.try_cast("date"))


def exact_time(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss string as a UTC timestamp, or return null if invalid."""
    column = F.col(text) if isinstance(text, str) else text
    since_epoch = column.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return F.when(
        is_full_match(column, _TIMESTAMP_PATTERN),
        F.timestamp_seconds(since_epoch.cast("bigint")),
    )


def to_local_date(timestamp: Column | str, time_zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    micros = F.unix_micros(timestamp)
    if time_zone != UTC:
        micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    micros_per_day = F.lit(SECONDS_PER_DAY * 1_000_000)
    epoch_days = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * 1_000_000)))
