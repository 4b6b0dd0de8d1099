"""Parsing and formatting of ad log lines: `<epoch milliseconds> <area> <city> <user> <ad>`.

Trailing spaces are ignored and any other space is a field delimiter, so fields may be empty.
Fields after the fifth are ignored. Tabs and line breaks are not delimiters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")

_REMAINING_FIELDS_PATTERN = " [^ ]* [^ ]* [^ ]* +[^ ]"


def is_valid_click_line(line: Column) -> Column:
    """Return whether the line has at least five fields, the first of 1 to 13 digits. Never null."""
    return line.isNotNull() & line.rlike(r"\A[0-9]{1,13}" + _REMAINING_FIELDS_PATTERN)


def reject_reason(line: Column) -> Column:
    """Return the rejection reason (`empty`, `short` or `bad_time`), or null for a valid line."""
    return (
        F.when(line.isNull() | (F.rtrim(line) == ""), "empty")
        .when(~line.rlike(r"\A[^ ]*" + _REMAINING_FIELDS_PATTERN), "short")
        .when(~is_valid_click_line(line), "bad_time")
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of its first five fields, followed by any unsplit remainder."""
    return F.split(line, " ", len(TEXT_FIELDS) + 2)


def parse_click_fields(fields: Column) -> list[Column]:
    """Parse a split line into the `event_time`, `area`, `city`, `user_id` and `ad_id` columns."""
    event_time = F.timestamp_millis(F.get(fields, 0).try_cast("bigint")).alias(
        "event_time"
    )
    text_cols = (
        F.get(fields, i).alias(name) for i, name in enumerate(TEXT_FIELDS, start=1)
    )
    return [event_time, *text_cols]


def format_click_line() -> Column:
    """Serialize the row's click columns as a log line; the inverse of parsing."""
    return F.concat_ws(" ", F.unix_millis("event_time").cast("string"), *TEXT_FIELDS)


def is_serializable_click() -> Column:
    """Return whether the click serializes to one line of exactly five fields, the last non-empty."""
    has_no_nulls = F.col("event_time").isNotNull() & F.concat(*TEXT_FIELDS).isNotNull()
    return has_no_nulls & format_click_line().rlike(
        r"\A[0-9]{1,13}(?: [^ \r\n]*){3} [^ \r\n]+\z"
    )
