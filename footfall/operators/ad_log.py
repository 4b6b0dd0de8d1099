"""Parse raw ad-log messages into clicks and serialize them back, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.ad_lines import (
    parse_click_fields,
    format_click_line,
    is_serializable_click,
    is_valid_click_line,
    reject_reason,
    split_fields,
)
from footfall.functions.evaluation import evaluate_once
from footfall.functions.times import UTC, to_local_date


def parse_clicks(
    messages: DataFrame, zone: str = UTC, keep_malformed: bool = False
) -> DataFrame:
    """Parse each well-formed message into a typed click, with its date in the given time zone.

    With `keep_malformed`, malformed messages are retained with null fields and their original
    `raw_line`. That column is an empty string for valid clicks.
    """
    line = F.col("raw_line")
    event_time, *string_fields = parse_click_fields(F.col("fields"))
    click_day = to_local_date(event_time, zone).alias("click_day")
    fields = split_fields(line)
    columns = ["message_id", "arrived_at", event_time, click_day, *string_fields]
    if keep_malformed:
        fields = F.when(is_valid_click_line(line), fields)
        columns.append(F.when(F.isnull("fields"), line).otherwise("").alias("raw_line"))
    else:
        messages = messages.filter(is_valid_click_line(line))
    return messages.withColumn("fields", evaluate_once(fields)).select(columns)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that `parse_clicks` drops, unchanged, with a `reason` column."""
    line = F.col("raw_line")
    return messages.filter(~is_valid_click_line(line)).withColumn(
        "reason", reject_reason(line)
    )


def fail_on_malformed(messages: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails on a malformed message, reporting its id and the reason."""
    reason = reject_reason(F.col("raw_line"))
    error_message = F.format_string(
        "malformed ad-log message %s: %s", "message_id", reason
    )
    return messages.filter(F.assert_true(reason.isNull(), error_message).isNull())


def render_lines(clicks: DataFrame) -> DataFrame:
    """Serialize each click to a `raw_line`, dropping those that cannot be serialized."""
    return clicks.filter(is_serializable_click()).select(
        format_click_line().alias("raw_line")
    )


def get_unrenderable_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks that `render_lines` drops, such as those with a line break in a field."""
    return clicks.filter(~is_serializable_click())
