"""Final daily counts per ad. Each day closes after a grace period and is then immutable.

Closing is driven by click arrival time rather than an event-time watermark, so a skewed device
clock cannot close a day early and a replay closes days exactly as the live run did.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, day_start
from footfall.operators.ad_log import parse_clicks
from footfall.operators.joins import lookup
from footfall.sinks import keyed
from footfall.sinks.keyed import (
    Commit,
    KeyedStore,
    KeyedTable,
    Snapshot,
    build_pushdown_filter,
)
from footfall.streaming.runner import StreamConfig, write_stream_to_store

_KEY_COLUMNS = ["click_day", "ad_id"]

ON_TIME_COUNTS = KeyedTable(
    "on_time_counts",
    "click_day date, ad_id string, click_count bigint, arrived_at timestamp",
    {"click_count": keyed.add, "arrived_at": F.max},
    order=["click_day"],
)
DAY_STATUS = KeyedTable("days", "click_day date, closed boolean", {"closed": F.bool_or})
CLOSED_COUNTS = KeyedTable(
    "closed_counts", "click_day date, ad_id string, click_count bigint"
)
LATE_CLICKS = KeyedTable(
    "late_clicks",
    "click_day date, message_id bigint, arrived_at timestamp, event_time timestamp, area string,"
    " city string, user_id string, ad_id string",
)
DAILY_CLOSE_TABLES = (ON_TIME_COUNTS, DAY_STATUS, CLOSED_COUNTS, LATE_CLICKS)


def start_daily_close(
    messages: DataFrame,
    store: KeyedStore,
    run: StreamConfig,
    grace_seconds: int = 2 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Publish each day to `CLOSED_COUNTS` when it closes; route later clicks to `LATE_CLICKS`."""
    closes_at = F.unix_seconds(day_start("click_day")) + SECONDS_PER_DAY + grace_seconds
    arrived_at = F.unix_seconds("arrived_at")

    def process_batch(clicks: DataFrame, commit: Commit) -> None:
        day_status = commit.before.read(DAY_STATUS)
        with_status = lookup(clicks, day_status, "click_day", "left").fillna(
            False, "closed"
        )
        is_late = F.col("closed") | (arrived_at >= closes_at)
        on_time = with_status.filter(~is_late).groupBy(_KEY_COLUMNS)
        counts = on_time.agg(
            F.count("*").alias("click_count"), F.max("arrived_at").alias("arrived_at")
        )
        written = commit.write(ON_TIME_COUNTS, counts).unionByName(
            commit.write(LATE_CLICKS, with_status.filter(is_late)),
            allowMissingColumns=True,
        )

        latest_arrival = written.agg(F.max(arrived_at)).first()[0]
        days = (
            written.select("click_day").union(day_status.select("click_day")).distinct()
        )
        open_days = days.join(day_status.filter("closed"), "click_day", "left_anti")
        should_close = F.coalesce(closes_at <= F.lit(latest_arrival), F.lit(False))
        _close_days(open_days.withColumn("closed", should_close), commit)

    return write_stream_to_store(parse_clicks(messages), store, process_batch, run)


def close_all_days(store: KeyedStore) -> None:
    """Close all open days. Call only after the input has ended and the stream has stopped."""
    with store.commit() as commit:
        open_days = commit.before.read(DAY_STATUS).filter("NOT closed")
        _close_days(open_days.withColumn("closed", F.lit(True)), commit)


def _close_days(open_days: DataFrame, commit: Commit) -> None:
    closed_days = (
        commit.write(DAY_STATUS, open_days).filter("closed").select("click_day")
    )
    counts = commit.after.read(
        ON_TIME_COUNTS, build_pushdown_filter(closed_days, "click_day"), closed_days
    )
    commit.write(CLOSED_COUNTS, counts)


def closed_and_late_counts(tables: Snapshot) -> DataFrame:
    """Return the published count and the late click count for each closed day and ad."""
    closed = tables.read(CLOSED_COUNTS).withColumnRenamed("click_count", "closed_count")
    late = (
        tables.read(LATE_CLICKS)
        .groupBy(_KEY_COLUMNS)
        .agg(F.count("*").alias("late_count"))
    )
    return closed.join(late, _KEY_COLUMNS, "full").fillna(0)
