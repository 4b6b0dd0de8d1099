"""Running counts over the full click stream, without blacklist filtering.

Late clicks always update their event-time period, regardless of the delay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import to_local_date
from footfall.operators.ad_log import parse_clicks
from footfall.operators.bans import (
    DEFAULT_RULE,
    BanRule,
    parse_batched_clicks,
    count_clicks,
    compute_running_counts,
)
from footfall.operators.leaderboards import CITY_COUNT_KEY
from footfall.sinks import keyed
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable, build_pushdown_filter
from footfall.sinks.logs import AppendLog
from footfall.streaming.outputs import CITY_COUNTS
from footfall.streaming.runner import StreamConfig, write_stream_to_store, upsert_stream

CHANGE_FEED_SCHEMA = (
    "click_day date, area string, city string, ad_id string, batch_start timestamp,"
    " batch_clicks bigint, running_count bigint"
)
# Buffered click counts for batches that were still open when their micro-batch ended.
PENDING_COUNTS = KeyedTable(
    "held_back",
    "click_day date, area string, city string, ad_id string, batch_start timestamp,"
    " click_count bigint",
    {"click_count": keyed.add},
    order=["batch_start"],
)
CHANGE_FEED_TABLES = (CITY_COUNTS, PENDING_COUNTS)
# Key in `commit.marks` for the start of the oldest batch not yet emitted, in epoch seconds.
_OPEN_BATCH_MARK = "open_batch"

ARRIVAL_COUNTS = KeyedTable(
    "arrivals",
    "click_day date, area string, arrival_day date, click_count bigint, max_delay_ms bigint",
    {"click_count": keyed.replace, "max_delay_ms": keyed.replace},
)
CLICK_TREND = KeyedTable(
    "trend",
    "window_start timestamp, ad_id string, click_count bigint",
    {"click_count": keyed.add},
)


def start_change_feed(
    messages: DataFrame,
    store: KeyedStore,
    feed: AppendLog,
    run: StreamConfig,
    rule: BanRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Emit one change record per batch for each (day, area, city, ad) count that it changes.

    A micro-batch may end partway through a batch, so the latest batch is buffered in the store
    until a later one begins or `flush_change_feed` is called. A click for an already emitted batch
    fails the query. `store` must contain the `CHANGE_FEED_TABLES`; `rule` only determines the
    batch interval and time zone.
    """
    batch_key = [*CITY_COUNT_KEY, "batch_start"]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        increments = commit.scratch(
            count_clicks(parse_batched_clicks(batch, rule), batch_key)
        )
        batch_start = F.unix_seconds("batch_start")
        min_start, max_start = increments.agg(
            F.min(batch_start), F.max(batch_start)
        ).first()
        if max_start is None:
            return
        if min_start < commit.marks.get(_OPEN_BATCH_MARK, min_start):
            raise ValueError(
                "clicks are out of arrival order: their batch has been logged"
            )
        closed = increments.unionByName(_read_pending_counts(commit)).filter(
            batch_start < max_start
        )
        _log(
            closed.groupBy(batch_key).agg(F.sum("click_count").alias("click_count")),
            commit,
            feed,
        )
        commit.write(PENDING_COUNTS, increments.filter(batch_start == max_start))
        commit.marks[_OPEN_BATCH_MARK] = max_start

    return write_stream_to_store(messages, store, process_batch, run)


def flush_change_feed(store: KeyedStore, feed: AppendLog) -> None:
    """Emit the buffered batch. Call only after the input has ended and the stream has stopped."""
    if _OPEN_BATCH_MARK in store.marks():
        with store.commit() as commit:
            _log(_read_pending_counts(commit), commit, feed)
            commit.marks[_OPEN_BATCH_MARK] += 1


def _read_pending_counts(commit: Commit) -> DataFrame:
    open_batch_start = F.timestamp_seconds(F.lit(commit.marks.get(_OPEN_BATCH_MARK)))
    return commit.before.read(PENDING_COUNTS, F.col("batch_start") == open_batch_start)


def _log(batch_counts: DataFrame, commit: Commit, feed: AppendLog) -> None:
    """Emit change records for completed batches and add their clicks to the stored counts."""
    prior_counts = None
    if commit.before.has(CITY_COUNTS):
        keys = batch_counts.select(CITY_COUNT_KEY)
        prior_counts = commit.before.read(
            CITY_COUNTS, build_pushdown_filter(keys, "click_day"), keys
        )
    feed.append(
        f"{commit.version:010d}",
        compute_running_counts(batch_counts, CITY_COUNT_KEY, prior_counts),
    )
    increments = batch_counts.groupBy(CITY_COUNT_KEY).agg(
        F.sum("click_count").alias("click_count")
    )
    commit.write(CITY_COUNTS, increments)


def start_arrival_counts(
    messages: DataFrame, store: KeyedStore, run: StreamConfig
) -> StreamingQuery:
    """Maintain `ARRIVAL_COUNTS`: click count and max delay per click day, area and arrival day."""
    delay_ms = F.unix_millis("arrived_at") - F.unix_millis("event_time")
    totals = (
        parse_clicks(messages)
        .groupBy("click_day", "area", to_local_date("arrived_at").alias("arrival_day"))
        .agg(F.count("*").alias("click_count"), F.max(delay_ms).alias("max_delay_ms"))
    )
    return upsert_stream(totals, store, ARRIVAL_COUNTS, run)


def compute_restatements(arrivals: DataFrame) -> DataFrame:
    """Add the cumulative click count per click day and area as of the end of each arrival day."""
    window = Window.partitionBy("click_day", "area").orderBy("arrival_day")
    total = F.sum("click_count").over(window).alias("total_so_far")
    return arrivals.select(
        "click_day", "area", "arrival_day", "click_count", total, "max_delay_ms"
    )


def start_trend(
    messages: DataFrame,
    store: KeyedStore,
    run: StreamConfig,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain `CLICK_TREND`: click counts per ad in sliding event-time windows.

    Each micro-batch adds its own counts to the store, so there is no streaming state to bound.
    """

    def process_batch(clicks: DataFrame, commit: Commit) -> None:
        increments = count_clicks(
            clicks, [F.window("event_time", length, slide), "ad_id"]
        )
        commit.write(
            CLICK_TREND, increments.withColumn("window_start", F.col("window.start"))
        )

    return write_stream_to_store(
        parse_clicks(messages).select("event_time", "ad_id"), store, process_batch, run
    )
