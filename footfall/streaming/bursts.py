"""Sessionize each user's ad clicks into runs, which can span ads and day boundaries.

The stream maintains a table of runs. Each micro-batch pre-aggregates its clicks into time buckets
the size of the allowed gap, merges the buckets within each day, then merges the result with
adjacent stored runs. As a result, a late click can bridge two runs, no task sorts a user's full
history, and querying bursts only needs a filter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import SECONDS_PER_MINUTE, to_local_date, floor_time
from footfall.operators.ad_log import parse_clicks
from footfall.operators.joins import lookup
from footfall.sinks import keyed
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable, Snapshot
from footfall.streaming.runner import StreamConfig, write_stream_to_store

# A run that was merged into an earlier one remains as a tombstone with a `click_count` of 0.
CLICK_RUNS = KeyedTable(
    "runs",
    "user_id string, first_click timestamp, last_click timestamp, click_count bigint,"
    " ads array<string>",
    dict.fromkeys(["last_click", "click_count", "ads"], keyed.replace),
    order=["last_click"],
)


def start_click_runs(
    messages: DataFrame,
    store: KeyedStore,
    run: StreamConfig,
    gap_seconds: int = SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Maintain `CLICK_RUNS`: each user's runs of clicks with no gap longer than `gap_seconds`."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))

    def process_batch(clicks: DataFrame, commit: Commit) -> None:
        buckets = clicks.groupBy("user_id", floor_time("event_time", gap_seconds)).agg(
            F.min("event_time").alias("first_click"),
            F.max("event_time").alias("last_click"),
            F.count("*").alias("click_count"),
            F.collect_set("ad_id").alias("ads"),
        )
        intervals = _merge_intervals(
            buckets.withColumn("slice", to_local_date("first_click")), gap, ["slice"]
        )
        intervals = intervals.drop("slice").withColumn("stored", F.lit(False))
        if commit.before.has(CLICK_RUNS):
            intervals = commit.scratch(intervals)
            stored_runs = _read_overlapping_runs(commit.before, intervals, gap)
            intervals = intervals.unionByName(
                stored_runs.withColumn("stored", F.lit(True))
            )
        replaced_keys = F.collect_list(
            F.when(F.col("stored"), F.col("first_click"))
        ).alias("replaced")
        runs = _merge_intervals(intervals, gap, [], replaced_keys)
        upserts = runs.withColumn(
            "key", F.explode(F.array_union(F.array("first_click"), "replaced"))
        )
        value_columns = {
            "click_count": F.expr("IF(key = first_click, click_count, 0)"),
            "ads": F.expr("IF(key = first_click, ads, array())"),
        }
        commit.write(
            CLICK_RUNS,
            upserts.withColumns({**value_columns, "first_click": F.col("key")}),
        )

    clicks = parse_clicks(messages).select("event_time", "user_id", "ad_id")
    return write_stream_to_store(clicks, store, process_batch, run)


def find_bursts(runs: DataFrame, min_clicks: int = 20) -> DataFrame:
    """Return the runs with at least `min_clicks` clicks, with their distinct ad count."""
    bursts = runs.filter(F.col("click_count") >= max(min_clicks, 1))
    return bursts.withColumn("ad_count", F.size("ads").cast("bigint")).drop("ads")


def _merge_intervals(
    intervals: DataFrame, gap: Column, by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `gap` apart."""
    window = Window.partitionBy("user_id", *by).orderBy("first_click", "last_click")
    prev_max_end = F.max("last_click").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_pause", F.col("first_click") > prev_max_end + gap)
        .withColumn("run", F.count_if("after_pause").over(window))
        .groupBy("user_id", *by, "run")
        .agg(
            F.min("first_click").alias("first_click"),
            F.max("last_click").alias("last_click"),
            F.sum("click_count").alias("click_count"),
            F.array_distinct(F.flatten(F.collect_set("ads"))).alias("ads"),
            *extra_aggs,
        )
        .drop("run")
    )


def _read_overlapping_runs(
    snapshot: Snapshot, intervals: DataFrame, gap: Column
) -> DataFrame:
    """Read stored runs that overlap the time range of each user's intervals, padded by `gap`."""
    user_ranges = intervals.groupBy("user_id").agg(
        (F.min("first_click") - gap).alias("since"),
        (F.max("last_click") + gap).alias("until"),
    )
    since_micros = intervals.agg(F.unix_micros(F.min("first_click") - gap)).first()[0]
    # A run's `last_click` never decreases, so this filter cannot expose a stale version of it.
    recent_runs = snapshot.read(
        CLICK_RUNS, F.col("last_click") >= F.timestamp_micros(F.lit(since_micros))
    )
    overlaps = "click_count > 0 AND last_click >= since AND first_click <= until"
    return (
        lookup(recent_runs, user_ranges, "user_id")
        .filter(overlaps)
        .select(recent_runs.columns)
    )
