"""Daily top categories, updated incrementally from the stream of user actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import exact_date
from footfall.operators.actions import STAGE_COUNT_COLUMNS
from footfall.operators.categories import count_category_actions, get_top_categories
from footfall.sinks import keyed
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable, build_pushdown_filter
from footfall.streaming.runner import StreamConfig, write_stream_to_store

CATEGORY_TOTALS = KeyedTable(
    "category_totals",
    "action_day date, category_id string, click_count bigint, order_count bigint, pay_count bigint",
    dict.fromkeys(STAGE_COUNT_COLUMNS, keyed.add),
    order=["action_day"],
)
# Each day's ranking is a single array, so replacing it also removes categories no longer ranked.
RANKINGS = KeyedTable(
    "rankings",
    "action_day date, ranking array<struct<category_id: string, category_rank: int,"
    " click_count: bigint, order_count: bigint, pay_count: bigint>>",
    {"ranking": keyed.replace},
)


def open_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, (CATEGORY_TOTALS, RANKINGS))


def start_daily_rankings(
    actions: DataFrame, store: KeyedStore, config: StreamConfig, k: int = 10
) -> StreamingQuery:
    """Add each micro-batch to the category totals and recompute rankings for the affected days."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        increments = commit.write(
            CATEGORY_TOTALS, count_category_actions(batch, by=["action_day"])
        )
        days = increments.select("action_day")
        totals = commit.after.read(
            CATEGORY_TOTALS, build_pushdown_filter(days, "action_day"), days
        )
        entry = F.struct("category_id", "category_rank", *STAGE_COUNT_COLUMNS)
        top_by_day = get_top_categories(totals, k, by=["action_day"]).groupBy(
            "action_day"
        )
        commit.write(RANKINGS, top_by_day.agg(F.collect_list(entry).alias("ranking")))

    parsed = actions.select(
        exact_date("action_date").alias("action_day"),
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    )
    return write_stream_to_store(
        parsed.filter("action_day IS NOT NULL"), store, process_batch, config
    )


def read_rankings(store: KeyedStore) -> DataFrame:
    """Read the stored rankings as one row per day and category."""
    return store.read(RANKINGS).select("action_day", F.inline("ranking"))
