"""Persisted daily HyperLogLog user sketches per ad, for estimating reach over any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import sketches
from footfall.operators.ad_log import parse_clicks
from footfall.sinks import keyed
from footfall.sinks.keyed import KeyedStore, KeyedTable

SUMMARIES = KeyedTable(
    "summaries",
    "click_day date, ad_id string, click_count bigint, users binary",
    {"click_count": keyed.add, "users": F.hll_union_agg},
)
PROCESSED_BATCHES = KeyedTable("deliveries", "delivery string")


def open_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, [SUMMARIES, PROCESSED_BATCHES])


def merge_batch(messages_df: DataFrame, store: KeyedStore, delivery: str) -> bool:
    """Merge a named delivery into its days' summaries; return False if it was merged before.

    Late clicks simply add to their own day, so deliveries may be cut anywhere.
    """
    if (
        not store.read(PROCESSED_BATCHES)
        .filter(F.col("delivery") == delivery)
        .isEmpty()
    ):
        return False
    with store.commit() as commit:
        commit.write(
            SUMMARIES, sketches.build_reach_sketches(parse_clicks(messages_df))
        )
        commit.write(
            PROCESSED_BATCHES, store.spark.sql("SELECT ? AS delivery", [delivery])
        )
    return True


def estimate_reach(store: KeyedStore, window_days: int = 7) -> DataFrame:
    """Estimate each ad's daily and trailing reach from the sketches, without scanning the log."""
    return sketches.estimate_ad_reach(store.read(SUMMARIES), window_days)
