"""Stream clicks into tables keyed like the serving store and seeded with existing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import store_keys
from footfall.operators.ad_log import parse_clicks
from footfall.operators.bans import count_clicks
from footfall.sinks import keyed
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable
from footfall.streaming.runner import StreamConfig, write_stream_to_store, upsert_stream

SERVED_COUNTERS = KeyedTable(
    "served_counters",
    "store_key string, store_field string, click_count bigint",
    {"click_count": keyed.add},
)
SERVED_CITY_COUNTS = KeyedTable(
    "served_city_counts",
    "store_field string, store_value string, loaded boolean, counted boolean",
    {"store_value": keyed.replace, "loaded": F.bool_or, "counted": F.bool_or},
)


def start_counter_increments(
    messages: DataFrame, entries: DataFrame, store: KeyedStore, run_config: StreamConfig
) -> StreamingQuery:
    """Seed `SERVED_COUNTERS` with the counters in `entries`, then add each click exactly once."""
    counters = entries.filter(
        F.col("store_key").startswith(store_keys.COUNTERS_HASH_PREFIX)
    )
    counters = counters.withColumn("click_count", store_keys.parse_stored_count())
    store.seed(SERVED_COUNTERS, counters.dropna())

    def increment_counters(batch: DataFrame, commit: Commit) -> None:
        commit.write(SERVED_COUNTERS, count_clicks(batch, ["store_key", "store_field"]))

    counter_keys = parse_clicks(messages).select(
        store_keys.counter_key().alias("store_key"),
        store_keys.counter_field().alias("store_field"),
    )
    return write_stream_to_store(counter_keys, store, increment_counters, run_config)


def start_city_count_upserts(
    messages: DataFrame, entries: DataFrame, store: KeyedStore, run_config: StreamConfig
) -> StreamingQuery:
    """Count clicks from zero and upsert changed counts into `SERVED_CITY_COUNTS`.

    The table is seeded with the city counts in `entries`. Upserts overwrite the seeded values.
    """
    seed_counts = entries.filter(F.col("store_key") == store_keys.CITY_COUNTS_HASH)
    store.seed(
        SERVED_CITY_COUNTS,
        seed_counts.selectExpr("*", "true AS loaded", "false AS counted"),
    )
    totals = (
        parse_clicks(messages)
        .groupBy(store_keys.city_count_field().alias("store_field"))
        .agg(F.count("*").cast("string").alias("store_value"))
        .selectExpr("*", "false AS loaded", "true AS counted")
    )
    return upsert_stream(totals, store, SERVED_CITY_COUNTS, run_config)


def classify_upsert_outcomes(city_counts: DataFrame) -> DataFrame:
    """Label each served city count as inserted, replaced or kept by the stream."""
    outcome = (
        F.when(~F.col("counted"), "kept")
        .when(F.col("loaded"), "replaced")
        .otherwise("inserted")
    )
    return city_counts.select("store_field", "store_value", outcome.alias("outcome"))
