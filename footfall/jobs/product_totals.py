"""Incremental click totals per city and product, so the area report can avoid a full history scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.products import get_product_clicks, with_cities
from footfall.sinks import keyed
from footfall.sinks.keyed import KeyedStore, KeyedTable

TOTALS = KeyedTable(
    "totals",
    "city_id bigint, product_id bigint, area string, click_count bigint, last_delivery int",
    {"area": keyed.replace, "click_count": keyed.add, "last_delivery": F.max},
)
PROCESSED_BATCHES = KeyedTable("deliveries", "delivery int")


def open_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, (TOTALS, PROCESSED_BATCHES))


def merge_batch(
    store: KeyedStore, delivery: int, actions: DataFrame, cities: DataFrame
) -> bool:
    """Merge a batch of actions into the totals; return False if it was already processed.

    `delivery` is the batch ID. It is committed atomically with the totals, so an interrupted merge
    leaves the previous totals intact and is safe to retry.
    """
    if (
        not store.read(PROCESSED_BATCHES)
        .filter(F.col("delivery") == delivery)
        .isEmpty()
    ):
        return False
    counts = get_product_clicks(actions).groupBy("city_id", "product_id")
    counts = counts.agg(
        F.count("*").alias("click_count"), F.lit(delivery).alias("last_delivery")
    )
    with store.commit() as commit:
        commit.write(TOTALS, with_cities(counts, cities))
        commit.write(
            PROCESSED_BATCHES, store.spark.sql("SELECT ? AS delivery", [delivery])
        )
    return True


def read_weighted_clicks(store: KeyedStore) -> DataFrame:
    """Read the running totals as weighted product clicks, the input format of the area reports."""
    return store.read(TOTALS).selectExpr(
        "city_id", "product_id", "click_count AS weight"
    )
