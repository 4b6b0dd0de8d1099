"""Conversions between typed ad tables and entries of the key-value serving store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import store_keys
from footfall.functions.times import exact_date

COUNTER = "counter"
CITY_COUNT = "city_count"
REJECTED = "rejected"


def _to_entries(df: DataFrame, key: Column, field: Column, value: Column) -> DataFrame:
    return df.select(
        key.alias("store_key"),
        field.alias("store_field"),
        value.cast("string").alias("store_value"),
    )


def to_counter_entries(counters: DataFrame) -> DataFrame:
    """Serialize counters as one hash per day, mapping `<user>_<ad>` to its click count."""
    key = store_keys.counter_key()
    field = store_keys.counter_field()
    return _to_entries(counters, key, field, F.col("click_count"))


def to_city_count_entries(city_counts: DataFrame) -> DataFrame:
    """Serialize city counts as one hash, mapping `<day>:<area>:<city>:<ad>` to its click count."""
    key = F.lit(store_keys.CITY_COUNTS_HASH)
    field = store_keys.city_count_field()
    return _to_entries(city_counts, key, field, F.col("click_count"))


def to_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Serialize the blacklist as one set of user ids; set members have a null value."""
    return _to_entries(
        blacklist, F.lit(store_keys.BLACKLIST_SET), F.col("user_id"), F.lit(None)
    )


def to_leaderboard_entries(leaderboards: DataFrame) -> DataFrame:
    """Serialize leaderboards as one hash per day, mapping each area to its leaderboard."""
    return _to_entries(
        leaderboards, store_keys.leaderboard_key(), F.col("area"), F.col("top_ads")
    )


def export_entries(
    counters: DataFrame, city_counts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return all counts and bans as entries. Rows whose serialized keys collide are not merged."""
    count_entries = to_counter_entries(counters).union(
        to_city_count_entries(city_counts)
    )
    return count_entries.union(to_blacklist_entries(blacklist))


def sum_entries_by_key(entries: DataFrame) -> DataFrame:
    """Sum count entries by store key and field, merging those whose serialized keys collide."""
    total = (
        F.sum(F.col("store_value").cast("bigint")).cast("string").alias("store_value")
    )
    return entries.groupBy("store_key", "store_field").agg(total)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add `entry_kind` and the typed columns, which are all null for rejected entries.

    A field with extra separators is rejected because it cannot be split unambiguously.
    """
    counter_parts = F.split("store_field", store_keys.COUNTER_SEPARATOR)
    city_parts = F.split("store_field", store_keys.CITY_COUNT_SEPARATOR)
    counter_day = store_keys.parse_counter_day()
    city_day = exact_date(city_parts[0])
    has_city_key = F.col("store_key") == store_keys.CITY_COUNTS_HASH
    entry_kind = (
        F.when(store_keys.parse_stored_count().isNull(), REJECTED)
        .when(counter_day.isNotNull() & (F.size(counter_parts) == 2), COUNTER)
        .when(
            has_city_key & city_day.isNotNull() & (F.size(city_parts) == 4), CITY_COUNT
        )
        .otherwise(REJECTED)
    )
    is_counter, is_city_count = (
        F.col("entry_kind") == kind for kind in (COUNTER, CITY_COUNT)
    )
    return entries.withColumn("entry_kind", entry_kind).withColumns(
        {
            "click_day": F.when(is_counter, counter_day).when(is_city_count, city_day),
            "area": F.when(is_city_count, F.get(city_parts, 1)),
            "city": F.when(is_city_count, F.get(city_parts, 2)),
            "user_id": F.when(is_counter, F.get(counter_parts, 0)),
            "ad_id": F.when(is_counter, F.get(counter_parts, 1)).when(
                is_city_count, F.get(city_parts, 3)
            ),
            "click_count": F.when(
                is_counter | is_city_count, store_keys.parse_stored_count()
            ),
        }
    )
