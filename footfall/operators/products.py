"""Product clicks by area and city, and conversion per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.actions import is_product_click
from footfall.functions.shares import NUM_TOP_CITIES, format_city_remark, share_percent
from footfall.operators.actions import STAGE_COUNT_COLUMNS, count_stages, get_row_weight
from footfall.operators.joins import lookup
from footfall.operators.ranking import dense_rank_all, top_dense_ranks

AREA_PRODUCT_KEY = ["area", "product_id"]


def get_product_clicks(actions: DataFrame) -> DataFrame:
    """Filter to product clicks and rename `click_product_id` to `product_id`."""
    return actions.filter(is_product_click()).withColumnRenamed(
        "click_product_id", "product_id"
    )


def with_cities(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `area` and `city_name`, dropping clicks with no matching city."""
    return lookup(clicks, cities, "city_id")


def count_clicks_by_city(
    city_clicks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's `click_count` and `cities`, an array of `(city_name, click_count)`.

    Clicks are pre-aggregated per city, so the array size is bounded by the number of cities.
    """
    return (
        city_clicks.groupBy(*group_cols, "city_name")
        .agg(F.sum(get_row_weight(city_clicks)).alias("click_count"))
        .groupBy(*group_cols)
        .agg(
            F.collect_list(F.struct("city_name", "click_count")).alias("cities"),
            F.sum("click_count").alias("click_count"),
        )
    )


def with_city_remark(
    click_counts: DataFrame, num_top_cities: int = NUM_TOP_CITIES
) -> DataFrame:
    """Replace the `cities` array from `count_clicks_by_city` with a formatted `city_remark`."""
    remark = format_city_remark(F.col("cities"), F.col("click_count"), num_top_cities)
    return click_counts.withColumn("city_remark", remark).drop("cities")


def compute_city_shares(city_clicks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each city's click count and `share_percent` within its group."""
    click_counts = count_clicks_by_city(city_clicks, group_cols)
    city_counts = click_counts.select(
        *group_cols, F.col("click_count").alias("total"), F.inline("cities")
    )
    share = share_percent(F.col("click_count"), F.col("total"))
    return city_counts.withColumn("share_percent", share).drop("total")


def rank_area_products(city_clicks: DataFrame) -> DataFrame:
    """Dense-rank every clicked product within its area and add its city remark."""
    click_counts = count_clicks_by_city(city_clicks, AREA_PRODUCT_KEY)
    return with_city_remark(
        dense_rank_all(click_counts, "click_count", "product_rank", ["area"])
    )


def count_area_product_clicks(city_clicks: DataFrame) -> DataFrame:
    """Count clicks per area and product."""
    return city_clicks.groupBy(*AREA_PRODUCT_KEY).agg(
        F.sum(get_row_weight(city_clicks)).alias("click_count")
    )


def get_top_area_products(city_clicks: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each area's products with a dense rank of at most `max_rank`, including ties."""
    click_counts = count_area_product_clicks(city_clicks)
    return top_dense_ranks(
        click_counts, max_rank, "click_count", "product_rank", ["area"]
    )


def build_area_report(
    city_clicks: DataFrame, products: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Build the report of each area's top products by name.

    Names are joined after ranking, so a product missing from `products` still occupies its rank
    before being dropped, and a product with two records appears twice.
    """
    # Rescanning a few columns for the top products is cheaper than grouping every product by city.
    top_products = materialize(get_top_area_products(city_clicks, max_rank), "leaders")
    top_product_clicks = lookup(
        city_clicks, top_products, AREA_PRODUCT_KEY, "left_semi"
    )
    remarks = with_city_remark(
        count_clicks_by_city(top_product_clicks, AREA_PRODUCT_KEY)
    )
    with_names = lookup(remarks, products, "product_id")
    return with_names.select("area", "product_name", "click_count", "city_remark")


def enrich_clicks(
    actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Join product clicks to every matching user, city and product record."""
    with_users = lookup(get_product_clicks(actions), users, "user_id")
    return lookup(with_cities(with_users, cities), products, "product_id").select(
        "action_time",
        "session_id",
        "user_id",
        "age",
        "professional",
        "gender",
        "area",
        "city_name",
        "click_category_id",
        "product_id",
        "product_name",
        "extend_info",
    )


def compute_product_conversion(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute clicks, orders, payments and orders per click for each product.

    A product with several names uses the one that sorts first.
    """
    product_names = products.groupBy(
        F.col("product_id").cast("string").alias("product_id")
    ).agg(F.min("product_name").alias("product_name"))
    stage_counts = count_stages(actions, "product", is_product_click())
    return stage_counts.join(product_names, "product_id", "left").select(
        "product_id",
        "product_name",
        *STAGE_COUNT_COLUMNS,
        F.try_divide("order_count", "click_count").alias("orders_per_click"),
    )
