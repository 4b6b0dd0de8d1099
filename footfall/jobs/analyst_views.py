"""Temporary views and the `city_ratio` function for ad hoc SQL analysis."""

from pyspark.sql import functions as F

from footfall.functions.actions import is_category_click, is_product_click
from footfall.functions.shares import register_city_ratio
from footfall.operators.products import with_cities
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS
from footfall.sources.tables import Source


def register_city_clicks_view(source: Source) -> None:
    """Register `city_ratio` and the `city_clicks` view of all clicks with their city and area.

    `category_id` or `product_id` is null if the click has no category or product, respectively.
    """
    clicks_df = source.read(ACTIONS).filter(is_category_click() | is_product_click())
    with_cities(clicks_df, source.read(CITIES)).select(
        "action_date",
        "user_id",
        "session_id",
        "page_id",
        F.when(is_category_click(), F.col("click_category_id")).alias("category_id"),
        F.when(is_product_click(), F.col("click_product_id")).alias("product_id"),
        "area",
        "city_name",
    ).createOrReplaceTempView("city_clicks")
    register_city_ratio(source.spark)


def publish(source: Source) -> None:
    """Register `city_ratio` and the views `city_clicks`, `area_product_clicks` and `catalogue`."""
    register_city_clicks_view(source)
    source.read(PRODUCTS).createOrReplaceTempView("catalogue")
    source.spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW area_product_clicks AS
        SELECT area, product_id, count(*) AS click_count
        FROM city_clicks WHERE product_id IS NOT NULL GROUP BY ALL
    """)
