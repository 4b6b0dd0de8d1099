"""Queries for product clicks by location, conversion rates and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import create_scratch_dir
from footfall.jobs import analyst_views, area_report
from footfall.operators import baskets, products
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_k
from footfall.plans import sql
from footfall.plans.inputs import read, read_all
from footfall.sinks.results import ParquetResultDatabase
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from footfall.sources.tables import FolderSource


def _load_clicks_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, cities = read_all(spark, data_dir, ACTIONS, CITIES)
    return products.with_cities(products.get_product_clicks(actions), cities)


def city_share_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clicked products within each area, with a breakdown of their clicks by city."""
    return products.rank_area_products(_load_clicks_with_cities(spark, data_dir))


CITY_SHARE_REMARK_SQL = f"""
WITH {sql.CITY_CLICKS_CTE}
SELECT area, product_id, click_count,
    dense_rank() OVER (PARTITION BY area ORDER BY click_count DESC)::INT AS product_rank,
    city_remark
FROM ({sql.city_remarks("located", "area, product_id")})"""


def area_product_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product IDs in each area's top 3 by dense rank, including ties."""
    return products.get_top_area_products(_load_clicks_with_cities(spark, data_dir))


AREA_PRODUCT_DENSE_RANK_SQL = f"""
SELECT * EXCLUDE (city_remark) FROM ({CITY_SHARE_REMARK_SQL}) WHERE product_rank <= 3"""


def area_product_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the area report to an empty result table and return the inserted rows."""
    result_db = ParquetResultDatabase(spark, create_scratch_dir(spark, "results").path)
    area_report.run(FolderSource(spark, data_dir), result_db)
    return result_db.read(area_report.TOP_PRODUCTS)


AREA_PRODUCT_TOP3_SQL = f"""
SELECT area, product_name, click_count, city_remark
FROM ({CITY_SHARE_REMARK_SQL}) JOIN product_info USING (product_id) WHERE product_rank <= 3"""


def filter_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product click actions, excluding banner clicks."""
    return products.get_product_clicks(read(spark, data_dir, ACTIONS))


FILTER_PRODUCT_CLICKS_SQL = """
SELECT * RENAME (click_product_id AS product_id)
FROM user_visit_action WHERE click_product_id > 0"""


def join_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product clicks enriched with area and city name."""
    city_clicks = _load_clicks_with_cities(spark, data_dir)
    return city_clicks.select(
        "action_time", "session_id", "product_id", "area", "city_name"
    )


JOIN_CITIES_SQL = f"""
WITH {sql.CITY_CLICKS_CTE} SELECT action_time, session_id, product_id, area, city_name FROM located"""


def area_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per area and product ID."""
    return products.count_area_product_clicks(_load_clicks_with_cities(spark, data_dir))


AREA_PRODUCT_COUNTS_SQL = f"""
WITH {sql.CITY_CLICKS_CTE} SELECT area, product_id, count(*) AS click_count FROM located GROUP BY ALL"""


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per area and product, with one row per matching catalogue record."""
    counts = area_product_counts(spark, data_dir)
    return lookup(counts, read(spark, data_dir, PRODUCTS), "product_id")


JOIN_PRODUCTS_SQL = f"""
SELECT product_id, area, click_count, product_name, extend_info
FROM ({AREA_PRODUCT_COUNTS_SQL}) JOIN product_info USING (product_id)"""


def share_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's percentage of its area's product clicks."""
    return products.compute_city_shares(
        _load_clicks_with_cities(spark, data_dir), ["area"]
    )


SHARE_PERCENT_SQL = f"""
WITH {sql.CITY_CLICKS_CTE}
SELECT area, city_name, clicks AS click_count, share AS share_percent
FROM ({sql.city_shares("located", "area")})"""


def top_k_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2 cities by click share for each product, across all areas."""
    shares = products.compute_city_shares(
        _load_clicks_with_cities(spark, data_dir), ["product_id"]
    )
    return top_k(
        shares, 2, ["share_percent"], "city_name", "city_rank", by=["product_id"]
    )


TOP_K_CITIES_SQL = f"""
WITH {sql.CITY_CLICKS_CTE}
SELECT product_id, city_name, clicks AS click_count, share AS share_percent, place::INT AS city_rank
FROM ({sql.city_shares("located", "product_id")}) WHERE place <= 2"""


def share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each area's product clicks as the shares of its top 2 cities and the remainder."""
    return products.with_city_remark(
        products.count_clicks_by_city(
            _load_clicks_with_cities(spark, data_dir), ["area"]
        )
    )


SHARE_LABELS_SQL = f"WITH {sql.CITY_CLICKS_CTE} {sql.city_remarks('located', 'area')}"


def city_ratio_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's city remark using `city_ratio` in Spark SQL over the analyst views."""
    analyst_views.register_city_clicks_view(FolderSource(spark, data_dir))
    return spark.sql("""
        SELECT category_id, sum(click_count) AS click_count,
            city_ratio(collect_list(struct(city_name, click_count))) AS city_remark
        FROM (
            SELECT category_id, city_name, count(*) AS click_count
            FROM city_clicks WHERE category_id IS NOT NULL GROUP BY ALL)
        GROUP BY category_id
    """)


CITY_RATIO_SQL = f"""
WITH city_clicks AS (
    SELECT click_category_id AS category_id, city_name
    FROM user_visit_action JOIN city_info USING (city_id) WHERE click_category_id <> -1)
{sql.city_remarks("city_clicks", "category_id")}"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product clicks per area and seller type using Spark SQL over the analyst views."""
    analyst_views.publish(FolderSource(spark, data_dir))
    return spark.sql("""
        SELECT area, extend_info AS seller_type, sum(click_count) AS click_count
        FROM area_product_clicks JOIN catalogue USING (product_id)
        GROUP BY ALL
    """)


SQL_OVER_VIEWS_SQL = f"""
WITH {sql.CITY_CLICKS_CTE}
SELECT area, extend_info AS seller_type, count(*) AS click_count
FROM located JOIN product_info USING (product_id) GROUP BY ALL"""


def enriched_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product clicks to the user, city and product dimensions for ad-hoc analysis."""
    return products.enrich_clicks(
        *read_all(spark, data_dir, ACTIONS, USERS, CITIES, PRODUCTS)
    )


ENRICHED_PRODUCT_CLICKS_SQL = f"""
WITH {sql.CITY_CLICKS_CTE}
SELECT action_time, session_id, user_id, age, professional, gender, area, city_name,
    click_category_id, product_id, product_name, extend_info
FROM located JOIN user_info USING (user_id) JOIN product_info USING (product_id)"""


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, click, order and payment counts, and conversion rate."""
    return products.compute_product_conversion(
        *read_all(spark, data_dir, ACTIONS, PRODUCTS)
    )


PRODUCT_CONVERSION_SQL = f"""
WITH events AS (
    SELECT CASE WHEN click_product_id > 0 THEN 'click'
            WHEN order_product_ids <> '' THEN 'order' ELSE 'pay' END AS kind,
        unnest(CASE kind WHEN 'click' THEN [click_product_id::VARCHAR]
            WHEN 'order' THEN {sql.split_id_list("order_product_ids")}
            ELSE {sql.split_id_list("pay_product_ids")} END) AS product_id
    FROM user_visit_action),
names AS (
    SELECT product_id::VARCHAR AS product_id, min(product_name) AS product_name
    FROM product_info GROUP BY ALL)
SELECT product_id, product_name,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    order_count / nullif(click_count, 0) AS orders_per_click
FROM events LEFT JOIN names USING (product_id) GROUP BY product_id, product_name"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products most frequently ordered together with each product."""
    return baskets.get_top_cooccurring_products(read(spark, data_dir, ACTIONS))


PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH members AS (
    SELECT list_distinct({sql.split_id_list("order_product_ids")}) AS items, unnest(items) AS product_id
    FROM user_visit_action)
SELECT product_id, partner_id,
    row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, partner_id)::INT
        AS partner_rank,
    count(*) AS basket_count
FROM (SELECT product_id, unnest(items) AS partner_id FROM members)
WHERE product_id <> partner_id GROUP BY product_id, partner_id QUALIFY partner_rank <= 5"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories that are ordered together."""
    return baskets.find_frequent_itemsets(read(spark, data_dir, ACTIONS))
