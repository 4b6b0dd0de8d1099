"""Category rankings and the top sessions per category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import is_category_click
from footfall.operators.actions import STAGE_COUNT_COLUMNS, count_stages, get_row_weight
from footfall.operators.cohorts import weight_facts_by_document
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_k


def count_category_actions(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per `category_id` within each `by` group."""
    return count_stages(actions, "category", is_category_click(), by)


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add orders per click and payments per order; a rate is null where its denominator is 0."""
    return counts.withColumns(
        {
            "orders_per_click": F.try_divide("order_count", "click_count"),
            "pays_per_order": F.try_divide("pay_count", "order_count"),
        }
    )


def get_top_categories(
    counts: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` categories by clicks, then orders, then payments, then id as a string."""
    ranked = top_k(counts, k, STAGE_COUNT_COLUMNS, "category_id", "category_rank", by)
    return ranked.select(*by, "category_id", "category_rank", *STAGE_COUNT_COLUMNS)


def filter_clicks_by_category(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the click actions on any of the given `category_id`s."""
    clicks = actions.filter(is_category_click())
    clicks = clicks.withColumn("category_id", F.col("click_category_id").cast("string"))
    return lookup(clicks, categories, "category_id", "left_semi").select(
        actions.columns
    )


def count_category_clicks(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks per category and `by` group; null and empty strings form separate groups."""
    category = F.col("click_category_id").cast("string").alias("category_id")
    return (
        actions.filter(is_category_click())
        .groupBy(category, *by)
        .agg(F.sum(get_row_weight(actions)).alias("click_count"))
    )


def get_top_sessions(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sessions by click count for each clicked category."""
    click_counts = count_category_clicks(actions, by=["session_id"])
    ranked = top_k(
        click_counts, k, ["click_count"], "session_id", "session_rank", ["category_id"]
    )
    return ranked.select("category_id", "session_rank", "session_id", "click_count")


def get_top_categories_per_document(
    actions: DataFrame, users: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` categories for each valid document's cohort, scanning the actions once."""
    daily_user_counts = count_category_actions(actions, by=["user_id", "action_date"])
    counts = (
        weight_facts_by_document(daily_user_counts, users, documents)
        .groupBy("condition_id", "category_id")
        .agg(
            *(
                F.sum(F.col(name) * F.col("weight")).alias(name)
                for name in STAGE_COUNT_COLUMNS
            )
        )
    )
    return get_top_categories(counts, k, by=["condition_id"])
