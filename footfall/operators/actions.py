"""Action table transformations: type conversion, action kinds, id lists and funnel counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import (
    CLICK,
    ID_LIST_COLUMNS,
    NO_CLICK,
    ORDER,
    PAY,
    action_kind,
)
from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import is_non_empty, tokens
from footfall.functions.times import exact_date, exact_time

STAGE_COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def convert_types(actions: DataFrame) -> DataFrame:
    """Parse dates, times and id lists, and map `NO_CLICK` to null. Drop invalid dates and times."""
    click_id_columns = ("click_category_id", "click_product_id")
    return (
        actions.withColumn("action_date", evaluate_once(exact_date("action_date")))
        .withColumn("action_time", evaluate_once(exact_time("action_time")))
        .dropna(subset=["action_date", "action_time"])
        .withColumns(
            {name: F.nullif(name, F.lit(NO_CLICK)) for name in click_id_columns}
        )
        .withColumns({name: tokens(name) for name in ID_LIST_COLUMNS})
    )


def get_unconvertible_actions(actions: DataFrame) -> DataFrame:
    """Return the actions that `convert_types` drops, unchanged, with a `reason` column."""
    bad_date = exact_date("action_date").isNull()
    bad_time = exact_time("action_time").isNull()
    reason = F.when(bad_date, "bad_date").otherwise("bad_time")
    return actions.filter(bad_date | bad_time).withColumn("reason", reason)


def count_daily_actions_by_kind(actions: DataFrame) -> DataFrame:
    """Count actions and distinct users per raw `action_date` string and action kind."""
    return actions.groupBy("action_date", action_kind().alias("action_kind")).agg(
        F.count("*").alias("action_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def explode_ids(actions: DataFrame) -> DataFrame:
    """Explode each action's four id lists into one row per id, with its 1-based list position."""
    key_columns = ["user_id", "session_id", "action_time"]
    return (
        actions.unpivot(key_columns, list(ID_LIST_COLUMNS), "list_name", "id_list")
        .select(*key_columns, "list_name", F.posexplode(tokens("id_list")))
        .selectExpr(
            *key_columns, "list_name", "pos + 1 AS item_position", "col AS item_id"
        )
    )


def count_stages(
    actions: DataFrame, item_type: str, is_click: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count clicks, orders and payments per `<item_type>_id`, for `category` or `product`.

    An action counts only at its first matching funnel stage: as one click, otherwise as an order
    of each listed id, otherwise as a payment of each listed id. Ids are strings. Counts are
    weighted by the `weight` column, if present.
    """
    is_order = is_non_empty(f"order_{item_type}_ids")
    stage = F.when(is_click, CLICK).when(is_order, ORDER).otherwise(PAY)
    ids = (
        F.when(is_click, F.array(F.col(f"click_{item_type}_id").cast("string")))
        .when(is_order, tokens(f"order_{item_type}_ids"))
        .otherwise(tokens(f"pay_{item_type}_ids"))
    )
    exploded = actions.select(
        *by,
        get_row_weight(actions).alias("weight"),
        stage.alias("stage"),
        F.explode(ids).alias(f"{item_type}_id"),
    )
    stage_totals = (
        F.sum(F.when(F.col("stage") == name, F.col("weight")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in (CLICK, ORDER, PAY)
    )
    return exploded.groupBy(*by, f"{item_type}_id").agg(*stage_totals)


def get_row_weight(actions: DataFrame) -> Column:
    """Return the `weight` column if present, as in a cohort, otherwise a literal 1."""
    return F.col("weight") if "weight" in actions.columns else F.lit(1)
