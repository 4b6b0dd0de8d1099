"""Shopping session analytics. Actions without a session id or a valid timestamp are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import (
    CLICK,
    ORDER,
    PAY,
    SEARCH,
    action_kind,
    is_order,
    is_product_click,
    count_by_kind,
)
from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import is_non_empty, normal_keyword, tokens
from footfall.functions.times import to_local_date, exact_time
from footfall.operators.joins import lookup


def get_session_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a session id and a valid time, parsed into the timestamp `at`."""
    action_ts = evaluate_once(exact_time("action_time"))
    return (
        actions.filter(is_non_empty("session_id"))
        .withColumn("at", action_ts)
        .filter("at IS NOT NULL")
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's start, end, duration, user count and action counts by kind."""
    started_at, ended_at = F.min("at"), F.max("at")
    return (
        get_session_actions(actions)
        .groupBy("session_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            (F.unix_seconds(ended_at) - F.unix_seconds(started_at)).alias(
                "duration_seconds"
            ),
            F.count_distinct("user_id").alias("user_count"),
            F.count("*").alias("action_count"),
            *count_by_kind(SEARCH, CLICK, ORDER, PAY),
        )
    )


def compute_daily_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions reaching each stage of the ordered click-order-pay funnel, by start day."""
    session_actions = get_session_actions(actions)
    kind = action_kind()
    action_ts = F.col("at")
    sessions = session_actions.groupBy("session_id").agg(
        to_local_date(F.min("at")).alias("start_day"),
        F.min(F.when(kind == CLICK, action_ts)).alias("first_click"),
        F.max(F.when(kind == PAY, action_ts)).alias("last_payment"),
    )
    orders = session_actions.filter(is_order()).select("session_id", "at").distinct()
    orders_after_click = lookup(orders, sessions, "session_id").filter(
        action_ts >= F.col("first_click")
    )
    first_orders = orders_after_click.groupBy("session_id").agg(
        F.min("at").alias("first_order")
    )
    stages = sessions.join(first_orders, "session_id", "left")
    return stages.groupBy("start_day").agg(
        F.count("*").alias("session_count"),
        F.count("first_click").alias("clicked_sessions"),
        F.count("first_order").alias("ordered_sessions"),
        F.count_if(F.col("last_payment") >= F.col("first_order")).alias(
            "paid_sessions"
        ),
    )


def compute_keyword_click_through(
    actions: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Compute search counts and the click-through rate per keyword.

    A search is a click-through if a product click in the same session follows in `within_seconds`.
    Time is bucketed into slices of that length, so one equi-join is enough: either the last click
    in the search's slice is later than the search, or the first click in the next slice is in range.
    """
    epoch_second = F.unix_seconds("at")
    slice_id = F.floor(epoch_second / within_seconds)
    session_actions = get_session_actions(actions)
    click_bounds = (
        session_actions.filter(is_product_click())
        .withColumn("slice", F.explode(F.array(slice_id, slice_id - 1)))
        .groupBy("session_id", "slice")
        .agg(
            F.max(F.when(F.col("slice") == slice_id, epoch_second)).alias("last_here"),
            F.min(F.when(F.col("slice") < slice_id, epoch_second)).alias("first_after"),
        )
    )
    searches = (
        session_actions.filter(is_non_empty("search_keyword"))
        .withColumns({"keyword": normal_keyword("search_keyword"), "slice": slice_id})
        .filter(is_non_empty("keyword"))
    )
    is_click_through = (F.col("last_here") > epoch_second) | (
        F.col("first_after") <= epoch_second + within_seconds
    )
    return (
        lookup(searches, click_bounds, ["session_id", "slice"], "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_if(is_click_through).alias("followed_count"),
        )
        .withColumn(
            "click_through_rate", F.col("followed_count") / F.col("search_count")
        )
    )


def find_unpaid_products(actions: DataFrame) -> DataFrame:
    """Return each session's ordered products with no payment at or after their last order."""
    id_list_cols = ["order_product_ids", "pay_product_ids"]
    last_ordered_at, last_paid_at = (
        F.max(F.when(F.col("list_name") == name, F.col("at"))) for name in id_list_cols
    )
    return (
        get_session_actions(
            actions.filter(
                is_non_empty(id_list_cols[0]) | is_non_empty(id_list_cols[1])
            )
        )
        .unpivot(["session_id", "at"], id_list_cols, "list_name", "id_list")
        .withColumn("product_id", F.explode(tokens("id_list")))
        .groupBy("session_id", "product_id")
        .agg(
            last_ordered_at.alias("last_ordered_at"), last_paid_at.alias("last_paid_at")
        )
        .filter("last_paid_at IS NULL OR last_paid_at < last_ordered_at")
        .drop("last_paid_at")
    )
