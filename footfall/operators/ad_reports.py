"""Batch reports on ad clicks, for advertisers and for the staff who manage bans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.actions import ORDER, PAY, is_order, count_by_kind
from footfall.functions.times import SECONDS_PER_DAY, to_local_date, exact_time
from footfall.operators.bans import COUNTER_KEY, DEFAULT_RULE, BanRule, count_clicks
from footfall.operators.sequences import as_of_join


def compute_daily_totals_by_zone(
    clicks: DataFrame, zones: Sequence[str], rule: BanRule = DEFAULT_RULE
) -> DataFrame:
    """Count clicks and offenders per local calendar day in each of the given time zones."""
    local_days = (
        F.struct(
            F.lit(zone).alias("zone_name"),
            to_local_date("event_time", zone).alias("click_day"),
        )
        for zone in dict.fromkeys(zones)
    )
    clicks_by_zone = clicks.select("user_id", "ad_id", F.inline(F.array(*local_days)))
    offender_id = F.when(F.col("click_count") >= rule.threshold, F.col("user_id"))
    return (
        count_clicks(clicks_by_zone, ["zone_name", *COUNTER_KEY])
        .groupBy("zone_name", "click_day")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.count_distinct(offender_id).alias("offender_count"),
        )
    )


def rollup_clicks_by_region(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct users per city, with area and day subtotals and a grand total."""
    rollup_columns = ["click_day", "area", "city"]
    grain = (
        F.when(F.grouping("click_day") == 1, "all")
        .when(F.grouping("area") == 1, "day")
        .when(F.grouping("city") == 1, "area")
        .otherwise("city")
    )
    totals = clicks.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return totals.select("grain", *rollup_columns, "click_count", "user_count")


def count_blocked_clicks(flagged_clicks: DataFrame) -> DataFrame:
    """Count clean, suspect (admitted, but user later banned) and blocked clicks per day and ad."""
    is_admitted = F.col("admitted")
    is_offender = F.col("ban_batch").isNotNull()
    return flagged_clicks.groupBy("click_day", "ad_id").agg(
        F.count_if(is_admitted & ~is_offender).alias("clean_count"),
        F.count_if(is_admitted & is_offender).alias("suspect_count"),
        F.count_if(~is_admitted).alias("blocked_count"),
    )


def summarize_shopping_activity(actions: DataFrame) -> DataFrame:
    """Count actions, orders and payments per `user_id`, cast to string to match the ad log."""
    return actions.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.count("*").alias("action_count"), *count_by_kind(ORDER, PAY)
    )


def build_offender_profiles(
    clicks: DataFrame,
    banned_users: DataFrame,
    actions: DataFrame,
    rule: BanRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each banned user's peak daily clicks on one ad, joined to their shopping activity."""
    counters = count_clicks(clicks, COUNTER_KEY).select(
        "user_id",
        "click_count",
        (F.col("click_count") >= rule.threshold).alias("banned"),
    )
    offenders = (
        counters.union(banned_users.selectExpr("user_id", "0L", "true"))
        .groupBy("user_id")
        .agg(
            F.max("click_count").alias("peak_ad_clicks"),
            F.bool_or("banned").alias("banned"),
        )
        .filter("banned")
        .drop("banned")
    )
    return offenders.join(
        summarize_shopping_activity(actions), "user_id", "left"
    ).fillna(0)


def attribute_orders(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate orders per ad using last-click attribution within the lookback window."""
    clicks = materialize(
        clicks.selectExpr("user_id", "event_time AS at", "ad_id"), "clicks"
    )
    orders = (
        actions.filter(is_order())
        .select(F.col("user_id").cast("string"), exact_time("action_time").alias("at"))
        .dropna()
        .groupBy("user_id", "at")
        .count()
    )
    orders = materialize(orders, "orders")
    attributed_orders = (
        as_of_join(orders, clicks, ["user_id"], "ad_id", lookback_seconds)
        .groupBy("ad_id")
        .agg(
            F.sum("count").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )
    return (
        count_clicks(clicks, ["ad_id"])
        .join(attributed_orders, "ad_id", "left")
        .fillna(0)
    )
