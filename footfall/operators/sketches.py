"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.actions import is_category_click
from footfall.functions.times import to_local_date
from footfall.operators.sessions import summarize_sessions

# 2^13 HyperLogLog buckets: at most 8 kB per sketch and a standard error of about 1.2%.
_BUCKET_BITS = 13
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_category_visitors(actions: DataFrame) -> DataFrame:
    """Return each category's click count and approximate distinct user and session counts."""
    user_sketch = F.hll_sketch_agg("user_id", _BUCKET_BITS)
    session_sketch = F.hll_sketch_agg(F.nullif("session_id", F.lit("")), _BUCKET_BITS)
    return (
        actions.filter(is_category_click())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(
            F.count("*").alias("click_count"),
            F.hll_sketch_estimate(user_sketch).alias("user_estimate"),
            F.hll_sketch_estimate(session_sketch).alias("session_estimate"),
        )
    )


def build_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Return the click count and a HyperLogLog sketch of `users` per day and ad."""
    # Hash the id first: the sketch ignores empty strings, but an empty user id counts as a user.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _BUCKET_BITS)
    return clicks.groupBy("click_day", "ad_id").agg(
        F.count("*").alias("click_count"), user_sketch.alias("users")
    )


def estimate_ad_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per ad, daily and over the trailing `days`, from sketches alone."""
    trailing_window = (
        Window.partitionBy("ad_id")
        .orderBy(F.unix_date("click_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "click_day",
        "ad_id",
        "click_count",
        F.hll_sketch_estimate("users").alias("day_reach"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(trailing_window)).alias(
            "week_reach"
        ),
    )


def estimate_session_duration_quantiles(
    actions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily p50, p90 and p99 session duration, with rank error at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "duration_seconds", list(_QUANTILES.values()), accuracy
    )
    return (
        summarize_sessions(actions)
        .groupBy(to_local_date("started_at").alias("start_day"))
        .agg(
            F.count("*").alias("session_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_clickers(clicks: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find users with at least 1 / `inverse_support` of a day's clicks, without exact counting.

    A frequent-items sketch tracking 8 * `inverse_support` items overestimates by less than half of
    that share and never underestimates. Every user at or above the share is therefore returned,
    and no user below half of it.
    """
    top_users = F.expr(
        f"approx_top_k(user_id, {2 * inverse_support:d}, {8 * inverse_support:d})"
    )
    daily_stats = clicks.groupBy("click_day").agg(
        F.count("*").alias("day_clicks"), top_users.alias("top")
    )
    return (
        daily_stats.select(
            "click_day",
            F.inline("top").alias("user_id", "click_estimate"),
            "day_clicks",
        )
    ).filter(F.col("click_estimate") * inverse_support >= F.col("day_clicks"))
