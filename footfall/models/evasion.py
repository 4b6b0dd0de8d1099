"""Anomaly scoring for users who click ads like bots but stay under the ban threshold.

The baseline is the median and 90th percentile of each signal over all users under the threshold,
which is robust to a small minority of bots. Only values above the median contribute to the score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.times import SECONDS_PER_MINUTE, floor_time
from footfall.operators.ad_reports import summarize_shopping_activity
from footfall.operators.bans import COUNTER_KEY, DEFAULT_RULE, BanRule

SIGNAL_COLUMNS = (
    "peak_ad_clicks",
    "peak_day_clicks",
    "peak_minute_clicks",
    "clicks_per_action",
)

_UPPER_TAIL = 0.9
# Minimum scale in log space; prevents a low-variance signal from dominating the score.
_MIN_SCALE = 0.5


def build_click_features(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each user's peak clicks (per ad-day, day and minute) and clicks per shop action."""
    user, day, ad, minute = map(F.col, ("user_id", "click_day", "ad_id", "minute"))
    grouped_counts = (
        clicks.withColumn("minute", floor_time("event_time", SECONDS_PER_MINUTE))
        .groupingSets(
            [(user, day, ad), (user, day), (user, minute)], *COUNTER_KEY, "minute"
        )
        .count()
    )
    grain_filters = {
        "peak_ad_clicks": ad.isNotNull(),
        "peak_day_clicks": day.isNotNull() & ad.isNull(),
        "peak_minute_clicks": minute.isNotNull(),
    }
    count = F.col("count")
    user_stats = grouped_counts.groupBy("user_id").agg(
        F.sum(F.when(minute.isNotNull(), count)).alias("click_count"),
        *(
            F.max(F.when(is_grain, count)).alias(name)
            for name, is_grain in grain_filters.items()
        ),
    )
    clicks_per_action = F.col("click_count") / (F.zeroifnull("action_count") + 1)
    return user_stats.join(
        summarize_shopping_activity(actions), "user_id", "left"
    ).select(*user_stats.columns, clicks_per_action.alias("clicks_per_action"))


def score_evasion(features: DataFrame, rule: BanRule = DEFAULT_RULE) -> DataFrame:
    """Add `evasion_score` and its top contributor, `main_signal`, for users under the threshold.

    The score is the root mean square of the log-transformed signals' excess over the median,
    scaled by the distance from the median to the 90th percentile. Typical users score below 1.
    """
    users = materialize(
        features.filter(F.col("peak_ad_clicks") < rule.threshold), "behaviour"
    )
    baseline = users.agg(
        *(
            F.percentile_approx(F.log1p(name), [0.5, _UPPER_TAIL]).alias(name)
            for name in SIGNAL_COLUMNS
        )
    ).first()
    excess = {}
    for name in SIGNAL_COLUMNS:
        median, upper_quantile = baseline[name] or (0.0, 0.0)
        scale = max(upper_quantile - median, _MIN_SCALE)
        excess[name] = F.greatest((F.log1p(name) - median) / scale, F.lit(0.0))
    score = F.sqrt(
        sum(value * value for value in excess.values()) / len(SIGNAL_COLUMNS)
    )
    top_signal = F.greatest(
        *(
            F.struct(excess[name].alias("excess"), F.lit(name).alias("signal"))
            for name in SIGNAL_COLUMNS
        )
    )
    return users.withColumns(
        {"evasion_score": score, "main_signal": F.when(score > 0, top_signal["signal"])}
    )
