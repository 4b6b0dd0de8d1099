"""Supervised bot detection for ad clicks, trained on labels from staff reviews.

Behavioural features identify even low-volume bots: regular click intervals, round-the-clock
activity, frequent city changes and clicks coordinated with other accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.times import SECONDS_PER_HOUR, floor_time
from footfall.models import classifier
from footfall.operators.joins import lookup
from footfall.operators.sequences import with_next_value

# Per-user ratios in [0, 1], in order: click intervals in the most common bucket, active hours of
# the day out of those possible, clicks that change city, and clicks coinciding with another user's.
FEATURE_COLUMNS = ("beat", "restlessness", "hopping", "company")

_INTERVAL_TOLERANCE_RATIO = 1.25
_SLOT_SECONDS = 5
_NUM_BINS = 8


def build_robot_features(clicks: DataFrame) -> DataFrame:
    """Compute each user's `click_count` and `FEATURE_COLUMNS`, deduplicating resent clicks."""
    click = F.struct(
        F.unix_millis("event_time").alias("millis"), "city", "ad_id"
    ).alias("click")
    slot = F.xxhash64("ad_id", floor_time("event_time", _SLOT_SECONDS)).alias("slot")
    events = materialize(
        clicks.select("user_id", "event_time", click, slot).distinct(), "clicks"
    )
    slot_flags = events.groupBy("slot").agg(
        F.expr("min(user_id) != max(user_id)").alias("joined")
    )
    events = lookup(events, slot_flags.filter("joined"), "slot", "left")
    interval_bucket = F.floor(
        F.log(_INTERVAL_TOLERANCE_RATIO, F.expr("next_click.millis - click.millis + 1"))
    )
    hour_mask = F.expr(
        f"shiftleft(1, int(click.millis div {SECONDS_PER_HOUR * 1000} % 24))"
    )
    interval_stats = (
        with_next_value(events, "user_id", "event_time", "click")
        .groupBy("user_id", interval_bucket)
        .agg(
            F.count("*").alias("clicks"),
            F.bit_or(hour_mask).alias("hours"),
            F.expr("count_if(next_click.city != click.city)").alias("hops"),
            F.count("joined").alias("joined"),
        )
    )
    total_clicks = F.sum("clicks")
    return interval_stats.groupBy("user_id").agg(
        total_clicks.alias("click_count"),
        ((F.max("clicks") - 1) / total_clicks).alias("beat"),
        (F.bit_count(F.bit_or("hours")) / F.least(total_clicks, F.lit(24))).alias(
            "restlessness"
        ),
        (F.sum("hops") / total_clicks).alias("hopping"),
        (F.sum("joined") / total_clicks).alias("company"),
    )


def get_majority_labels(reviews: DataFrame) -> DataFrame:
    """Label each user by majority vote of `robot` and `human` reviews. Tied users are omitted."""
    vote_margin = F.expr(
        "count_if(verdict = 'robot') - count_if(verdict = 'human')"
    ).alias("lead")
    margins = reviews.groupBy("user_id").agg(vote_margin).filter("lead != 0")
    return margins.select("user_id", (F.col("lead") > 0).alias("reviewed_as_robot"))


def score_robots(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train on labelled users, then add each user's predicted `robot_chance` and label, if any."""
    users = materialize(
        features.join(get_majority_labels(reviews), "user_id", "left"), "manners"
    )
    bins = {
        f"{name}_grade": F.floor(F.col(name) * _NUM_BINS) for name in FEATURE_COLUMNS
    }
    bins["volume_grade"] = F.floor(F.log2("click_count"))
    # Feature cross: activity spread over many hours is only informative at high click volume.
    bins["stamina_grade"] = 100 * bins["volume_grade"] + bins["restlessness_grade"]
    binned = users.withColumns(bins)
    labelled = binned.filter("reviewed_as_robot IS NOT NULL")
    model = classifier.fit(labelled, list(bins), "reviewed_as_robot")
    return classifier.predict(model, binned, "robot_chance").drop(*bins)
