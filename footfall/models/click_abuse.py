"""Predict from a user's first few clicks on an ad whether they will be banned that day."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.text import is_full_match
from footfall.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from footfall.models import classifier
from footfall.operators.bans import COUNTER_KEY, DEFAULT_RULE, BanRule, count_clicks
from footfall.operators.joins import lookup

_FEATURE_COLUMNS = ("pace", "day_part", "cities", "has_account")


def _median_gap_bucket(times_ms: Column) -> Column:
    """Return the log2 bucket of the median gap in a sorted array of millisecond timestamps."""
    num_gaps = F.size(times_ms) - 1
    gaps = F.zip_with(
        F.slice(times_ms, 2, num_gaps),
        F.slice(times_ms, 1, num_gaps),
        lambda a, b: a - b,
    )
    return F.floor(F.log2(F.get(F.sort_array(gaps), (num_gaps / 2).cast("int")) + 1))


def build_early_click_features(
    clicks: DataFrame, num_clicks: int = 5, rule: BanRule = DEFAULT_RULE
) -> DataFrame:
    """Build one feature row per day, user and ad with at least `num_clicks` clicks.

    Features use only the first `num_clicks` clicks to arrive; `reaches_threshold` is the label.
    """
    click_counts = count_clicks(clicks, COUNTER_KEY).filter(
        F.col("click_count") >= num_clicks
    )
    label = (F.col("click_count") >= rule.threshold).alias("reaches_threshold")
    labels_df = materialize(click_counts.select(*COUNTER_KEY, label), "cases")
    arrival_window = Window.partitionBy(COUNTER_KEY).orderBy("arrived_at", "message_id")
    return (
        lookup(clicks, labels_df, COUNTER_KEY)
        .withColumn("place", F.row_number().over(arrival_window))
        .filter(F.col("place") <= num_clicks)
        .groupBy(labels_df.columns)
        .agg(
            _median_gap_bucket(
                F.sort_array(F.collect_list(F.unix_millis("event_time")))
            ).alias("pace"),
            F.floor(
                F.unix_seconds(F.min("event_time"))
                % SECONDS_PER_DAY
                / (3 * SECONDS_PER_HOUR)
            ).alias("day_part"),
            F.size(F.collect_set("city")).alias("cities"),
        )
        .withColumn("has_account", is_full_match("user_id", "[0-9]+"))
    )


def train(cases: DataFrame, before: datetime.date, model_path: str) -> None:
    """Train on rows dated earlier than `before` and save the model to a new folder."""
    train_df = cases.filter(F.col("click_day") < before)
    classifier.fit(train_df, _FEATURE_COLUMNS, "reaches_threshold").save(model_path)


def score(cases: DataFrame, since: datetime.date, model_path: str) -> DataFrame:
    """Return the label and the saved model's `abuse_probability` for rows on or after `since`."""
    recent_df = cases.filter(F.col("click_day") >= since)
    scored_df = classifier.predict(
        PipelineModel.load(model_path), recent_df, "abuse_probability"
    )
    return scored_df.select(*COUNTER_KEY, "reaches_threshold", "abuse_probability")
