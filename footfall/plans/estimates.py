"""Queries that use approximate aggregations (sketches) or machine learning models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import create_scratch_dir
from footfall.jobs import ad_reach
from footfall.jobs.predictions import PREDICTION_PIPELINES
from footfall.models import evasion, recommendations, robots, segments
from footfall.operators import sketches
from footfall.operators.ad_log import parse_clicks
from footfall.plans.inputs import read, read_all
from footfall.sources.schemas import ACTIONS, AD_LOG, CLICKER_REVIEWS, PARTNER_AD_LOG
from footfall.sources.tables import FolderSource


def approx_category_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that clicked each category."""
    return sketches.estimate_category_visitors(read(spark, data_dir, ACTIONS))


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's daily and seven-day reach from stored daily sketches."""
    store = ad_reach.open_store(spark, create_scratch_dir(spark, "reach").path)
    ad_reach.merge_batch(read(spark, data_dir, AD_LOG), store, delivery="whole log")
    return ad_reach.estimate_reach(store)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration per day."""
    return sketches.estimate_session_duration_quantiles(read(spark, data_dir, ACTIONS))


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 0.1% of a day's clicks across all ads."""
    return sketches.find_heavy_clickers(parse_clicks(read(spark, data_dir, AD_LOG)))


def session_order_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2019, 12, 29),
) -> DataFrame:
    """Train an order prediction model on sessions before the cutoff and score later sessions."""
    model_dir = create_scratch_dir(spark, "session-orders") / "model"
    return PREDICTION_PIPELINES["session-orders"].backtest(
        FolderSource(spark, data_dir), cutoff, model_dir.path
    )


def click_abuse_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2019, 12, 27),
) -> DataFrame:
    """Predict bans from the first five clicks, training before the cutoff and scoring later days."""
    model_dir = create_scratch_dir(spark, "click-abuse") / "model"
    return PREDICTION_PIPELINES["click-abuse"].backtest(
        FolderSource(spark, data_dir), cutoff, model_dir.path
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2019, 12, 29),
) -> DataFrame:
    """Recommend 10 unclicked products per user, based on click history before the cutoff."""
    history = recommendations.get_click_history(read(spark, data_dir, ACTIONS), cutoff)
    return recommendations.recommend(history)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by search, click, order and payment activity."""
    return segments.segment_users(read(spark, data_dir, ACTIONS))


def evasive_clicker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ad clickers who stay below the ban threshold for bot-like behavior."""
    messages, actions = read_all(spark, data_dir, AD_LOG, ACTIONS)
    return evasion.score_evasion(
        evasion.build_click_features(parse_clicks(messages), actions)
    )


def robot_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bot probability of each user in either ad log, using staff reviews as labels."""
    ad_log, partner_ad_log, reviews = read_all(
        spark, data_dir, AD_LOG, PARTNER_AD_LOG, CLICKER_REVIEWS
    )
    return robots.score_robots(
        robots.build_robot_features(parse_clicks(ad_log.union(partner_ad_log))), reviews
    )
