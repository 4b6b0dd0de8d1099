"""Predict whether a session will place an order from its first action and the user's profile."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import action_kind, is_order
from footfall.functions.times import to_local_date
from footfall.models import classifier
from footfall.operators.joins import lookup
from footfall.operators.sessions import get_session_actions

_FEATURE_COLUMNS = ("opening_kind", "trade", "gender", "age_band")


def build_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per session with `start_day`, features at session start, and `has_order`."""
    first_action = F.min(F.struct("at", action_kind().alias("kind"), "user_id"))
    sessions = (
        get_session_actions(actions)
        .groupBy("session_id")
        .agg(
            to_local_date(first_action["at"]).alias("start_day"),
            first_action["kind"].alias("opening_kind"),
            first_action["user_id"].alias("user_id"),
            F.bool_or(is_order()).alias("has_order"),
        )
    )
    profile = F.struct(
        F.lower(F.trim("professional")).alias("trade"),
        F.lower(F.trim("gender")).alias("gender"),
        F.floor(F.col("age") / 10).alias("age_band"),
    )
    profiles = users.groupBy("user_id").agg(F.max(profile).alias("profile"))
    return lookup(sessions, profiles.select("user_id", "profile.*"), "user_id", "left")


def train(openings: DataFrame, before: datetime.date, model_path: str) -> None:
    """Train on sessions that started before the given date and save the model to a new path."""
    training_sessions = openings.filter(F.col("start_day") < before)
    classifier.fit(training_sessions, _FEATURE_COLUMNS, "has_order").save(model_path)


def score(openings: DataFrame, since: datetime.date, model_path: str) -> DataFrame:
    """Return the saved model's `order_probability` and the label for sessions from `since` on."""
    recent_sessions = openings.filter(F.col("start_day") >= since)
    predictions = classifier.predict(
        PipelineModel.load(model_path), recent_sessions, "order_probability"
    )
    return predictions.select("session_id", "has_order", "order_probability")
