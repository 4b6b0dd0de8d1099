"""Train and save the prediction models, and use them to score new data."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.folders import materialize
from footfall.models import click_abuse, session_orders
from footfall.operators.ad_log import parse_clicks
from footfall.sources.schemas import ACTIONS, AD_LOG, USERS
from footfall.sources.tables import Source


@dataclass(frozen=True)
class PredictionPipeline:
    """A model's feature extraction, training (before a cutoff date) and scoring (from a date on)."""

    read_cases: Callable[[Source], DataFrame]
    train: Callable[[DataFrame, datetime.date, str], None]
    score: Callable[[DataFrame, datetime.date, str], DataFrame]

    def backtest(
        self, source: Source, cutoff: datetime.date, model_path: str
    ) -> DataFrame:
        """Train and save a model on data before `cutoff`, then score the remaining data."""
        features = materialize(self.read_cases(source), "cases")
        self.train(features, cutoff, model_path)
        return self.score(features, cutoff, model_path)


PREDICTION_PIPELINES = {
    "session-orders": PredictionPipeline(
        lambda source: session_orders.build_session_features(
            source.read(ACTIONS), source.read(USERS)
        ),
        session_orders.train,
        session_orders.score,
    ),
    "click-abuse": PredictionPipeline(
        lambda source: click_abuse.build_early_click_features(
            parse_clicks(source.read(AD_LOG))
        ),
        click_abuse.train,
        click_abuse.score,
    ),
}
