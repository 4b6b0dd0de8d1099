"""Publish typed ad clicks as messages for the real-time job to consume."""

from pyspark.sql import DataFrame

from footfall.operators.ad_log import render_lines, get_unrenderable_clicks
from footfall.sources.topics import WritableTopic


def run(clicks_df: DataFrame, topic: WritableTopic, quarantine_path: str) -> None:
    """Publish one message per click, quarantining clicks that cannot be serialized to one line."""
    get_unrenderable_clicks(clicks_df).write.mode("append").parquet(quarantine_path)
    topic.publish(render_lines(clicks_df))
