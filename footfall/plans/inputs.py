"""Batch and streaming input helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import create_scratch_dir
from footfall.sources.schemas import AD_LOG, Table
from footfall.sources.tables import FolderSource
from footfall.sources.topics import ParquetTopic
from footfall.streaming.runner import StreamConfig


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return FolderSource(spark, data_dir).read(table)


def read_all(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read(spark, data_dir, table) for table in tables]


class Replay:
    """Replay the ad log as a topic, with a scratch directory for the checkpoint and outputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.source = FolderSource(spark, data_dir)
        self.topic = ParquetTopic(self.source.path(AD_LOG), start_at="earliest")
        self._folder = create_scratch_dir(spark, "replay")
        self.run = StreamConfig(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def messages(self) -> DataFrame:
        return self.topic.subscribe(self.source.spark, self.run.checkpoint)
