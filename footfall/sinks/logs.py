"""Append-only Parquet logs with atomic, idempotent writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.folders import Folder, empty_table


class AppendLog:
    """A directory of named Parquet segments, readable by batch jobs and streaming queries."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = Folder(spark, path)
        self.schema = schema

    def has(self, segment_name: str) -> bool:
        return (self.folder / segment_name).exists()

    def append(self, segment_name: str, df: DataFrame) -> None:
        """Write `df` in the log's schema as the named segment, unless it already exists."""
        if not self.has(segment_name):
            with self.folder.publish(segment_name) as staging_dir:
                df.to(StructType.fromDDL(self.schema)).write.mode("append").parquet(
                    staging_dir.path
                )

    def read(self, segment_name: str | None = None) -> DataFrame:
        """Read the named segment, or all segments by default."""
        source_dir = self.folder / segment_name if segment_name else self.folder
        if not source_dir.exists():
            return empty_table(source_dir.spark, self.schema)
        reader = source_dir.spark.read.schema(self.schema)
        return reader.parquet(source_dir.path, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame for a downstream query."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.parquet(f"{self.folder.path}/[^_]*")
