"""Result tables for reports, backed by a JDBC database or a Parquet directory.

Appends resolve columns by position, preserve the rows of earlier runs, and are atomic: a failed
append raises an exception and adds no rows.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.folders import materialize, create_scratch_dir
from footfall.sinks.logs import AppendLog

RESULTS_URL_KEY = "spark.footfall.results.url"
JDBC_OPTION_PREFIX = "spark.footfall.results.option."


@dataclass(frozen=True)
class ResultTable:
    """A result table's name and DDL schema."""

    name: str
    schema: str

    def by_position(self, df: DataFrame) -> DataFrame:
        """Rename and cast the columns of `df` to this table's schema, matching by position."""
        target_schema = StructType.fromDDL(self.schema)
        if len(df.columns) != len(target_schema):
            raise ValueError(
                f"{self.name} has {len(target_schema)} columns, got {len(df.columns)}"
            )
        return df.toDF(*target_schema.names).to(target_schema)


class ResultDatabase(ABC):
    """A storage backend for result tables."""

    @abstractmethod
    def append(self, table: ResultTable, df: DataFrame) -> None:
        """Append `df` atomically, creating the table if it does not exist."""

    @abstractmethod
    def read(self, table: ResultTable) -> DataFrame:
        """Read the rows appended by all runs so far."""


class ParquetResultDatabase(ResultDatabase):
    """A Parquet backend with one directory per table and one segment per append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, table: ResultTable, df: DataFrame) -> None:
        self._log(table).append(uuid.uuid4().hex, table.by_position(df))

    def read(self, table: ResultTable) -> DataFrame:
        return self._log(table).read()

    def _log(self, table: ResultTable) -> AppendLog:
        return AppendLog(self.spark, f"{self.path}/{table.name}", table.schema)


class JdbcResultDatabase(ResultDatabase):
    """A JDBC backend. `options` are Spark JDBC data source options, such as `user`.

    Spark commits each partition separately, so an append first writes to a staging table in
    parallel, and the database then copies it into the result table in a single statement.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {"batchsize": "10000", "numPartitions": "16", **(options or {})}
        if url.startswith("jdbc:derby:"):
            # Spark stores strings in Derby as CLOB, which Derby cannot compare.
            self.options.setdefault("pushDownPredicate", "false")

    def append(self, table: ResultTable, df: DataFrame) -> None:
        df = table.by_position(df)
        # A task retried after it commits stages duplicate rows. Duplicates share a row_id but not
        # a copy_id, which uses a JVM UUID because Spark's random functions repeat values on retry.
        indexed_df = materialize(
            df.withColumn("row_id", F.monotonically_increasing_id()), "rows"
        )
        copy_id = F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
        staged_df = indexed_df.withColumn("copy_id", copy_id)
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._write(df.limit(0), table.name, "ignore")
        self._write(staged_df.limit(0), staging_table, "error")
        with closing(self._connect()) as connection:
            statement = connection.createStatement()
            quote = connection.getMetaData().getIdentifierQuoteString()
            *data_cols, row_id_col, copy_id_col = (
                f"{quote}{c}{quote}" for c in staged_df.columns
            )
            try:
                self._write(staged_df, staging_table, "append")
                statement.executeUpdate(f"""
                    INSERT INTO {table.name} SELECT {", ".join(data_cols)} FROM {staging_table}
                    JOIN (SELECT {row_id_col} AS kept_row, MIN({copy_id_col}) AS kept_copy
                          FROM {staging_table} GROUP BY {row_id_col}) kept
                    ON {row_id_col} = kept_row AND {copy_id_col} = kept_copy""")
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def read(self, table: ResultTable) -> DataFrame:
        df = self.spark.read.jdbc(self.url, table.name, properties=self.options)
        return table.by_position(df)

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        df.write.jdbc(self.url, table_name, mode=mode, properties=self.options)

    def _connect(self):
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def open_result_database(
    spark: SparkSession, location: str | None = None
) -> ResultDatabase:
    """Open the result database at a JDBC URL or directory path.

    `location` defaults to the session's `spark.footfall.results.url`, or to a new scratch directory
    if that is unset. JDBC options are read from `spark.footfall.results.option.<name>`.
    """
    location = location or spark.conf.get(RESULTS_URL_KEY, None)
    if not location:
        return ParquetResultDatabase(spark, create_scratch_dir(spark, "results").path)
    if not location.startswith("jdbc:"):
        return ParquetResultDatabase(spark, location)
    options = {
        key.removeprefix(JDBC_OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_OPTION_PREFIX)
    }
    return JdbcResultDatabase(spark, location, options)
