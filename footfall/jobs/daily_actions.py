"""Store the actions table partitioned by day, so a single day can be overwritten with corrections."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import exact_date
from footfall.sources.schemas import ACTIONS


def overwrite_day_partitions(actions: DataFrame, path: str) -> None:
    """Overwrite only the day partitions present in `actions`.

    Actions with a missing or malformed date are written to the null `stored_day` partition.
    """
    dated_actions = ACTIONS.bind(actions).withColumn(
        "stored_day", exact_date("action_date")
    )
    # Rebalance to split skewed days across tasks and avoid many small files for low-volume days.
    writer = dated_actions.hint("rebalance", "stored_day").write.partitionBy(
        "stored_day"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def overwrite_single_day(actions: DataFrame, path: str, day: datetime.date) -> None:
    """Overwrite the partition for `day` with that day's actions, ignoring rows for other days."""
    overwrite_day_partitions(
        actions.filter(F.col("action_date") == day.isoformat()), path
    )


def read_daily_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored actions. Filter on `stored_day` for partition pruning."""
    return spark.read.schema(f"{ACTIONS.schema}, stored_day date").parquet(path)
