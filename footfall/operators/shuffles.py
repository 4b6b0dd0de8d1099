"""Repartitioning that scales the partition count with the table to keep task size bounded."""

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 2**19


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about `count` rows by `keys`, exceeding the session's partition count if needed.

    An aggregation on these keys then builds its hash tables after the shuffle, from a bounded
    number of rows. This suits high-cardinality aggregations, for which Spark would otherwise hold
    each input split in memory and then a fixed fraction of the whole table.
    """
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(default_partitions, -(-count // _ROWS_PER_TASK)), *keys)
