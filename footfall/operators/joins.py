"""A join that stays balanced when the join key is skewed."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**30


def lookup(
    facts: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `facts` to `table`, which may be of any size.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the join key, before or after the
    join, silently disables this optimization. Hiding the partitioning of `table` and of the result
    from the planner keeps it enabled.
    """
    return _hide_partitioning(facts.join(_hide_partitioning(table), on, how))


def _hide_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more than the current number of partitions moves no data.
    return df.coalesce(_MAX_PARTITIONS)
