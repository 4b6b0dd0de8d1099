"""Top-k and ranking operators that avoid shuffling an entire group to a single task.

Rows are ordered by `score_cols` descending, then by `tie_breaker` ascending with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.operators.joins import lookup


def _build_sort_order(score_cols: Sequence[str], tie_breaker: str) -> list[Column]:
    return [
        *(F.desc(score_col) for score_col in score_cols),
        F.asc_nulls_last(tie_breaker),
    ]


def top_k(
    df: DataFrame,
    k: int,
    score_cols: Sequence[str],
    tie_breaker: str,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows, overall or per `by` group, numbered from 1 in `rank_col`.

    Each task limits its partition to `k` rows per group before the shuffle.
    """
    sort_order = _build_sort_order(score_cols, tie_breaker)
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
    sort_struct = F.struct(
        *(-F.col(score_col) for score_col in score_cols),
        F.isnull(tie_breaker),
        tie_breaker,
        F.struct("*").alias("row")
    )
    top_rows = (
        df.orderBy(*sort_order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_struct)).alias("all"))
    )
    return top_rows.select(F.posexplode("all")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_col)
    )


def top_dense_ranks(
    df: DataFrame, k: int, score_col: str, rank_col: str, by: Sequence[str]
) -> DataFrame:
    """Return all rows that have one of their group's `k` highest distinct scores."""
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(score_col)))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def dense_rank_all(
    df: DataFrame, count_col: str, rank_col: str, by: Sequence[str]
) -> DataFrame:
    """Dense-rank every row by `count_col` within its group. The `by` columns must not be null.

    Only the distinct counts are sorted; counts that sum to n have under sqrt(2n) distinct values.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(count_col)))
    ranked_counts = df.select(*by, count_col).distinct().withColumn(rank_col, rank)
    return lookup(df, ranked_counts, [*by, count_col]).select(*df.columns, rank_col)


def rank_all(
    df: DataFrame,
    score_cols: Sequence[str],
    tie_breaker: str,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number every row from 1, overall or within its group. The `by` columns must not be null.

    Rows are range-partitioned evenly by the sort order. Each partition is numbered independently,
    then offset by the group's row count in the preceding partitions.
    """
    sort_order = _build_sort_order(score_cols, tie_breaker)
    partitioned = df.repartitionByRange(*by, *sort_order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(partitioned.withColumn("_whole", F.lit(True)), "ranges")
    group_cols = list(by) or ["_whole"]
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .count()
        .select(
            *group_cols, "_range", (running_total - F.col("count")).alias("_offset")
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*sort_order)
    )
    return partitioned.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, (F.col("_offset") + local_rank).alias(rank_col)
    )
