"""Data quality checks to run on the source tables before reporting."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import ID_LIST_COLUMNS, is_category_click
from footfall.functions.text import is_number_list, is_non_empty
from footfall.functions.times import to_local_date, exact_date, exact_time
from footfall.operators.shuffles import repartition_by_row_count


def count_rule_violations(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the number of failing actions and the total action count for each quality rule."""
    product_actions = actions.withColumnRenamed("click_product_id", "product_id")
    reports = [
        _check_row_rules(actions),
        _check_foreign_key("unknown_user", actions, users, "user_id", F.lit(True)),
        _check_foreign_key("unknown_city", actions, cities, "city_id", F.lit(True)),
        _check_foreign_key(
            "unknown_product",
            product_actions,
            products,
            "product_id",
            F.col("product_id") > 0,
        ),
    ]
    return reduce(DataFrame.union, reports)


def _check_row_rules(actions: DataFrame) -> DataFrame:
    action_date = exact_date("action_date")
    action_time = exact_time("action_time")
    action_type_flags = (
        is_category_click(),
        is_non_empty("order_category_ids"),
        is_non_empty("pay_category_ids"),
    )
    invalid_list_flags = (
        is_non_empty(name) & ~is_number_list(name) for name in ID_LIST_COLUMNS
    )
    rules = {
        "bad_date": action_date.isNull(),
        "bad_time": action_time.isNull(),
        "date_mismatch": action_date != to_local_date(action_time),
        "no_session": ~is_non_empty("session_id"),
        "mixed_kind": sum(flag.cast("int") for flag in action_type_flags) > 1,
        "bad_list": reduce(operator.or_, invalid_list_flags),
    }
    occurrences = F.col("count")
    violation_counts = {
        name: F.when(is_violated, occurrences) for name, is_violated in rules.items()
    }
    return _aggregate_violations(
        count_row_occurrences(actions),
        {**violation_counts, "repeated_row": occurrences - 1},
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`, bounding the number of distinct rows per task.

    This calls `df.count()` first, so materialize `df` if it is expensive to compute.
    """
    return (
        repartition_by_row_count(df, df.count(), *df.columns)
        .groupBy(df.columns)
        .count()
    )


def _check_foreign_key(
    rule_name: str,
    actions: DataFrame,
    dimension: DataFrame,
    join_key: str,
    is_applicable: Column,
) -> DataFrame:
    dimension_keys = (
        dimension.select(join_key).distinct().withColumn("known", F.lit(True))
    )
    key_counts = (
        actions.groupBy(join_key).count().join(dimension_keys, join_key, "left")
    )
    return _aggregate_violations(
        key_counts,
        {rule_name: F.when(is_applicable & F.isnull("known"), F.col("count"))},
    )


def _aggregate_violations(
    row_counts: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    totals = row_counts.agg(
        F.zeroifnull(F.sum("count")).alias("total_rows"),
        *(
            F.zeroifnull(F.sum(count)).alias(rule_name)
            for rule_name, count in violation_counts.items()
        ),
    )
    unpivoted = totals.unpivot(
        "total_rows", list(violation_counts), "rule_name", "failed_rows"
    )
    return unpivoted.select("rule_name", "failed_rows", "total_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and exact distinct count in a single scan."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value").withColumn(
        "copies", F.lit(1)
    )
    # Add a zero-count null row per column so that an empty table's columns are still profiled.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None).cast("string"), F.lit(0)
    )
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("copies"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def count_total_and_distinct_rows(df: DataFrame, group_col: str) -> DataFrame:
    """Count the total and distinct rows for each value of `group_col`."""
    return (
        count_row_occurrences(df)
        .groupBy(group_col)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
