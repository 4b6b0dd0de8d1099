"""Batch report job: a cohort's top categories and the top sessions by clicks in each."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.operators.categories import (
    count_category_actions,
    filter_clicks_by_category,
    get_top_categories,
    get_top_sessions,
)
from footfall.operators.cohorts import weight_cohort_actions
from footfall.operators.conditions import DEFAULT_DOCUMENT, Conditions, parse_document
from footfall.sinks.results import ResultDatabase, ResultTable
from footfall.sources.schemas import ACTIONS, USERS
from footfall.sources.tables import Source

# Existing dashboards depend on these table names.
TOP_CATEGORIES = ResultTable(
    "category_top10",
    "task_id string, category_id string, click_count bigint, order_count bigint, pay_count bigint",
)
TOP_SESSIONS = ResultTable(
    "top10_cid_top10_sid_count",
    "task_id string, category_id string, session_id string, click_count bigint",
)


def rank_cohort(
    source: Source,
    conditions: Conditions,
    num_categories: int = 10,
    num_sessions: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Return the cohort's top categories and the top sessions for each category."""
    actions = source.read(ACTIONS)
    users = source.read(USERS)
    counts = count_category_actions(weight_cohort_actions(actions, users, conditions))
    top_categories = materialize(
        get_top_categories(counts, num_categories), "categories"
    )
    # Filter to the top categories first to reduce the input to the second join with users.
    clicks = weight_cohort_actions(
        filter_clicks_by_category(actions, top_categories), users, conditions
    )
    return top_categories, get_top_sessions(clicks, num_sessions)


def add_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Add `task_id` as the first column."""
    return df.select(F.lit(task_id).alias("task_id"), "*")


def run(
    source: Source,
    results: ResultDatabase,
    conditions_document: str = DEFAULT_DOCUMENT,
    task_id: str | None = None,
) -> str:
    """Append both reports for the cohort of a conditions document, and return the task id."""
    task_id = task_id or str(uuid.uuid4())
    categories, sessions = rank_cohort(
        source, parse_document(source.spark, conditions_document)
    )
    # Materialize both reports before appending either, so a failed scan leaves no partial output.
    sessions = materialize(sessions, "sessions")
    results.append(
        TOP_CATEGORIES, add_task_id(categories.drop("category_rank"), task_id)
    )
    results.append(TOP_SESSIONS, add_task_id(sessions.drop("session_rank"), task_id))
    return task_id


def read_report(results: ResultDatabase, task_id: str) -> DataFrame:
    """Read a run's categories left-joined to their sessions, which are null if it has no clicks."""
    categories = results.read(TOP_CATEGORIES).filter(F.col("task_id") == task_id)
    sessions = results.read(TOP_SESSIONS).withColumnRenamed(
        "click_count", "session_click_count"
    )
    return categories.join(sessions, ["task_id", "category_id"], "left")
