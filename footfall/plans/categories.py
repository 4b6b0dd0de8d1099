"""Queries for category rankings and per-category session statistics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import create_scratch_dir
from footfall.jobs import category_report
from footfall.operators import categories
from footfall.operators.cohorts import weight_cohort_actions
from footfall.operators.conditions import DEFAULT_CONDITIONS, parse_documents
from footfall.plans import sql
from footfall.plans.inputs import Replay, read, read_all
from footfall.sinks.results import open_result_database
from footfall.sources.schemas import ACTIONS, REPORT_CONDITIONS, USERS
from footfall.sources.tables import FolderSource
from footfall.streaming import categories as live_categories

_log = logging.getLogger(__name__)


def category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default cohort's top 10 categories by clicks, then orders, then payments."""
    cohort = weight_cohort_actions(
        *read_all(spark, data_dir, ACTIONS, USERS), DEFAULT_CONDITIONS
    )
    return categories.get_top_categories(categories.count_category_actions(cohort))


CATEGORY_TOP10_SQL = f"WITH {sql.COHORT_CTE} {sql.top_categories('cohort')}"


def category_session_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by clicks for each of the default cohort's top 10 categories."""
    _, top_sessions = category_report.rank_cohort(
        FolderSource(spark, data_dir), DEFAULT_CONDITIONS
    )
    return top_sessions


def _build_top_sessions_sql(actions: str) -> str:
    return f"""
        SELECT category_id,
            row_number() OVER (
                PARTITION BY category_id ORDER BY click_count DESC, session_id NULLS LAST)::INT
                AS session_rank,
            session_id, click_count
        FROM (
            SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
            FROM {actions} WHERE click_category_id <> -1 GROUP BY ALL)
        QUALIFY session_rank <= 10"""


CATEGORY_SESSION_TOP10_SQL = f"""
WITH {sql.COHORT_CTE}, leaders AS ({sql.top_categories("cohort")})
SELECT * FROM ({_build_top_sessions_sql("cohort")}) SEMI JOIN leaders USING (category_id)"""


def category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report with a new task ID and return the join of its two result tables."""
    result_db = open_result_database(spark)
    task_id = category_report.run(FolderSource(spark, data_dir), result_db)
    return category_report.read_report(result_db, task_id)


CATEGORIES_WITH_SESSIONS_SQL = f"""
WITH {sql.COHORT_CTE}, leaders AS ({sql.top_categories("cohort")})
SELECT category_id, leaders.click_count, order_count, pay_count, session_id,
    sessions.click_count AS session_click_count
FROM leaders LEFT JOIN ({_build_top_sessions_sql("cohort")}) sessions USING (category_id)"""


def stamp_task_id(
    spark: SparkSession, data_dir: str, task_id: str = "preview"
) -> DataFrame:
    """Return the category rows a run with the given task ID would append, without writing them."""
    return category_report.add_task_id(
        category_top10(spark, data_dir).drop("category_rank"), task_id
    )


STAMP_TASK_ID_SQL = f"""
SELECT 'preview' AS task_id, * EXCLUDE (category_rank) FROM ({CATEGORY_TOP10_SQL})"""


def segment_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default cohort's top 10 categories per profession and gender."""
    segment_cols = ["professional", "gender"]
    actions, users = read_all(spark, data_dir, ACTIONS, USERS)
    cohort = weight_cohort_actions(actions, users, DEFAULT_CONDITIONS, by=segment_cols)
    return categories.get_top_categories(
        categories.count_category_actions(cohort, segment_cols), by=segment_cols
    )


SEGMENT_CATEGORY_TOP10_SQL = f"""
WITH {sql.COHORT_CTE} {sql.top_categories("cohort", "professional, gender,")}"""


def multi_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per conditions document, quarantining invalid documents."""
    actions, users, raw_documents = read_all(
        spark, data_dir, ACTIONS, USERS, REPORT_CONDITIONS
    )
    documents = parse_documents(raw_documents)
    quarantine_dir = create_scratch_dir(spark, "invalid-documents")
    invalid_documents = quarantine_dir.save(
        raw_documents.join(documents.filter("is_valid"), "condition_id", "left_anti")
    )
    if invalid_count := invalid_documents.count():
        _log.warning(
            "skipped %d invalid conditions documents, listed in %s",
            invalid_count,
            quarantine_dir.path,
        )
    return categories.get_top_categories_per_document(actions, users, documents)


MULTI_COHORT_REPORT_SQL = f"""
WITH {sql.DOCUMENT_COHORTS_CTE} {sql.top_categories("cohorts", "condition_id,")}"""


def category_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, orders, payments and conversion rates per category, across all actions."""
    counts = categories.count_category_actions(read(spark, data_dir, ACTIONS))
    return categories.with_conversion_rates(counts)


CATEGORY_COUNTS_WIDE_SQL = f"""
SELECT *, order_count / nullif(click_count, 0) AS orders_per_click,
    pay_count / nullif(order_count, 0) AS pays_per_order
FROM ({sql.category_counts("user_visit_action")})"""


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nonzero action counts in long format, with one row per category and action type."""
    counts = categories.count_category_actions(read(spark, data_dir, ACTIONS))
    wide_counts = counts.toDF(
        *(column.removesuffix("_count") for column in counts.columns)
    )
    long_counts = wide_counts.unpivot(
        "category_id", None, "action_kind", "action_count"
    )
    return long_counts.filter("action_count > 0")


CATEGORY_ACTION_COUNTS_SQL = f"""
SELECT * FROM (
    SELECT category_id, unnest(['click', 'order', 'pay']) AS action_kind,
        unnest([click_count, order_count, pay_count]) AS action_count
    FROM ({sql.category_counts("user_visit_action")}))
WHERE action_count > 0"""


def top_k_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global top 10 categories, including actions by guests and unknown users."""
    return categories.get_top_categories(
        categories.count_category_actions(read(spark, data_dir, ACTIONS))
    )


TOP_K_GLOBAL_SQL = sql.top_categories("user_visit_action")


def semi_join_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click actions on the global top 10 categories."""
    return categories.filter_clicks_by_category(
        read(spark, data_dir, ACTIONS), top_k_global(spark, data_dir)
    )


SEMI_JOIN_TOP_CATEGORIES_SQL = f"""
SELECT * FROM user_visit_action
WHERE click_category_id <> -1
    AND click_category_id::VARCHAR IN (SELECT category_id FROM ({TOP_K_GLOBAL_SQL}))"""


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category and session, across all actions."""
    return categories.count_category_clicks(
        read(spark, data_dir, ACTIONS), by=["session_id"]
    )


CATEGORY_SESSION_COUNTS_SQL = """
SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE click_category_id <> -1 GROUP BY ALL"""


def top_k_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by clicks for each category, across all actions."""
    return categories.get_top_sessions(read(spark, data_dir, ACTIONS))


TOP_K_SESSIONS_SQL = _build_top_sessions_sql("user_visit_action")


def stream_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day, updated incrementally from the action stream."""
    replay = Replay(spark, data_dir)
    store = live_categories.open_store(spark, replay.path("store"))
    actions = replay.source.stream(ACTIONS)
    live_categories.start_daily_rankings(actions, store, replay.run).awaitTermination()
    return live_categories.read_rankings(store)


STREAM_CATEGORY_TOP10_SQL = f"""
WITH dated AS (
    SELECT *, {sql.parse_date_strict("action_date")} AS action_day
    FROM user_visit_action WHERE action_day IS NOT NULL)
{sql.top_categories("dated", "action_day,")}"""
