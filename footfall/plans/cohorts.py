"""Queries that select cohorts and compute their sizes."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cohorts
from footfall.operators.conditions import (
    DEFAULT_CONDITIONS,
    Conditions,
    parse_documents,
)
from footfall.plans import sql
from footfall.plans.inputs import read, read_all
from footfall.sources.schemas import ACTIONS, REPORT_CONDITIONS, USERS


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions of known users within the default date and age ranges."""
    return cohorts.select_cohort_actions(
        *read_all(spark, data_dir, ACTIONS, USERS), DEFAULT_CONDITIONS
    )


COHORT_ACTIONS_SQL = (
    f"WITH {sql.COHORT_CTE} SELECT * EXCLUDE (professional, gender) FROM cohort"
)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions within the default date range, regardless of user."""
    return cohorts.filter_by_date_range(
        read(spark, data_dir, ACTIONS), DEFAULT_CONDITIONS
    )


FILTER_DATE_RANGE_SQL = """
SELECT * FROM user_visit_action WHERE action_date BETWEEN '2018-11-01' AND '2019-12-28'"""


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user records within the default age range."""
    return cohorts.filter_by_age_range(read(spark, data_dir, USERS), DEFAULT_CONDITIONS)


FILTER_AGE_RANGE_SQL = "SELECT * FROM user_info WHERE age BETWEEN 20 AND 50"


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions of known users, unfiltered, with one row per matching user record."""
    return cohorts.select_cohort_actions(
        *read_all(spark, data_dir, ACTIONS, USERS), Conditions()
    )


JOIN_USERS_SQL = "SELECT a.* FROM user_visit_action a JOIN user_info USING (user_id)"


def filter_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved conditions document is valid, and the size of the cohort it selects."""
    actions, users, documents = read_all(
        spark, data_dir, ACTIONS, USERS, REPORT_CONDITIONS
    )
    return cohorts.compute_cohort_sizes(actions, users, parse_documents(documents))


FILTER_BY_CONDITIONS_SQL = f"""
WITH {sql.DOCUMENT_COHORTS_CTE}
SELECT condition_id, d.is_valid,
    CASE WHEN d.is_valid THEN count(user_id) END AS action_count,
    CASE WHEN d.is_valid THEN count(DISTINCT user_id) END AS user_count
FROM documents d LEFT JOIN cohorts USING (condition_id) GROUP BY condition_id, d.is_valid"""


def extended_cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid document's cohort size after its profession, city and other list filters."""
    actions, users, documents = read_all(
        spark, data_dir, ACTIONS, USERS, REPORT_CONDITIONS
    )
    return cohorts.compute_filtered_cohort_sizes(
        actions, users, parse_documents(documents)
    )


def _build_list_filter_sql(key: str, values_expr: str) -> str:
    allowed_expr = sql.split_id_list(f"coalesce(doc ->> '{key}', '')")
    return f"(len({allowed_expr}) = 0 OR list_has_any({allowed_expr}, {values_expr}))"


EXTENDED_COHORT_FILTER_SQL = f"""
WITH {sql.DOCUMENT_COHORTS_CTE},
sessions AS (
    SELECT session_id, list(DISTINCT search_keyword) AS searched,
        list(DISTINCT click_category_id::VARCHAR) AS clicked
    FROM user_visit_action WHERE session_id <> '' GROUP BY ALL),
narrowed AS (
    SELECT condition_id, user_id FROM cohorts LEFT JOIN sessions USING (session_id)
    WHERE {_build_list_filter_sql("professionals", "[professional]")}
        AND {_build_list_filter_sql("gender", "[gender]")}
        AND {_build_list_filter_sql("city", "[city_id::VARCHAR]")}
        AND {_build_list_filter_sql("keywords", "searched")}
        AND {_build_list_filter_sql("categoryIds", "clicked")})
SELECT condition_id, count(user_id) AS action_count, count(DISTINCT user_id) AS user_count
FROM documents LEFT JOIN narrowed USING (condition_id) WHERE is_valid GROUP BY ALL"""
