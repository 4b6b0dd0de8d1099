"""Queries that cast, classify and validate the raw action table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import create_scratch_dir
from footfall.functions.actions import ID_LIST_COLUMNS
from footfall.jobs import action_typing
from footfall.operators import actions, quality
from footfall.plans import sql
from footfall.plans.inputs import read, read_all
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from footfall.sources.tables import FolderSource


def typed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions with typed date, time and array columns; quarantine rows that fail to parse."""
    quarantine_dir = create_scratch_dir(spark, "typing") / "quarantine"
    return action_typing.run(FolderSource(spark, data_dir), quarantine_dir.path)


TYPED_ACTIONS_SQL = f"""
SELECT * FROM (
    SELECT * REPLACE (
        {sql.parse_date_strict("action_date")} AS action_date,
        {sql.parse_timestamp_strict("action_time")} AS action_time,
        nullif(click_category_id, -1) AS click_category_id,
        nullif(click_product_id, -1) AS click_product_id,
        {", ".join(f"{sql.split_id_list(name)} AS {name}" for name in ID_LIST_COLUMNS)})
    FROM user_visit_action)
WHERE action_date IS NOT NULL AND action_time IS NOT NULL"""


def classify_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, clicks, orders and payments per day."""
    return actions.count_daily_actions_by_kind(read(spark, data_dir, ACTIONS))


CLASSIFY_ACTION_SQL = f"""
SELECT action_date, {sql.ACTION_KIND_EXPR} AS action_kind, count(*) AS action_count,
    count(DISTINCT user_id) AS user_count
FROM user_visit_action GROUP BY ALL"""


def explode_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category and product lists of orders and payments into one row per id."""
    return actions.explode_ids(read(spark, data_dir, ACTIONS))


EXPLODE_ID_LISTS_SQL = " UNION ALL ".join(
    f"""
    SELECT user_id, session_id, action_time, '{name}' AS list_name,
        generate_subscripts(ids, 1)::INT AS item_position, unnest(ids) AS item_id
    FROM (SELECT *, {sql.split_id_list(name)} AS ids FROM user_visit_action)"""
    for name in ID_LIST_COLUMNS
)


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions that are malformed, duplicated, or unmatched in the dimension tables."""
    return quality.count_rule_violations(
        *read_all(spark, data_dir, ACTIONS, USERS, PRODUCTS, CITIES)
    )


ACTION_QUALITY_REPORT_SQL = f"""
WITH checked AS (
    SELECT *, {sql.parse_date_strict("action_date")} AS day, {sql.parse_timestamp_strict("action_time")} AS moment
    FROM user_visit_action),
failures AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (day IS NULL) AS bad_date,
        count(*) FILTER (moment IS NULL) AS bad_time,
        count(*) FILTER (day <> moment::DATE) AS date_mismatch,
        count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
        count(*) - count(*) FILTER (user_id IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) - count(*) FILTER (city_id IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (click_product_id > 0
            AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
        count(*) FILTER (list_sum([(click_category_id <> -1)::INT,
            (order_category_ids <> '')::INT, (pay_category_ids <> '')::INT]) > 1) AS mixed_kind,
        count(*) FILTER (len(list_filter([{", ".join(ID_LIST_COLUMNS)}],
            lambda ids: NOT regexp_full_match(ids, '([0-9]+(,[0-9]+)*)?'))) > 0) AS bad_list,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
    FROM checked)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)"""
