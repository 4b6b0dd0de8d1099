"""Queries for session, navigation and retention analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import navigation, paths, retention, sessions
from footfall.operators.cohorts import weight_cohort_actions
from footfall.operators.conditions import DEFAULT_DOCUMENT, parse_document
from footfall.plans import sql
from footfall.plans.inputs import read, read_all
from footfall.sources.schemas import ACTIONS, USERS


def page_flow_conversion(
    spark: SparkSession, data_dir: str, document: str = DEFAULT_DOCUMENT
) -> DataFrame:
    """Compute the cohort's page-to-page conversion rates for the page flow in `document`."""
    conditions = parse_document(spark, document)
    cohort_df = weight_cohort_actions(
        *read_all(spark, data_dir, ACTIONS, USERS), conditions
    )
    return navigation.compute_flow_conversion(cohort_df, conditions.page_flow)


PAGE_FLOW_CONVERSION_SQL = f"""
WITH {sql.COHORT_CTE},
views AS (
    SELECT session_id, page_id, {sql.parse_timestamp_strict("action_time")} AS moment
    FROM cohort WHERE session_id <> '' AND moment IS NOT NULL AND page_id IS NOT NULL),
moves AS (
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY moment, page_id) AS next
    FROM views)
SELECT from_page, from_page + 1 AS to_page, count(page_id) AS visit_count,
    count(*) FILTER (next = from_page + 1) AS move_count,
    move_count / nullif(visit_count, 0) AS conversion_rate
FROM range(1, 7) flow(from_page) LEFT JOIN moves ON page_id = from_page GROUP BY from_page"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end time, user count and action counts by type."""
    return sessions.summarize_sessions(read(spark, data_dir, ACTIONS))


SESSION_SUMMARY_SQL = f"""
WITH {sql.SESSION_ACTIONS_CTE}
SELECT session_id, min(moment) AS started_at, max(moment) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds,
    count(DISTINCT user_id) AS user_count, count(*) AS action_count,
    count(*) FILTER (kind = 'search') AS search_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM timed GROUP BY session_id"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day at each stage of the click, order and payment funnel."""
    return sessions.compute_daily_funnel(read(spark, data_dir, ACTIONS))


SESSION_FUNNEL_SQL = f"""
WITH {sql.SESSION_ACTIONS_CTE},
started AS (SELECT session_id, min(moment)::DATE AS start_day FROM timed GROUP BY ALL),
clicked AS (SELECT session_id, min(moment) AS click FROM timed WHERE kind = 'click' GROUP BY ALL),
ordered AS (
    SELECT session_id, min(moment) AS placed FROM timed JOIN clicked USING (session_id)
    WHERE kind = 'order' AND moment >= click GROUP BY ALL),
paid AS (
    SELECT session_id, min(moment) AS payment FROM timed JOIN ordered USING (session_id)
    WHERE kind = 'pay' AND moment >= placed GROUP BY ALL)
SELECT start_day, count(*) AS session_count, count(click) AS clicked_sessions,
    count(placed) AS ordered_sessions, count(payment) AS paid_sessions
FROM started LEFT JOIN clicked USING (session_id) LEFT JOIN ordered USING (session_id)
    LEFT JOIN paid USING (session_id)
GROUP BY ALL"""


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's search count and product click-through rate within five minutes."""
    return sessions.compute_keyword_click_through(read(spark, data_dir, ACTIONS))


SEARCH_CLICK_THROUGH_SQL = f"""
WITH {sql.SESSION_ACTIONS_CTE},
searches AS (
    SELECT session_id,
        translate(trim(search_keyword, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword,
        EXISTS (
            SELECT 1 FROM timed later
            WHERE later.session_id = search.session_id AND later.click_product_id > 0
                AND date_diff('second', search.moment, later.moment) BETWEEN 1 AND 300) AS followed
    FROM timed search WHERE keyword <> '')
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (followed) AS followed_count,
    followed_count / search_count AS click_through_rate
FROM searches GROUP BY keyword"""


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were ordered but not subsequently paid for in the same session."""
    return sessions.find_unpaid_products(read(spark, data_dir, ACTIONS))


UNPAID_ORDERS_SQL = f"""
WITH {sql.SESSION_ACTIONS_CTE},
ordered AS (
    SELECT session_id, product_id, max(moment) AS last_ordered_at
    FROM (SELECT *, unnest({sql.split_id_list("order_product_ids")}) AS product_id FROM timed)
    GROUP BY ALL)
SELECT * FROM ordered WHERE NOT EXISTS (
    SELECT 1 FROM timed
    WHERE timed.session_id = ordered.session_id AND moment >= last_ordered_at
        AND list_contains(string_split(pay_product_ids, ','), product_id))"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return retention.compute_daily_retention(read(spark, data_dir, ACTIONS))


USER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, {sql.parse_date_strict("action_date")} AS day
    FROM user_visit_action WHERE user_id IS NOT NULL AND day IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY ALL),
sizes AS (SELECT first_day, count(*) AS group_size FROM firsts GROUP BY ALL)
SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS active_users, group_size,
    count(*) / group_size AS retention_rate
FROM active JOIN firsts USING (user_id) JOIN sizes USING (first_day)
GROUP BY first_day, days_later, group_size"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared sessions."""
    return navigation.group_linked_accounts(read(spark, data_dir, ACTIONS))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.user_id AS member, other.user_id AS neighbour
    FROM logins one JOIN logins other USING (session_id) WHERE session_id <> ''),
reached(user_id, member) AS (
    SELECT user_id, user_id FROM logins
    UNION SELECT user_id, neighbour FROM reached JOIN links USING (member))
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank over product-to-product click transitions."""
    return navigation.compute_product_page_rank(read(spark, data_dir, ACTIONS))


def page_payment_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit to each page eventually leads to a payment."""
    return navigation.compute_payment_probabilities(read(spark, data_dir, ACTIONS))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page sequences of any length with a minimum support of five sessions and 0.1%."""
    return paths.find_frequent_paths(read(spark, data_dir, ACTIONS))
