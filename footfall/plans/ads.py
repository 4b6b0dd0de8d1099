"""Batch queries over an archived ad log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import materialize, create_scratch_dir
from footfall.jobs import ad_publish, ad_stream, store_migration
from footfall.operators import ad_reports, bans, leaderboards, rings, serving
from footfall.operators.ad_log import parse_clicks
from footfall.operators.bans import COUNTER_KEY, DEFAULT_RULE, count_clicks
from footfall.operators.leaderboards import LEADERBOARD_KEY, CITY_COUNT_KEY
from footfall.plans import sql
from footfall.plans.inputs import read, read_all
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BANNED_USERS,
    PARTNER_AD_LOG,
    STORE_SNAPSHOT,
)
from footfall.sources.topics import TextTopic
from footfall.streaming.outputs import CITY_COUNTS, open_ad_store


def _load_flagged_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bans.apply_bans_to_log(*read_all(spark, data_dir, AD_LOG, BANNED_USERS))


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's well-formed lines into typed clicks with their UTC day."""
    return parse_clicks(read(spark, data_dir, AD_LOG)).drop("arrived_at")


PARSE_AD_LOG_SQL = (
    f"WITH {sql.CLICKS_CTE} SELECT * EXCLUDE (arrived_at, batch_start) FROM clicks"
)


def anti_join_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out all clicks by users on the initial blacklist."""
    clicks = parse_ad_log(spark, data_dir).drop("event_time")
    return bans.drop_users(clicks, read(spark, data_dir, BANNED_USERS))


ANTI_JOIN_BLACKLIST_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT message_id, click_day, area, city, user_id, ad_id
FROM clicks ANTI JOIN initial_blacklist USING (user_id)"""


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks and offenders in UTC and Shanghai time to show the time zone's effect."""
    return ad_reports.compute_daily_totals_by_zone(
        parse_ad_log(spark, data_dir), ["UTC", "Asia/Shanghai"]
    )


EVENT_DAY_SQL = f"""
WITH {sql.CLICKS_CTE},
counters AS (
    SELECT zone_name, timezone(zone_name, timezone('UTC', event_time))::DATE AS click_day,
        user_id, ad_id, count(*) AS clicks
    FROM (SELECT *, unnest(['UTC', 'Asia/Shanghai']) AS zone_name FROM clicks) GROUP BY ALL)
SELECT zone_name, click_day, sum(clicks)::BIGINT AS click_count,
    count(DISTINCT user_id) FILTER (clicks >= 100) AS offender_count
FROM counters GROUP BY ALL"""


def user_ad_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, user and ad within each five-second batch, before applying bans."""
    clicks = bans.parse_batched_clicks(read(spark, data_dir, AD_LOG))
    return count_clicks(clicks, ["batch_start", *COUNTER_KEY])


USER_AD_BATCH_COUNTS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT batch_start, click_day, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"""


def filter_click_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (day, user, ad) counters that reach the ban threshold with no clicks dropped."""
    return bans.filter_at_or_above_threshold(
        count_clicks(parse_ad_log(spark, data_dir), COUNTER_KEY)
    )


FILTER_CLICK_THRESHOLD_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT click_day, user_id, ad_id, count(*) AS click_count
FROM clicks GROUP BY ALL HAVING click_count >= 100"""


def distinct_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users with at least one counter that reaches the ban threshold."""
    return filter_click_threshold(spark, data_dir).select("user_id").distinct()


DISTINCT_OFFENDERS_SQL = f"SELECT DISTINCT user_id FROM ({FILTER_CLICK_THRESHOLD_SQL})"


def area_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted clicks per day, area and ad."""
    return count_clicks(
        _load_flagged_clicks(spark, data_dir).filter("admitted"),
        [*LEADERBOARD_KEY, "ad_id"],
    )


AREA_AD_COUNTS_SQL = f"""
WITH {sql.RANKED_ADS_CTE} SELECT click_day, area, ad_id, click_count FROM ranked_ads"""


def top_k_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by admitted clicks per day and area, one row per ad."""
    return leaderboards.top_ads(area_ad_counts(spark, data_dir))


TOP_K_ADS_SQL = f"""
WITH {sql.RANKED_ADS_CTE} SELECT * EXCLUDE (city_count) FROM ranked_ads WHERE ad_rank <= 3"""


def leaderboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON leaderboard for each day and area directly from the archived log."""
    return leaderboards.build_area_leaderboards(area_ad_counts(spark, data_dir)).drop(
        "ads"
    )


LEADERBOARD_JSON_SQL = f"WITH {sql.LEADERBOARDS_CTE} SELECT * FROM boards"


def daily_leaderboard_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest all area leaderboards into one JSON document per day."""
    return leaderboards.build_daily_documents(
        leaderboards.build_area_leaderboards(area_ad_counts(spark, data_dir))
    )


DAILY_LEADERBOARD_MAP_SQL = f"""
WITH {sql.LEADERBOARDS_CTE}
SELECT click_day, count(*) AS area_count,
    '{{' || string_agg(to_json(area) || ':' || top_ads, ',' ORDER BY area) || '}}' AS leaderboards
FROM boards GROUP BY ALL"""


def ad_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ad job's tables from the archive, and rank every ad in each day and area."""
    store = open_ad_store(spark, create_scratch_dir(spark, "backfill").path)
    ad_stream.backfill(*read_all(spark, data_dir, AD_LOG, BANNED_USERS), store)
    return leaderboards.rank_all_ads(
        leaderboards.compute_area_totals(store.read(CITY_COUNTS))
    )


AD_BACKFILL_SQL = f"WITH {sql.RANKED_ADS_CTE} SELECT * FROM ranked_ads"


def ad_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up admitted clicks and users by day, area and city, with subtotals and a grand total."""
    return ad_reports.rollup_clicks_by_region(
        _load_flagged_clicks(spark, data_dir).filter("admitted")
    )


AD_CLICK_ROLLUP_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT ['city', 'area', 'day', 'all'][bit_count(grouping(click_day, area, city)) + 1] AS grain,
    click_day, area, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM admitted GROUP BY ROLLUP (click_day, area, city) HAVING click_count > 0"""


def blacklist_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and clicks that each of five ban thresholds would block."""
    messages, banned_users = read_all(spark, data_dir, AD_LOG, BANNED_USERS)
    return bans.sweep_thresholds(
        bans.parse_batched_clicks(messages), banned_users, [10, 25, 50, 100, 200]
    )


BLACKLIST_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.ADMITTED_CTE},
trials AS (
    SELECT *, min(batch_start) FILTER (nth = threshold) OVER (PARTITION BY threshold, user_id)
        AS banned_in
    FROM (SELECT *, unnest([10, 25, 50, 100, 200]) AS threshold FROM numbered))
SELECT threshold, count(DISTINCT user_id) FILTER (banned_in IS NOT NULL) AS banned_users,
    count(*) FILTER (batch_start <= coalesce(banned_in, batch_start)) AS admitted_count,
    (SELECT count(*) FROM clicks) - admitted_count AS dropped_count
FROM (SELECT unnest([10, 25, 50, 100, 200]) AS threshold) LEFT JOIN trials USING (threshold)
GROUP BY threshold"""


def blocked_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, suspect (user banned later) and blocked clicks per day and ad."""
    return ad_reports.count_blocked_clicks(_load_flagged_clicks(spark, data_dir))


BLOCKED_CLICK_REPORT_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT click_day, ad_id, count(nth) - count(ban_batch) AS clean_count,
    count(ban_batch) AS suspect_count, count(*) - count(nth) AS blocked_count
FROM clicks LEFT JOIN admitted USING (message_id, click_day, ad_id) GROUP BY ALL"""


def offender_shopping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join banned users to their shopping activity so staff can spot false-positive bans."""
    banned_users, actions = read_all(spark, data_dir, BANNED_USERS, ACTIONS)
    return ad_reports.build_offender_profiles(
        parse_ad_log(spark, data_dir), banned_users, actions
    )


OFFENDER_SHOPPING_PROFILE_SQL = f"""
WITH {sql.ADMITTED_CTE},
counters AS (SELECT user_id, click_day, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL),
peaks AS (
    SELECT user_id, coalesce(max(clicks), 0) AS peak_ad_clicks
    FROM blacklist LEFT JOIN counters USING (user_id) GROUP BY ALL),
shopping AS (SELECT user_id::VARCHAR AS user_id, {sql.ACTION_KIND_EXPR} AS kind FROM user_visit_action)
SELECT user_id, peak_ad_clicks, count(kind) AS action_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM peaks LEFT JOIN shopping USING (user_id) GROUP BY ALL"""


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per ad using last-click attribution with a 24-hour lookback window."""
    actions = read(spark, data_dir, ACTIONS)
    return ad_reports.attribute_orders(parse_ad_log(spark, data_dir), actions)


AD_ORDER_ATTRIBUTION_SQL = f"""
WITH {sql.CLICKS_CTE},
placed AS (
    SELECT row_number() OVER () AS order_id, user_id::VARCHAR AS user_id,
        {sql.parse_timestamp_strict("action_time")} AS moment
    FROM user_visit_action WHERE {sql.ACTION_KIND_EXPR} = 'order'),
credited AS (
    SELECT ad_id, user_id FROM placed JOIN clicks USING (user_id)
    WHERE event_time BETWEEN moment - INTERVAL 24 HOURS AND moment
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, ad_id) = 1)
SELECT ad_id, click_count, count(user_id) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ALL)
LEFT JOIN credited USING (ad_id) GROUP BY ALL"""


def ad_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log's clicks to a text-file topic, and count the messages a consumer reads."""
    scratch_dir = create_scratch_dir(spark, "publish")
    topic = TextTopic(f"{scratch_dir.path}/topic")
    ad_publish.run(
        parse_ad_log(spark, data_dir), topic, f"{scratch_dir.path}/set-aside"
    )
    messages = topic.read(spark).groupBy(F.col("raw_line").alias("message_text"))
    return messages.agg(F.count("*").alias("copy_count"))


AD_LOG_PUBLISH_SQL = rf"""
WITH {sql.CLICKS_CTE}
SELECT concat_ws(' ', epoch_ms(event_time), area, city, user_id, ad_id) AS message_text,
    count(*) AS copy_count
FROM clicks WHERE ad_id <> '' AND NOT regexp_matches(message_text, '[\r\n]') GROUP BY ALL"""


def serving_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counters, city counts and bans as entries of the serving store, and read them back."""
    messages, banned_users = read_all(spark, data_dir, AD_LOG, BANNED_USERS)
    clicks = materialize(
        bans.parse_batched_clicks(messages).drop("message_id"), "clicks"
    )
    blacklist = materialize(
        bans.replay_blacklist(clicks, banned_users, DEFAULT_RULE), "blacklist"
    )
    admitted_clicks = bans.flag_admitted_clicks(clicks, blacklist).filter("admitted")
    entries = serving.export_entries(
        count_clicks(admitted_clicks, COUNTER_KEY),
        count_clicks(admitted_clicks, CITY_COUNT_KEY),
        blacklist,
    )
    return create_scratch_dir(spark, "export").save(entries)


SERVING_KEYS_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT 'user_click_ad:' || click_day AS store_key, user_id || '_' || ad_id AS store_field,
    count(*)::VARCHAR AS store_value
FROM admitted GROUP BY click_day, user_id, ad_id
UNION ALL
SELECT 'day_area_city_ad_count', concat_ws(':', click_day, area, city, ad_id), count(*)::VARCHAR
FROM admitted GROUP BY click_day, area, city, ad_id
UNION ALL
SELECT 'blacklist', user_id, NULL FROM blacklist"""


def serving_keys_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the serving store's dump into typed tables, and report each entry's outcome."""
    scratch_dir = create_scratch_dir(spark, "import")
    store = open_ad_store(spark, f"{scratch_dir.path}/store")
    entries = read(spark, data_dir, STORE_SNAPSHOT)
    return store_migration.import_dump(entries, store, f"{scratch_dir.path}/quarantine")


SERVING_KEYS_IMPORT_SQL = f"""
WITH counts AS (
    SELECT store_key, store_field, try_cast(store_value AS BIGINT) AS click_count,
        string_split(store_field, '_') AS pair, string_split(store_field, ':') AS parts
    FROM store_snapshot WHERE regexp_full_match(store_value, '[0-9]{{1,15}}')),
accepted AS (
    SELECT *, 'counter' AS kind, {sql.parse_date_strict("store_key[15:]")} AS click_day,
        NULL AS area, NULL AS city, pair[1] AS user_id, pair[2] AS ad_id
    FROM counts WHERE starts_with(store_key, 'user_click_ad:') AND len(pair) = 2
    UNION ALL
    SELECT *, 'city_count', {sql.parse_date_strict("parts[1]")}, parts[2], parts[3], NULL, parts[4]
    FROM counts WHERE store_key = 'day_area_city_ad_count' AND len(parts) = 4)
SELECT store_key, store_field, coalesce(kind, 'rejected') AS entry_kind, click_day, area, city,
    user_id, ad_id, click_count
FROM store_snapshot
LEFT JOIN (SELECT * FROM accepted WHERE click_day IS NOT NULL) USING (store_key, store_field)"""


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of users who often click the same ad in the same five seconds, across both logs."""
    ad_log, partner_ad_log = read_all(spark, data_dir, AD_LOG, PARTNER_AD_LOG)
    return rings.find_rings(parse_clicks(ad_log.union(partner_ad_log)))


CLICK_RINGS_SQL = f"""
WITH both_logs AS (SELECT * FROM ads_log UNION ALL SELECT * FROM partner_ads_log)
SELECT * FROM (
    WITH RECURSIVE ads_log AS (SELECT * FROM both_logs),
    {sql.CLICKS_CTE},
    slots AS (SELECT DISTINCT user_id, ad_id, epoch_ms(event_time) // 5000 AS span FROM clicks),
    pairs AS (
        SELECT a.user_id, b.user_id AS partner FROM slots a JOIN slots b USING (ad_id, span)
        WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 10),
    reach AS (
        SELECT user_id, partner FROM pairs
        UNION SELECT reach.user_id, pairs.partner
        FROM reach JOIN pairs ON reach.partner = pairs.user_id)
    SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size, count(direct) AS partner_count
    FROM reach LEFT JOIN (SELECT *, true AS direct FROM pairs) USING (user_id, partner)
    GROUP BY user_id)"""
