"""Queries that stream the full ad log without blacklist filtering and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_HOUR, floor_time
from footfall.jobs.ad_monitors import MONITORS, Monitor
from footfall.plans import sql
from footfall.plans.inputs import Replay
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.logs import AppendLog
from footfall.sources.schemas import STORE_SNAPSHOT
from footfall.sources.topics import ParquetTopic
from footfall.streaming import counts, daily_close, intake, outputs, serving_tables


def _run_monitor(monitor: Monitor, replay: Replay) -> KeyedStore:
    store = monitor.open_store(replay.source.spark, replay.path("store"))
    monitor.start(replay.messages(), store, replay.run).awaitTermination()
    return store


def _build_monitor_report(monitor: Monitor, replay: Replay) -> DataFrame:
    return monitor.report(_run_monitor(monitor, replay).snapshot())


def ad_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages exactly once across a restart and return hourly volume metrics."""
    replay = Replay(spark, data_dir)
    landing_topic = ParquetTopic(replay.path("landing"))
    for _ in ("start", "restart"):
        intake.land_messages(
            replay.messages(), landing_topic.path, replay.run
        ).awaitTermination()
    return (
        landing_topic.read(spark)
        .groupBy(floor_time("arrived_at", SECONDS_PER_HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.isnull("raw_line")).alias("null_lines"),
            F.zeroifnull(F.sum(F.octet_length("raw_line"))).alias("byte_count"),
        )
    )


AD_LOG_SOURCE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
    count(*) - count(raw_line) AS null_lines,
    coalesce(sum(strlen(raw_line)), 0)::BIGINT AS byte_count
FROM messages GROUP BY ALL"""


def ad_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined by the stream, with their rejection reasons."""
    replay = Replay(spark, data_dir)
    quarantine_path = replay.path("quarantine")
    intake.quarantine_rejects(
        replay.messages(), quarantine_path, replay.run
    ).awaitTermination()
    return spark.read.schema(outputs.REJECTS.schema).parquet(quarantine_path)


AD_LOG_REJECTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, arrived_at, raw_line, reason FROM messages WHERE reason IS NOT NULL"""


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks resent by producers and return the distinct clicks."""
    replay = Replay(spark, data_dir)
    deduplicated_log = AppendLog(
        spark, replay.path("cleaned"), intake.DISTINCT_CLICKS_SCHEMA
    )
    intake.drop_resent_clicks(
        replay.messages(), deduplicated_log, replay.run
    ).awaitTermination()
    return deduplicated_log.read()


STREAM_RESEND_DEDUP_SQL = f"""
WITH {sql.CLICKS_CTE} SELECT DISTINCT event_time, area, city, user_id, ad_id FROM clicks"""


def counter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving store counters per day, user and ad after counting each click exactly once."""
    replay = Replay(spark, data_dir)
    store = KeyedStore(spark, replay.path("store"), [serving_tables.SERVED_COUNTERS])
    serving_tables.start_counter_increments(
        replay.messages(), replay.source.read(STORE_SNAPSHOT), store, replay.run
    ).awaitTermination()
    return store.read(serving_tables.SERVED_COUNTERS)


COUNTER_SINK_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT store_key, store_field, sum(clicks)::BIGINT AS click_count
FROM (
    SELECT store_key, store_field, try_cast(store_value AS BIGINT) AS clicks FROM store_snapshot
    WHERE starts_with(store_key, 'user_click_ad:')
        AND regexp_full_match(store_value, '[0-9]{{1,15}}')
    UNION ALL SELECT 'user_click_ad:' || click_day, user_id || '_' || ad_id, 1 FROM clicks)
GROUP BY ALL"""


def keyed_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed city counts into the serving store and return each row with its outcome."""
    replay = Replay(spark, data_dir)
    store = KeyedStore(spark, replay.path("store"), [serving_tables.SERVED_CITY_COUNTS])
    serving_tables.start_city_count_upserts(
        replay.messages(), replay.source.read(STORE_SNAPSHOT), store, replay.run
    ).awaitTermination()
    return serving_tables.classify_upsert_outcomes(
        store.read(serving_tables.SERVED_CITY_COUNTS)
    )


KEYED_UPSERT_SINK_SQL = f"""
WITH {sql.CLICKS_CTE},
loaded AS (SELECT * FROM store_snapshot WHERE store_key = 'day_area_city_ad_count'),
counted AS (
    SELECT concat_ws(':', click_day, area, city, ad_id) AS store_field, count(*) AS clicks
    FROM clicks GROUP BY ALL)
SELECT store_field, coalesce(clicks::VARCHAR, store_value) AS store_value,
    CASE WHEN clicks IS NULL THEN 'kept' WHEN store_key IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM loaded FULL JOIN counted USING (store_field)"""


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of running counts per day, area, city and ad, one update per batch."""
    replay = Replay(spark, data_dir)
    store = KeyedStore(spark, replay.path("store"), counts.CHANGE_FEED_TABLES)
    change_feed = AppendLog(spark, replay.path("feed"), counts.CHANGE_FEED_SCHEMA)
    counts.start_change_feed(
        replay.messages(), store, change_feed, replay.run
    ).awaitTermination()
    counts.flush_change_feed(store, change_feed)
    return change_feed.read()


STREAM_RUNNING_COUNTS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT click_day, area, city, ad_id, batch_start, count(*) AS batch_clicks,
    sum(count(*)) OVER (PARTITION BY click_day, area, city, ad_id ORDER BY batch_start)::BIGINT
        AS running_count
FROM clicks GROUP BY click_day, area, city, ad_id, batch_start"""


def stream_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving clicks revise each day's area totals, by arrival day."""
    return _build_monitor_report(MONITORS["late-clicks"], Replay(spark, data_dir))


STREAM_LATE_CLICKS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT click_day, area, arrival_day, count(*) AS click_count,
    sum(count(*)) OVER (PARTITION BY click_day, area ORDER BY arrival_day)::BIGINT AS total_so_far,
    max(epoch_us(arrived_at) // 1000 - epoch_ms(event_time)) AS max_delay_ms
FROM (SELECT *, arrived_at::DATE AS arrival_day FROM clicks)
GROUP BY click_day, area, arrival_day"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final and late click counts per day and ad, using a two-hour grace period."""
    store = _run_monitor(MONITORS["daily-close"], Replay(spark, data_dir))
    daily_close.close_all_days(store)
    return daily_close.closed_and_late_counts(store.snapshot())


STREAM_DAILY_CLOSE_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT click_day, ad_id,
    count(*) FILTER (arrived_at < click_day + INTERVAL 26 HOURS) AS closed_count,
    count(*) - closed_count AS late_count
FROM clicks GROUP BY click_day, ad_id"""


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad in one-hour sliding windows with a 15-minute slide interval."""
    return _build_monitor_report(MONITORS["trend"], Replay(spark, data_dir))


STREAM_HOURLY_TREND_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start, ad_id,
    count(*) AS click_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM clicks) GROUP BY ALL"""


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least 20 clicks by one user with no gap longer than one minute."""
    return _build_monitor_report(MONITORS["bursts"], Replay(spark, data_dir))


STREAM_CLICK_BURSTS_SQL = f"""
WITH {sql.CLICKS_CTE},
paused AS (
    SELECT *, epoch_ms(event_time)
        - lag(epoch_ms(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM clicks),
runs AS (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY user_id ORDER BY event_time) AS run
    FROM paused)
SELECT user_id, min(event_time) AS first_click, max(event_time) AS last_click,
    count(*) AS click_count, count(DISTINCT ad_id) AS ad_count
FROM runs GROUP BY user_id, run HAVING click_count >= 20"""
