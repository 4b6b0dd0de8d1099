"""Queries that stream the ad log through the blacklist filter and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import ad_stream
from footfall.operators import serving
from footfall.operators.bans import DEFAULT_RULE
from footfall.plans import sql
from footfall.plans.inputs import Replay
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.logs import AppendLog
from footfall.sinks.serving import ParquetServingStore
from footfall.sources.schemas import BANNED_USERS, BLACKLIST_EDITS, STORE_SNAPSHOT
from footfall.streaming import gate, outputs, staff_edits
from footfall.streaming.served_bans import ServedBlacklist


def _run_gated_stream(
    replay: Replay,
    *writers: gate.OutputWriter,
    inherited: DataFrame | None = None,
    screen: gate.ClickFilter = gate.with_permanent_bans,
) -> KeyedStore:
    store = outputs.open_ad_store(replay.source.spark, replay.path("store"))
    gate.seed(store, replay.source.read(BANNED_USERS), inherited)
    gate.start_gate(
        replay.messages(), store, writers, replay.run, screen=screen
    ).awaitTermination()
    return store


def ad_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ad job over the ad log and return the entries of its four tables."""
    replay = Replay(spark, data_dir)
    store = outputs.open_ad_store(spark, replay.path("store"))
    banned_users = replay.source.read(BANNED_USERS)
    ad_stream.start(
        replay.topic, store, replay.run, banned=banned_users
    ).awaitTermination()
    return ad_stream.read_entries(store)


AD_STREAM_JOB_SQL = f"""
WITH {sql.RANKED_ADS_CTE}
SELECT 'city_count' AS store_name, click_day, area, city, NULL AS user_id, ad_id,
    count(*) AS click_count
FROM admitted GROUP BY ALL
UNION ALL SELECT 'counter', click_day, NULL, NULL, user_id, ad_id, count(*)
FROM admitted GROUP BY ALL
UNION ALL SELECT 'blacklist', NULL, NULL, NULL, user_id, NULL, NULL FROM blacklist
UNION ALL SELECT 'top3', click_day, area, NULL, NULL, ad_id, click_count
FROM ranked_ads WHERE ad_rank <= 3"""


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored blacklist with each user's ban batch (null for pre-existing bans)."""
    blacklist = _run_gated_stream(Replay(spark, data_dir)).read(gate.BLACKLIST)
    return blacklist.selectExpr(
        "user_id", "ban_batch IS NULL AS banned_before", "ban_batch"
    )


AD_BLACKLIST_SQL = f"""
WITH {sql.ADMITTED_CTE} SELECT user_id, ban_batch IS NULL AS banned_before, ban_batch FROM blacklist"""


def blacklist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored blacklist formatted as set members for the serving store."""
    return serving.to_blacklist_entries(
        _run_gated_stream(Replay(spark, data_dir)).read(gate.BLACKLIST)
    )


BLACKLIST_TABLE_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT 'blacklist' AS store_key, user_id AS store_field, NULL::VARCHAR AS store_value
FROM blacklist"""


def ad_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored running counts of admitted clicks per day, area, city and ad."""
    return _run_gated_stream(Replay(spark, data_dir), outputs.upsert_city_counts).read(
        outputs.CITY_COUNTS
    )


AD_CLICK_COUNTS_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT click_day, area, city, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL"""


def area_ad_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored JSON leaderboard of the top 3 ads by clicks for each day and area."""
    store = _run_gated_stream(
        Replay(spark, data_dir), outputs.upsert_counts_and_leaderboards
    )
    return store.read(outputs.LEADERBOARDS).drop("ads")


AREA_AD_TOP3_SQL = f"WITH {sql.LEADERBOARDS_CTE} SELECT * FROM boards"


def leaderboard_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored leaderboards in serving store format: one hash per day, keyed by area."""
    return serving.to_leaderboard_entries(area_ad_top3(spark, data_dir))


LEADERBOARD_SINK_SQL = f"""
WITH {sql.LEADERBOARDS_CTE}
SELECT 'area_ads_top3:' || click_day AS store_key, area AS store_field, top_ads AS store_value
FROM boards"""


def stream_blacklist_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append admitted clicks exactly once to a log for downstream streams and return its rows."""
    replay = Replay(spark, data_dir)
    admitted_log = AppendLog(spark, replay.path("admitted"), outputs.ADMITTED_SCHEMA)
    _run_gated_stream(replay, outputs.make_admitted_writer(admitted_log))
    return admitted_log.read()


STREAM_BLACKLIST_GATE_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT message_id, batch_start, click_day, area, city, user_id, ad_id FROM admitted"""


def stream_user_ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted click totals per day, user and ad, with batch count and peak batch clicks."""
    evidence = _run_gated_stream(Replay(spark, data_dir), outputs.upsert_evidence).read(
        outputs.BAN_EVIDENCE
    )
    totals = evidence.drop("last_batch", "last_batch_clicks")
    return totals.withColumn(
        "at_threshold", F.col("click_count") >= DEFAULT_RULE.threshold
    )


STREAM_USER_AD_TOTALS_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT click_day, user_id, ad_id, sum(clicks)::BIGINT AS click_count, count(*) AS batch_count,
    max(clicks) AS peak_batch_clicks, sum(clicks) >= 100 AS at_threshold
FROM (SELECT click_day, user_id, ad_id, batch_start, count(*) AS clicks FROM admitted GROUP BY ALL)
GROUP BY ALL"""


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts by outcome and the number of new bans per five-second micro-batch."""
    return _run_gated_stream(Replay(spark, data_dir), outputs.add_to_ledger).read(
        outputs.BATCH_STATS
    )


STREAM_MICRO_BATCHES_SQL = f"""
WITH {sql.ADMITTED_CTE}
SELECT batch_start, count(*) AS message_count, count(reason) AS rejected_count,
    count(nth) AS admitted_count, count(*) - count(reason) - count(nth) AS dropped_count,
    count(DISTINCT user_id) FILTER (ban_batch = batch_start) AS new_bans
FROM messages LEFT JOIN admitted USING (message_id, batch_start) GROUP BY ALL"""


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly banned users, seeding counters from a previous deployment's serving store."""
    replay = Replay(spark, data_dir)
    snapshot = _run_gated_stream(
        replay, inherited=replay.source.read(STORE_SNAPSHOT)
    ).snapshot()
    counters_by_user = snapshot.read(gate.COUNTERS).groupBy("user_id")
    admitted_counts = counters_by_user.agg(F.sum("click_count").alias("admitted_count"))
    return (
        snapshot.read(gate.BLACKLIST)
        .filter("ban_batch IS NOT NULL")
        .join(admitted_counts, "user_id")
    )


STREAM_WARM_START_SQL = f"""
WITH {sql.ADMITTED_CTE},
warm_bans AS (
    SELECT user_id, min(batch_start) AS ban_batch
    FROM numbered LEFT JOIN store_snapshot ON store_key = 'user_click_ad:' || click_day
        AND store_field = user_id || '_' || ad_id
        AND regexp_full_match(store_value, '[0-9]{{1,15}}')
    WHERE nth + coalesce(try_cast(store_value AS BIGINT), 0) >= 100 GROUP BY ALL)
SELECT user_id, ban_batch, count(*) AS admitted_count
FROM warm_bans JOIN clicks USING (user_id) WHERE batch_start <= ban_batch GROUP BY ALL"""


def stream_blacklist_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted and dropped clicks per user, applying staff blacklist edits mid-stream."""
    replay = Replay(spark, data_dir)
    click_filter = staff_edits.make_staff_edit_filter(
        lambda: replay.source.read(BLACKLIST_EDITS)
    )
    return _run_gated_stream(replay, outputs.add_verdicts, screen=click_filter).read(
        outputs.USER_ADMISSION_COUNTS
    )


def ad_ban_lifting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ad job with staff edits and a serving store, and return the ban history."""
    replay = Replay(spark, data_dir)
    store = outputs.open_ad_store(spark, replay.path("store"))
    serving_store = ParquetServingStore(spark, replay.path("serving"))
    banned_users = replay.source.read(BANNED_USERS)
    edits = replay.source.read(BLACKLIST_EDITS)
    ad_stream.start(
        replay.topic,
        store,
        replay.run,
        banned=banned_users,
        read_edits=lambda: edits,
        serving=serving_store,
    ).awaitTermination()
    ad_stream.settle_edits(store, edits, serving_store)
    return ServedBlacklist(store, serving_store).history()
