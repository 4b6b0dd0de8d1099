"""Output writers downstream of the blacklist filter. Each runs within the filter's commit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import store_keys
from footfall.functions.times import floor_time
from footfall.operators import serving
from footfall.operators.bans import COUNTER_KEY, count_clicks
from footfall.operators.joins import lookup
from footfall.operators.leaderboards import (
    LEADERBOARD_KEY,
    CITY_COUNT_KEY,
    build_area_leaderboards,
    compute_area_totals,
)
from footfall.sinks import keyed
from footfall.sinks.keyed import (
    Commit,
    KeyedStore,
    KeyedTable,
    AppendOnlyTable,
    Snapshot,
    build_pushdown_filter,
)
from footfall.sinks.logs import AppendLog
from footfall.sinks.serving import ServingStore
from footfall.sources.schemas import AD_LOG
from footfall.streaming.gate import (
    BLACKLIST,
    COUNTERS,
    BLACKLIST_FILTER_TABLES,
    INHERITED_COUNTERS,
    FilteredBatch,
    OutputWriter,
)
from footfall.streaming.staff_edits import EDIT_TABLES

REJECTS = AppendOnlyTable("rejects", f"{AD_LOG.schema}, reason string")
CITY_COUNTS = KeyedTable(
    "city_counts",
    "click_day date, area string, city string, ad_id string, click_count bigint",
    {"click_count": keyed.add},
    order=["click_day", "ad_id"],
)
LEADERBOARDS = KeyedTable(
    "leaderboards",
    "click_day date, area string, ads array<struct<ad_id: string, click_count: bigint>>,"
    " top_ads string",
    dict.fromkeys(["ads", "top_ads"], keyed.replace),
    order=["click_day"],
)
BAN_EVIDENCE = KeyedTable(
    "evidence",
    "click_day date, user_id string, ad_id string, click_count bigint, batch_count bigint,"
    " peak_batch_clicks bigint, last_batch timestamp, last_batch_clicks bigint",
    {
        **dict.fromkeys(["click_count", "batch_count"], keyed.add),
        "peak_batch_clicks": F.max,
        **dict.fromkeys(["last_batch", "last_batch_clicks"], keyed.replace),
    },
    order=["last_batch"],
)
BATCH_STATS = KeyedTable(
    "ledger",
    "batch_start timestamp, message_count bigint, rejected_count bigint, admitted_count bigint,"
    " dropped_count bigint, new_bans bigint",
    dict.fromkeys(
        [
            "message_count",
            "rejected_count",
            "admitted_count",
            "dropped_count",
            "new_bans",
        ],
        keyed.add,
    ),
)
USER_ADMISSION_COUNTS = KeyedTable(
    "verdicts",
    "user_id string, admitted_count bigint, dropped_count bigint",
    {"admitted_count": keyed.add, "dropped_count": keyed.add},
)
ADMITTED_SCHEMA = (
    "message_id bigint, batch_start timestamp, click_day date, area string, city string,"
    " user_id string, ad_id string"
)


def open_ad_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open the store that holds the blacklist filter, staff edit and output tables."""
    output_tables = (
        CITY_COUNTS,
        LEADERBOARDS,
        BAN_EVIDENCE,
        BATCH_STATS,
        USER_ADMISSION_COUNTS,
    )
    return KeyedStore(
        spark, path, (*BLACKLIST_FILTER_TABLES, *EDIT_TABLES, *output_tables)
    )


def keep_rejects(batch: FilteredBatch, commit: Commit) -> None:
    """Append the malformed messages and their rejection reasons to `REJECTS`."""
    commit.append(REJECTS, batch.rejects)


def upsert_city_counts(batch: FilteredBatch, commit: Commit) -> None:
    """Add the admitted clicks to the running counts per day, area, city and ad."""
    commit.write(CITY_COUNTS, count_clicks(batch.admitted, CITY_COUNT_KEY))


def upsert_counts_and_leaderboards(
    batch: FilteredBatch, commit: Commit, k: int = 3
) -> None:
    """Upsert the city counts, then recompute the top `k` ads for each day and area that changed.

    Counts never decrease, so only ads clicked in this micro-batch can displace the stored top ads.
    """
    upsert_city_counts(batch, commit)
    totals = compute_area_totals(commit.changes.read(CITY_COUNTS))
    if commit.before.has(CITY_COUNTS):
        changed_keys = commit.changes.read(CITY_COUNTS).select(
            *LEADERBOARD_KEY, "ad_id"
        )
        day_filter = build_pushdown_filter(changed_keys, "click_day")
        leaderboards = commit.before.read(
            LEADERBOARDS, day_filter, changed_keys.select(LEADERBOARD_KEY)
        )
        top_ads = leaderboards.select(*LEADERBOARD_KEY, F.inline("ads"))
        updated_totals = compute_area_totals(
            commit.after.read(CITY_COUNTS, day_filter, changed_keys)
        )
        candidates = top_ads.union(updated_totals.select(top_ads.columns)).groupBy(
            changed_keys.columns
        )
        totals = candidates.agg(F.max("click_count").alias("click_count"))
    commit.write(LEADERBOARDS, build_area_leaderboards(totals, k))


def upsert_evidence(batch: FilteredBatch, commit: Commit) -> None:
    """Update the click count, batch count and peak clicks per batch of each affected counter.

    Only reads stored counters whose last batch may continue into this micro-batch.
    """
    batch_key = [*COUNTER_KEY, "batch_start"]
    min_batch_start = batch.clicks.agg(F.min(F.unix_seconds("batch_start"))).first()[0]
    recent_evidence = commit.before.read(
        BAN_EVIDENCE, F.col("last_batch") >= F.timestamp_seconds(F.lit(min_batch_start))
    )
    prior_counts = recent_evidence.select(
        *COUNTER_KEY, "last_batch", "last_batch_clicks"
    ).toDF(*batch_key, "earlier")
    batch_counts = count_clicks(batch.admitted, batch_key).join(
        prior_counts, batch_key, "left"
    )
    batch_total = F.col("click_count") + F.zeroifnull("earlier")
    totals = batch_counts.groupBy(COUNTER_KEY).agg(
        F.sum("click_count").alias("click_count"),
        F.count_if(F.isnull("earlier")).alias("batch_count"),
        F.max(batch_total).alias("peak_batch_clicks"),
        F.max("batch_start").alias("last_batch"),
        F.max_by(batch_total, "batch_start").alias("last_batch_clicks"),
    )
    commit.write(BAN_EVIDENCE, totals)


def add_to_ledger(batch: FilteredBatch, commit: Commit) -> None:
    """Add the per-batch counts of messages, their outcomes and new bans to `BATCH_STATS`."""
    batch_start = floor_time("arrived_at", batch.rule.interval_seconds)
    events = (
        batch.clicks.selectExpr(
            "batch_start", "IF(admitted, 'admitted', 'dropped') AS event"
        )
        .union(batch.rejects.select(batch_start, F.lit("rejected")))
        .union(commit.changes.read(BLACKLIST).select("ban_batch", F.lit("ban")))
    )
    event = F.col("event")
    outcomes = ("rejected", "admitted", "dropped")
    batch_stats = events.groupBy("batch_start").agg(
        F.count_if(event != "ban").alias("message_count"),
        *(
            F.count_if(event == outcome).alias(f"{outcome}_count")
            for outcome in outcomes
        ),
        F.count_if(event == "ban").alias("new_bans"),
    )
    commit.write(BATCH_STATS, batch_stats)


def add_verdicts(batch: FilteredBatch, commit: Commit) -> None:
    """Increment each user's admitted and dropped click counts."""
    is_admitted = F.col("admitted")
    admission_counts = batch.clicks.groupBy("user_id").agg(
        F.count_if(is_admitted).alias("admitted_count"),
        F.count_if(~is_admitted).alias("dropped_count"),
    )
    commit.write(USER_ADMISSION_COUNTS, admission_counts)


def make_admitted_writer(log: AppendLog) -> OutputWriter:
    """Return a writer that appends admitted clicks exactly once to a log with `ADMITTED_SCHEMA`."""

    def append_admitted(batch: FilteredBatch, commit: Commit) -> None:
        log.append(str(commit.position), batch.admitted)

    return append_admitted


def read_count_entries(
    snapshot: Snapshot, scan_filter: Column | None = None
) -> DataFrame:
    """Read the counters, inherited counters and city counts as unaggregated serving entries."""
    inherited = snapshot.read(INHERITED_COUNTERS, scan_filter).select(
        store_keys.counter_key(), "store_field", F.col("click_count").cast("string")
    )
    counters = serving.to_counter_entries(snapshot.read(COUNTERS, scan_filter)).union(
        inherited
    )
    return counters.union(
        serving.to_city_count_entries(snapshot.read(CITY_COUNTS, scan_filter))
    )


def make_serving_writer(store: ServingStore) -> OutputWriter:
    """Return a writer that publishes changed counts and leaderboards. It must run after all others.

    It runs before the commit and writes absolute totals, so a retry after a crash is idempotent.
    Each total is this commit's increment plus any previously committed value for that entry.
    """

    def publish_changes(batch: FilteredBatch, commit: Commit) -> None:
        changes, previous = commit.changes, commit.before
        counts = read_count_entries(changes)
        if any(map(previous.has, (COUNTERS, INHERITED_COUNTERS, CITY_COUNTS))):
            stored_counts = read_count_entries(
                previous, build_pushdown_filter(changes.read(COUNTERS), "click_day")
            )
            counts = counts.union(
                lookup(stored_counts, counts, ["store_key", "store_field"], "left_semi")
            )
        leaderboards = serving.to_leaderboard_entries(changes.read(LEADERBOARDS))
        store.put(serving.sum_entries_by_key(counts).union(leaderboards))

    return publish_changes
