"""The real-time ad job and its backfill: counters, blacklist, city counts and leaderboards."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.folders import empty_table
from footfall.operators import bans
from footfall.operators.ad_log import fail_on_malformed
from footfall.operators.bans import DEFAULT_RULE, BanRule
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.serving import ServingStore
from footfall.sources.schemas import BLACKLIST_EDITS
from footfall.sources.topics import Topic
from footfall.streaming import gate, outputs, staff_edits
from footfall.streaming.runner import StreamConfig
from footfall.streaming.served_bans import ServedBlacklist

_SINKS = (outputs.keep_rejects, outputs.upsert_counts_and_leaderboards)


def start(
    topic: Topic,
    store: KeyedStore,
    run: StreamConfig,
    rule: BanRule = DEFAULT_RULE,
    *,
    banned: DataFrame | None = None,
    inherited: DataFrame | None = None,
    read_edits: Callable[[], DataFrame] | None = None,
    serving: ServingStore | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Start the streaming job, or resume it from `run.checkpoint`.

    A new store is seeded with the users in `banned` and the counters in the serving store dump
    `inherited`. `read_edits` returns staff edits to the blacklist. If `serving` is given, changes
    are replicated to it, and direct changes to its blacklist take effect from the next micro-batch.
    Malformed lines are written to the store's rejects table; if `strict` is set, they fail the job
    instead.
    """
    if not (read_edits or serving) and store.snapshot().has(staff_edits.BAN_CHANGES):
        raise ValueError(
            "this store has taken staff edits, so the job must go on reading them"
        )
    gate.seed(store, banned, inherited)
    messages_df = topic.subscribe(store.spark, run.checkpoint)
    if strict:
        messages_df = fail_on_malformed(messages_df)
    start_query = partial(gate.start_gate, messages_df, store, _SINKS, run, rule)
    if not (read_edits or serving):
        return start_query()
    if not serving:
        return start_query(screen=staff_edits.make_staff_edit_filter(read_edits))
    served_blacklist = ServedBlacklist(store, serving)
    served_blacklist.deliver()
    read_edits = read_edits or partial(empty_table, store.spark, BLACKLIST_EDITS.schema)
    return start_query(
        screen=staff_edits.make_staff_edit_filter(
            read_edits, served_blacklist.direct_changes
        ),
        afterwards=outputs.make_serving_writer(serving),
        committed=served_blacklist.deliver,
    )


def settle_edits(
    store: KeyedStore,
    edits_df: DataFrame,
    serving: ServingStore | None = None,
    rule: BanRule = DEFAULT_RULE,
    until: datetime.datetime | None = None,
) -> None:
    """Apply and sync edits made after the last batch. Call once the job has caught up and stopped."""
    if not serving:
        staff_edits.apply_pending_edits(store, edits_df, rule, until)
        return
    served_blacklist = ServedBlacklist(store, serving)
    served_blacklist.deliver()
    staff_edits.apply_pending_edits(
        store, edits_df, rule, until, served_blacklist.direct_changes
    )
    served_blacklist.deliver()


def backfill(
    archive_df: DataFrame,
    banned: DataFrame,
    store: KeyedStore,
    rule: BanRule = DEFAULT_RULE,
) -> None:
    """Rebuild the store's tables from an archived log, as the streaming job would have built them.

    The log is parsed once and scanned a second time for malformed lines. Readers switch to the new
    tables atomically, and the streaming job can resume from them.
    """
    with store.rebuild() as commit:
        clicks_df = commit.scratch(
            bans.parse_batched_clicks(archive_df, rule).drop("message_id")
        )
        blacklist_df = commit.write(
            gate.BLACKLIST, bans.replay_blacklist(clicks_df, banned, rule)
        )
        batch = gate.FilteredBatch(
            archive_df, bans.flag_admitted_clicks(clicks_df, blacklist_df), rule
        )
        writers = [gate.add_counters, gate.make_latest_batch_writer(clicks_df), *_SINKS]
        gate.write_outputs(batch, commit, writers)


def read_entries(store: KeyedStore) -> DataFrame:
    """Union the four tables, tagging each row's source in `store_name`; unused columns are null."""
    snapshot = store.snapshot()
    dfs_by_name = {
        "counter": snapshot.read(gate.COUNTERS),
        "blacklist": staff_edits.read_active_bans(snapshot),
        "city_count": snapshot.read(outputs.CITY_COUNTS),
        "top3": snapshot.read(outputs.LEADERBOARDS).select(
            "click_day", "area", F.inline("ads")
        ),
    }
    entries_df, *other_dfs = (
        df.withColumn("store_name", F.lit(name)) for name, df in dfs_by_name.items()
    )
    for df in other_dfs:
        entries_df = entries_df.unionByName(df, allowMissingColumns=True)
    return entries_df.select(
        "store_name", "click_day", "area", "city", "user_id", "ad_id", "click_count"
    )


def reconcile_counts(store: KeyedStore, rule: BanRule = DEFAULT_RULE) -> DataFrame:
    """Return daily counter and city click totals, which must match, and the number of offenders."""
    snapshot = store.snapshot()
    offender_id = F.when(F.col("click_count") >= rule.threshold, F.col("user_id"))
    counters_by_day = snapshot.read(gate.COUNTERS).groupBy("click_day")
    city_counts_by_day = snapshot.read(outputs.CITY_COUNTS).groupBy("click_day")
    counter_totals_df = counters_by_day.agg(
        F.sum("click_count").alias("counter_clicks"),
        F.count_distinct(offender_id).alias("offender_count"),
    )
    city_totals_df = city_counts_by_day.agg(F.sum("click_count").alias("city_clicks"))
    joined_df = counter_totals_df.join(city_totals_df, "click_day", "full")
    return joined_df.select(
        "click_day", "counter_clicks", "city_clicks", "offender_count"
    )
