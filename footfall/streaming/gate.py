"""Filter the click stream against a blacklist built from its own earlier batches.

Counters and bans are kept in a keyed store, and each micro-batch is filtered by joining against it.
Per-user streaming state would cause skew by sending all of a bot's clicks to one task. Instead,
clicks are aggregated map-side, and only one row per counter and batch is shuffled.

Nearly all counters stay at one or two clicks. They are stored separately from the hot keys and read
only for users who may be near the threshold, so a micro-batch avoids scanning the whole day.

Micro-batches must be in arrival order, as they are when read from a topic. The query fails if
out-of-order data could affect a ban. A micro-batch may end anywhere, even partway through a batch,
and row order within it does not matter.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import store_keys
from footfall.operators import bans
from footfall.operators.ad_log import get_rejected_messages
from footfall.operators.bans import COUNTER_KEY, DEFAULT_RULE, BanRule
from footfall.operators.joins import lookup
from footfall.sinks import keyed
from footfall.sinks.keyed import (
    Commit,
    KeyedStore,
    KeyedTable,
    Snapshot,
    build_pushdown_filter,
)
from footfall.sources.schemas import AD_LOG
from footfall.streaming.runner import StreamConfig, cached, write_stream_to_store

# Key in `commit.marks` for the start of the latest processed batch, in epoch seconds.
LATEST_BATCH_MARK = "newest_batch"

_HOT_KEY_MIN_CLICKS = 3

COUNTERS = KeyedTable(
    "counters",
    "click_day date, user_id string, ad_id string, click_count bigint",
    {"click_count": keyed.add},
    order=[f"click_count >= {_HOT_KEY_MIN_CLICKS}", "click_day", "user_id"],
)
# Only new users are inserted, so rows stay unique without a merge rule.
BLACKLIST = KeyedTable("blacklist", "user_id string, ban_batch timestamp")
# Counters from a previous deployment. They keep their `<user>_<ad>` field, which may be ambiguous.
INHERITED_COUNTERS = KeyedTable(
    "inherited_counters",
    "click_day date, store_field string, click_count bigint",
    order=[f"click_count >= {_HOT_KEY_MIN_CLICKS}", "click_day"],
)
BLACKLIST_FILTER_TABLES = (COUNTERS, BLACKLIST, INHERITED_COUNTERS)


@dataclass(frozen=True)
class FilteredBatch:
    """A filtered micro-batch: the raw `messages` and their `clicks` with an `admitted` flag.

    If the `malformed` messages were captured during parsing, `rejects` avoids rereading the input.
    """

    messages: DataFrame
    clicks: DataFrame
    rule: BanRule
    malformed: DataFrame | None = None

    @property
    def admitted(self) -> DataFrame:
        return self.clicks.filter("admitted")

    @property
    def rejects(self) -> DataFrame:
        return get_rejected_messages(
            self.messages if self.malformed is None else self.malformed
        )


OutputWriter = Callable[[FilteredBatch, Commit], None]
# Takes clicks and the result of `read_counters_near_threshold`; writes bans and adds `admitted`.
ClickFilter = Callable[[DataFrame, DataFrame | None, Commit, BanRule], DataFrame]


def seed(
    store: KeyedStore, banned: DataFrame | None, entries: DataFrame | None = None
) -> None:
    """Load an initial blacklist and the counters in a serving-store dump, unless already seeded."""
    if banned is not None:
        store.seed(BLACKLIST, bans.build_initial_blacklist(banned))
    if entries is not None:
        counters = entries.select(
            store_keys.parse_counter_day().alias("click_day"),
            "store_field",
            store_keys.parse_stored_count().alias("click_count"),
        )
        store.seed(INHERITED_COUNTERS, counters.dropna())


def _read_stored_counters(
    snapshot: Snapshot, keys: DataFrame, predicate: Column, users: Column
) -> DataFrame:
    """Read stored click counts for `keys`, including inherited ones, applying the scan filters."""
    counters = snapshot.read(COUNTERS, predicate & users, keys)
    if not snapshot.has(INHERITED_COUNTERS):
        return counters
    field_keys = keys.withColumn("store_field", store_keys.counter_field())
    inherited = lookup(
        snapshot.read(INHERITED_COUNTERS, predicate),
        field_keys,
        ["click_day", "store_field"],
    )
    grouped = counters.unionByName(inherited.drop("store_field")).groupBy(COUNTER_KEY)
    return grouped.agg(F.sum("click_count").alias("click_count"))


def read_counters_near_threshold(
    commit: Commit, clicks: DataFrame, threshold: int
) -> DataFrame:
    """Return the stored value of every counter that these clicks could bring to the threshold.

    The first pass reads only hot-key deltas and uses an upper bound for all other deltas. Only
    the few counters that could then reach the threshold are read in full. Counters already known
    to have reached it, such as those of banned bots, may be undercounted.
    """
    snapshot = commit.before
    day_filter = build_pushdown_filter(clicks, "click_day")
    increments = bans.count_clicks(clicks, COUNTER_KEY).withColumnRenamed(
        "click_count", "added"
    )
    is_hot = day_filter & (F.col("click_count") >= _HOT_KEY_MIN_CLICKS)
    hot_counts = _read_stored_counters(
        snapshot, increments.select(COUNTER_KEY), is_hot, users=F.lit(True)
    )
    max_unread = (_HOT_KEY_MIN_CLICKS - 1) * (
        snapshot.depth(COUNTERS) + snapshot.depth(INHERITED_COUNTERS)
    )
    upper_bound = F.col("added") + F.zeroifnull("click_count") + max_unread
    candidates = increments.join(hot_counts, COUNTER_KEY, "left").filter(
        upper_bound >= threshold
    )
    candidates = commit.scratch(candidates.drop("added").fillna(0, "click_count"))
    reached_threshold = F.col("click_count") >= threshold
    lookup_keys = candidates.filter(~reached_threshold).select(COUNTER_KEY)
    exact_counts = _read_stored_counters(
        snapshot, lookup_keys, day_filter, build_pushdown_filter(lookup_keys, "user_id")
    )
    grouped = candidates.unionByName(exact_counts).groupBy(COUNTER_KEY)
    return grouped.agg(F.max("click_count").alias("click_count"))


def with_permanent_bans(
    clicks: DataFrame, counters: DataFrame | None, commit: Commit, rule: BanRule
) -> DataFrame:
    """Permanently ban users who reach the threshold and flag admitted clicks (default filter)."""
    banned = commit.before.read(BLACKLIST)
    if counters is None:
        candidates = bans.find_ban_candidates(clicks, rule.threshold)
        candidates = commit.scratch(bans.drop_users(candidates, banned))
    else:
        candidates = counters = commit.scratch(bans.drop_users(counters, banned))
    if counters is None or not candidates.isEmpty():
        commit.write(
            BLACKLIST, bans.find_new_bans(clicks, candidates, rule.threshold, counters)
        )
    flagged = bans.flag_admitted_clicks(clicks, commit.after.read(BLACKLIST))
    already_banned = F.unix_seconds("ban_batch") <= F.lit(
        commit.marks.get(LATEST_BATCH_MARK)
    )
    return fail_on_out_of_order(
        flagged, F.col("admitted") & already_banned, commit, rule
    )


def fail_on_out_of_order(
    clicks: DataFrame, affects_ban: Column, commit: Commit, rule: BanRule
) -> DataFrame:
    """Add a lazy check that fails on out-of-order clicks for which `affects_ban` is true."""
    if LATEST_BATCH_MARK not in commit.marks:
        return clicks
    is_out_of_order = (
        F.unix_seconds("batch_start")
        < commit.marks[LATEST_BATCH_MARK] - rule.disorder_seconds
    )
    error_message = F.format_string(
        "message %s is out of arrival order, which could change the ban of user %s; deliver in"
        " order, allow more disorder, or rebuild the store from the archive",
        "message_id",
        "user_id",
    )
    return clicks.filter(
        F.when(is_out_of_order & affects_ban, F.raise_error(error_message)).otherwise(
            True
        )
    )


def start_gate(
    messages: DataFrame,
    store: KeyedStore,
    outputs: Sequence[OutputWriter],
    run: StreamConfig,
    rule: BanRule = DEFAULT_RULE,
    *,
    screen: ClickFilter = with_permanent_bans,
    afterwards: OutputWriter | None = None,
    committed: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Maintain the store's counters and bans, and pass each filtered micro-batch to `outputs`.

    `afterwards` runs after all outputs have finished and can read their writes. `committed` runs
    after the micro-batch has been committed to the store.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        with cached(
            bans.parse_batched_clicks(batch, rule, keep_malformed=True)
        ) as parsed:
            clicks = parsed.filter("click_day IS NOT NULL").drop(
                "arrived_at", "raw_line"
            )
            malformed = parsed.filter("click_day IS NULL").select(*AD_LOG.columns)
            counters = None
            if commit.before.has(COUNTERS) or commit.before.has(INHERITED_COUNTERS):
                counters = read_counters_near_threshold(commit, clicks, rule.threshold)
            filtered = FilteredBatch(
                batch, screen(clicks, counters, commit, rule), rule, malformed
            )
            write_outputs(
                filtered,
                commit,
                [add_counters, make_latest_batch_writer(clicks), *outputs],
            )
            if afterwards:
                afterwards(filtered, commit)

    return write_stream_to_store(
        messages, store, process_batch, run, committed=committed
    )


def write_outputs(
    batch: FilteredBatch, commit: Commit, outputs: Sequence[OutputWriter]
) -> None:
    """Run independent outputs concurrently, so a batch takes only as long as the slowest one."""
    with_job_group = inheritable_thread_target(batch.clicks.sparkSession)
    with ThreadPoolExecutor(len(outputs)) as pool:
        futures = [
            pool.submit(with_job_group(output), batch, commit) for output in outputs
        ]
    for future in futures:
        future.result()


def add_counters(batch: FilteredBatch, commit: Commit) -> None:
    """Add the admitted clicks to the (day, user, ad) counters."""
    commit.write(COUNTERS, bans.count_clicks(batch.admitted, COUNTER_KEY))


def make_latest_batch_writer(clicks: DataFrame) -> OutputWriter:
    """Return a writer that advances `LATEST_BATCH_MARK`. Pass unfiltered clicks to avoid a join."""

    def update_latest_batch(batch: FilteredBatch, commit: Commit) -> None:
        latest = clicks.agg(F.max(F.unix_seconds("batch_start"))).first()[0]
        if latest is not None:
            commit.marks[LATEST_BATCH_MARK] = max(
                latest, commit.marks.get(LATEST_BATCH_MARK, latest)
            )

    return update_latest_batch
