"""A click filter that applies staff additions to and removals from the blacklist at runtime.

Edits split a user's timeline into status intervals, identified by their start time (`spell`). An
interval that starts with an addition drops all clicks. Any other admits clicks up to and including
the first batch that raises a counter to the threshold or beyond (`trip_batch`). Counters include
only admitted clicks and never reset, so an unbanned user can trigger another ban immediately.

Each interval therefore depends on the user's earlier ones. Only that step is sequential, and it
processes just the few batches that can trigger a ban; everything else is joins and aggregations.
Times in this module are batch start times in epoch seconds.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_HOUR, ceil_time
from footfall.operators.bans import (
    COUNTER_KEY,
    DEFAULT_RULE,
    USER_DAY_KEY,
    BanRule,
    find_ban_candidates,
)
from footfall.operators.joins import lookup
from footfall.sinks import keyed
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable, Snapshot
from footfall.streaming.gate import (
    BLACKLIST,
    LATEST_BATCH_MARK,
    ClickFilter,
    fail_on_out_of_order,
)
from footfall.streaming.runner import cached

# Overrides the blacklist: clicks are dropped from `blocked_from` on, and null lifts the user's ban.
# `changed_at` is the batch of their last edit or ban; `changed_in` is the matching store version.
BAN_CHANGES = KeyedTable(
    "ban_changes",
    "user_id string, blocked_from bigint, changed_at bigint, changed_in bigint,"
    " ever_banned boolean, lift_count bigint",
    {
        **dict.fromkeys(["blocked_from", "changed_at", "changed_in"], keyed.replace),
        "ever_banned": F.bool_or,
        "lift_count": keyed.add,
    },
)
# A null `edit_id` marks an edit made directly to the served blacklist.
APPLIED_EDITS = KeyedTable(
    "applied_edits",
    "edit_id bigint, edited_at timestamp, user_id string, banned boolean, spell bigint",
)
EDIT_TABLES = (BAN_CHANGES, APPLIED_EDITS)

# Takes a store snapshot and returns the users who were `banned` or unbanned outside the store.
DirectChangesReader = Callable[[Snapshot], DataFrame]

_MIN_TIME = -(2**62)

# A click is compared with every interval that starts in its `period`. Users with more edits than
# this threshold are bucketed into hourly periods; all others have a single all-time period.
_HOT_USER_EDIT_THRESHOLD = 16
_ALL_TIME_PERIOD = _MIN_TIME

# Folds over one user's `tallies` in batch order, accumulating admitted clicks per counter.
_BAN_TRIGGERS_SQL = """
    aggregate(
        tallies,
        named_struct(
            'admitted', CAST(map() AS map<bigint, bigint>),
            'trips', CAST(array() AS array<struct<spell: bigint, trip_batch: bigint>>)),
        (state, tally) -> IF(
            exists(state.trips, trip -> trip.spell = tally.spell AND trip.trip_batch < tally.batch),
            state,
            named_struct(
                'admitted', map_zip_with(state.admitted, map(tally.counter, tally.clicks),
                    (counter, earlier, added) -> coalesce(earlier, 0) + coalesce(added, 0)),
                'trips', IF(
                    coalesce(state.admitted[tally.counter], 0) + tally.clicks >= tally.allowance,
                    array_union(state.trips,
                        array(named_struct('spell', tally.spell, 'trip_batch', tally.batch))),
                    state.trips))),
        state -> state.trips)"""


def make_staff_edit_filter(
    read_edits: Callable[[], DataFrame],
    read_direct_changes: DirectChangesReader | None = None,
) -> ClickFilter:
    """Return a click filter that calls both readers every micro-batch, so edits need no restart."""

    def filter_clicks(
        clicks: DataFrame, counters: DataFrame | None, commit: Commit, rule: BanRule
    ) -> DataFrame:
        batch_seconds = F.unix_seconds("batch_start")
        clicks_with_changes = lookup(
            clicks, commit.before.read(BAN_CHANGES), "user_id", "left"
        )
        validated_clicks = fail_on_out_of_order(
            clicks_with_changes, F.col("changed_at") > batch_seconds, commit, rule
        )
        cutoff = validated_clicks.agg(F.max(batch_seconds)).first()[0]
        edits = _record_due_edits(
            read_edits(), read_direct_changes, cutoff, commit, rule
        )
        events = _with_active_bans(edits, commit, rule)
        hot_users = _find_hot_users(edits, commit)

        def with_intervals(clicks: DataFrame, events: DataFrame) -> DataFrame:
            bucketed_clicks = _with_period(
                clicks.withColumn("batch", batch_seconds), "batch", hot_users
            )
            intervals = _with_period(
                _build_status_intervals(events), "spell", hot_users
            )
            return _assign_intervals(
                bucketed_clicks,
                commit.scratch(_build_interval_timeline(bucketed_clicks, intervals)),
            )

        if counters is None:
            candidates = commit.scratch(find_ban_candidates(clicks, rule.threshold))
        else:
            candidates = counters = commit.scratch(counters)
        candidate_clicks = with_intervals(
            lookup(clicks, candidates, USER_DAY_KEY, "left_semi"),
            lookup(events, candidates, "user_id", "left_semi"),
        )
        with cached(
            _count_clicks_until_threshold(
                candidate_clicks.filter("NOT banned"), counters, rule.threshold
            )
        ) as batch_counts:
            ban_triggers = commit.scratch(
                _find_ban_triggers(batch_counts, rule.threshold)
            )
        events = events.unionByName(ban_triggers, allowMissingColumns=True)
        _write_ban_changes(events, commit, rule)

        admitted_expr = (
            "NOT banned AND (trip_batch IS NULL OR batch <= trip_batch) AS admitted"
        )
        is_retroactive_ban = F.col("trip_batch") <= F.lit(
            commit.marks.get(LATEST_BATCH_MARK)
        )
        clicks_with_status = fail_on_out_of_order(
            with_intervals(clicks, events), is_retroactive_ban, commit, rule
        )
        return clicks_with_status.selectExpr(*clicks.columns, admitted_expr)

    return filter_clicks


def apply_pending_edits(
    store: KeyedStore,
    edits: DataFrame,
    rule: BanRule = DEFAULT_RULE,
    until: datetime.datetime | None = None,
    read_direct_changes: DirectChangesReader | None = None,
) -> None:
    """Apply pending edits up to `until`, or all of them if unset. The stream must be stopped."""
    cutoff = int(until.timestamp()) if until else -_MIN_TIME
    with store.commit() as commit:
        due_edits = _record_due_edits(edits, read_direct_changes, cutoff, commit, rule)
        _write_ban_changes(_with_active_bans(due_edits, commit, rule), commit, rule)


def read_active_bans(snapshot: Snapshot, rule: BanRule = DEFAULT_RULE) -> DataFrame:
    """Return the currently banned users, whether or not the store has any staff edits."""
    changes = snapshot.read(BAN_CHANGES).select("user_id", "blocked_from")
    next_batch_start = F.unix_seconds("ban_batch") + rule.interval_seconds
    unchanged_bans = snapshot.read(BLACKLIST).join(changes, "user_id", "left_anti")
    blocked_from = F.coalesce(next_batch_start, F.lit(_MIN_TIME)).alias("blocked_from")
    return unchanged_bans.select("user_id", blocked_from).union(changes.dropna())


def _record_due_edits(
    edits: DataFrame,
    read_direct_changes: DirectChangesReader | None,
    cutoff: int | None,
    commit: Commit,
    rule: BanRule,
) -> DataFrame:
    """Record the pending edits due by `cutoff`, each with the first batch it applies to."""
    latest_batch = commit.marks.get(LATEST_BATCH_MARK)
    # A late edit cannot apply retroactively to batches that have already been filtered.
    first_open_batch = (
        _MIN_TIME if latest_batch is None else latest_batch + rule.interval_seconds
    )
    pending_edits = (
        edits.filter("edit_kind IN ('add', 'remove') AND user_id IS NOT NULL")
        .withColumn("banned", F.col("edit_kind") == "add")
        .join(commit.before.read(APPLIED_EDITS), "edit_id", "left_anti")
    )
    if read_direct_changes:
        pending_edits = pending_edits.unionByName(
            read_direct_changes(commit.before), allowMissingColumns=True
        )
    due_at = F.unix_seconds(ceil_time("edited_at", rule.interval_seconds))
    scheduled_edits = pending_edits.withColumn(
        "spell", F.greatest(due_at, F.lit(first_open_batch))
    )
    return commit.write(
        APPLIED_EDITS, scheduled_edits.filter(F.col("spell") <= F.lit(cutoff))
    )


def _with_active_bans(edits: DataFrame, commit: Commit, rule: BanRule) -> DataFrame:
    """Union the edits with the active bans, represented as earlier additions that are not `new`."""
    active_bans = read_active_bans(commit.before, rule).selectExpr(
        "user_id", "blocked_from AS spell", "true AS banned", "false AS new"
    )
    events = edits.withColumn("new", F.lit(True)).unionByName(
        active_bans, allowMissingColumns=True
    )
    return events.withColumn("trip_batch", F.lit(None).cast("bigint"))


def _build_status_intervals(events: DataFrame) -> DataFrame:
    """Return each interval's start, initial `banned` status and `trip_batch`, if known."""
    latest_status = F.max_by("banned", F.struct("new", "edited_at", "edit_id")).alias(
        "banned"
    )
    return events.groupBy("user_id", "spell").agg(
        latest_status, F.max("trip_batch").alias("trip_batch")
    )


def _find_hot_users(edits: DataFrame, commit: Commit) -> DataFrame | None:
    """Return the users with more than `_HOT_USER_EDIT_THRESHOLD` edits, or None if there are none."""
    hot_users = (
        edits.groupBy("user_id")
        .count()
        .filter(F.col("count") > _HOT_USER_EDIT_THRESHOLD)
        .select("user_id")
    )
    return None if hot_users.isEmpty() else commit.scratch(hot_users)


def _with_period(
    df: DataFrame, time_col: str, hot_users: DataFrame | None
) -> DataFrame:
    """Add a `period` bucket: the hour of `time_col` for `hot_users`, else `_ALL_TIME_PERIOD`."""
    if hot_users is None:
        return df.withColumn("period", F.lit(_ALL_TIME_PERIOD))
    flagged = lookup(df, hot_users.withColumn("hourly", F.lit(True)), "user_id", "left")
    period = F.when(
        F.col("hourly"), F.floor(F.col(time_col) / SECONDS_PER_HOUR)
    ).otherwise(_ALL_TIME_PERIOD)
    return flagged.withColumn("period", period).drop("hourly")


def _build_interval_timeline(clicks: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return, per user and period, the interval `carried` over and the `starts` of new ones.

    At most one interval starts per batch. Each user has one row regardless of click volume, or one
    per hour for hot users. The table therefore scales with the blacklist, and Spark can usually
    join it without shuffling the clicks.
    """
    interval_starts = intervals.selectExpr(
        "user_id", "period", "struct(spell, banned, trip_batch) AS start"
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        clicks.filter(F.col("period") != _ALL_TIME_PERIOD)
        .select("user_id", "period")
        .unionByName(interval_starts, allowMissingColumns=True)
        .groupBy("user_id", "period")
        .agg(F.collect_list("start").alias("starts"))
        .withColumn("carried", F.max(F.array_max("starts")).over(preceding_window))
    )


def _assign_intervals(clicks: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the start (`spell`), initial `banned` status and `trip_batch` of each click's interval."""
    latest_start = F.array_max(
        F.filter("starts", lambda start: start.spell <= F.col("batch"))
    )
    return (
        lookup(clicks, timeline, ["user_id", "period"], "left")
        .withColumn("current", F.coalesce(latest_start, "carried"))
        .select(*clicks.columns, "current.*")
        .fillna({"spell": _MIN_TIME, "banned": False})
    )


def _count_clicks_until_threshold(
    clicks: DataFrame, counters: DataFrame | None, threshold: int
) -> DataFrame:
    """Count clicks per counter and batch until the total within the interval reaches `threshold`."""
    batch_counts = clicks.groupBy(*COUNTER_KEY, "spell", "batch").agg(
        F.count("*").alias("clicks")
    )
    interval_window = Window.partitionBy(*COUNTER_KEY, "spell").orderBy("batch")
    ranked = batch_counts.withColumn("place", F.row_number().over(interval_window))
    batch_counts = ranked.filter(F.col("place") <= threshold)
    stored_count = F.lit(0)
    if counters is not None:
        batch_counts = batch_counts.join(counters, COUNTER_KEY, "left")
        stored_count = F.zeroifnull("click_count")
    running_total = F.sum("clicks").over(interval_window)
    return (
        batch_counts.withColumns({"stored": stored_count, "in_spell": running_total})
        .filter(F.col("in_spell") - F.col("clicks") < threshold)
        .drop("place", "click_count")
    )


def _filter_ban_candidates(batch_counts: DataFrame, threshold: int) -> DataFrame:
    """Filter `batch_counts` to the rows that can trigger a ban. The input is read twice.

    Each interval is truncated at the batch that would trigger a ban even without earlier intervals.
    A counter is excluded if its remaining clicks cannot bring it to the threshold.
    """
    interval_cutoffs = (
        batch_counts.filter(F.col("stored") + F.col("in_spell") >= threshold)
        .groupBy("user_id", "spell")
        .agg(F.min("batch").alias("deadline"))
    )
    return (
        lookup(batch_counts, interval_cutoffs, ["user_id", "spell"], "left")
        .filter("deadline IS NULL OR batch <= deadline")
        .withColumn("at_most", F.sum("clicks").over(Window.partitionBy(COUNTER_KEY)))
        .filter(F.col("stored") + F.col("at_most") >= threshold)
        .select(*COUNTER_KEY, "spell", "batch", "clicks", "stored")
    )


def _find_ban_triggers(batch_counts: DataFrame, threshold: int) -> DataFrame:
    """Return the `trip_batch` of every interval in which the user's clicks trigger a ban."""
    count_struct = F.struct(
        "batch",
        "spell",
        F.xxhash64("click_day", "ad_id").alias("counter"),
        "clicks",
        (threshold - F.col("stored")).alias("allowance"),
    )
    by_user = _filter_ban_candidates(batch_counts, threshold).groupBy("user_id")
    sorted_counts = by_user.agg(
        F.sort_array(F.collect_list(count_struct)).alias("tallies")
    )
    return sorted_counts.select("user_id", F.inline(F.expr(_BAN_TRIGGERS_SQL)))


def _write_ban_changes(events: DataFrame, commit: Commit, rule: BanRule) -> None:
    """Upsert each changed user's final ban status. Ban trigger events have a null `banned`."""
    order_cols = ["spell", "trip_batch", "new", "edited_at", "edit_id"]
    was_banned = F.lag("banned").over(
        Window.partitionBy("user_id").orderBy(*order_cols)
    )
    effective_from = F.coalesce(F.col("trip_batch") + rule.interval_seconds, "spell")
    blocked_from = F.when(F.col("banned"), effective_from)
    ban_statuses = (
        events.fillna({"banned": True, "new": True})
        .withColumn("lifts", was_banned & ~F.col("banned"))
        .groupBy("user_id")
        .agg(
            F.bool_or("new").alias("changed"),
            F.max_by(blocked_from, F.struct(*order_cols)).alias("blocked_from"),
            F.max(F.coalesce("trip_batch", "spell")).alias("changed_at"),
            F.lit(commit.version).alias("changed_in"),
            F.bool_or("banned").alias("ever_banned"),
            F.count_if("lifts").alias("lift_count"),
        )
    )
    commit.write(BAN_CHANGES, ban_statuses.filter("changed"))
