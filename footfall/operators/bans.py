"""The ban rule: a user who clicks one ad too often in one day is blocked from the next batch on.

Bans filter the same clicks that trigger them, but no iteration is needed. None of a user's clicks
is dropped before the ban, so the ban batch can be computed from the unfiltered clicks, and a click
is admitted if and only if it arrived no later than that batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.times import UTC, floor_time
from footfall.operators.ad_log import parse_clicks
from footfall.operators.joins import lookup

COUNTER_KEY = ["click_day", "user_id", "ad_id"]
USER_DAY_KEY = ["click_day", "user_id"]


@dataclass(frozen=True)
class BanRule:
    """A user is banned on reaching `threshold` clicks on one ad within a calendar day in `zone`.

    Batches are epoch-aligned windows of arrival time, independent of Spark triggers, so replays
    are deterministic at any processing speed. A stream fails rather than admit a click that is
    out of order by more than `disorder_seconds`, if that could have changed a ban.
    """

    threshold: int = 100
    interval_seconds: int = 5
    zone: str = UTC
    disorder_seconds: int = 0

    def __post_init__(self):
        if self.threshold < 1 or self.interval_seconds < 1:
            raise ValueError("threshold and interval_seconds must be at least 1")


DEFAULT_RULE = BanRule()


def parse_batched_clicks(
    messages: DataFrame, rule: BanRule = DEFAULT_RULE, keep_malformed: bool = False
) -> DataFrame:
    """Parse clicks, replacing their exact timestamps with the `batch_start` of their arrival.

    With `keep_malformed`, malformed messages are retained with a null `click_day`. They keep their
    `arrived_at` and `raw_line`, while valid clicks get placeholder values in those columns.
    """
    batch_start = floor_time("arrived_at", rule.interval_seconds)
    clicks = parse_clicks(messages, rule.zone, keep_malformed).withColumn(
        "batch_start", batch_start
    )
    if not keep_malformed:
        return clicks.drop("arrived_at", "event_time")
    # Use a constant placeholder because, unlike nulls, it takes almost no space when cached.
    epoch = F.timestamp_seconds(F.lit(0))
    arrived_at = F.when(F.isnull("click_day"), F.col("arrived_at")).otherwise(epoch)
    return clicks.withColumn("arrived_at", arrived_at).drop("event_time")


def count_clicks(clicks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `click_count` of each `by` group."""
    return clicks.groupBy(*by).agg(F.count("*").alias("click_count"))


def compute_running_counts(
    batch_counts: DataFrame,
    by: Sequence[str],
    initial_counts: DataFrame | None = None,
    count_limit: int | None = None,
) -> DataFrame:
    """Return `batch_clicks` and the cumulative `running_count` per key and batch.

    `batch_counts` holds the `click_count` per key and `batch_start`, so each window partition has
    one row per interval regardless of click volume. `initial_counts` holds each key's starting
    count. Set `count_limit` if only the batch that reaches that count matters, so that each task
    can prune later batches.
    """
    if initial_counts is not None:
        batch_counts = batch_counts.unionByName(
            initial_counts, allowMissingColumns=True
        )
    window = Window.partitionBy(*by).orderBy(F.asc_nulls_first("batch_start"))
    if count_limit is not None:
        numbered = batch_counts.withColumn("place", F.row_number().over(window))
        batch_counts = numbered.filter(F.col("place") <= count_limit + 1).drop("place")
    return (
        batch_counts.withColumn("running_count", F.sum("click_count").over(window))
        .filter(F.col("batch_start").isNotNull())
        .withColumnRenamed("click_count", "batch_clicks")
    )


def filter_at_or_above_threshold(
    counters: DataFrame, rule: BanRule = DEFAULT_RULE
) -> DataFrame:
    """Return the counters that have reached the threshold."""
    return counters.filter(F.col("click_count") >= rule.threshold)


def find_ban_candidates(clicks: DataFrame, threshold: int) -> DataFrame:
    """Return the (day, user) pairs whose total clicks across all ads reach the threshold.

    No other user can reach it on a single ad, and this prefilter is far cheaper than counting per
    ad and batch. Materialize the result before joining it, so Spark has accurate size statistics.
    """
    return (
        count_clicks(clicks, USER_DAY_KEY)
        .filter(F.col("click_count") >= threshold)
        .select(USER_DAY_KEY)
    )


def _compute_candidate_counts(
    clicks: DataFrame,
    candidates: DataFrame,
    count_limit: int,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    if initial_counts is not None:
        initial_counts = lookup(initial_counts, candidates, USER_DAY_KEY, "left_semi")
    clicks = lookup(clicks, candidates, USER_DAY_KEY, "left_semi")
    batch_counts = count_clicks(clicks, [*COUNTER_KEY, "batch_start"])
    return compute_running_counts(
        batch_counts, COUNTER_KEY, initial_counts, count_limit
    )


def find_new_bans(
    clicks: DataFrame,
    candidates: DataFrame,
    threshold: int,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the `ban_batch` of each candidate whose clicks bring a counter to the threshold.

    Counting starts from `initial_counts`, which never trigger a ban on their own.
    """
    return (
        _compute_candidate_counts(clicks, candidates, threshold, initial_counts)
        .filter(F.col("running_count") >= threshold)
        .groupBy("user_id")
        .agg(F.min("batch_start").alias("ban_batch"))
    )


def build_initial_blacklist(users: DataFrame) -> DataFrame:
    """Build blacklist rows, with a null `ban_batch`, for users banned before the log began."""
    user_ids = users.filter("user_id IS NOT NULL").select("user_id").distinct()
    return user_ids.withColumn("ban_batch", F.lit(None).cast("timestamp"))


def replay_blacklist(
    clicks: DataFrame, banned_users: DataFrame, rule: BanRule
) -> DataFrame:
    """Return the blacklist after replaying a full log, starting from `banned_users`."""
    candidates = materialize(
        drop_users(find_ban_candidates(clicks, rule.threshold), banned_users),
        "suspects",
    )
    return build_initial_blacklist(banned_users).unionByName(
        find_new_bans(clicks, candidates, rule.threshold)
    )


def flag_admitted_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add the user's `ban_batch`, if any, and whether the click is `admitted`."""
    joined = lookup(
        clicks, blacklist.withColumn("listed", F.lit(True)), "user_id", "left"
    )
    is_before_ban = F.coalesce(F.col("batch_start") <= F.col("ban_batch"), F.lit(False))
    return joined.withColumn("admitted", F.isnull("listed") | is_before_ban).drop(
        "listed"
    )


def apply_bans_to_log(
    messages: DataFrame, banned_users: DataFrame, rule: BanRule = DEFAULT_RULE
) -> DataFrame:
    """Flag each click in an archived log as the stream would have, parsing the log only once."""
    clicks = materialize(parse_batched_clicks(messages, rule), "clicks")
    return flag_admitted_clicks(
        clicks, materialize(replay_blacklist(clicks, banned_users, rule), "blacklist")
    )


def drop_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Remove all rows belonging to the given users, regardless of arrival time."""
    return lookup(df, users, "user_id", "left_anti").select(df.columns)


def sweep_thresholds(
    clicks: DataFrame, banned_users: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the users each threshold would ban and the clicks it would admit and drop.

    All thresholds are evaluated in the same passes over the clicks, with one column for each.
    """
    sorted_thresholds = sorted({int(threshold) for threshold in thresholds})
    ban_batch_columns = (
        F.min(F.when(F.col("running_count") >= threshold, F.col("batch_start"))).alias(
            f"at_{threshold}"
        )
        for threshold in sorted_thresholds
    )
    candidates = materialize(
        drop_users(find_ban_candidates(clicks, sorted_thresholds[0]), banned_users),
        "suspects",
    )
    offenders = (
        _compute_candidate_counts(clicks, candidates, sorted_thresholds[-1])
        .filter(F.col("running_count") >= sorted_thresholds[0])
        .groupBy("user_id")
        .agg(*ban_batch_columns)
    )
    prior_bans = (
        banned_users.select("user_id")
        .distinct()
        .withColumn("banned_before", F.lit(True))
    )
    blacklist = materialize(
        offenders.unionByName(prior_bans, allowMissingColumns=True), "offenders"
    )

    def build_metrics(threshold: int) -> Column:
        is_click = F.col("batch_start").isNotNull()
        ban_batch = F.col(f"at_{threshold}")
        is_blocked = F.col("banned_before") | (F.col("batch_start") > ban_batch)
        dropped_count = F.count_if(is_click & is_blocked)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(~is_click & ban_batch.isNotNull()).alias("banned_users"),
            (F.count("batch_start") - dropped_count).alias("admitted_count"),
            dropped_count.alias("dropped_count"),
        )

    clicks_with_bans = lookup(
        clicks.select("user_id", "batch_start"), blacklist, "user_id", "left"
    )
    clicks_and_users = clicks_with_bans.unionByName(blacklist, allowMissingColumns=True)
    metrics = clicks_and_users.agg(
        F.array(*map(build_metrics, sorted_thresholds)).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes"))
