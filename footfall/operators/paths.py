"""Frequent page path mining over sessions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.times import SECONDS_PER_HOUR, floor_time
from footfall.operators.joins import lookup
from footfall.operators.sessions import get_session_actions
from footfall.operators.shuffles import repartition_by_row_count

# Sessions with at most this many visits are stored in one row; longer ones get one row per hour.
_MAX_SHORT_SESSION_LENGTH = 256
# Tasks that expand short sessions hold the seed paths as well as their candidate paths, so their
# partitions are made smaller by this factor.
_HEADROOM = 4


def build_page_sequences(actions: DataFrame) -> DataFrame:
    """Build the ordered `pages` array for each numeric `session` id and starting `hour`.

    Consecutive actions on the same page count as one visit. A short session has one row. A long
    session is flagged as `divided` and split into one row per hour. For high-volume hours, only the
    first and last pages are shuffled to the task that processes the whole session.
    """
    views = get_session_actions(actions).filter("page_id IS NOT NULL")
    views = views.select(
        "session_id", floor_time("at", SECONDS_PER_HOUR).alias("hour"), "at", "page_id"
    )
    hourly_pages = (
        repartition_by_row_count(views, actions.count(), "session_id", "hour")
        .groupBy("session_id", "hour")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "page_id")))["page_id"].alias(
                "pages"
            )
        )
        .withColumn(
            "pages",
            F.expr("filter(pages, (page, n) -> NOT page <=> get(pages, n - 1))"),
        )
    )
    hourly_pages = materialize(
        hourly_pages.withColumn("number", F.monotonically_increasing_id()), "hours"
    )

    session_window = Window.partitionBy("session_id").orderBy("hour")
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_page = F.get("pages", 0)
    last_page = F.element_at("pages", -1)
    is_large_hour = F.size("pages") > _MAX_SHORT_SESSION_LENGTH
    truncated_pages = F.when(is_large_hour, F.array(first_page, last_page)).otherwise(
        F.col("pages")
    )
    deduped_pages = F.expr("IF(stays, slice(pages, 2, size(pages)), pages)")
    merged_pages = F.flatten(
        F.collect_list(F.when(~F.col("divided"), deduped_pages)).over(unbounded_window)
    )
    segments = (
        hourly_pages.withColumns({"visits": F.size("pages"), "pages": truncated_pages})
        .withColumns(
            {
                "session": F.first("number").over(session_window),
                "stays": F.lag(last_page).over(session_window).eqNullSafe(first_page),
                "divided": F.sum("visits").over(unbounded_window)
                > _MAX_SHORT_SESSION_LENGTH,
            }
        )
        .withColumn(
            "pages", F.when(F.col("divided"), F.col("pages")).otherwise(merged_pages)
        )
        .filter("divided OR number = session")
    )
    segments = materialize(segments.drop("session_id", "visits"), "seams")

    large_hours = hourly_pages.filter(is_large_hour).selectExpr(
        "number", "pages AS unabridged"
    )
    long_sessions = (
        segments.filter("divided")
        .join(large_hours, "number", "left")
        .withColumn("pages", F.coalesce("unabridged", "pages"))
        .select("session", "hour", deduped_pages.alias("pages"))
    )
    long_sessions = materialize(long_sessions.filter("size(pages) > 0"), "divided")
    short_sessions = segments.filter("NOT divided").selectExpr(
        "session", "hour", "false AS divided", "pages"
    )
    return short_sessions.unionByName(long_sessions.withColumn("divided", F.lit(True)))


def find_frequent_paths(
    actions: DataFrame, min_sessions: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find the frequent page paths of any length.

    A path is frequent if it occurs in at least `min_sessions` sessions and has a support of at
    least `1 / support_divisor`.

    Each iteration uses the longest frequent paths so far as seeds and counts paths of up to twice
    their length, so a path of n pages takes log n iterations. Every subpath of a frequent path is
    also frequent (the Apriori property), so only paths that start and end with a seed are counted.
    """
    sequences = build_page_sequences(actions)
    short_sessions = sequences.filter("NOT divided")
    long_sessions = sequences.filter("divided")
    num_sessions, num_occurrences, num_long_visits = sequences.selectExpr(
        "count_if(NOT divided) + count(DISTINCT IF(divided, session, NULL))",
        "coalesce(sum(size(pages)), 0)",
        "coalesce(sum(IF(divided, size(pages), 0)), 0)",
    ).first()
    min_support_count = max(min_sessions, -(-num_sessions // support_divisor))
    frequent_paths, seeds, seed_length = [], None, 1
    while num_occurrences or not frequent_paths:
        # Shuffle short sessions before expanding them so that their paths stay in one partition.
        # A plain join preserves that partitioning, whereas `lookup` would hide it.
        short_df = short_sessions.filter(F.size("pages") > seed_length)
        short_df = repartition_by_row_count(
            short_df, _HEADROOM * num_occurrences * seed_length, "session"
        )
        short_df = _generate_candidate_paths(
            short_df.withColumn("own", F.size("pages")),
            seed_length,
            seeds,
            DataFrame.join,
        )
        long_df = _generate_candidate_paths(
            _add_lookahead_pages(long_sessions, 2 * seed_length),
            seed_length,
            seeds,
            lookup,
        )
        long_df = repartition_by_row_count(
            long_df,
            min(num_occurrences, num_long_visits) * seed_length,
            "session",
            "pages",
        )
        path_counts = (
            _count_paths_per_session(short_df)
            .union(_count_paths_per_session(long_df))
            .groupBy("pages")
            .agg(F.count("*").alias("session_count"), F.sum("starts").alias("starts"))
        )
        frequent_paths.append(
            materialize(
                path_counts.filter(F.col("session_count") >= min_support_count), "paths"
            )
        )
        seed_length *= 2
        longest_paths = frequent_paths[-1].filter(F.size("pages") == seed_length)
        seeds = longest_paths.selectExpr("pages AS stem")
        num_occurrences = longest_paths.agg(F.sum("starts")).first()[0]
    return reduce(DataFrame.union, frequent_paths).select(
        F.array_join(F.col("pages").cast("array<string>"), ",").alias("page_path"),
        F.size("pages").alias("path_length"),
        "session_count",
        F.try_divide("session_count", F.lit(num_sessions)).alias("support"),
    )


def _add_lookahead_pages(long_sessions: DataFrame, width: int) -> DataFrame:
    """Append the session's next `width - 1` visits to each hour's `pages`.

    The `own` column holds the array's original length.
    """
    # Every hour has at least one visit, so a sliding window ends within the next `width - 1` rows.
    lookahead_window = (
        Window.partitionBy("session").orderBy("hour").rowsBetween(1, width - 1)
    )
    next_pages = F.slice(
        F.flatten(F.collect_list("head").over(lookahead_window)), 1, width - 1
    )
    prefixes = long_sessions.withColumn("head", F.slice("pages", 1, width - 1))
    lookaheads = prefixes.select("session", "hour", next_pages.alias("ahead"))
    return long_sessions.join(lookaheads, ["session", "hour"]).selectExpr(
        "session", "size(pages) AS own", "concat(pages, ahead) AS pages"
    )


def _build_sliding_windows(sequences: DataFrame, width: int) -> DataFrame:
    """Emit a window of up to `width` pages starting at each of a row's first `own` positions."""
    exploded = sequences.withColumn("place", F.explode(F.sequence(F.lit(1), "own")))
    return exploded.select(
        "session", F.slice("pages", F.col("place"), width).alias("pages")
    )


def _generate_candidate_paths(
    sequences: DataFrame,
    seed_length: int,
    seeds: DataFrame | None,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Generate paths of `seed_length + 1` to `2 * seed_length` pages with a seed at both ends."""

    def filter_by_seed_at(position: int, df: DataFrame) -> DataFrame:
        if seeds is None:
            return df
        keyed = df.withColumn("stem", F.slice("pages", position, seed_length))
        return join_fn(keyed, seeds, "stem", "left_semi").drop("stem")

    windows = filter_by_seed_at(
        1,
        _build_sliding_windows(sequences, 2 * seed_length).filter(
            F.size("pages") > seed_length
        ),
    )
    path_lengths = F.explode(F.sequence(F.lit(seed_length + 1), F.size("pages")))
    paths = windows.withColumn("n", path_lengths).selectExpr(
        "session", "slice(pages, 1, n) AS pages"
    )
    return filter_by_seed_at(-seed_length, paths)


def _count_paths_per_session(paths: DataFrame) -> DataFrame:
    """Return one row per session and path, with its number of occurrences in `starts`."""
    return paths.groupBy("session", "pages").agg(F.count("*").alias("starts"))
