"""Streams that monitor the full ad topic alongside the real-time job, each with its own store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sinks.keyed import KeyedStore, KeyedTable, Snapshot
from footfall.streaming import bursts, counts, daily_close
from footfall.streaming.runner import StreamConfig


@dataclass(frozen=True)
class Monitor:
    """A monitoring stream's tables and the functions that start it and build its report."""

    tables: Sequence[KeyedTable]
    start: Callable[[DataFrame, KeyedStore, StreamConfig], StreamingQuery]
    report: Callable[[Snapshot], DataFrame]

    def open_store(self, spark: SparkSession, path: str) -> KeyedStore:
        return KeyedStore(spark, path, self.tables)


MONITORS = {
    "trend": Monitor(
        [counts.CLICK_TREND],
        counts.start_trend,
        lambda snapshot: snapshot.read(counts.CLICK_TREND),
    ),
    "late-clicks": Monitor(
        [counts.ARRIVAL_COUNTS],
        counts.start_arrival_counts,
        lambda snapshot: counts.compute_restatements(
            snapshot.read(counts.ARRIVAL_COUNTS)
        ),
    ),
    "bursts": Monitor(
        [bursts.CLICK_RUNS],
        bursts.start_click_runs,
        lambda snapshot: bursts.find_bursts(snapshot.read(bursts.CLICK_RUNS)),
    ),
    "daily-close": Monitor(
        daily_close.DAILY_CLOSE_TABLES,
        daily_close.start_daily_close,
        daily_close.closed_and_late_counts,
    ),
}
