"""Migrate ad counts between typed tables and dumps of the key-value serving store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import serving
from footfall.operators.leaderboards import build_area_leaderboards, compute_area_totals
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.serving import ServingStore
from footfall.streaming.gate import COUNTERS
from footfall.streaming.outputs import CITY_COUNTS, LEADERBOARDS, read_count_entries
from footfall.streaming.served_bans import ServedBlacklist


def export_store(store: KeyedStore, target: ServingStore) -> None:
    """Export all counts, bans and leaderboards to the serving store. Required after a backfill."""
    snapshot = store.snapshot()
    counts = serving.sum_entries_by_key(read_count_entries(snapshot))
    target.put(
        counts.union(serving.to_leaderboard_entries(snapshot.read(LEADERBOARDS)))
    )
    ServedBlacklist(store, target).deliver(everything=True)


def import_dump(
    entries: DataFrame, store: KeyedStore, quarantine_path: str
) -> DataFrame:
    """Import a dump's counts into an empty ad store and return each entry's classification.

    Ambiguous, malformed or unrecognized entries are written unchanged to `quarantine_path`, which
    must not already exist.
    """
    if not store.is_empty():
        raise ValueError(
            f"{store.folder.path} is in use; importing would count clicks twice"
        )
    parsed = serving.parse_entries(entries)
    entry_kind = F.col("entry_kind")
    parsed.filter(entry_kind == serving.REJECTED).select(entries.columns).write.parquet(
        quarantine_path
    )
    with store.commit() as commit:
        commit.write(COUNTERS, parsed.filter(entry_kind == serving.COUNTER))
        city_counts = commit.write(
            CITY_COUNTS, parsed.filter(entry_kind == serving.CITY_COUNT)
        )
        commit.write(
            LEADERBOARDS, build_area_leaderboards(compute_area_totals(city_counts))
        )
    return parsed.drop("store_value")
