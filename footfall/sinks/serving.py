"""The key-value serving store for dashboards, backed by Redis or a Parquet directory.

Entries have a `store_key`, a `store_field` and a `store_value`. An entry with a null value adds
its field to a set. Values are totals rather than increments, so writes are idempotent on retry.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.sinks import keyed
from footfall.sinks.keyed import KeyedStore, KeyedTable
from footfall.sources.schemas import STORE_SNAPSHOT

SERVING_ENTRIES = KeyedTable(
    "entries",
    f"{STORE_SNAPSHOT.schema}, removed boolean",
    dict.fromkeys(["store_value", "removed"], keyed.replace),
    order=["store_key"],
)
_RECEIPT_KEY = "ad_job_receipt"


class ServingStore(Protocol):
    """A storage backend for serving entries."""

    def put(
        self,
        entries_df: DataFrame,
        removed: DataFrame | None = None,
        marker: int | None = None,
    ) -> None:
        """Upsert the entries, delete the `removed` set members, then save the commit `marker`.

        Each (key, field) pair must appear at most once.
        """

    def receipt(self) -> int | None:
        """Return the commit marker of the last completed write that had one, if any."""

    def members(self, spark: SparkSession, key: str) -> DataFrame:
        """Return the members of the set at `key` as a `store_field` column."""


def _build_changes(entries_df: DataFrame, removed: DataFrame | None) -> DataFrame:
    def with_removed_flag(df: DataFrame, is_removed: bool) -> DataFrame:
        return df.select(*STORE_SNAPSHOT.columns, F.lit(is_removed).alias("removed"))

    upserts_df = with_removed_flag(entries_df, False)
    return (
        upserts_df
        if removed is None
        else upserts_df.union(with_removed_flag(removed, True))
    )


class RedisServingStore:
    """Redis hashes and sets, written by the executors over one connection per partition.

    `client_factory` is called on the executors and returns a `redis.Redis`-compatible client.
    """

    def __init__(
        self, client_factory: Callable[[], Any], commands_per_request: int = 1000
    ):
        self.connect = client_factory
        self.commands_per_request = commands_per_request

    @classmethod
    def from_url(cls, url: str) -> "RedisServingStore":
        """Create a store from a `redis://` URL. Requires the `redis` package on the executors."""
        try:
            import redis
        except ImportError as error:
            raise ImportError("writing to Redis needs the redis package") from error
        return cls(lambda: redis.Redis.from_url(url))

    def put(
        self,
        entries_df: DataFrame,
        removed: DataFrame | None = None,
        marker: int | None = None,
    ) -> None:
        connect = self.connect
        batch_size = self.commands_per_request

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                for batch in batched(rows, batch_size):
                    pipeline = client.pipeline(transaction=False)
                    for key, field, value, is_removed in batch:
                        if is_removed:
                            pipeline.srem(key, field)
                        elif value is None:
                            pipeline.sadd(key, field)
                        else:
                            pipeline.hset(key, field, value)
                    pipeline.execute()

        _build_changes(entries_df, removed).foreachPartition(write_partition)
        if marker is not None:
            with connect() as client:
                client.set(_RECEIPT_KEY, marker)

    def receipt(self) -> int | None:
        with self.connect() as client:
            value = client.get(_RECEIPT_KEY)
        return None if value is None else int(value)

    def members(self, spark: SparkSession, key: str) -> DataFrame:
        connect = self.connect
        batch_size = self.commands_per_request

        def scan_members(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with connect() as client:
                for batch in batched(
                    client.sscan_iter(key, count=batch_size), batch_size
                ):
                    yield pa.record_batch({"store_field": pa.array(batch, pa.string())})

        # A set is stored on one server and scanned with one cursor, so use a single partition.
        # SSCAN may return a member more than once, so deduplicate the result.
        members_df = spark.range(1, numPartitions=1).mapInArrow(
            scan_members, "store_field string"
        )
        return members_df.distinct()


class ParquetServingStore:
    """A keyed Parquet table with the same update semantics as the Redis store."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = KeyedStore(spark, path, [SERVING_ENTRIES])

    def put(
        self,
        entries_df: DataFrame,
        removed: DataFrame | None = None,
        marker: int | None = None,
    ) -> None:
        with self._store.commit() as commit:
            commit.write(SERVING_ENTRIES, _build_changes(entries_df, removed))
            if marker is not None:
                commit.marks[_RECEIPT_KEY] = marker

    def receipt(self) -> int | None:
        return self._store.marks().get(_RECEIPT_KEY)

    def members(self, spark: SparkSession, key: str) -> DataFrame:
        entries_df = self._store.snapshot().read(
            SERVING_ENTRIES, F.col("store_key") == key
        )
        return entries_df.filter("NOT removed").select("store_field")

    def read(self) -> DataFrame:
        return self._store.read(SERVING_ENTRIES).filter("NOT removed").drop("removed")


def open_serving_store(spark: SparkSession, location: str) -> ServingStore:
    """Open the serving store at a Redis URL or directory path."""
    if location.startswith(("redis://", "rediss://")):
        return RedisServingStore.from_url(location)
    return ParquetServingStore(spark, location)
