"""Helpers for starting streaming queries with exactly-once output across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.folders import is_local_mode
from footfall.session import session_defaults
from footfall.sinks.keyed import Commit, KeyedStore, KeyedTable, StreamPosition
from footfall.sinks.logs import AppendLog

# Arbitrarily late clicks are counted, so state never expires and must stay off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With `every_seconds`, the query runs on a processing-time trigger until it is stopped. Otherwise
    it uses an `availableNow` trigger and stops after processing all available data.
    """

    checkpoint: str
    every_seconds: int | None = None

    def start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        spark = stream.sparkSession
        defaults = dict(_STATE_STORE_DEFAULTS)
        if is_local_mode(spark):
            # Each shuffle partition has its own state store, so the default 200 is wasteful locally.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with session_defaults(spark, defaults):
            return writer.option("checkpointLocation", self.checkpoint).start()


def write_stream_to_parquet(
    stream: DataFrame, path: str, run_config: StreamConfig
) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder using Spark's exactly-once file sink."""
    return run_config.start(
        stream, stream.writeStream.format("parquet").option("path", path)
    )


def write_stream_to_log(
    updates: DataFrame,
    log: AppendLog,
    run_config: StreamConfig,
    on_append: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Append each micro-batch's new or updated rows as one part of `log`.

    `on_append` is called with each part after it is written, and again if the batch is replayed.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        part_name = str(_position(batch, batch_id))
        if log.has(part_name):
            _write_noop(batch)
        else:
            log.append(part_name, batch)
        if on_append:
            on_append(log.read(part_name))

    return run_config.start(
        updates, updates.writeStream.outputMode("update").foreachBatch(append_batch)
    )


def write_stream_to_store(
    stream: DataFrame,
    store: KeyedStore,
    write_batch: Callable[[DataFrame, Commit], object],
    run_config: StreamConfig,
    stateful: bool = False,
    committed: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Apply `write_batch` to each micro-batch in a single commit, skipping replayed micro-batches.

    A store is tied to one checkpoint. Batch ids are not comparable across checkpoints, so a query
    with a different one fails rather than losing or duplicating data. The `committed` callback runs
    after each micro-batch is committed, and again if it is replayed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        position = _position(batch, batch_id)
        last_committed = store.position()
        if last_committed and last_committed.query_id != position.query_id:
            raise ValueError(f"{store.folder.path} is fed from another checkpoint")
        if last_committed is None or batch_id > last_committed.batch_id:
            with store.commit(
                position, live=run_config.every_seconds is not None
            ) as commit:
                write_batch(batch, commit)
        elif stateful:
            _write_noop(batch)
        committed()

    writer = stream.writeStream.outputMode("update" if stateful else "append")
    return run_config.start(stream, writer.foreachBatch(process_batch))


def upsert_stream(
    totals: DataFrame, store: KeyedStore, table: KeyedTable, run_config: StreamConfig
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table`, writing only the keys that change."""
    return write_stream_to_store(
        totals,
        store,
        lambda updates, commit: commit.write(table, updates),
        run_config,
        stateful=True,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch's rows for the duration of the block to avoid recomputing them."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _position(batch: DataFrame, batch_id: int) -> StreamPosition:
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return StreamPosition(query_id, batch_id)


def _write_noop(batch: DataFrame) -> None:
    """Run a replayed micro-batch without output; Spark only updates state if the batch is read."""
    batch.write.format("noop").mode("append").save()
