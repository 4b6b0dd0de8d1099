"""Shared Spark helpers for the corpus operators: row keys, folds, scratch tables and Arrow UDFs."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import materialize, is_local_mode
from footfall.llm import arrays
from footfall.session import session_defaults

# Tasks process text in chunks of this size to bound the memory used by temporary arrays.
_CHUNK_BYTES = 2**19
# Executors hold several off-heap copies of each Arrow batch, so lower Spark's 64 MiB default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_COMPACT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating nulls as empty strings."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Return a hash key of `doc_id` and `text`, since `doc_id` alone may be null or duplicated."""
    return F.xxhash64("doc_id", text_or_empty())


def assign_fold(num_folds: int) -> Column:
    """Return each document's fold: the CRC-32 of its decimal `doc_id`, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def compact_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd compression and post-write shuffle cleanup."""
    return session_defaults(spark, _COMPACT_WRITE_CONF)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to a shared scratch table that survives executor loss."""
    with compact_writes(df.sparkSession):
        return materialize(df, label)


def configure_workers(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless it is already configured.

    In local mode, also add this library's location to the workers' `PYTHONPATH`.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).parents[2])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)


def iter_chunks(values: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Return slices that split a binary column into chunks of about `_CHUNK_BYTES`."""
    return arrays.chunk_slices(pc.binary_length(values).to_numpy() + 16, _CHUNK_BYTES)


def apply_text_udf(func: Callable[[list[bytes]], pa.Array], return_type: str) -> Column:
    """Apply `func` to `text` as an Arrow UDF that returns one `return_type` value per UTF-8 text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in iter_chunks(texts)]
        )

    configure_workers(SparkSession.active())
    return F.arrow_udf(apply, return_type)(text_bytes())


def map_in_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    size_col: str = "text",
) -> DataFrame:
    """Map `func` over `df` in chunks bounded by the byte size of the binary column `size_col`."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[size_col]):
                yield from func(batch[chunk])

    configure_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)
