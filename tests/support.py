"""Helpers for building small test DataFrames and comparing results."""

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas

TABLES = [value for value in vars(schemas).values() if isinstance(value, schemas.Table)]

# A job raises PySparkException if one stage fails, and Py4JJavaError if several fail concurrently.
JOB_ERRORS = (PySparkException, Py4JJavaError)

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
# 2019-12-20 00:00:00 UTC, in epoch milliseconds.
T0 = 1_576_800_000_000
DAY_MS = 86_400_000


def millis_to_datetime(millis: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(milliseconds=millis)


def format_action_time(seconds: int) -> str:
    """Return the `action_time` string for an offset in seconds from T0."""
    return millis_to_datetime(T0 + seconds * 1000).strftime("%Y-%m-%d %H:%M:%S")


def create_df(spark: SparkSession, table: schemas.Table, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    tuples = [
        tuple(map(r.get, table.columns)) if isinstance(r, dict) else r for r in records
    ]
    return spark.createDataFrame(tuples, table.schema).coalesce(2)


def make_log_line(user="u", ad="a", at=T0, area="North", city="Oslo") -> str:
    return f"{at} {area} {city} {user} {ad}"


def make_messages(arrivals, first_id: int = 0) -> list[tuple]:
    """Build message rows from `(seconds after T0, raw_line)` pairs."""
    return [
        (message_id, millis_to_datetime(T0 + int(seconds * 1000)), raw_line)
        for message_id, (seconds, raw_line) in enumerate(arrivals, first_id)
    ]


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=value.tzinfo or datetime.UTC).astimezone(
            datetime.UTC
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, float):
        assert not math.isnan(value)
    return value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return sorted(
        _arrow_to_tuples(df.toArrow()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return _arrow_to_tuples(run_sql(statement, data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the query's columns and rows, counting duplicates but ignoring row order."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    actual_counts = Counter(_arrow_to_tuples(df.toArrow()))
    expected_counts = Counter(_arrow_to_tuples(expected))
    surplus = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not surplus and not missing, f"surplus: {surplus}\nmissing: {missing}"
