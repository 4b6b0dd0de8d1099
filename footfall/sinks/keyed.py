"""Keyed tables on plain Parquet, for exactly-once counter updates and upserts.

A store is a directory of commits. Each commit contains the changed rows of any of the store's
tables and is published with one atomic rename, so the tables are always mutually consistent.
Write cost is proportional to the size of the change; reads merge the commits with a single
aggregation (merge-on-read). Older commits are compacted as new ones accumulate, so the number of
commits scanned per read is logarithmic in the total. Live streams compact in the background, and
rows they never read back go to append-only logs that compaction does not rewrite.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.folders import Folder, OwnFolder, empty_table
from footfall.operators.joins import lookup
from footfall.sinks.logs import AppendLog

# With fair scheduling, a separate pool keeps compaction from starving the stream of executors.
MERGE_POOL = "footfall_merges"

_LOGS_DIR = "_logs"
_VERSION_COLUMN = "_version"
_POSITION_FILE = "_position.json"
_METADATA_FILE = "_marks.json"
_FAN_IN = 8
# Scans skip whole Parquet pages, so this caps the rows read for one key in a sorted file.
_PAGE_ROWS = 2048
_MAX_IN_LIST_VALUES = 64


def add(column: str) -> Column:
    """Merge rule that adds new values to the stored value."""
    return F.sum(column)


def replace(column: str) -> Column:
    """Merge rule that keeps the value from the latest version (last write wins)."""
    return F.max_by(column, _VERSION_COLUMN)


def build_pushdown_filter(df: DataFrame, *columns: str) -> Column:
    """Build a pushdown predicate that matches every value `df` has in `columns`.

    Each column's smallest values are matched by equality and the rest by a single range, which
    bounds the predicate size regardless of cardinality. Values are collected as strings to avoid
    calendar rebasing of early dates.
    """

    def any_of(conditions: list[Column]) -> Column:
        mid = len(conditions) // 2
        return (
            any_of(conditions[:mid]) | any_of(conditions[mid:])
            if mid
            else conditions[0]
        )

    predicate = F.lit(True)
    for name in columns:
        column, data_type = F.col(name), df.schema[name].dataType
        smallest_df = (
            df.select(name).distinct().orderBy(name).limit(_MAX_IN_LIST_VALUES + 1)
        )
        rows = smallest_df.select(column.cast("string")).collect()
        values = [F.lit(value_str).cast(data_type) for (value_str,) in rows]
        equality_filters = [column == value for value in values[:_MAX_IN_LIST_VALUES]]
        range_filters = [column >= value for value in values[_MAX_IN_LIST_VALUES:]]
        predicate &= any_of([F.lit(False), *equality_filters, *range_filters])
    return predicate


@dataclass(frozen=True)
class KeyedTable:
    """A table definition with a name, a DDL schema and a merge rule per value column.

    A merge rule maps a column name to an aggregate expression. Columns without a rule form the
    key. If there are no rules, rows are appended without merging. Files are sorted by the SQL
    expressions in `order`, so that filters on them skip most Parquet pages.
    """

    name: str
    schema: str
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    order: Sequence[str] = ()


@dataclass(frozen=True)
class AppendOnlyTable:
    """The name and DDL schema of a table that commits append to but never read, such as rejects."""

    name: str
    schema: str

    @property
    def mark(self) -> str:
        """The metadata key that stores the table's log name, so a rebuild starts a new log."""
        return f"{self.name}_log"


@dataclass(frozen=True)
class StreamPosition:
    """Identifies a micro-batch of a streaming query."""

    query_id: str
    batch_id: int

    def __str__(self) -> str:
        return f"{self.batch_id:010d}-{self.query_id}"


class _VersionRange(NamedTuple):
    """The inclusive range of versions covered by one commit directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"

    @property
    def size(self) -> int:
        return self.last - self.first + 1


class _TableSegment(NamedTuple):
    """The location of one commit's changes to one table."""

    table: str
    path: str


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, segments: list[_TableSegment]):
        self.spark = spark
        self._parts = segments

    def has(self, table: KeyedTable) -> bool:
        """Return whether the table has ever been written."""
        return self.depth(table) > 0

    def depth(self, table: KeyedTable) -> int:
        """Return the table's segment count, which bounds the number of stored changes per key."""
        return sum(segment.table == table.name for segment in self._parts)

    def read(
        self,
        table: KeyedTable,
        predicate: Column | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, merging its segments into one row per key.

        `predicate` filters the stored changes at scan time, before they are merged. `keys_df`
        must contain only key columns and restricts the result to matching rows with a semi join.
        """
        paths = [segment.path for segment in self._parts if segment.table == table.name]
        if not paths:
            return empty_table(self.spark, table.schema)
        df = self.spark.read.schema(
            f"{table.schema}, {_VERSION_COLUMN} bigint"
        ).parquet(*paths)
        columns = df.columns[:-1]
        if predicate is not None:
            df = df.filter(predicate)
        if keys_df is not None:
            df = lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")
        if table.merge and len(paths) > 1:
            agg_exprs = [
                rule(column).alias(column) for column, rule in table.merge.items()
            ]
            df = df.groupBy([name for name in columns if name not in table.merge]).agg(
                *agg_exprs
            )
        return df.selectExpr(*columns)


class Commit:
    """Staged changes that readers cannot see yet. Different tables may be written concurrently.

    `marks` holds small JSON metadata values, such as a clock, that are committed atomically with
    the tables. It is initialized from the previous commit.
    """

    def __init__(
        self,
        staging_dir: Folder,
        logs_dir: Folder,
        base_segments: list[_TableSegment],
        version: int,
        position: StreamPosition | None,
        metadata: dict[str, Any],
    ):
        self.version = version
        self.position = position
        self.marks = metadata
        self._draft = staging_dir
        self._logs = logs_dir
        self._earlier = base_segments
        self._written: list[_TableSegment] = []
        self._scratch: list[OwnFolder] = []

    @property
    def before(self) -> Snapshot:
        """A snapshot of the tables before this commit."""
        return Snapshot(self._draft.spark, self._earlier)

    @property
    def changes(self) -> Snapshot:
        """A snapshot of only the changes staged so far."""
        return Snapshot(self._draft.spark, list(self._written))

    @property
    def after(self) -> Snapshot:
        """A snapshot of the tables including the changes staged so far."""
        return Snapshot(self._draft.spark, self._earlier + self._written)

    def write(self, table: KeyedTable, df: DataFrame) -> DataFrame:
        """Stage the table's changes, one row per key, and return them as read from storage."""
        segment = _TableSegment(table.name, f"{self._draft.path}/{table.name}")
        typed_df = df.to(StructType.fromDDL(table.schema))
        if table.order:
            typed_df = typed_df.sortWithinPartitions(*map(F.expr, table.order))
        versioned_df = typed_df.selectExpr("*", f"{self.version}L AS {_VERSION_COLUMN}")
        versioned_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            segment.path
        )
        self._written.append(segment)
        return self.changes.read(table)

    def append(self, table: AppendOnlyTable, df: DataFrame) -> None:
        """Append rows idempotently for this commit's micro-batch.

        The rows may become visible shortly before the commit is published.
        """
        log_name = self.marks.setdefault(table.mark, f"{table.name}-{uuid.uuid4().hex}")
        log = AppendLog(self._logs.spark, f"{self._logs.path}/{log_name}", table.schema)
        log.append(str(self.position or self.version), df)

    def scratch(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in a temporary table that is deleted when this commit is closed."""
        self._scratch.append(OwnFolder(self._draft, "scratch"))
        return self._scratch[-1].save(df)

    def close(self) -> None:
        for scratch_dir in self._scratch:
            scratch_dir.remove()


class KeyedStore:
    """A set of keyed tables that supports a single writer and concurrent readers.

    Commits written by this instance are deleted `retention_seconds` after it compacts them, so
    that in-flight reads can finish. Commits from earlier runs are not deleted; see `superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Iterable[KeyedTable],
        retention_seconds: float = 3600,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables = {table.name: table for table in tables}
        self._retention_seconds = retention_seconds
        self._written: dict[_VersionRange, OwnFolder] = {}
        self._expiring: list[tuple[float, OwnFolder]] = []
        self._mergers = ThreadPoolExecutor(thread_name_prefix=MERGE_POOL)
        self._merging: dict[Future, list[_VersionRange]] = {}

    def is_empty(self) -> bool:
        return not self._spans()

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._parts(self._spans()))

    def read(self, table: KeyedTable) -> DataFrame:
        return self.snapshot().read(table)

    def read_log(self, table: AppendOnlyTable) -> DataFrame:
        """Read the rows appended since the store was created or last rebuilt."""
        name = self.marks().get(table.mark, table.name)
        return AppendLog(
            self.spark, f"{self.folder.path}/{_LOGS_DIR}/{name}", table.schema
        ).read()

    def version(self) -> int | None:
        """Return the latest committed version, or None if the store is empty."""
        return max(
            (version_range.last for version_range in self._spans()), default=None
        )

    def position(self) -> StreamPosition | None:
        """Return the position of the last committed micro-batch, if any."""
        return self._position(self._spans())

    def marks(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return self._note(self._spans(), _METADATA_FILE)

    def superseded(self) -> list[str]:
        """List the paths of commits and logs unused by new reads, for an external retention job."""
        # List the directory first, so that a concurrent commit is not mistaken for a stale one.
        names = self.folder.names()
        active_names = {r.name for r in self._spans()}
        stale_dirs = [self.folder / name for name in names if name not in active_names]
        stale_meta = [
            json.loads(d.read_note(_METADATA_FILE) or "{}").values() for d in stale_dirs
        ]
        logs_dir = self.folder / _LOGS_DIR
        active_meta = self.marks().values()
        log_names = (
            n for n in logs_dir.names() if any(n in values for values in stale_meta)
        )
        return [
            d.path
            for d in stale_dirs
            + [logs_dir / n for n in log_names if n not in active_meta]
        ]

    def seed(self, table: KeyedTable, df: DataFrame) -> None:
        """Write a table's initial rows, unless it has already been written, as after a restart."""
        if not self.snapshot().has(table):
            with self.commit() as commit:
                commit.write(table, df)

    @contextmanager
    def commit(
        self, position: StreamPosition | None = None, live: bool = False
    ) -> Iterator[Commit]:
        """Open a commit and publish its writes atomically when the block exits successfully.

        If `live` is set, compaction runs in the background instead of blocking the writer.
        """
        ranges = self._spans()
        version = ranges[-1].last + 1 if ranges else 0
        with self._publish(
            _VersionRange(version, version), ranges, position or self.position()
        ) as commit:
            yield commit
        if live:
            self._start_merges()
        else:
            self.compact()

    def compact(self) -> None:
        """Wait for background compactions, then compact any remaining eligible commits."""
        wait(self._merging)
        self._settle_merges()
        while group := self._due():
            self._merge(group)
            self._retire(group)
        self._expire()

    @contextmanager
    def rebuild(self) -> Iterator[Commit]:
        """Overwrite all tables with the block's writes and reset the stream position."""
        latest = self.version()
        with self._publish(
            _VersionRange(0, 0 if latest is None else latest + 1), [], None
        ) as commit:
            yield commit
            if self.version() != latest:
                raise RuntimeError(
                    f"{self.folder.path} changed during the rebuild; stop its job"
                )

    @contextmanager
    def _publish(
        self,
        new_range: _VersionRange,
        base_ranges: list[_VersionRange],
        position: StreamPosition | None,
    ) -> Iterator[Commit]:
        segments = self._parts(base_ranges)
        metadata = self._note(base_ranges, _METADATA_FILE)
        with self.folder.publish(new_range.name) as staging_dir:
            commit = Commit(
                staging_dir,
                self.folder / _LOGS_DIR,
                segments,
                new_range.last,
                position,
                metadata,
            )
            with closing(commit):
                yield commit
            if metadata:
                staging_dir.write_note(_METADATA_FILE, json.dumps(metadata))
            if position:
                staging_dir.write_note(_POSITION_FILE, json.dumps(asdict(position)))
        self._written[new_range] = staging_dir

    def _note(self, ranges: list[_VersionRange], filename: str) -> dict[str, Any]:
        content = (
            (self.folder / ranges[-1].name).read_note(filename) if ranges else None
        )
        return json.loads(content or "{}")

    def _position(self, ranges: list[_VersionRange]) -> StreamPosition | None:
        position_fields = self._note(ranges, _POSITION_FILE)
        return StreamPosition(**position_fields) if position_fields else None

    def _spans(self) -> list[_VersionRange]:
        """Return the version ranges not superseded by a wider commit, oldest first."""
        all_ranges = (
            _VersionRange(*map(int, name.split("-"))) for name in self.folder.names()
        )
        active_ranges: list[_VersionRange] = []
        for version_range in sorted(all_ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or version_range.last > active_ranges[-1].last:
                active_ranges.append(version_range)
        return active_ranges

    def _parts(self, ranges: list[_VersionRange]) -> list[_TableSegment]:
        commit_dirs = (self.folder / version_range.name for version_range in ranges)
        return [
            _TableSegment(name, f"{d.path}/{name}")
            for d in commit_dirs
            for name in d.names()
        ]

    def _due(self) -> list[_VersionRange]:
        """Return the oldest group of commits eligible for compaction, or an empty list.

        A group is `_FAN_IN` consecutive commits of the same size, none already being compacted.
        """
        ranges = self._spans()
        in_flight = {r for group in self._merging.values() for r in group}
        groups = (
            ranges[start : start + _FAN_IN]
            for start in range(len(ranges) - _FAN_IN + 1)
        )
        return next(
            (g for g in groups if g[0].size <= g[-1].size and in_flight.isdisjoint(g)),
            [],
        )

    def _start_merges(self) -> None:
        """Compact each eligible group in its own thread, so large groups don't block small ones."""

        def compact_group(group: list[_VersionRange]) -> None:
            self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", MERGE_POOL)
            self._merge(group)

        self._settle_merges()
        while group := self._due():
            compact_in_job_group = inheritable_thread_target(self.spark)(compact_group)
            self._merging[self._mergers.submit(compact_in_job_group, group)] = group
        self._expire()

    def _settle_merges(self) -> None:
        """Process finished compactions. A failed one has no effect and is retried later."""
        for future in [future for future in self._merging if future.done()]:
            group = self._merging.pop(future)
            if error := future.exception():
                logging.getLogger(__name__).warning(
                    "cannot merge %s: %s", self.folder.path, error
                )
            else:
                self._retire(group)

    def _retire(self, group: list[_VersionRange]) -> None:
        expires_at = time.monotonic() + self._retention_seconds
        self._expiring += [
            (expires_at, self._written.pop(r)) for r in group if r in self._written
        ]

    def _expire(self) -> None:
        while self._expiring and self._expiring[0][0] <= time.monotonic():
            self._expiring.pop(0)[1].remove()

    def _merge(self, group: list[_VersionRange]) -> None:
        table_names = {segment.table for segment in self._parts(group)}
        with self._publish(
            _VersionRange(group[0].first, group[-1].last), group, self._position(group)
        ) as commit:
            for table in (self._tables[name] for name in sorted(table_names)):
                commit.write(table, commit.before.read(table))
