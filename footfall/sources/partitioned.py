"""A directory-backed emulation of a topic with partitions and consumer groups."""

import json
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import Folder, empty_table
from footfall.operators.ranking import rank_all
from footfall.sources.schemas import AD_LOG, Table
from footfall.sources.tables import stream_parquet

RECORDS = Table(
    "records", {**AD_LOG.columns, "partition_id": "int", "offset": "bigint"}
)

_OFFSETS_FILE = "positions.json"

# Maps each partition to the offset of the next message to consume.
PartitionOffsets = dict[int, int]


def get_next_offsets(records: DataFrame) -> PartitionOffsets:
    """Return the next offset to consume in each partition after these records."""
    return dict(records.groupBy("partition_id").agg(F.max("offset") + 1).collect())


@dataclass(frozen=True)
class PartitionedTopic:
    """A topic of messages with a `partition_id` and an `offset`, with consumer group support.

    Committed offsets are stored with the topic. A new checkpoint starts from the offsets of its
    `group_id`, falling back to `start_at` for partitions with no committed offset. After the first
    start, the checkpoint takes precedence.
    """

    path: str
    group_id: str | None = None
    start_at: Literal["earliest", "latest"] = "earliest"
    files_per_trigger: int | None = None

    def append(self, messages: DataFrame) -> None:
        """Append messages to their `partition_id`, assigning offsets by arrival time, then id."""
        spark = messages.sparkSession
        partition_col = "partition_id"
        with_sort_key = messages.withColumn("earliness", -F.unix_micros("arrived_at"))
        ranked = rank_all(
            with_sort_key, ["earliness"], "message_id", "place", by=[partition_col]
        )
        offset = _position(get_next_offsets(self._records(spark))) + F.col("place") - 1
        records = RECORDS.bind(ranked.withColumn("offset", offset))
        segments = Folder(spark, self.path)
        with segments.publish(f"{len(segments.names()):010d}") as staging:
            # Sort so that predicate pushdown can skip data before a consumer's starting offsets.
            staging.save(records.sortWithinPartitions(partition_col, "offset"))

    def read(self, spark: SparkSession) -> DataFrame:
        return AD_LOG.bind(self._records(spark))

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return AD_LOG.bind(self.consume(spark, checkpoint))

    def consume(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of `RECORDS` for the query that owns `checkpoint`."""
        checkpoint_dir = Folder(spark, checkpoint)
        if not (checkpoint_dir / "start").exists():
            defaults = (
                get_next_offsets(self._records(spark))
                if self.start_at == "latest"
                else {}
            )
            _write_offsets(checkpoint_dir, "start", defaults | self.committed(spark))
        start_offsets = _read_offsets(checkpoint_dir / "start")
        self.commit(spark, start_offsets)
        records = stream_parquet(spark, self.path, RECORDS, self.files_per_trigger)
        for partition, offset in start_offsets.items():
            records = records.filter(
                f"partition_id != {partition} OR offset >= {offset}"
            )
        return records

    def committed(self, spark: SparkSession) -> PartitionOffsets:
        """Return the group's committed offsets, or an empty dict if there is no group."""
        commits_dir = self._commits(spark)
        commit_names = commits_dir.names() if self.group_id else []
        return _read_offsets(commits_dir / commit_names[-1]) if commit_names else {}

    def commit(self, spark: SparkSession, offsets: PartitionOffsets) -> None:
        """Commit the group's offsets. Offsets never decrease, so commits are idempotent."""
        current = self.committed(spark)
        advanced = {
            part: offset
            for part, offset in offsets.items()
            if offset > current.get(part, -1)
        }
        if self.group_id and advanced:
            commits_dir = self._commits(spark)
            commit_id = max(map(int, commits_dir.names()), default=0) + 1
            _write_offsets(commits_dir, f"{commit_id:010d}", current | advanced)

    def _commits(self, spark: SparkSession) -> Folder:
        return Folder(spark, f"{self.path}/_groups/{self.group_id}")

    def _records(self, spark: SparkSession) -> DataFrame:
        if not Folder(spark, self.path).exists():
            return empty_table(spark, RECORDS.schema)
        return spark.read.schema(RECORDS.schema).parquet(
            self.path, recursiveFileLookup=True
        )


def _position(offsets: PartitionOffsets) -> Column:
    """Look up the offset for each row's partition, defaulting to 0."""
    cases = (
        F.when(F.col("partition_id") == part, offset)
        for part, offset in offsets.items()
    )
    return F.coalesce(*cases, F.lit(0)).cast("bigint")


def _write_offsets(folder: Folder, name: str, offsets: PartitionOffsets) -> None:
    with folder.publish(name) as staging:
        staging.write_note(_OFFSETS_FILE, json.dumps(offsets))


def _read_offsets(folder: Folder) -> PartitionOffsets:
    return {
        int(part): offset
        for part, offset in json.loads(folder.read_note(_OFFSETS_FILE)).items()
    }
