"""Ad-click topic implementations, backed by Kafka or a directory.

Every topic delivers messages with `message_id`, `arrived_at` and `raw_line` columns. A stream's
offsets are committed to its checkpoint. A new checkpoint starts from its consumer group's
committed offsets, falling back to `start_at`.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, fields
from typing import Any, Literal, Protocol, runtime_checkable
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import Folder
from footfall.sources.partitioned import PartitionedTopic, PartitionOffsets
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import stream_parquet

StartingOffsets = Literal["earliest", "latest"]

_OFFSET_BITS = 48


class Topic(Protocol):
    """A message source that supports streaming and batch reads."""

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of messages for the query that owns `checkpoint`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""


@runtime_checkable
class WritableTopic(Topic, Protocol):
    """A topic that also supports publishing messages."""

    def publish(self, lines: DataFrame) -> None:
        """Publish each `raw_line` as one message without a key."""


@runtime_checkable
class ConsumerGroupTopic(Topic, Protocol):
    """A topic that stores consumer group offsets independently of any checkpoint."""

    group_id: str | None

    def consume(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Like `subscribe`, but include each message's `partition_id` and `offset`."""

    def commit(self, spark: SparkSession, offsets: PartitionOffsets) -> None:
        """Commit the consumer group's offsets."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. security settings or `maxOffsetsPerTrigger`.
    Create the topic with `message.timestamp.type=LogAppendTime`, so that `arrived_at` comes from
    the broker's clock rather than the producer's.
    """

    servers: str
    name: str = AD_LOG.name
    group_id: str | None = None
    start_at: StartingOffsets = "latest"
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return AD_LOG.bind(self.consume(spark, checkpoint))

    def consume(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        start = self.start_at
        if self.group_id:
            with self._consumer(spark) as (consumer, partitions):
                committed = consumer.committed(set(partitions.values()))
                offsets = {part: committed.get(tp) for part, tp in partitions.items()}
                start = self.starting_offsets(
                    {p: meta and meta.offset() for p, meta in offsets.items()}
                )
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(start)
        )
        return self.as_messages(reader.load())

    def commit(self, spark: SparkSession, offsets: PartitionOffsets) -> None:
        offset_cls = (
            spark.sparkContext._jvm.org.apache.kafka.clients.consumer.OffsetAndMetadata
        )
        with self._consumer(spark) as (consumer, partitions):
            consumer.commitSync(
                {partitions[p]: offset_cls(offset) for p, offset in offsets.items()}
            )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.consumer_options("earliest"))
        return AD_LOG.bind(self.as_messages(reader.load()))

    def publish(self, lines: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        lines.selectExpr("raw_line AS value").write.format("kafka").options(
            **options
        ).save()

    def consumer_options(self, starting_offsets: str) -> dict[str, str]:
        group_options = {"kafka.group.id": self.group_id} if self.group_id else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **group_options,
            **self.options,
        }

    def starting_offsets(self, committed: dict[int, int | None]) -> str:
        """Build the connector's `startingOffsets` JSON, where -2 means earliest and -1 latest."""
        default = {"earliest": -2, "latest": -1}[self.start_at]
        offsets = {
            p: default if offset is None else offset for p, offset in committed.items()
        }
        return json.dumps({self.name: offsets})

    @contextmanager
    def _consumer(self, spark: SparkSession) -> Iterator[tuple[Any, dict[int, Any]]]:
        """Yield a group consumer from the connector's JVM client, and the topic's partitions."""
        kafka = spark.sparkContext._jvm.org.apache.kafka
        options = self.consumer_options(self.start_at).items()
        config = {
            key.removeprefix("kafka."): v
            for key, v in options
            if key.startswith("kafka.")
        }
        config["enable.auto.commit"] = "false"
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            yield consumer, {
                p: kafka.common.TopicPartition(self.name, p) for p in partition_ids
            }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving `message_id` from partition and offset."""
        partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
        return records.select(
            (partition_bits + F.col("offset")).alias("message_id"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("raw_line"),
            F.col("partition").alias("partition_id"),
            "offset",
        )


@dataclass(frozen=True)
class ParquetTopic:
    """A directory of Parquet messages, such as an archive or the output of the landing job.

    By default each trigger processes all available files, so an archive's file boundaries do not
    matter. With `files_per_trigger`, older files must contain the earlier arrivals.
    """

    path: str
    start_at: StartingOffsets = "earliest"
    files_per_trigger: int | None = None

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        messages = stream_parquet(spark, self.path, AD_LOG, self.files_per_trigger)
        if self.start_at == "latest":
            return _skip_backlog(
                messages, lambda: self.read(spark), Folder(spark, checkpoint)
            )
        return messages

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(AD_LOG.schema).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class TextTopic:
    """A directory of text files with one message per line.

    `arrived_at` is the file's modification time, and `message_id` is null.
    """

    path: str
    start_at: StartingOffsets = "earliest"

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        lines = spark.readStream.text(self.path)
        checkpoint_dir = Folder(spark, checkpoint)
        if self.start_at == "latest":
            lines = _skip_backlog(
                lines, lambda: spark.read.text(self.path), checkpoint_dir
            )
        return self._as_messages(lines)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.text(self.path))

    def publish(self, lines: DataFrame) -> None:
        lines.select("raw_line").write.mode("append").text(self.path)

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "CAST(NULL AS bigint) AS message_id",
            "_metadata.file_modification_time AS arrived_at",
            "value AS raw_line",
        )


_FOLDER_TOPICS = {"text": TextTopic, "partitioned": PartitionedTopic}
# Maps each query parameter of a topic address to its dataclass field and type.
_TOPIC_SETTINGS = {
    "group": ("group_id", str),
    "files_per_trigger": ("files_per_trigger", int),
}


def open_topic(address: str, start_at: StartingOffsets | None = None) -> Topic:
    """The topic at `kafka://<servers>/<topic>`, `partitioned:<folder>`, `text:<folder>` or a path.

    Settings follow as in a URL: `group`, `files_per_trigger`, and for Kafka any option of Spark's
    connector. One that the topic cannot honour is an error.
    """
    location, _, query = address.partition("?")
    settings = dict(parse_qsl(query, keep_blank_values=True, strict_parsing=True))
    kwargs = {"start_at": start_at} if start_at else {}
    scheme, _, path = location.partition(":")
    if scheme == "kafka":
        url = urlsplit(location)
        group_id = settings.pop("group", None)
        if "files_per_trigger" in settings:
            raise ValueError(
                "Kafka has no setting files_per_trigger; use maxOffsetsPerTrigger"
            )
        name = url.path.strip("/") or AD_LOG.name
        return KafkaTopic(url.netloc, name, group_id, options=settings, **kwargs)
    topic_cls = _FOLDER_TOPICS.get(scheme, ParquetTopic)
    for setting, value in settings.items():
        name, convert = _TOPIC_SETTINGS.get(setting, (None, None))
        if name not in {topic_field.name for topic_field in fields(topic_cls)}:
            raise ValueError(f"{location} has no setting {setting}")
        kwargs[name] = convert(value)
    return topic_cls(location if topic_cls is ParquetTopic else path, **kwargs)


def _skip_backlog(
    df: DataFrame, read_topic: Callable[[], DataFrame], checkpoint: Folder
) -> DataFrame:
    """Exclude files that existed when the checkpoint was first used, including after restarts."""
    file_col = F.col("_metadata.file_path").alias("file")
    backlog_dir = checkpoint / "start"
    if not backlog_dir.exists():
        with checkpoint.publish("start") as staging:
            staging.save(read_topic().select(file_col).distinct())
    backlog = checkpoint.spark.read.schema("file string").parquet(backlog_dir.path)
    return df.select("*", file_col).join(backlog, "file", "left_anti").drop("file")
