"""Topic ingestion: land raw messages, quarantine malformed ones and deduplicate clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.ad_lines import TEXT_FIELDS
from footfall.operators.ad_log import (
    fail_on_malformed,
    parse_clicks,
    get_rejected_messages,
)
from footfall.sinks.logs import AppendLog
from footfall.sources.partitioned import get_next_offsets
from footfall.sources.topics import ConsumerGroupTopic
from footfall.streaming.runner import (
    StreamConfig,
    write_stream_to_parquet,
    write_stream_to_log,
)

DISTINCT_CLICKS_SCHEMA = (
    "event_time timestamp, area string, city string, user_id string, ad_id string"
)


def land_messages(messages: DataFrame, path: str, run: StreamConfig) -> StreamingQuery:
    """Append every raw message exactly once to a folder that can be replayed as a topic."""
    return write_stream_to_parquet(messages, path, run)


def land_consumer_group_records(
    topic: ConsumerGroupTopic, landing_log: AppendLog, run: StreamConfig
) -> StreamingQuery:
    """Land the records that the consumer group has not yet consumed, and commit their offsets.

    Offsets are committed after each log part is written. A deployment that crashes in between
    commits them on restart, so let it stop cleanly before another one takes over.
    """
    spark = landing_log.folder.spark
    records = topic.consume(spark, run.checkpoint)
    return write_stream_to_log(
        records,
        landing_log,
        run,
        lambda part: topic.commit(spark, get_next_offsets(part)),
    )


def quarantine_rejects(
    messages: DataFrame, path: str, run: StreamConfig, strict: bool = False
) -> StreamingQuery:
    """Append malformed messages with a reason to a folder, or in strict mode fail on the first."""
    if strict:
        messages = fail_on_malformed(messages)
    return write_stream_to_parquet(get_rejected_messages(messages), path, run)


def drop_resent_clicks(
    messages: DataFrame, log: AppendLog, run: StreamConfig
) -> StreamingQuery:
    """Deduplicate clicks and append them to `log`, however late the duplicates arrive.

    A streaming `dropDuplicates` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation combines them map-side. A click is new if it was first seen in this micro-batch.
    """
    distinct_clicks = (
        parse_clicks(messages)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("event_time", *TEXT_FIELDS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return write_stream_to_log(distinct_clicks.filter("is_new"), log, run)
