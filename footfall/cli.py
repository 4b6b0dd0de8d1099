"""Command-line interface: one subcommand per job, plus `query` for the predefined queries."""

import argparse
import datetime
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import empty_table
from footfall.jobs import (
    ad_publish,
    ad_stream,
    area_report,
    category_report,
    daily_actions,
    product_totals,
    store_migration,
    warehouse,
)
from footfall.jobs.ad_monitors import MONITORS
from footfall.jobs.predictions import PREDICTION_PIPELINES
from footfall.operators.bans import DEFAULT_RULE, BanRule
from footfall.operators.conditions import DEFAULT_DOCUMENT
from footfall.plans.catalog import QUERIES
from footfall.session import build_session
from footfall.sinks.logs import AppendLog
from footfall.sinks.results import RESULTS_URL_KEY, ResultDatabase, open_result_database
from footfall.sinks.serving import open_serving_store
from footfall.sources.partitioned import RECORDS
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BANNED_USERS,
    BLACKLIST_EDITS,
    CITIES,
    STORE_SNAPSHOT,
    Table,
)
from footfall.sources.tables import WAREHOUSE_PREFIX, open_source
from footfall.sources.topics import ConsumerGroupTopic, WritableTopic, open_topic
from footfall.streaming import intake
from footfall.streaming.outputs import open_ad_store
from footfall.streaming.runner import StreamConfig

Options = argparse.Namespace

_SOURCE_HELP = (
    "a folder of <table>.parquet files, warehouse:<location>/<name>, or a database"
)
_RESULTS_HELP = f"a JDBC URL or a folder (default: the setting {RESULTS_URL_KEY})"
_TOPIC_HELP = (
    "kafka://<servers>/<topic>, partitioned:<folder>, text:<folder> or a Parquet folder, with"
    " settings as in ?group=<id>&maxOffsetsPerTrigger=<n> or ?files_per_trigger=<n>"
)
_STORE_HELP = "the folder of the job's keyed tables"


def run_category_report(spark: SparkSession, options: Options) -> None:
    """Append a cohort's top categories and their most active sessions to the result tables."""
    conditions = (
        options.conditions.read_text("utf-8")
        if options.conditions
        else DEFAULT_DOCUMENT
    )
    source = open_source(spark, options.source)
    result_db = _open_result_database(spark, options)
    print(category_report.run(source, result_db, conditions, options.task_id))


def run_area_report(spark: SparkSession, options: Options) -> None:
    """Append each area's top products, with a breakdown by city, to the result table."""
    source = open_source(spark, options.source)
    result_db = _open_result_database(spark, options)
    totals_store = (
        product_totals.open_store(spark, options.totals) if options.totals else None
    )
    area_report.run(source, result_db, options.ranks, totals_store)


def run_load_warehouse(spark: SparkSession, options: Options) -> None:
    """Overwrite the action table and its dimension tables in a path-based or catalog database."""
    if options.database.startswith(WAREHOUSE_PREFIX):
        target = open_source(spark, options.database)
    else:
        target = warehouse.get_or_create_database(
            spark, options.database, options.location
        )
    warehouse.load(open_source(spark, options.source), target, by_day=options.by_day)
    warehouse.profile_tables(target).show(100, truncate=False)


def run_store_days(spark: SparkSession, options: Options) -> None:
    """Write actions partitioned by day, overwriting only the partitions in the input."""
    actions_df = _read_parquet_or_empty(spark, options.actions, ACTIONS)
    if options.day:
        daily_actions.overwrite_single_day(actions_df, options.table, options.day)
    else:
        daily_actions.overwrite_day_partitions(actions_df, options.table)


def run_merge_delivery(spark: SparkSession, options: Options) -> None:
    """Idempotently merge a numbered batch of actions into the click totals per city and product."""
    source = open_source(spark, options.source)
    store = product_totals.open_store(spark, options.store)
    actions_df = source.read(ACTIONS)
    cities_df = source.read(CITIES)
    merged = product_totals.merge_batch(store, options.number, actions_df, cities_df)
    print("merged" if merged else "merged before")


def run_ad_stream(spark: SparkSession, options: Options) -> None:
    """Continuously update ad counters, the blacklist, city counts and leaderboards from a topic."""
    read_edits = partial(_read_parquet_or_empty, spark, options.edits, BLACKLIST_EDITS)
    store = open_ad_store(spark, options.store)
    rule = BanRule(options.threshold, options.interval, options.zone, options.disorder)
    serving = open_serving_store(spark, options.serving) if options.serving else None
    start_time = datetime.datetime.now(datetime.UTC)
    ad_stream.start(
        open_topic(options.topic, options.start_at),
        store,
        _build_stream_run(options),
        rule,
        banned=_read_parquet_or_empty(spark, options.blacklist, BANNED_USERS),
        inherited=(
            _read_parquet_or_empty(spark, options.inherit, STORE_SNAPSHOT)
            if options.inherit
            else None
        ),
        read_edits=read_edits if options.edits else None,
        serving=serving,
        strict=options.strict,
    ).awaitTermination()
    if options.settle_edits:
        ad_stream.settle_edits(store, read_edits(), serving, rule, until=start_time)


def run_ad_backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the ad job's tables from an archived log."""
    ad_stream.backfill(
        _read_parquet_or_empty(spark, options.archive, AD_LOG),
        _read_parquet_or_empty(spark, options.blacklist, BANNED_USERS),
        open_ad_store(spark, options.store),
        BanRule(options.threshold, options.interval, options.zone),
    )


def run_ad_monitor(spark: SparkSession, options: Options) -> None:
    """Monitor a topic for hourly trends, late clicks or bursts, or finalize its daily counts."""
    monitor = MONITORS[options.kind]
    store = monitor.open_store(spark, options.store)
    messages_df = open_topic(options.topic, options.start_at).subscribe(
        spark, options.checkpoint
    )
    monitor.start(messages_df, store, _build_stream_run(options)).awaitTermination()


def run_monitor_report(spark: SparkSession, options: Options) -> None:
    """Report a monitor's current results; safe to use while the monitor is running."""
    monitor = MONITORS[options.kind]
    _write_or_show(
        monitor.report(monitor.open_store(spark, options.store).snapshot()), options
    )


def run_land_ads(spark: SparkSession, options: Options) -> None:
    """Archive a topic's messages exactly once, resuming from its consumer group offsets if any."""
    topic = open_topic(options.topic, options.start_at)
    config = _build_stream_run(options)
    if isinstance(topic, ConsumerGroupTopic) and topic.group_id:
        query = intake.land_consumer_group_records(
            topic, AppendLog(spark, options.landing, RECORDS.schema), config
        )
    else:
        query = intake.land_messages(
            topic.subscribe(spark, config.checkpoint), options.landing, config
        )
    query.awaitTermination()


def run_publish_ads(spark: SparkSession, options: Options) -> None:
    """Publish typed clicks to a Kafka or text topic."""
    topic = open_topic(options.topic)
    if not isinstance(topic, WritableTopic):
        raise SystemExit("clicks can only be published to a kafka:// or text: topic")
    ad_publish.run(spark.read.parquet(options.clicks), topic, options.set_aside)


def run_export_store(spark: SparkSession, options: Options) -> None:
    """Export all of the ad job's tables to a serving store."""
    store = open_ad_store(spark, options.store)
    store_migration.export_store(store, open_serving_store(spark, options.serving))


def run_import_store(spark: SparkSession, options: Options) -> None:
    """Populate a new ad store from a dump of the serving store."""
    dump_df = _read_parquet_or_empty(spark, options.dump, STORE_SNAPSHOT)
    store_migration.import_dump(
        dump_df, open_ad_store(spark, options.store), options.quarantine
    )


def run_train(spark: SparkSession, options: Options) -> None:
    """Train a prediction model on historical data and save it."""
    pipeline = PREDICTION_PIPELINES[options.kind]
    examples_df = pipeline.read_cases(open_source(spark, options.source))
    pipeline.train(examples_df, options.before, options.model)


def run_score(spark: SparkSession, options: Options) -> None:
    """Score recent data with a saved prediction model."""
    pipeline = PREDICTION_PIPELINES[options.kind]
    examples_df = pipeline.read_cases(open_source(spark, options.source))
    _write_or_show(pipeline.score(examples_df, options.since, options.model), options)


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query against a data directory."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _read_parquet_or_empty(
    spark: SparkSession, path: str | None, table: Table
) -> DataFrame:
    return (
        table.bind(spark.read.parquet(path))
        if path
        else empty_table(spark, table.schema)
    )


def _open_result_database(spark: SparkSession, options: Options) -> ResultDatabase:
    if not (options.results or spark.conf.get(RESULTS_URL_KEY, None)):
        raise SystemExit(f"give --results or set {RESULTS_URL_KEY}")
    return open_result_database(spark, options.results)


def _build_stream_run(options: Options) -> StreamConfig:
    return StreamConfig(
        options.checkpoint, None if options.catch_up else options.interval
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; reuse it to resume"
    )
    parser.add_argument(
        "--start-at",
        choices=["earliest", "latest"],
        help="where a new checkpoint begins (default: latest for Kafka, earliest for a folder)",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop once the topic is read"
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help=_STORE_HELP)
    parser.add_argument(
        "--blacklist", help="Parquet with the user_id of users banned from the start"
    )
    parser.add_argument(
        "--threshold", type=int, default=DEFAULT_RULE.threshold, help="clicks to ban"
    )
    parser.add_argument(
        "--zone", default=DEFAULT_RULE.zone, help="the time zone that defines a day"
    )


def _add_interval_option(parser: argparse.ArgumentParser) -> None:
    default = DEFAULT_RULE.interval_seconds
    parser.add_argument(
        "--interval", type=int, default=default, help="seconds per batch"
    )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )


def _add_model_options(parser: argparse.ArgumentParser, date_flag: str) -> None:
    parser.add_argument("kind", choices=PREDICTION_PIPELINES)
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    parser.add_argument("--model", required=True, help="the folder of the saved model")
    parser.add_argument(
        date_flag, required=True, type=datetime.date.fromisoformat, metavar="DAY"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None]
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        return cmd

    cmd = add_command("category-report", run_category_report)
    cmd.add_argument("--source", required=True, help=_SOURCE_HELP)
    cmd.add_argument("--results", help=_RESULTS_HELP)
    cmd.add_argument(
        "--conditions", type=Path, help="a file with a conditions document"
    )
    cmd.add_argument(
        "--task-id", help="the id to stamp on the rows (default: a new UUID)"
    )

    cmd = add_command("area-report", run_area_report)
    cmd.add_argument("--source", required=True, help=_SOURCE_HELP)
    cmd.add_argument("--results", help=_RESULTS_HELP)
    cmd.add_argument(
        "--ranks", type=int, default=3, help="how many ranks each area reports"
    )
    cmd.add_argument(
        "--totals", help="the store of merge-delivery, to read instead of the actions"
    )

    cmd = add_command("load-warehouse", run_load_warehouse)
    cmd.add_argument("--source", required=True, help=_SOURCE_HELP)
    cmd.add_argument(
        "--database", required=True, help="warehouse:<location>/<name>, or a name"
    )
    cmd.add_argument("--location", help="where to create the database if it is new")
    cmd.add_argument(
        "--by-day", action="store_true", help="partition the actions by their date"
    )

    cmd = add_command("store-days", run_store_days)
    cmd.add_argument(
        "--actions", required=True, help="Parquet with the delivered actions"
    )
    cmd.add_argument(
        "--table", required=True, help="the folder of the table split by day"
    )
    cmd.add_argument(
        "--day", type=datetime.date.fromisoformat, help="replace only this day"
    )

    cmd = add_command("merge-delivery", run_merge_delivery)
    cmd.add_argument("--source", required=True, help=_SOURCE_HELP)
    cmd.add_argument("--store", required=True, help=_STORE_HELP)
    cmd.add_argument("--number", required=True, type=int, help="the delivery's number")

    cmd = add_command("ad-stream", run_ad_stream)
    _add_stream_options(cmd)
    _add_rule_options(cmd)
    _add_interval_option(cmd)
    cmd.add_argument(
        "--inherit", help="a serving-store dump whose counters bans start from"
    )
    cmd.add_argument(
        "--edits", help="Parquet with staff edits to the blacklist, read as it grows"
    )
    cmd.add_argument("--serving", help="a redis:// URL or a folder to copy changes to")
    cmd.add_argument(
        "--settle-edits",
        action="store_true",
        help="after catching up, apply the edits up to now",
    )
    cmd.add_argument(
        "--disorder", type=int, default=0, help="seconds that arrivals may be behind"
    )
    cmd.add_argument("--strict", action="store_true", help="fail on a malformed line")

    cmd = add_command("ad-backfill", run_ad_backfill)
    cmd.add_argument(
        "--archive", required=True, help="Parquet with the archived messages"
    )
    _add_rule_options(cmd)
    _add_interval_option(cmd)

    cmd = add_command("ad-monitor", run_ad_monitor)
    cmd.add_argument("kind", choices=MONITORS)
    cmd.add_argument("--store", required=True, help=_STORE_HELP)
    _add_stream_options(cmd)
    _add_interval_option(cmd)

    cmd = add_command("monitor-report", run_monitor_report)
    cmd.add_argument("kind", choices=MONITORS)
    cmd.add_argument("--store", required=True, help=_STORE_HELP)
    _add_output_option(cmd)

    cmd = add_command("land-ads", run_land_ads)
    _add_stream_options(cmd)
    _add_interval_option(cmd)
    cmd.add_argument("--landing", required=True, help="the folder to archive to")

    cmd = add_command("publish-ads", run_publish_ads)
    cmd.add_argument("--clicks", required=True, help="Parquet with typed clicks")
    cmd.add_argument("--topic", required=True, help=_TOPIC_HELP)
    cmd.add_argument(
        "--set-aside", required=True, help="a folder for clicks that fit no line"
    )

    cmd = add_command("export-store", run_export_store)
    cmd.add_argument("--store", required=True, help=_STORE_HELP)
    cmd.add_argument("--serving", required=True, help="a redis:// URL or a folder")

    cmd = add_command("import-store", run_import_store)
    cmd.add_argument(
        "--dump", required=True, help="Parquet with the serving store's entries"
    )
    cmd.add_argument("--store", required=True, help=_STORE_HELP)
    cmd.add_argument(
        "--quarantine", required=True, help="a new folder for rejected entries"
    )

    cmd = add_command("train", run_train)
    _add_model_options(cmd, "--before")

    cmd = add_command("score", run_score)
    _add_model_options(cmd, "--since")
    _add_output_option(cmd)

    cmd = add_command("query", run_query)
    cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    cmd.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    cmd.add_argument("--data", required=True, help="a folder of <table>.parquet files")
    _add_output_option(cmd)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark_conf = dict(entry.split("=", 1) for entry in options.conf)
    options.run(build_session(f"footfall {options.job}", spark_conf), options)
