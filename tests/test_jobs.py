"""End-to-end job tests, most of which run through the CLI."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from footfall.cli import build_parser
from footfall.jobs import (
    action_typing,
    ad_stream,
    area_report,
    category_report,
    daily_actions,
    product_totals,
    warehouse,
)
from footfall.operators.ad_log import parse_clicks
from footfall.plans import gated_streams, open_streams
from footfall.plans.categories import CATEGORIES_WITH_SESSIONS_SQL
from footfall.plans.inputs import read, read_all
from footfall.plans.products import AREA_PRODUCT_TOP3_SQL
from footfall.sinks.results import ParquetResultDatabase
from footfall.sinks.serving import ParquetServingStore
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    CITIES,
    PRODUCTS,
    STORE_SNAPSHOT,
    USERS,
    SchemaError,
)
from footfall.sources.tables import FolderSource
from footfall.sources.topics import KafkaTopic, TextTopic, open_topic
from footfall.streaming import gate, outputs
from tests.awkward_data import write_table
from tests.support import (
    JOB_ERRORS,
    T0,
    assert_matches_sql,
    millis_to_datetime,
    make_log_line,
    make_messages,
    rows,
)


@pytest.fixture
def footfall(spark):
    def run(job: str, *flags: str, **options) -> None:
        option_args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        args = build_parser().parse_args([job, *flags, *option_args])
        args.run(spark, args)

    return run


@pytest.fixture
def database(spark, tmp_path):
    return warehouse.get_or_create_database(
        spark, f"shop_{uuid.uuid4().hex}", str(tmp_path / "database")
    )


def test_reports_run_from_loaded_database(
    spark, footfall, database, awkward_dir, tmp_path
):
    spark.sql(f"CREATE VIEW {database.identifier(CITIES)} AS SELECT 1 AS stale")
    spark.range(3).write.saveAsTable(database.identifier(USERS))
    with pytest.warns(UserWarning, match="will not outlive this run"):
        footfall("load-warehouse", source=awkward_dir, database=database.database)
    assert rows(database.read(ACTIONS)) == rows(read(spark, awkward_dir, ACTIONS))

    results = ParquetResultDatabase(spark, str(tmp_path / "results"))
    common_options = {"source": database.database, "results": results.path}
    (tmp_path / "nobody.json").write_text('{startAge: "60", endAge: "10"}')
    footfall("category-report", task_id="first", **common_options)
    footfall(
        "category-report",
        task_id="second",
        conditions=tmp_path / "nobody.json",
        **common_options,
    )
    footfall("area-report", **common_options)
    first_report_df = category_report.read_report(results, "first").drop("task_id")
    assert_matches_sql(first_report_df, CATEGORIES_WITH_SESSIONS_SQL, awkward_dir)
    assert category_report.read_report(results, "second").isEmpty()
    assert_matches_sql(
        results.read(area_report.TOP_PRODUCTS), AREA_PRODUCT_TOP3_SQL, awkward_dir
    )


def test_report_requires_destination(footfall, tiny_dir):
    with pytest.raises(SystemExit, match="--results"):
        footfall("area-report", source=tiny_dir)


def test_schema_error_aborts_load_before_modifying_tables(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(database.identifier(ACTIONS))
    for table in (ACTIONS, USERS, PRODUCTS):
        write_table(tmp_path / "source", table, [])
    source = FolderSource(spark, tmp_path / "source")
    spark.sql("SELECT '1' AS city_id, 'A' AS city_name").write.parquet(
        source.path(CITIES)
    )
    with pytest.raises(
        SchemaError, match="city_id is string, expected bigint; area is missing"
    ):
        warehouse.load(source, database)
    assert spark.table(database.identifier(ACTIONS)).count() == 3


def test_replace_table_preserves_data_on_failure_and_supports_partitioning(
    spark, database
):
    table_name = f"{database.database}.numbers"
    warehouse.replace_table(spark.range(3), table_name)
    with pytest.raises(JOB_ERRORS, match="broken"):
        warehouse.replace_table(
            spark.range(1).filter(F.raise_error("broken").isNull()), table_name
        )
    warehouse.replace_table(
        spark.table(table_name).selectExpr("id", "id % 2 AS odd"), table_name, ["odd"]
    )
    assert rows(spark.table(table_name)) == [(0, 0), (1, 1), (2, 0)]
    assert all("/odd=" in file for file in spark.table(table_name).inputFiles())


def test_reports_run_from_persistent_warehouse(spark, footfall, awkward_dir, tmp_path):
    warehouse_uri = f"warehouse:{tmp_path}/shop"
    results = ParquetResultDatabase(spark, str(tmp_path / "results"))
    footfall("load-warehouse", "--by-day", source=awkward_dir, database=warehouse_uri)
    footfall(
        "category-report", source=warehouse_uri, results=results.path, task_id="only"
    )
    footfall("area-report", source=warehouse_uri, results=results.path)
    report_df = category_report.read_report(results, "only").drop("task_id")
    assert_matches_sql(report_df, CATEGORIES_WITH_SESSIONS_SQL, awkward_dir)
    assert_matches_sql(
        results.read(area_report.TOP_PRODUCTS), AREA_PRODUCT_TOP3_SQL, awkward_dir
    )


def test_action_typing_resolves_columns_by_name_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    actions_df = read(spark, awkward_dir, ACTIONS)
    source = FolderSource(spark, tmp_path)
    reordered_df = actions_df.select(F.lit(0).alias("extra"), *actions_df.columns[::-1])
    reordered_df.write.parquet(source.path(ACTIONS))
    typed_df = action_typing.run(source, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert typed_df.columns == actions_df.columns
    assert typed_df.count() + quarantined_df.count() == actions_df.count()
    assert quarantined_df.drop("reason").exceptAll(actions_df).isEmpty()
    assert rows(quarantined_df.select("reason").distinct()) == [
        ("bad_date",),
        ("bad_time",),
    ]


def test_overwriting_day_partition_leaves_other_partitions_untouched(
    spark, footfall, awkward_dir, tmp_path
):
    table_path = tmp_path / "by-day"
    day = "2019-12-24"

    def get_other_partition_mtimes():
        return {
            f: f.stat().st_mtime_ns
            for f in table_path.rglob("*.parquet")
            if day not in str(f)
        }

    footfall(
        "store-days",
        actions=f"{awkward_dir}/user_visit_action.parquet",
        table=table_path,
    )
    stored_df = daily_actions.read_daily_actions(spark, str(table_path)).drop(
        "stored_day"
    )
    assert rows(stored_df) == rows(read(spark, awkward_dir, ACTIONS))
    mtimes_before = get_other_partition_mtimes()
    write_table(
        tmp_path, ACTIONS, [{"action_date": day}, {"action_date": "2019-12-25"}, {}]
    )
    for _ in range(2):
        footfall(
            "store-days",
            actions=tmp_path / "user_visit_action.parquet",
            table=table_path,
            day=day,
        )
    assert get_other_partition_mtimes() == mtimes_before
    assert (
        daily_actions.read_daily_actions(spark, str(table_path))
        .filter(F.col("stored_day") == day)
        .count()
        == 1
    )


def test_batches_merge_exactly_once_and_feed_area_report(
    spark, footfall, awkward_dir, tmp_path, capsys
):
    actions_df, cities_df = read_all(spark, awkward_dir, ACTIONS, CITIES)
    store = product_totals.open_store(spark, tmp_path / "totals")
    is_early = F.expr("ifnull(action_date < '2019-12-24', false)")
    assert product_totals.merge_batch(store, 2, actions_df.filter(is_early), cities_df)
    totals_before = rows(store.read(product_totals.TOTALS))
    corrupt_df = actions_df.withColumn(
        "city_id", F.raise_error("made to fail").cast("bigint")
    )
    with pytest.raises(JOB_ERRORS, match="made to fail"):
        product_totals.merge_batch(store, 1, corrupt_df, cities_df)
    assert rows(store.read(product_totals.TOTALS)) == totals_before

    assert product_totals.merge_batch(store, 1, actions_df.filter(~is_early), cities_df)
    footfall("merge-delivery", source=awkward_dir, store=store.folder.path, number=2)
    assert "merged before" in capsys.readouterr().out
    results = ParquetResultDatabase(spark, str(tmp_path / "results"))
    footfall(
        "area-report",
        source=awkward_dir,
        totals=store.folder.path,
        results=results.path,
    )
    assert_matches_sql(
        results.read(area_report.TOP_PRODUCTS), AREA_PRODUCT_TOP3_SQL, awkward_dir
    )


def test_streaming_and_backfill_build_same_store_from_landed_messages(
    spark, footfall, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    blacklist_path = f"{awkward_dir}/initial_blacklist.parquet"
    topic = f"{awkward_dir}/ads_log.parquet"
    footfall(
        "land-ads",
        "--catch-up",
        topic=topic,
        landing=landing_dir,
        checkpoint=tmp_path / "a",
    )
    footfall(
        "ad-stream",
        "--catch-up",
        topic=landing_dir,
        blacklist=blacklist_path,
        store=tmp_path / "live",
        checkpoint=tmp_path / "b",
        serving=tmp_path / "served-live",
    )
    footfall(
        "ad-backfill",
        archive=landing_dir,
        blacklist=blacklist_path,
        store=tmp_path / "rebuilt",
    )
    footfall(
        "export-store", store=tmp_path / "rebuilt", serving=tmp_path / "served-rebuilt"
    )
    for name in ("live", "rebuilt"):
        entries_df = ad_stream.read_entries(
            outputs.open_ad_store(spark, tmp_path / name)
        )
        assert_matches_sql(entries_df, gated_streams.AD_STREAM_JOB_SQL, awkward_dir)
    live, rebuilt = (
        ParquetServingStore(spark, path) for path in sorted(tmp_path.glob("served-*"))
    )
    assert rows(live.read()) == rows(rebuilt.read())


def test_published_clicks_round_trip_and_feed_streaming_job(spark, footfall, tmp_path):
    valid_rows = [
        (millis_to_datetime(T0), "", "Oslo", "u", "a\tb"),
        (millis_to_datetime(7), "北", "", "", "1"),
    ] * 2
    invalid_rows = [
        (millis_to_datetime(T0), "North", "New Town", "u", "a"),
        (millis_to_datetime(T0), "North", "Oslo", "u", "a\r"),
        (millis_to_datetime(T0), "North", "Oslo", None, "a"),
        (millis_to_datetime(-1), "North", "Oslo", "u", "a"),
    ]
    clicks_df = spark.createDataFrame(
        valid_rows + invalid_rows, ["event_time", "area", "city", "user_id", "ad_id"]
    )
    clicks_df.write.parquet(str(tmp_path / "clicks"))
    topic = f"text:{tmp_path}/topic"
    footfall(
        "publish-ads",
        clicks=tmp_path / "clicks",
        topic=topic,
        set_aside=tmp_path / "aside",
    )
    assert rows(
        parse_clicks(open_topic(topic).read(spark)).select(clicks_df.columns)
    ) == sorted(valid_rows)
    assert spark.read.parquet(str(tmp_path / "aside")).count() == len(invalid_rows)

    store = outputs.open_ad_store(spark, tmp_path / "store")
    paths = {"store": store.folder.path, "checkpoint": tmp_path / "checkpoint"}
    footfall("ad-stream", "--catch-up", topic=topic, **paths)
    assert [row[1:] for row in rows(store.read(gate.COUNTERS))] == [
        ("", "1", 2),
        ("u", "a\tb", 2),
    ]


def test_import_parses_valid_entries_and_quarantines_ambiguous_ones(
    spark, footfall, tmp_path
):
    ambiguous_entry = ("user_click_ad:2019-12-20", "anon_x_1", "4")
    valid_entries = [
        ("user_click_ad:2019-12-20", "7_1", "03"),
        ("day_area_city_ad_count", "2019-12-20:North::1", "5"),
    ]
    write_table(tmp_path, STORE_SNAPSHOT, [ambiguous_entry, *valid_entries])
    paths = {"dump": tmp_path / "store_snapshot.parquet", "store": tmp_path / "store"}
    footfall("import-store", quarantine=tmp_path / "quarantine", **paths)
    store = outputs.open_ad_store(spark, paths["store"])
    day = datetime.date(2019, 12, 20)
    assert rows(store.read(gate.COUNTERS)) == [(day, "7", "1", 3)]
    assert rows(store.read(outputs.CITY_COUNTS)) == [(day, "North", "", "1", 5)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [ambiguous_entry]
    with pytest.raises(ValueError, match="in use"):
        footfall("import-store", quarantine=tmp_path / "again", **paths)


def test_monitor_and_report_run_as_separate_commands(
    spark, footfall, awkward_dir, tmp_path
):
    topic = f"{awkward_dir}/ads_log.parquet"
    store_path = tmp_path / "store"
    footfall(
        "ad-monitor",
        "bursts",
        "--catch-up",
        topic=topic,
        store=store_path,
        checkpoint=tmp_path,
    )
    footfall("monitor-report", "bursts", store=store_path, output=tmp_path / "bursts")
    bursts_df = spark.read.parquet(str(tmp_path / "bursts"))
    assert_matches_sql(bursts_df, open_streams.STREAM_CLICK_BURSTS_SQL, awkward_dir)


def test_saved_model_scores_unseen_log(spark, footfall, small_dir, tmp_path):
    model_path = tmp_path / "model"
    scores_path = tmp_path / "scores"
    footfall(
        "train", "click-abuse", source=small_dir, before="2020-01-01", model=model_path
    )
    intervals_ms = {"11": 300, "22": 8000}
    lines = [
        make_log_line(user, at=T0 + n * interval)
        for user, interval in intervals_ms.items()
        for n in range(5)
    ]
    write_table(tmp_path, AD_LOG, make_messages((0, line) for line in lines))
    input_options = {"source": tmp_path, "since": "2019-12-20"}
    footfall(
        "score", "click-abuse", model=model_path, output=scores_path, **input_options
    )
    fast_clicker_score, slow_clicker_score = (
        row[-1] for row in rows(spark.read.parquet(str(scores_path)))
    )
    assert fast_clicker_score > 0.5 > slow_clicker_score


def test_query_runs_from_cli(spark, footfall, tiny_dir, tmp_path):
    footfall("query", "category_top10", data=tiny_dir, output=tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_open_topic_parses_uris():
    assert open_topic("text:/lines", "latest") == TextTopic("/lines", "latest")
    # The broker hostnames are placeholders; no connection is made.
    topic = open_topic("kafka://a.invalid:9092,b.invalid:9092/clicks?group=ads")
    assert topic.consumer_options(topic.start_at) == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "kafka.group.id": "ads",
    }


def test_kafka_topic_forwards_options_and_starts_at_committed_offsets():
    topic = open_topic(
        "kafka://a.invalid/ads?maxOffsetsPerTrigger=9&kafka.security.protocol=SSL"
    )
    expected_options = {"maxOffsetsPerTrigger": "9", "kafka.security.protocol": "SSL"}
    assert expected_options.items() <= topic.consumer_options("latest").items()
    assert (
        topic.starting_offsets({0: 0, 1: None, 2: 7})
        == '{"ads": {"0": 0, "1": -1, "2": 7}}'
    )


@pytest.mark.parametrize(
    "address", ["/ads?group=g", "text:/ads?x=1", "partitioned:/ads?gruop=g"]
)
def test_open_topic_rejects_unsupported_options(address):
    with pytest.raises(ValueError, match="has no setting"):
        open_topic(address)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    records_df = spark.createDataFrame(
        [
            (0, 1, millis_to_datetime(T0), "北".encode()),
            (1, 1, millis_to_datetime(T0), None),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = AD_LOG.bind(KafkaTopic.as_messages(records_df))
    assert rows(messages_df) == [
        (1, millis_to_datetime(T0), "北"),
        (2**48 + 1, millis_to_datetime(T0), None),
    ]
