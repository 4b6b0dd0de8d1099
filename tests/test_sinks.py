"""Tests for keyed stores, append logs, result databases and serving stores."""

import json
import threading
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from footfall.folders import Folder, IterationCheckpointer, materialize
from footfall.session import session_defaults
from footfall.sinks import keyed
from footfall.sinks.keyed import KeyedStore, KeyedTable, AppendOnlyTable, StreamPosition
from footfall.sinks.logs import AppendLog
from footfall.sinks.results import (
    ParquetResultDatabase,
    JdbcResultDatabase,
    ResultTable,
    open_result_database,
)
from footfall.sinks.serving import ParquetServingStore, RedisServingStore
from footfall.sources.schemas import STORE_SNAPSHOT
from tests.support import JOB_ERRORS, create_df, rows

TOTALS_TABLE = KeyedTable(
    "tally",
    "name string, total bigint, newest bigint, least bigint",
    {"total": keyed.add, "newest": keyed.replace, "least": F.min},
)
EVENTS_TABLE = KeyedTable("events", "name string")
NOTES_TABLE = AppendOnlyTable("notes", "id bigint")
REPORT = ResultTable("report", "task_id string, label string, amount bigint")


def put(
    store: KeyedStore,
    name: str,
    value: int,
    position: StreamPosition | None = None,
    live: bool = False,
) -> None:
    change_df = store.spark.sql(
        "SELECT :name AS name, :v AS total, :v AS newest, :v AS least",
        {"name": name, "v": value},
    )
    with store.commit(position, live) as commit:
        commit.write(TOTALS_TABLE, change_df)
        commit.write(EVENTS_TABLE, change_df)


@pytest.fixture
def store(spark, tmp_path) -> KeyedStore:
    return KeyedStore(spark, tmp_path / "store", [TOTALS_TABLE, EVENTS_TABLE])


def test_each_column_uses_its_merge_function(store):
    assert store.is_empty() and rows(store.read(TOTALS_TABLE)) == []
    for name, value in [("a", 5), ("b", 1), ("a", 2)]:
        put(store, name, value)
    assert rows(store.read(TOTALS_TABLE)) == [("a", 7, 2, 2), ("b", 1, 1, 1)]
    assert rows(store.read(EVENTS_TABLE)) == [("a",), ("a",), ("b",)]


def test_commit_is_isolated_and_rolls_back_on_failure(store):
    put(store, "a", 1)
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.write(TOTALS_TABLE, store.read(TOTALS_TABLE))
        assert rows(commit.after.read(TOTALS_TABLE)) == [("a", 2, 1, 1)]
        assert rows(store.read(TOTALS_TABLE)) == [("a", 1, 1, 1)]
        raise ZeroDivisionError
    assert rows(store.read(TOTALS_TABLE)) == [("a", 1, 1, 1)]
    assert len(list(Path(store.folder.path).iterdir())) == 1


def test_later_of_two_concurrent_commits_fails(store):
    with pytest.raises(Py4JJavaError, match="exists"), store.commit() as commit:
        put(store, "faster", 1)
        commit.write(TOTALS_TABLE, store.read(TOTALS_TABLE))
    assert rows(store.read(TOTALS_TABLE)) == [("faster", 1, 1, 1)]


def test_compaction_preserves_values_and_position_and_deletes_only_own_commits(
    spark, store
):
    put(store, "a", 100)
    restarted_store = KeyedStore(
        spark, store.folder.path, [TOTALS_TABLE, EVENTS_TABLE], retention_seconds=0
    )
    for batch_id in range(1, 17):
        put(restarted_store, "a", batch_id, StreamPosition("query", batch_id))
        assert restarted_store.position() == StreamPosition("query", batch_id)
    assert rows(store.read(TOTALS_TABLE)) == [("a", 236, 16, 1)]
    assert store.read(EVENTS_TABLE).count() == 17
    assert len(store.folder.names()) == 4
    assert [Path(path).name for path in store.superseded()] == ["0000000000-0000000000"]


def create_store_with_merge_hook(hook, spark, path) -> KeyedStore:
    def add_with_hook(column: str):
        hook()
        return keyed.add(column)

    hooked_table = KeyedTable(
        TOTALS_TABLE.name,
        TOTALS_TABLE.schema,
        {**TOTALS_TABLE.merge, "total": add_with_hook},
    )
    return KeyedStore(spark, path, [hooked_table, EVENTS_TABLE], retention_seconds=0)


def test_live_writer_is_not_blocked_by_background_compaction(spark, tmp_path):
    merge_unblocked = threading.Event()
    store = create_store_with_merge_hook(
        lambda: merge_unblocked.wait(120), spark, tmp_path
    )
    for batch_id in range(17):
        put(store, "a", batch_id, StreamPosition("query", batch_id), live=True)
    assert store.snapshot().depth(TOTALS_TABLE) == 17
    assert rows(store.read(TOTALS_TABLE)) == [("a", 136, 16, 0)]
    merge_unblocked.set()
    store.compact()
    assert len(store.folder.names()) == 3 and store.position() == StreamPosition(
        "query", 16
    )
    assert (
        rows(store.read(TOTALS_TABLE)) == [("a", 136, 16, 0)]
        and store.read(EVENTS_TABLE).count() == 17
    )


def test_failed_background_compaction_is_logged_and_retried(spark, tmp_path, caplog):
    divisors = iter([0, 1])
    store = create_store_with_merge_hook(lambda: 1 / next(divisors), spark, tmp_path)
    for value in range(8):
        put(store, "a", value, live=True)
    store.compact()
    assert "division by zero" in caplog.text and len(list(tmp_path.iterdir())) == 1
    assert rows(store.read(TOTALS_TABLE)) == [("a", 28, 7, 0)]


def test_append_only_rows_are_written_once_until_replaced_by_rebuild(spark, store):
    def append_batch(batch_id: int, divisor: int = 1) -> None:
        with store.commit(StreamPosition("query", batch_id)) as commit:
            commit.append(
                NOTES_TABLE, spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
            commit.marks["share"] = 1 / divisor

    assert rows(store.read_log(NOTES_TABLE)) == []
    append_batch(0)
    initial_files = set(store.read_log(NOTES_TABLE).inputFiles())
    with pytest.raises(ZeroDivisionError):
        append_batch(1, divisor=0)
    for batch_id in range(1, 9):
        append_batch(batch_id)
    assert len(store.superseded()) == 8 and initial_files < set(
        store.read_log(NOTES_TABLE).inputFiles()
    )
    with store.rebuild() as commit:
        commit.append(NOTES_TABLE, spark.range(100, 101))
        assert rows(store.read_log(NOTES_TABLE)) == [(n,) for n in range(9)]
    assert rows(store.read_log(NOTES_TABLE)) == [(100,)]
    [old_log_path] = [
        path
        for path in store.superseded()
        if Path(path).name.startswith(NOTES_TABLE.name)
    ]
    assert all(old_log_path in file for file in initial_files)


def test_rebuild_replaces_all_state_and_keeps_earlier_reads_valid(store):
    put(store, "a", 1, StreamPosition("query", 0))
    pre_rebuild_df = store.read(TOTALS_TABLE)
    with store.rebuild() as commit:
        commit.write(TOTALS_TABLE, pre_rebuild_df.withColumn("name", F.lit("b")))
    assert rows(store.read(TOTALS_TABLE)) == [("b", 1, 1, 1)]
    assert rows(store.read(EVENTS_TABLE)) == [] and store.position() is None
    assert rows(pre_rebuild_df) == [("a", 1, 1, 1)]


def test_rebuild_aborts_on_concurrent_write(store):
    with pytest.raises(
        RuntimeError, match="changed during the rebuild"
    ), store.rebuild():
        put(store, "live", 1)
    assert rows(store.read(TOTALS_TABLE)) == [("live", 1, 1, 1)]


def test_append_log_is_idempotent_and_readable_as_stream(spark, tmp_path):
    log = AppendLog(spark, tmp_path / "log", "id bigint")
    assert rows(log.read()) == []
    for part_name, num_rows in [("first", 2), ("first", 9), ("second", 1)]:
        log.append(part_name, spark.range(num_rows))
    with log.folder.publish("third") as staging_folder:
        staging_folder.save(spark.range(5))
        assert rows(log.read()) == [(0,), (0,), (1,)]
        stream_writer = log.stream().writeStream.format("memory").queryName("followed")
        stream_writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert rows(spark.table("followed")) == [(0,), (0,), (1,)]


def create_in_memory_database_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database, which needs no server or port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "derby"])
def results(request, spark, tmp_path):
    if request.param == "folder":
        return open_result_database(spark, str(tmp_path))
    return open_result_database(spark, create_in_memory_database_url())


def test_append_maps_columns_by_position_and_keeps_history_duplicates_and_nulls(
    spark, results
):
    report_rows = [("t", None, 1), ("t", "灯 'x'", 2), ("t", "灯 'x'", 2)]
    misnamed_df = spark.createDataFrame(
        report_rows, "label string, task_id string, n int"
    )
    for _ in range(2):
        results.append(REPORT, misnamed_df)
    assert results.read(REPORT).columns == ["task_id", "label", "amount"]
    assert rows(results.read(REPORT)) == report_rows[:1] * 2 + report_rows[1:] * 2
    with pytest.raises(ValueError, match="3 columns"):
        results.append(REPORT, misnamed_df.drop("n"))


def test_failed_append_raises_and_writes_no_rows(spark, results):
    results.append(REPORT, spark.sql("SELECT 'kept', 'x', 1"))
    failing_df = spark.range(40, numPartitions=20).selectExpr(
        "'lost'", "'x'", "IF(id < 39, id, raise_error('made to fail'))"
    )
    with pytest.raises(JOB_ERRORS, match="made to fail"):
        results.append(REPORT, failing_df)
    assert rows(results.read(REPORT)) == [("kept", "x", 1)]


def test_row_rejected_by_database_rolls_back_entire_append(spark):
    results = JdbcResultDatabase(spark, create_in_memory_database_url())
    spark.sql("SELECT 'kept' AS a, 'x' AS b, 1S AS narrow").write.jdbc(
        results.url, REPORT.name
    )
    with pytest.raises(Py4JJavaError, match="SMALLINT"):
        results.append(REPORT, spark.range(8).selectExpr("'lost'", "'x'", "id * 5000"))
    assert rows(results.read(REPORT)) == [("kept", "x", 1)]
    tables_df = spark.read.jdbc(results.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert rows(tables_df.select("TABLENAME")) == [("REPORT",)]


def test_rows_staged_twice_by_task_retries_are_deduplicated(spark):
    class DoubleWriteDatabase(JdbcResultDatabase):
        def _write(self, df, name, mode):
            for _ in range(2 if mode == "append" else 1):
                super()._write(df, name, mode)

    results = DoubleWriteDatabase(spark, create_in_memory_database_url())
    report_df = spark.range(2000).selectExpr("'t'", "'x'", "id % 1000")
    results.append(REPORT, report_df)
    assert rows(results.read(REPORT)) == rows(report_df)


def test_result_database_is_configured_from_session_conf(spark, tmp_path):
    assert isinstance(open_result_database(spark), ParquetResultDatabase)
    # The URL and user are dummy values; no connection is opened.
    conf = {
        "spark.footfall.results.url": "jdbc:mysql://reports.invalid/shop",
        "spark.footfall.results.option.user": "reporter",
    }
    with session_defaults(spark, conf):
        results = open_result_database(spark)
    assert (results.url, results.options["user"]) == tuple(conf.values())


ENTRIES = [("blacklist", "7", None), ("counts", "a", "1"), ("counts", "b", "2")]


def test_redis_store_writes_hash_fields_and_set_members(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that writes each request's commands to a file."""

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return False

        def pipeline(self, transaction):
            self.commands = []
            return self

        def hset(self, *args):
            self.commands.append(["hset", *args])

        def sadd(self, *args):
            self.commands.append(["sadd", *args])

        def srem(self, *args):
            self.commands.append(["srem", *args])

        def sscan_iter(self, key, count):
            return [b"7", "灯".encode(), b"7"]

        def execute(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.commands))

    entries_df = create_df(spark, STORE_SNAPSHOT, ENTRIES).coalesce(1)
    removals_df = create_df(spark, STORE_SNAPSHOT, [("blacklist", "8", None)]).coalesce(
        1
    )
    redis_store = RedisServingStore(RecordingClient, commands_per_request=2)
    redis_store.put(entries_df, removals_df)
    assert sorted(json.loads(path.read_text()) for path in tmp_path.iterdir()) == [
        [["hset", "counts", "b", "2"], ["srem", "blacklist", "8"]],
        [["sadd", "blacklist", "7"], ["hset", "counts", "a", "1"]],
    ]
    assert rows(redis_store.members(spark, "blacklist")) == [("7",), ("灯",)]


def test_parquet_serving_store_returns_latest_value_per_entry(spark, tmp_path):
    serving_store = ParquetServingStore(spark, tmp_path)
    serving_store.put(create_df(spark, STORE_SNAPSHOT, ENTRIES))
    serving_store.put(
        create_df(spark, STORE_SNAPSHOT, [ENTRIES[0], ("counts", "b", "3")])
    )
    assert rows(serving_store.read()) == [*ENTRIES[:2], ("counts", "b", "3")]


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer("numbers")
    first_df = checkpointer.save(spark.range(3))
    [old_file, *_] = first_df.inputFiles()
    assert rows(checkpointer.save(first_df.selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not Folder(spark, old_file).exists()


def test_folder_listing_skips_hidden_entries_and_handles_special_characters(
    spark, tmp_path
):
    parent = tmp_path / "a, b {灯}"
    for name in ("x,y", "2", "_hidden", ".hidden"):
        (parent / name).mkdir(parents=True)
    folder = Folder(spark, parent)
    assert folder.names() == ["2", "x,y"]
    assert (folder / "2").names() == (folder / "absent").names() == []


def test_folder_notes_round_trip_arbitrary_text(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_note("note", "灯\n")
    assert (folder.read_note("note"), folder.read_note("absent")) == ("灯\n", None)
