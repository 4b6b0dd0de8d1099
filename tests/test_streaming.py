"""Test that streaming queries match a single clean run despite chunked input and restarts."""

import datetime
import math
import os
import time
from collections import Counter
from itertools import batched, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.jobs import ad_stream, store_migration
from footfall.operators.bans import (
    COUNTER_KEY,
    BanRule,
    parse_batched_clicks,
    count_clicks,
)
from footfall.plans import categories as category_plans
from footfall.plans import gated_streams, open_streams
from footfall.plans.inputs import read
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.logs import AppendLog
from footfall.sinks.serving import ParquetServingStore
from footfall.sources.partitioned import RECORDS
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BANNED_USERS,
    BLACKLIST_EDITS,
    STORE_SNAPSHOT,
)
from footfall.sources.tables import stream_parquet
from footfall.sources.topics import ParquetTopic, open_topic
from footfall.streaming import (
    bursts,
    categories,
    counts,
    daily_close,
    gate,
    intake,
    outputs,
    serving_tables,
    staff_edits,
)
from footfall.streaming.runner import StreamConfig, write_stream_to_store
from footfall.streaming.served_bans import ServedBlacklist
from tests import brute_force
from tests.awkward_data import write_table
from tests.support import (
    DAY_MS,
    T0,
    assert_matches_sql,
    create_df,
    millis_to_datetime,
    make_log_line,
    make_messages,
    rows,
)


class StreamHarness:
    """Manage a test's topic, checkpoint and output directories, and feed the topic in chunks."""

    def __init__(self, spark, base_dir: Path, table=AD_LOG):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.topic = ParquetTopic(str(base_dir / "topic"))
        self.run = StreamConfig(str(base_dir / "checkpoint"))
        self._pieces = 0

    def stream(self):
        return stream_parquet(self.spark, self.topic.path, self.table)

    def send(self, records: list) -> None:
        self._pieces += 1
        write_table(self.folder / "topic" / str(self._pieces), self.table, records)

    def crash(self) -> None:
        """Delete the latest checkpoint commit so that a restart replays that micro-batch."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def play(self, chunks: list[list], start_query) -> None:
        """Run the query once per chunk, simulating a crash after the first."""
        for index, chunk in enumerate(chunks):
            self.send(chunk)
            start_query().awaitTermination()
            if index == 0:
                self.crash()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def log(spark, awkward_dir) -> list[tuple]:
    return sorted(
        rows(read(spark, awkward_dir, AD_LOG)), key=lambda message: message[1]
    )


@pytest.fixture(scope="module")
def pieces(log) -> list[list]:
    """Return the log in arrival order as three chunks, split inside batches that trigger a ban."""
    replay_result = brute_force.replay(log)
    split_indices = {}
    for index, (prev_click, click) in enumerate(
        pairwise(map(brute_force.parse, log)), 1
    ):
        if click and prev_click and click[1:] == prev_click[1:]:
            if replay_result.bans.get(click.user) == click.batch:
                split_indices.setdefault(click.user, index)
    first, *_, last = split_indices.values()
    return [log[:first], log[first:last], log[last:]]


def test_gate_outputs_match_sql_across_restarts(spark, feed, pieces, awkward_dir):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    admitted_log = AppendLog(spark, feed.folder / "admitted", outputs.ADMITTED_SCHEMA)
    serving_store = ParquetServingStore(spark, feed.folder / "served")
    writers = [
        outputs.keep_rejects,
        outputs.upsert_counts_and_leaderboards,
        outputs.upsert_evidence,
        outputs.add_to_ledger,
        outputs.make_admitted_writer(admitted_log),
    ]
    serving_writer = outputs.make_serving_writer(serving_store)
    gate.seed(store, read(spark, awkward_dir, BANNED_USERS))
    feed.play(
        pieces,
        lambda: gate.start_gate(
            feed.stream(), store, writers, feed.run, afterwards=serving_writer
        ),
    )

    evidence_df = store.read(outputs.BAN_EVIDENCE).drop(
        "last_batch", "last_batch_clicks"
    )
    results_by_sql = {
        gated_streams.AD_STREAM_JOB_SQL: ad_stream.read_entries(store),
        gated_streams.AREA_AD_TOP3_SQL: store.read(outputs.LEADERBOARDS).drop("ads"),
        gated_streams.STREAM_MICRO_BATCHES_SQL: store.read(outputs.BATCH_STATS),
        gated_streams.STREAM_BLACKLIST_GATE_SQL: admitted_log.read(),
        gated_streams.STREAM_USER_AD_TOTALS_SQL: evidence_df.selectExpr(
            "*", "click_count >= 100 AS at_threshold"
        ),
        open_streams.AD_LOG_REJECTS_SQL: store.read_log(outputs.REJECTS),
    }
    for sql, result_df in results_by_sql.items():
        assert_matches_sql(result_df, sql, awkward_dir)
    export_target = ParquetServingStore(spark, feed.folder / "exported")
    store_migration.export_store(store, export_target)
    ServedBlacklist(store, serving_store).deliver()
    assert rows(serving_store.read()) == rows(export_target.read())


@pytest.mark.parametrize("clicks", [[], [make_log_line(), make_log_line("", area="")]])
def test_job_reads_each_message_once_for_clicks_and_rejects(spark, feed, clicks):
    # The malformed lines are synthetic test data.
    reject_reasons = {
        None: "empty",
        "": "empty",
        "too short": "short",
        make_log_line(at="soon"): "bad_time",
    }
    messages = [
        *make_messages((0, line) for line in [*reject_reasons, *clicks]) * 2,
        (None, None, None),
    ]
    store = outputs.open_ad_store(spark, feed.folder / "store")
    feed.send(messages)
    query = ad_stream.start(feed.topic, store, feed.run)
    query.awaitTermination()
    expected_rejects = [
        (*message, reject_reasons[message[2]])
        for message in messages
        if message[2] in reject_reasons
    ]
    assert Counter(rows(store.read_log(outputs.REJECTS))) == Counter(expected_rejects)
    assert rows(store.read(gate.COUNTERS).select("click_count")) == [(2,)] * len(clicks)
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        messages
    )


def test_throttled_replay_stays_correct_during_compaction(
    spark, feed, log, awkward_dir
):
    for chunk in batched(log, math.ceil(len(log) / 9)):
        feed.send(chunk)
    for age_minutes, file in enumerate(
        sorted(Path(feed.topic.path).rglob("0.parquet"), reverse=True)
    ):
        os.utime(file, (time.time() - 60 * age_minutes,) * 2)
    store = outputs.open_ad_store(spark, feed.folder / "store")
    topic = ParquetTopic(feed.topic.path, files_per_trigger=1)
    banned_df = read(spark, awkward_dir, BANNED_USERS)
    ad_stream.start(topic, store, feed.run, banned=banned_df).awaitTermination()
    assert store.position().batch_id == 8 and store.superseded()
    assert_matches_sql(
        ad_stream.read_entries(store), gated_streams.AD_STREAM_JOB_SQL, awkward_dir
    )


def test_live_stream_compacts_commits_in_background(spark, feed, caplog):
    def write_click_counts(batch_df, commit):
        commit.write(
            gate.COUNTERS,
            count_clicks(parse_batched_clicks(batch_df, BanRule()), COUNTER_KEY),
        )

    for index in range(10):
        feed.send(make_messages([(index, make_log_line())], index))
    store = KeyedStore(spark, feed.folder / "store", [gate.COUNTERS])
    messages_df = stream_parquet(spark, feed.topic.path, AD_LOG, 1)
    query = write_stream_to_store(
        messages_df,
        store,
        write_click_counts,
        StreamConfig(feed.run.checkpoint, every_seconds=0),
    )
    query.processAllAvailable()
    store.compact()
    query.stop()
    assert "cannot merge" not in caplog.text and len(store.superseded()) == 8
    assert store.position().batch_id == 9
    assert rows(store.read(gate.COUNTERS).select("click_count")) == [(10,)]


def test_inherited_counters_are_applied_once_across_restarts(spark, feed):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    store_key = "user_click_ad:2019-12-20"
    snapshot_df = create_df(
        spark,
        STORE_SNAPSHOT,
        [(store_key, "u_x_a", "97"), (store_key, "idle_a", "500")],
    )
    chunks = [
        make_messages(
            [(5 * n, make_log_line("u_x")), (5 * n, make_log_line("idle", "b"))], 2 * n
        )
        for n in range(4)
    ]
    feed.play(
        chunks,
        lambda: ad_stream.start(feed.topic, store, feed.run, inherited=snapshot_df),
    )
    assert rows(store.read(gate.BLACKLIST)) == [
        ("u_x", millis_to_datetime(T0 + 10_000))
    ]
    assert rows(store.read(gate.COUNTERS).drop("click_day")) == [
        ("idle", "b", 4),
        ("u_x", "a", 3),
    ]


def test_job_resumes_from_backfill(spark, feed, pieces, awkward_dir):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    banned_df = read(spark, awkward_dir, BANNED_USERS)
    for archive in (pieces[2], pieces[0]):
        ad_stream.backfill(create_df(spark, AD_LOG, archive), banned_df, store)
    feed.send(pieces[1] + pieces[2])
    ad_stream.start(feed.topic, store, feed.run, banned=banned_df).awaitTermination()
    assert_matches_sql(
        ad_stream.read_entries(store), gated_streams.AD_STREAM_JOB_SQL, awkward_dir
    )
    rejects_df = store.read_log(outputs.REJECTS)
    assert_matches_sql(rejects_df, open_streams.AD_LOG_REJECTS_SQL, awkward_dir)
    assert (
        ad_stream.reconcile_counts(store)
        .filter("counter_clicks != city_clicks")
        .isEmpty()
    )


def test_failed_micro_batch_commits_nothing_and_is_retried_on_restart(spark, feed):
    def failing_writer(batch, commit):
        raise OSError("disk full")

    store = outputs.open_ad_store(spark, feed.folder / "store")
    feed.send(make_messages([(0, make_log_line())] * 3))
    with pytest.raises(StreamingQueryException, match="disk full"):
        gate.start_gate(
            feed.stream(), store, [failing_writer], feed.run
        ).awaitTermination()
    assert store.is_empty()
    gate.start_gate(feed.stream(), store, [], feed.run).awaitTermination()

    other_config = StreamConfig(str(feed.folder / "other-checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        gate.start_gate(feed.stream(), store, [], other_config).awaitTermination()
    assert rows(store.read(gate.COUNTERS).select("click_count")) == [(3,)]


def test_unranked_ad_enters_leaderboard_without_affecting_other_areas(spark, feed):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    initial_clicks = [
        (0, make_log_line(ad=ad)) for ad in "a" * 9 + "b" * 7 + "c" * 5 + "d"
    ]
    initial_clicks.append((0, make_log_line(area="South")))
    late_clicks = [(2 * 86_400, make_log_line(ad="d"))] * 5
    feed.play(
        [make_messages(initial_clicks), make_messages(late_clicks, 100)],
        lambda: ad_stream.start(feed.topic, store, feed.run),
    )
    assert rows(store.read(outputs.LEADERBOARDS).select("area", "top_ads")) == [
        ("North", '[{"a":9},{"b":7},{"d":6}]'),
        ("South", '[{"a":1}]'),
    ]


def test_staff_edits_match_brute_force_replay(spark, data_dir):
    messages, banned, edits = (
        rows(read(spark, data_dir, table))
        for table in (AD_LOG, BANNED_USERS, BLACKLIST_EDITS)
    )
    expected = brute_force.replay(messages, [user for (user,) in banned], edits)
    assert (
        rows(gated_streams.stream_blacklist_edits(spark, data_dir))
        == expected.verdicts()
    )


@pytest.mark.parametrize("threshold", [3, 100])
def test_staff_edits_apply_across_restarts(
    spark, feed, log, pieces, awkward_dir, threshold
):
    banned_df, edits_df = (
        read(spark, awkward_dir, table) for table in (BANNED_USERS, BLACKLIST_EDITS)
    )
    store = outputs.open_ad_store(spark, feed.folder / "store")
    rule = BanRule(threshold)
    options = {"banned": banned_df, "read_edits": lambda: edits_df}
    feed.play(
        pieces, lambda: ad_stream.start(feed.topic, store, feed.run, rule, **options)
    )
    expected = brute_force.replay(
        log, [user for (user,) in rows(banned_df)], rows(edits_df), threshold
    )
    assert rows(store.read(gate.COUNTERS)) == expected.count("day", "user", "ad")
    assert rows(store.read(outputs.CITY_COUNTS)) == expected.count(
        "day", "area", "city", "ad"
    )
    active_bans_df = (
        ad_stream.read_entries(store)
        .filter("store_name = 'blacklist'")
        .select("user_id")
    )
    assert [user for (user,) in rows(active_bans_df)] == sorted(
        expected.bans.keys() - {None}
    )
    with pytest.raises(ValueError, match="must go on reading them"):
        ad_stream.start(feed.topic, store, feed.run, rule)


def test_backdated_unban_takes_effect_without_restart(spark, feed):
    edits = []
    store = outputs.open_ad_store(spark, feed.folder / "store")
    feed.send(
        make_messages(
            [(0, make_log_line()), (1, make_log_line()), (5, make_log_line())]
        )
    )
    query = gate.start_gate(
        feed.stream(),
        store,
        [outputs.add_verdicts],
        StreamConfig(feed.run.checkpoint, every_seconds=1),
        BanRule(threshold=2),
        screen=staff_edits.make_staff_edit_filter(
            lambda: create_df(spark, BLACKLIST_EDITS, edits)
        ),
    )
    try:
        query.processAllAvailable()
        assert rows(store.read(outputs.USER_ADMISSION_COUNTS)) == [("u", 2, 1)]
        edits.append((1, millis_to_datetime(T0), "u", "remove"))
        later_messages = make_messages(
            [
                (10, make_log_line(ad="b")),
                (15, make_log_line()),
                (20, make_log_line(ad="c")),
            ],
            10,
        )
        topic_log = AppendLog(spark, feed.topic.path, AD_LOG.schema)
        topic_log.append("later", create_df(spark, AD_LOG, later_messages))
        while store.position().batch_id == 0:
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(outputs.USER_ADMISSION_COUNTS)) == [("u", 4, 2)]


def test_lifted_bans_match_brute_force_replay(spark, data_dir):
    messages, banned, edits = (
        rows(read(spark, data_dir, table))
        for table in (AD_LOG, BANNED_USERS, BLACKLIST_EDITS)
    )
    expected = brute_force.replay(
        messages, [user for (user,) in banned], edits, settle=True
    )
    assert rows(gated_streams.ad_ban_lifting_job(spark, data_dir)) == expected.history()


def test_direct_edits_to_served_blacklist_apply_and_survive_replay(spark, feed):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    serving_store = ParquetServingStore(spark, feed.folder / "served")

    def send_and_run(arrival_second: int, *lines: str) -> None:
        feed.send(make_messages((arrival_second, line) for line in lines))
        ad_stream.start(
            feed.topic, store, feed.run, BanRule(2), serving=serving_store
        ).awaitTermination()

    def make_blacklist_entry(user: str):
        return create_df(spark, STORE_SNAPSHOT, [("blacklist", user, None)])

    send_and_run(
        0, make_log_line("robot"), make_log_line("robot"), make_log_line("a_b", "c")
    )
    assert rows(ServedBlacklist(store, serving_store).members()) == [("robot",)]
    serving_store.put(
        make_blacklist_entry("stranger"), removed=make_blacklist_entry("robot")
    )
    feed.crash()
    send_and_run(
        5,
        make_log_line("robot", "b"),
        make_log_line("stranger"),
        make_log_line("a", "b_c"),
    )
    assert rows(ServedBlacklist(store, serving_store).history()) == [
        ("robot", False, 1),
        ("stranger", True, 0),
    ]
    counters_df = (
        serving_store.read().filter("store_key LIKE 'user_click_ad%'").drop("store_key")
    )
    assert rows(counters_df) == [("a_b_c", "2"), ("robot_a", "2"), ("robot_b", "1")]


@pytest.mark.parametrize("with_edits", [False, True])
def test_out_of_order_messages_fail_only_if_they_could_change_a_ban(
    spark, feed, with_edits
):
    store = outputs.open_ad_store(spark, feed.folder / "store")
    read_edits = (lambda: create_df(spark, BLACKLIST_EDITS, [])) if with_edits else None

    def send_and_run(*arrivals) -> None:
        feed.send(make_messages(arrivals))
        ad_stream.start(
            feed.topic, store, feed.run, BanRule(2), read_edits=read_edits
        ).awaitTermination()

    send_and_run((5, make_log_line()))
    send_and_run((0, make_log_line("harmless")))
    with pytest.raises(StreamingQueryException, match="out of arrival order"):
        send_and_run((0, make_log_line()), (0, make_log_line()))


def test_new_deployment_resumes_from_its_own_consumer_group_offsets(spark, feed):
    def produce(*message_ids: int) -> None:
        messages_df = create_df(
            spark, AD_LOG, [(n, millis_to_datetime(T0), None) for n in message_ids]
        )
        topic = open_topic(f"partitioned:{feed.topic.path}")
        topic.append(
            messages_df.selectExpr("*", "int(pmod(message_id, 3)) AS partition_id")
        )

    def consume(
        output_name: str, group: str, checkpoint: str, start_at=None
    ) -> list[int]:
        topic = open_topic(f"partitioned:{feed.topic.path}?group={group}", start_at)
        landing_log = AppendLog(spark, feed.folder / output_name, RECORDS.schema)
        config = StreamConfig(str(feed.folder / checkpoint))
        intake.land_consumer_group_records(
            topic, landing_log, config
        ).awaitTermination()
        return [
            message_id
            for (message_id,) in rows(landing_log.read().select("message_id"))
        ]

    produce(3, 4, 6)
    assert consume("old", "ads", "checkpoint") == [3, 4, 6]
    feed.crash()
    assert consume("old", "ads", "checkpoint") == [3, 4, 6]
    assert consume("idle", "late", "idle-checkpoint", "latest") == []
    produce(-3, 5, 7)
    assert consume("new", "ads", "new-checkpoint") == [-3, 5, 7]
    assert consume("later", "late", "later-checkpoint") == [-3, 5, 7]
    assert consume("audit", "audit", "audit-checkpoint") == [-3, 3, 4, 5, 6, 7]


def test_landing_writes_each_message_exactly_once(spark, feed, log, pieces):
    landing_topic = ParquetTopic(str(feed.folder / "landing"))
    feed.play(
        pieces,
        lambda: intake.land_messages(feed.stream(), landing_topic.path, feed.run),
    )
    assert rows(landing_topic.read(spark)) == sorted(log)


def test_starting_at_latest_skips_only_initial_backlog(spark, feed):
    topic = ParquetTopic(feed.topic.path, "latest")
    landing_path = str(feed.folder / "landing")
    for message_id, arrival_second in enumerate([9, 9, 0]):
        feed.send(make_messages([(arrival_second, make_log_line())], message_id))
        messages_df = topic.subscribe(spark, feed.run.checkpoint)
        intake.land_messages(messages_df, landing_path, feed.run).awaitTermination()
    assert rows(spark.read.parquet(landing_path).select("message_id")) == [(1,), (2,)]


@pytest.mark.parametrize("job", ["quarantine", "ad job"])
def test_strict_mode_fails_on_malformed_line(spark, feed, job):
    def start_query():
        output_path = str(feed.folder / "output")
        if job == "quarantine":
            return intake.quarantine_rejects(
                feed.stream(), output_path, feed.run, strict=True
            )
        store = outputs.open_ad_store(spark, output_path)
        return ad_stream.start(feed.topic, store, feed.run, strict=True)

    feed.send(make_messages([(0, make_log_line())]))
    start_query().awaitTermination()
    feed.send(make_messages([(5, "too short")], 7))
    with pytest.raises(StreamingQueryException, match="message 7: short"):
        start_query().awaitTermination()


def test_resent_clicks_are_deduplicated_across_restarts(
    spark, feed, pieces, awkward_dir
):
    deduped_log = AppendLog(
        spark, feed.folder / "cleaned", intake.DISTINCT_CLICKS_SCHEMA
    )
    overlapping_chunks = [pieces[0], pieces[0] + pieces[1], pieces[0] + pieces[2]]
    feed.play(
        overlapping_chunks,
        lambda: intake.drop_resent_clicks(feed.stream(), deduped_log, feed.run),
    )
    assert_matches_sql(
        deduped_log.read(), open_streams.STREAM_RESEND_DEDUP_SQL, awkward_dir
    )


def test_counter_increments_are_idempotent_on_replay(spark, feed, pieces, awkward_dir):
    table = serving_tables.SERVED_COUNTERS
    snapshot_df = read(spark, awkward_dir, STORE_SNAPSHOT)
    store = KeyedStore(spark, feed.folder / "store", [table])
    feed.play(
        pieces,
        lambda: serving_tables.start_counter_increments(
            feed.stream(), snapshot_df, store, feed.run
        ),
    )
    assert_matches_sql(store.read(table), open_streams.COUNTER_SINK_SQL, awkward_dir)


def test_upserts_never_restore_stale_values(spark, feed, pieces, awkward_dir):
    table = serving_tables.SERVED_CITY_COUNTS
    snapshot_df = read(spark, awkward_dir, STORE_SNAPSHOT)
    store = KeyedStore(spark, feed.folder / "store", [table])
    feed.play(
        pieces,
        lambda: serving_tables.start_city_count_upserts(
            feed.stream(), snapshot_df, store, feed.run
        ),
    )
    outcomes_df = serving_tables.classify_upsert_outcomes(store.read(table))
    assert_matches_sql(outcomes_df, open_streams.KEYED_UPSERT_SINK_SQL, awkward_dir)


def test_change_feed_resumes_running_counts_after_restart(
    spark, feed, pieces, awkward_dir
):
    store = KeyedStore(spark, feed.folder / "store", counts.CHANGE_FEED_TABLES)
    change_log = AppendLog(spark, feed.folder / "changes", counts.CHANGE_FEED_SCHEMA)
    feed.play(
        pieces,
        lambda: counts.start_change_feed(feed.stream(), store, change_log, feed.run),
    )
    for _ in range(2):
        counts.flush_change_feed(store, change_log)
    assert_matches_sql(
        change_log.read(), open_streams.STREAM_RUNNING_COUNTS_SQL, awkward_dir
    )


def test_late_clicks_restate_their_event_day(spark, feed, pieces, awkward_dir):
    store = KeyedStore(spark, feed.folder / "store", [counts.ARRIVAL_COUNTS])
    feed.play(
        pieces[::-1],
        lambda: counts.start_arrival_counts(feed.stream(), store, feed.run),
    )
    restatements_df = counts.compute_restatements(store.read(counts.ARRIVAL_COUNTS))
    assert_matches_sql(
        restatements_df, open_streams.STREAM_LATE_CLICKS_SQL, awkward_dir
    )


def test_trend_handles_out_of_order_clicks(spark, feed, pieces, awkward_dir):
    store = KeyedStore(spark, feed.folder / "store", [counts.CLICK_TREND])
    feed.play(pieces[::-1], lambda: counts.start_trend(feed.stream(), store, feed.run))
    assert_matches_sql(
        store.read(counts.CLICK_TREND),
        open_streams.STREAM_HOURLY_TREND_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("query", ["trend", "dedup"])
def test_far_future_event_time_does_not_drop_clicks(spark, feed, query):
    store = KeyedStore(spark, feed.folder / "store", [counts.CLICK_TREND])
    deduped_log = AppendLog(
        spark, feed.folder / "cleaned", intake.DISTINCT_CLICKS_SCHEMA
    )
    start_query, sink = {
        "trend": (counts.start_trend, store),
        "dedup": (intake.drop_resent_clicks, deduped_log),
    }[query]
    for lines in (
        [make_log_line(ad="old"), make_log_line(ad="future", at=10**13 - 1)],
        [make_log_line(ad="next")],
    ):
        feed.send(make_messages((0, line) for line in lines))
        start_query(feed.stream(), sink, feed.run).awaitTermination()
    result_df = (
        store.read(counts.CLICK_TREND) if query == "trend" else deduped_log.read()
    )
    assert rows(result_df.select("ad_id").distinct()) == [
        ("future",),
        ("next",),
        ("old",),
    ]


def test_late_clicks_are_merged_into_bursts(spark, feed, log, awkward_dir):
    store = KeyedStore(spark, feed.folder / "store", [bursts.CLICK_RUNS])
    interleaved_chunks = [log[2::3], log[::3], log[1::3]]
    feed.play(
        interleaved_chunks,
        lambda: bursts.start_click_runs(feed.stream(), store, feed.run),
    )
    bursts_df = bursts.find_bursts(store.read(bursts.CLICK_RUNS))
    assert_matches_sql(bursts_df, open_streams.STREAM_CLICK_BURSTS_SQL, awkward_dir)


def test_closed_day_counts_are_immutable(spark, feed):
    store = KeyedStore(spark, feed.folder / "store", daily_close.DAILY_CLOSE_TABLES)
    first_day = datetime.date(2019, 12, 20)
    second_day = datetime.date(2019, 12, 21)

    def run_daily_close(*arrivals):
        feed.send(make_messages(arrivals))
        daily_close.start_daily_close(
            feed.stream(), store, feed.run, 60
        ).awaitTermination()
        return rows(store.read(daily_close.CLOSED_COUNTS))

    assert run_daily_close((0, make_log_line()), (86_459.999, make_log_line())) == []
    assert run_daily_close((86_460, make_log_line(at=T0 + DAY_MS))) == [
        (first_day, "a", 2)
    ]
    assert run_daily_close((86_460, make_log_line()), (10, make_log_line())) == [
        (first_day, "a", 2)
    ]
    for _ in range(2):
        daily_close.close_all_days(store)
    assert rows(daily_close.closed_and_late_counts(store.snapshot())) == [
        (first_day, "a", 2, 2),
        (second_day, "a", 1, 0),
    ]


def test_daily_rankings_remove_categories_no_longer_in_top_10(
    spark, tmp_path, awkward_dir
):
    harness = StreamHarness(spark, tmp_path, ACTIONS)
    actions = rows(read(spark, awkward_dir, ACTIONS))
    store = categories.open_store(spark, tmp_path / "store")
    harness.play(
        [actions[0::3], actions[1::3], actions[2::3]],
        lambda: categories.start_daily_rankings(harness.stream(), store, harness.run),
    )
    rankings_df = categories.read_rankings(store)
    assert_matches_sql(
        rankings_df, category_plans.STREAM_CATEGORY_TOP10_SQL, awkward_dir
    )
