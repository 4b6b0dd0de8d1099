"""Tests for the cost of filtering a micro-batch with staff edits and for malformed row handling."""

import random

import pytest

from footfall.operators.bans import BanRule, parse_batched_clicks
from footfall.session import session_defaults
from footfall.sources.schemas import AD_LOG, BANNED_USERS, BLACKLIST_EDITS
from footfall.streaming import gate, outputs, staff_edits
from footfall.streaming.runner import cached
from tests import brute_force
from tests.support import (
    T0,
    create_df,
    millis_to_datetime,
    make_log_line,
    make_messages,
    rows,
)
from tests.test_streaming import StreamHarness

# Allow broadcasting a few users' rows, but not any table that grows with click volume.
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def make_edits(*changes) -> list[tuple]:
    """Build blacklist edit rows from `(seconds after T0, user, kind)` tuples."""
    return [
        (n, millis_to_datetime(T0 + seconds * 1000), *rest)
        for n, (seconds, *rest) in enumerate(changes)
    ]


def test_ban_detection_shuffles_only_clicks_of_candidate_users(
    spark, tmp_path, shuffled_rows
):
    normal_clicks = [(n, make_log_line(f"u{n % 100}")) for n in range(9000)]
    messages = make_messages(
        normal_clicks + [(n, make_log_line("robot")) for n in range(150)]
    )
    edits = make_edits((120, "robot", "remove"))
    edit_filter = staff_edits.make_staff_edit_filter(
        lambda: create_df(spark, BLACKLIST_EDITS, edits)
    )
    with (
        session_defaults(spark, SMALL_BROADCAST_CONF),
        cached(parse_batched_clicks(create_df(spark, AD_LOG, messages))) as clicks_df,
        outputs.open_ad_store(spark, tmp_path).commit() as commit,
    ):
        dropped_df = edit_filter(clicks_df, None, commit, BanRule()).filter(
            "NOT admitted"
        )
        assert (
            dropped_df.count()
            == len(brute_force.replay(messages, edits=edits).dropped)
            == 45
        )
    assert 0 < sum(shuffled_rows) < len(normal_clicks) / 2


def test_filter_uses_single_broadcast_join_regardless_of_click_volume(
    spark, tmp_path, capsys
):
    messages = make_messages(
        (3600 * n, make_log_line(f"u{n % 3}", at=T0 + 3_600_000 * n))
        for n in range(9000)
    )
    edits = make_edits(*((3600 * 3000, f"u{n}", "add") for n in range(3)))
    edit_filter = staff_edits.make_staff_edit_filter(
        lambda: create_df(spark, BLACKLIST_EDITS, edits)
    )
    with (
        session_defaults(spark, SMALL_BROADCAST_CONF),
        outputs.open_ad_store(spark, tmp_path).commit() as commit,
    ):
        flagged_df = edit_filter(
            parse_batched_clicks(create_df(spark, AD_LOG, messages)),
            None,
            commit,
            BanRule(),
        )
        flagged_df.explain()
        assert flagged_df.filter("admitted").count() == 3000
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


def test_filter_matches_brute_force_for_users_with_many_edits(spark, tmp_path):
    rng = random.Random(3)
    edit_counts = {"never": 0, "few": 4, "some": 16, "more": 17, "many": 90}
    # Edits cluster in the first and fourth of six hours, so ban intervals carry over into the rest.
    changes = [
        (
            start + rng.randrange(1800, 3700),
            user,
            rng.choice(["add", "remove", "remove"]),
        )
        for user, count in edit_counts.items()
        for start in [0, 3 * 3600] * count
    ]
    edits = make_edits(*changes)
    messages = make_messages(
        (second, make_log_line(user, f"ad{rng.randrange(40)}"))
        for second in range(0, 6 * 3600, 45)
        for user in edit_counts
    )
    harness = StreamHarness(spark, tmp_path)
    store = outputs.open_ad_store(spark, tmp_path / "store")
    edit_filter = staff_edits.make_staff_edit_filter(
        lambda: create_df(spark, BLACKLIST_EDITS, edits)
    )
    harness.play(
        [messages[: len(messages) // 2], messages[len(messages) // 2 :]],
        lambda: gate.start_gate(
            harness.stream(),
            store,
            [outputs.add_verdicts],
            harness.run,
            BanRule(3),
            screen=edit_filter,
        ),
    )
    expected = brute_force.replay(messages, edits=edits, threshold=3)
    assert rows(store.read(outputs.USER_ADMISSION_COUNTS)) == expected.verdicts()
    assert rows(store.read(gate.COUNTERS)) == expected.count("day", "user", "ad")


@pytest.mark.parametrize("pieces", [1, 2])
def test_filter_matches_brute_force_for_null_empty_and_duplicate_rows(
    spark, tmp_path, pieces
):
    # The malformed log lines and edits are synthetic test data.
    lines = [
        make_log_line(),
        make_log_line(""),
        make_log_line("listed"),
        make_log_line("v", area=""),
        None,
        "",
        "too short",
    ]
    messages = make_messages(
        (second, line) for second in range(0, 60, 5) for line in lines
    )
    edits = make_edits(
        (0, None, "add"),
        (0, "v", None),
        (5, "v", "ADD"),
        (20, "", "remove"),
        (20, "u", "remove"),
        (20, "u", "add"),
        (41, "listed", "remove"),
        (45, "u", "remove"),
    )
    harness = StreamHarness(spark, tmp_path)
    store = outputs.open_ad_store(spark, tmp_path / "store")
    gate.seed(
        store, create_df(spark, BANNED_USERS, [("listed",), ("listed",), (None,)])
    )
    edit_filter = staff_edits.make_staff_edit_filter(
        lambda: create_df(spark, BLACKLIST_EDITS, edits * 2)
    )
    for batch in [messages] if pieces == 1 else [messages[:10], messages[10:]]:
        harness.send(batch * 2)
        gate.start_gate(
            harness.stream(),
            store,
            [outputs.add_verdicts],
            harness.run,
            BanRule(3),
            screen=edit_filter,
        ).awaitTermination()
    expected = brute_force.replay(messages * 2, ["listed"], edits * 2, threshold=3)
    assert rows(store.read(outputs.USER_ADMISSION_COUNTS)) == expected.verdicts()
