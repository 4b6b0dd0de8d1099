"""Test the shuffle cost of mining long page paths when most sessions do not contain them."""

import random
from collections import defaultdict
from itertools import count, groupby

import pytest

from footfall.operators import paths
from footfall.sources.schemas import ACTIONS
from tests.support import format_action_time, create_df, rows
from tests.test_graphs import frequent_paths


def test_later_passes_shuffle_only_visits_on_frequent_paths(spark, shuffled_rows):
    page_sequences = [range(10)] * 5 + [
        range(30 * n, 30 * n + 30) for n in range(1, 100)
    ]
    records = [
        {
            "session_id": f"s{n}",
            "page_id": page,
            "action_time": format_action_time(step),
        }
        for n, pages in enumerate(page_sequences)
        for step, page in enumerate(pages)
    ]
    assert rows(
        paths.find_frequent_paths(create_df(spark, ACTIONS, records))
    ) == frequent_paths(page_sequences)
    assert len(records) < sum(shuffled_rows) < 4 * len(records)


def make_page_visits(page_sequences, seconds_per_step: int = 1) -> list[dict]:
    return [
        {
            "session_id": f"s{n}",
            "page_id": page,
            "action_time": format_action_time(step * seconds_per_step),
        }
        for n, pages in enumerate(page_sequences)
        for step, page in enumerate(pages)
    ]


def test_paths_with_infrequent_suffix_are_not_shuffled(spark, shuffled_rows):
    unique_page_ids = count(100)
    page_sequences = [
        [page for _ in range(10) for page in (1, 2, next(unique_page_ids))]
        for _ in range(100)
    ]
    records = make_page_visits(page_sequences)
    assert rows(paths.find_frequent_paths(create_df(spark, ACTIONS, records))) == [
        ("1,2", 2, 100, 1.0)
    ]
    assert len(records) < sum(shuffled_rows) < 3 * len(records)


def test_short_sessions_avoid_per_path_shuffle(spark, shuffled_rows):
    page_sequences = [range(12)] * 300
    records = make_page_visits(page_sequences, 400)
    assert rows(
        paths.find_frequent_paths(create_df(spark, ACTIONS, records))
    ) == frequent_paths(page_sequences)
    assert len(records) < sum(shuffled_rows) < 2 * len(records)


def test_long_and_short_sessions_are_counted_correctly_across_hour_boundaries(spark):
    rng = random.Random(7)
    records = []
    page_sequences = []
    # (steps, seconds per step) pairs covering dense, sparse and single-action hours.
    session_specs = [
        (900, 5),
        (500, 1),
        (450, 900),
        (400, 3600),
        (330, 10),
        (60, 1000),
        (9, 3600),
        (1, 1),
    ]
    for index, (steps, seconds) in enumerate(session_specs):
        page_sequences.append([rng.randrange(4) for _ in range(steps)])
        records += [
            action | {"session_id": f"s{index}"}
            for action in make_page_visits(page_sequences[-1:], seconds)
        ]
    actions_df = create_df(spark, ACTIONS, records)
    assert rows(paths.find_frequent_paths(actions_df)) == frequent_paths(page_sequences)

    pages_by_session = defaultdict(list)
    for session, _, is_split, pages in rows(paths.build_page_sequences(actions_df)):
        assert is_split or session not in pages_by_session
        pages_by_session[session] += pages
    assert sorted(pages_by_session.values()) == sorted(
        [page for page, _ in groupby(seq)] for seq in page_sequences
    )


@pytest.mark.parametrize("sessions", [0, 6])
def test_frequent_paths_ignore_invalid_and_duplicate_actions(spark, sessions):
    page_sequences = [[-1, 2**62, 2**62, 0, -1, 2**62]] * sessions
    # Synthetic field overrides, each of which makes an action invalid.
    overrides = [
        {"session_id": None},
        {"session_id": ""},
        {"page_id": None},
        {"action_time": None},
        {"action_time": "2019-02-30 00:00:00"},
    ]
    invalid_actions = [
        action | override
        for action in make_page_visits([[7, 8]] * 9)
        for override in overrides
    ]
    actions_df = create_df(
        spark, ACTIONS, make_page_visits(page_sequences, 1800) * 2 + invalid_actions
    )
    assert rows(paths.find_frequent_paths(actions_df)) == frequent_paths(page_sequences)
