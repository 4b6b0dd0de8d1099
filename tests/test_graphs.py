"""Test graph algorithms against NumPy and pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, permutations, takewhile

import numpy as np
import pytest

from footfall.operators import graphs, navigation, paths, rings
from footfall.operators.ad_log import parse_clicks
from footfall.plans import sessions, sql
from footfall.plans.inputs import read
from footfall.sources.schemas import ACTIONS, AD_LOG
from tests.support import (
    T0,
    format_action_time,
    create_df,
    make_log_line,
    make_messages,
    rows,
    fetch_sql_rows,
)

WALK_SCHEMA = "source bigint, target bigint, success boolean, weight bigint"


def compute_exact_page_rank(nodes, transitions: Counter) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in transitions.items():
        matrix[node_index[source], node_index[target]] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(np.eye(len(node_index)) - 0.85 * matrix.T, teleport),
        )
    )


def test_product_rank_matches_exact_solution(spark, data_dir):
    clicks_sql = f"""
        WITH {sql.SESSION_ACTIONS_CTE} SELECT list(click_product_id ORDER BY moment, click_product_id)
        FROM timed WHERE click_product_id > 0 GROUP BY session_id"""
    click_paths = [path for (path,) in fetch_sql_rows(clicks_sql, data_dir)]
    transitions = Counter(
        (a, b) for path in click_paths for a, b in pairwise(path) if a != b
    )
    actual = dict(rows(sessions.product_click_rank(spark, data_dir)))
    assert actual == pytest.approx(
        compute_exact_page_rank(set().union(*click_paths), transitions), rel=1e-3
    )
    assert sum(actual.values()) == pytest.approx(1)


def test_page_rank_converges_with_rank_sink_chain_and_isolated_node(spark):
    transitions = Counter(
        {(1, 2): 1, (2, 1): 5, (3, 1): 2, (3, 4): 1, (4, 5): 1, (5, 6): 1}
    )
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in transitions.items()],
        "source long, target long, weight long",
    )
    actual = dict(rows(graphs.page_rank(spark.range(1, 8).toDF("node"), edges_df)))
    assert actual == pytest.approx(
        compute_exact_page_rank(range(1, 8), transitions), rel=1e-3
    )


@pytest.mark.parametrize(
    ("folder", "tolerance"), [("tiny_dir", 1e-3), ("awkward_dir", 1e-6)]
)
def test_payment_probabilities_match_fixed_point_iteration(
    spark, request, folder, tolerance
):
    data_dir = request.getfixturevalue(folder)
    views_sql = f"""
        WITH {sql.SESSION_ACTIONS_CTE} SELECT list([page_id, pays::INT] ORDER BY moment, pays, page_id)
        FROM (SELECT *, coalesce(pay_category_ids, '') <> '' AS pays FROM timed)
        WHERE page_id IS NOT NULL GROUP BY session_id"""
    transitions = defaultdict(Counter)
    for (path,) in fetch_sql_rows(views_sql, data_dir):
        visits = [page for page, _ in takewhile(lambda view: not view[1], path)]
        for page, next_state in pairwise(
            [*visits, "paid" if len(visits) < len(path) else "left"]
        ):
            transitions[page][next_state] += 1
    expected = defaultdict(float, paid=1.0)
    for _ in range(1000):
        for page, counts in transitions.items():
            expected[page] = (
                sum(expected[target] * n for target, n in counts.items())
                / counts.total()
            )

    actual = rows(
        navigation.compute_payment_probabilities(
            read(spark, data_dir, ACTIONS), tolerance
        )
    )
    assert [row[:2] for row in actual] == sorted(
        (page, counts.total()) for page, counts in transitions.items()
    )
    for page, _, probability in actual:
        assert probability == pytest.approx(expected[page], rel=tolerance, abs=0)


def test_success_probabilities_match_known_values_with_slowly_mixing_cycle(spark):
    transitions = [
        (1, 2, False, 1),
        (1, None, False, 1),
        (1, 1, False, 10**9),
        (2, 1, False, 1),
        (2, None, True, 1),
        (3, 4, False, 1),
        (4, 3, False, 1),
        (4, None, False, 1),
        (5, 1, False, 1),
        (5, 3, False, 999),
        (6, 7, False, 10**6),
        (6, None, True, 1),
        (7, 6, False, 10**6),
        (7, None, False, 3),
    ]
    edges_df = spark.createDataFrame(transitions, WALK_SCHEMA)
    actual = dict(rows(graphs.compute_success_probabilities(edges_df)))
    expected = {1: 1 / 3, 2: 2 / 3, 3: 0, 4: 0, 5: 1 / 3000, 6: 1 / 4, 7: 1 / 4}
    assert actual == pytest.approx(expected, rel=1e-3, abs=0)


def test_account_linking_handles_long_chain_and_session_with_many_users(spark):
    chain = random.Random(1).sample(range(1000, 2000), 300)
    logins = [
        (f"s{n}", user) for n, pair in enumerate(pairwise(chain)) for user in pair
    ]
    logins += [("kiosk", user) for user in range(10, 400)]
    logins += [
        ("", 1),
        ("", 2),
        (None, 3),
        (None, 1),
        ("alone", 4),
        ("alone", None),
        ("s0", None),
    ]
    actions_df = create_df(
        spark, ACTIONS, [{"session_id": s, "user_id": u} for s, u in logins]
    )
    expected = [(user, user, 1) for user in range(1, 5)]
    expected += [(user, 10, 390) for user in range(10, 400)]
    expected += [(user, min(chain), 300) for user in sorted(chain)]
    assert rows(navigation.group_linked_accounts(actions_df)) == expected


def frequent_paths(page_sequences: list) -> list[tuple]:
    support_counts = Counter()
    for pages in page_sequences:
        visits = [str(page) for page, _ in groupby(pages)]
        ends = range(len(visits) + 1)
        support_counts.update(
            {tuple(visits[start:end]) for end in ends for start in range(end - 1)}
        )
    total = len(page_sequences)
    frequent = {
        path: n for path, n in support_counts.items() if n >= 5 and n * 1000 >= total
    }
    return sorted(
        (",".join(path), len(path), n, n / total) for path, n in frequent.items()
    )


def test_frequent_paths_match_brute_force_enumeration(spark, data_dir):
    views_sql = f"""
        WITH {sql.SESSION_ACTIONS_CTE} SELECT list(page_id ORDER BY moment, page_id)
        FROM timed WHERE page_id IS NOT NULL GROUP BY session_id"""
    expected = frequent_paths(
        [pages for (pages,) in fetch_sql_rows(views_sql, data_dir)]
    )
    assert expected and rows(sessions.frequent_page_paths(spark, data_dir)) == expected


def test_frequent_paths_have_no_length_limit(spark):
    page_sequences = [[90 + n, *[1, 2, 2, 3] * 7, *range(10, 10 + n)] for n in range(7)]
    records = [
        {
            "session_id": f"s{n}",
            "page_id": page,
            "action_time": format_action_time(1000 * step),
        }
        for n, pages in enumerate(page_sequences)
        for step, page in enumerate(pages)
    ]
    assert rows(
        paths.find_frequent_paths(create_df(spark, ACTIONS, records))
    ) == frequent_paths(page_sequences)


def test_rings_match_brute_force_with_hot_slots_and_identical_accounts(spark):
    rng = random.Random(5)
    hot_slots = {0, 1, 2}
    slots = {f"u{n}": hot_slots | set(rng.sample(range(200), 6)) for n in range(120)}
    slots |= {f"twin{n}": slots["u0"] for n in range(5)} | {
        f"few{n}": hot_slots for n in range(5)
    }
    slots |= {f"team{n}": set(range(300, 305)) for n in range(3)}
    neighbors = defaultdict(set)
    for user_a, user_b in permutations(slots, 2):
        if len(slots[user_a] & slots[user_b]) >= 5:
            neighbors[user_a].add(user_b)
    expected = []
    for user in sorted(neighbors):
        ring = {user}
        while (expanded := ring.union(*(neighbors[member] for member in ring))) != ring:
            ring = expanded
        expected.append((user, min(ring), len(ring), len(neighbors[user])))

    events = [
        (user, slot % 2, slot // 2 * 5000) for user in slots for slot in slots[user]
    ]
    lines = [
        make_log_line(user, ad, T0 + start + rng.randrange(5000))
        for user, ad, start in events
    ]
    clicks_df = parse_clicks(
        create_df(spark, AD_LOG, make_messages((0, line) for line in lines * 2))
    )
    assert rows(rings.find_rings(clicks_df, min_slots=5)) == expected
