"""Tests for click ring detection in dense traffic and with each user comparison strategy."""

import random
from collections import Counter
from itertools import permutations

import pytest

from footfall.operators import rings
from footfall.session import session_defaults
from tests.support import rows


def create_clicks_df(spark, slots_by_user: dict):
    user_slots = [
        (user, slot) for user in slots_by_user for slot in slots_by_user[user]
    ]
    return spark.createDataFrame(user_slots, "user_id string, slot long").selectExpr(
        "user_id", "timestamp_seconds(5 * slot) AS event_time", "'a' AS ad_id"
    )


def test_unrelated_users_in_busy_slots_are_not_paired(spark, shuffled_rows):
    rng = random.Random(1)
    slots_by_user = {f"u{n}": rng.sample(range(1000), 20) for n in range(1000)}
    slots_by_user["v"] = slots_by_user["u0"][:10]
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rings_df = rings.find_rings(create_clicks_df(spark, slots_by_user))
    assert rows(rings_df) == [("u0", "u0", 2, 1), ("v", "u0", 2, 1)]
    assert 20_000 < sum(shuffled_rows) < 10 * 20_000


@pytest.mark.parametrize("min_slots", [1, 4])
def test_partners_are_counted_once_across_short_and_long_slot_lists(
    spark, monkeypatch, min_slots
):
    monkeypatch.setattr(rings, "_LONGEST_LIST", 12)
    rng = random.Random(2)
    slots_by_user = {
        f"u{n}": set(rng.sample(range(50), rng.randint(1, 16))) for n in range(60)
    }
    user_pairs = permutations(slots_by_user, 2)
    expected = Counter(
        user
        for user, partner in user_pairs
        if len(slots_by_user[user] & slots_by_user[partner]) >= min_slots
    )
    rings_df = rings.find_rings(create_clicks_df(spark, slots_by_user), min_slots)
    assert dict(rows(rings_df.select("user_id", "partner_count"))) == expected
