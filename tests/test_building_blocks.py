"""Test the partitioned ranking and sequence operators against a plain window function or loop."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import ranking, sequences
from tests.support import millis_to_datetime, rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id % 17) AS team",
        "pmod(hash(id), 5) AS score",
        "nullif(id, 3) AS player",
    )


@pytest.mark.parametrize("by", [[], ["team"]], ids=["overall", "grouped"])
def test_rank_all_and_top_k_match_row_number_window(scored, by):
    window = Window.partitionBy(*by).orderBy(
        F.desc("score"), F.asc_nulls_last("player")
    )
    expected_df = scored.withColumn("place", F.row_number().over(window))
    assert rows(ranking.rank_all(scored, ["score"], "player", "place", by)) == rows(
        expected_df
    )
    top_k_df = ranking.top_k(scored, 4, ["score"], "player", "place", by)
    assert rows(top_k_df) == rows(expected_df.filter("place <= 4"))


def test_dense_rank_all_matches_dense_rank_window(scored):
    expected_rank = F.dense_rank().over(
        Window.partitionBy("team").orderBy(F.desc("score"))
    )
    actual_df = ranking.dense_rank_all(scored, "score", "place", ["team"])
    assert rows(actual_df) == rows(scored.withColumn("place", expected_rank))


@pytest.mark.parametrize("slice_seconds", [1, 50, 10**6])
def test_with_next_value_matches_lead_for_any_slice_length(spark, slice_seconds):
    page_views_df = (
        spark.range(2000)
        .selectExpr(
            "id % 7 AS who",
            "timestamp_seconds(hash(id) % 400) AS at",
            "pmod(hash(id, 1), 4) AS page",
        )
        .distinct()
    )
    next_page = F.lead("page").over(Window.partitionBy("who").orderBy("at", "page"))
    actual_df = sequences.with_next_value(
        page_views_df, "who", "at", "page", slice_seconds
    )
    assert rows(actual_df) == rows(page_views_df.withColumn("next_page", next_page))


def test_as_of_join_matches_latest_event_within_horizon(spark):
    rng = random.Random(5)
    timestamps = [
        rng.randrange(-100, 100) * 1000 + rng.choice([-1, 0, 0, 1]) for _ in range(60)
    ]
    events = [(rng.choice("ab"), ts, rng.choice("xyz")) for ts in timestamps]
    events += [(key, ts, "w") for key, ts, _ in events[:10]]
    left_rows = [(key, second * 1000) for key in "abc" for second in range(-110, 110)]
    expected = []
    for key, ts in left_rows:
        candidates = [
            (-t, value)
            for event_key, t, value in events
            if event_key == key and ts - 7000 <= t <= ts
        ]
        if candidates:
            expected.append((key, millis_to_datetime(ts), min(candidates)[1]))
    actual_df = sequences.as_of_join(
        spark.createDataFrame(
            [(key, millis_to_datetime(ts)) for key, ts in left_rows], ["who", "at"]
        ),
        spark.createDataFrame(
            [(k, millis_to_datetime(ts), v) for k, ts, v in events],
            ["who", "at", "value"],
        ),
        ["who"],
        "value",
        horizon_seconds=7,
    )
    assert rows(actual_df) == expected
