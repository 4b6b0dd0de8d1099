"""Validate sketches against exact results and models against held-out labels."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.jobs import ad_reach
from footfall.models import (
    click_abuse,
    evasion,
    recommendations,
    robots,
    segments,
    session_orders,
)
from footfall.operators import sketches
from footfall.operators.ad_log import parse_clicks
from footfall.plans import estimates, sql
from footfall.plans.inputs import read_all
from footfall.plans.sessions import SESSION_SUMMARY_SQL
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    CLICKER_REVIEWS,
    PARTNER_AD_LOG,
    USERS,
)
from tests.support import (
    DAY_MS,
    T0,
    format_action_time,
    create_df,
    make_log_line,
    make_messages,
    rows,
    fetch_sql_rows,
)

CUTOFF = datetime.date(2019, 12, 29)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Provide a dataset large enough to measure accuracy, then the edge-case dataset."""
    return request.getfixturevalue(request.param)


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], estimates_from: int
) -> None:
    assert [row[:estimates_from] for row in actual] == [
        row[:estimates_from] for row in sorted(expected)
    ]
    approx_counts = np.array([row[estimates_from:] for row in actual])
    exact_counts = np.array([row[estimates_from:] for row in sorted(expected)])
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def compute_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_category_visitors_are_close_to_exact(spark, data_dir):
    expected_sql = """
        SELECT click_category_id, count(*), count(DISTINCT user_id),
            count(DISTINCT nullif(session_id, ''))
        FROM user_visit_action WHERE click_category_id <> -1 GROUP BY ALL"""
    actual = rows(estimates.approx_category_visitors(spark, data_dir))
    assert_close_counts(
        actual, fetch_sql_rows(expected_sql, data_dir), estimates_from=2
    )


def test_ad_reach_is_close_to_exact(spark, data_dir):
    expected_sql = f"""
        WITH {sql.CLICKS_CTE}
        SELECT click_day + later AS day, ad_id, count(*) FILTER (later = 0) AS click_count,
            count(DISTINCT user_id) FILTER (later = 0), count(DISTINCT user_id)
        FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS later FROM clicks)
        GROUP BY ALL HAVING click_count > 0"""
    actual = rows(estimates.approx_ad_reach(spark, data_dir))
    assert_close_counts(
        actual, fetch_sql_rows(expected_sql, data_dir), estimates_from=3
    )


def test_incremental_reach_merge_is_idempotent_and_matches_full_run(
    spark, tiny_dir, tmp_path
):
    [log_df], store = read_all(spark, tiny_dir, AD_LOG), ad_reach.open_store(
        spark, tmp_path
    )
    is_early = F.expr("arrived_at < TIMESTAMP '2019-12-24 12:00:00Z'")
    batches = [("first", is_early), ("second", ~is_early), ("first", is_early)]
    merged = [
        ad_reach.merge_batch(log_df.where(predicate), store, batch_id)
        for batch_id, predicate in batches
    ]
    assert merged == [True, True, False]
    assert rows(ad_reach.estimate_reach(store)) == rows(
        estimates.approx_ad_reach(spark, tiny_dir)
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    clicks = {
        (user, int(400 * rng.random() ** 2))
        for user in range(60)
        for _ in range(rng.choice([1, 8, 300]))
    }
    popularity = Counter(product for _, product in clicks)
    category_totals = Counter(product % 9 for _, product in clicks)
    expected = []
    for user in range(60):
        user_counts = Counter(
            product % 9 for product in popularity if (user, product) in clicks
        )
        affinities = {
            c: (n - recommendations.INITIAL_SCAN_FRACTION) / user_counts.total()
            for c, n in user_counts.items()
        }
        # Category 0 represents products with a null category.
        weights = {
            c: (c > 0) * affinities.get(c, 0) / category_totals[c]
            for c in category_totals
        }
        unseen = (p for p in popularity if (user, p) not in clicks)
        ranked = sorted(
            unseen,
            key=lambda p: (-popularity[p] * (weights[p % 9] + 1 / len(clicks)), p),
        )
        expected += [
            (user, rank, product) for rank, product in enumerate(ranked[:10], 1)
        ]
    history_df = spark.createDataFrame(
        [(user, product, product % 9 or None) for user, product in clicks],
        "user_id long, product_id long, category_id long",
    )
    assert rows(recommendations.recommend(history_df)) == expected


def test_reach_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    clicks_df = spark.range(500_000).selectExpr(
        "DATE '2019-12-20' AS click_day", "'a' AS ad_id", "string(id) AS user_id"
    )
    sketches_df = sketches.build_reach_sketches(clicks_df)
    assert len(sketches_df.first().users) < 10_000
    assert sketches.estimate_ad_reach(sketches_df).first().day_reach == pytest.approx(
        500_000, rel=0.05
    )


def test_session_quantiles_are_within_rank_error_bound(spark, data_dir):
    expected_sql = f"""
        SELECT started_at::DATE, list(duration_seconds) FROM ({SESSION_SUMMARY_SQL}) GROUP BY ALL"""
    durations = {
        day: sorted(values) for day, values in fetch_sql_rows(expected_sql, data_dir)
    }
    actual = rows(estimates.approx_session_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        day: len(v) for day, v in durations.items()
    }
    for day, session_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [rank for rank, v in enumerate(durations[day], 1) if v == value]
            assert (
                min(abs(rank - probability * session_count) for rank in ranks)
                <= 0.005 * session_count + 1
            )


def assert_heavy_clickers(actual: list[tuple], exact_counts: list[tuple]) -> None:
    daily_totals = Counter()
    for day, _, clicks in exact_counts:
        daily_totals[day] += clicks
    reported = {(day, user): (estimate, total) for day, user, estimate, total in actual}
    assert len(reported) == len(actual) and reported.keys() <= {
        row[:2] for row in exact_counts
    }
    for day, user, clicks in exact_counts:
        if (day, user) in reported:
            estimate, total = reported[day, user]
            assert total == daily_totals[day] and clicks * 2000 >= total
            assert abs(estimate - clicks) * 2000 <= total
        else:
            assert clicks * 1000 < daily_totals[day]


def test_heavy_clickers_match_exact_counts(spark, data_dir):
    expected_sql = f"WITH {sql.CLICKS_CTE} SELECT click_day, user_id, count(*) FROM clicks GROUP BY ALL"
    actual = rows(estimates.approx_heavy_clickers(spark, data_dir))
    assert_heavy_clickers(actual, fetch_sql_rows(expected_sql, data_dir))


def test_heavy_clickers_are_found_when_users_exceed_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 1000 < 40 THEN id % 1000 WHEN id % 2500 = 77 THEN 77 ELSE 1000 + id END"
    clicks_df = spark.range(100_000).selectExpr(
        "DATE '2019-12-20' AS click_day", f"string({user_expr}) AS user_id"
    )
    actual = rows(sketches.find_heavy_clickers(clicks_df))
    assert len(actual) == 40
    assert_heavy_clickers(
        actual, rows(clicks_df.groupBy("click_day", "user_id").count())
    )


def test_order_model_scores_all_holdout_sessions(spark, data_dir, medium_dir):
    expected_sql = f"""
        WITH {sql.SESSION_ACTIONS_CTE} SELECT session_id, bool_or(kind = 'order') FROM timed
        GROUP BY ALL HAVING min(moment) >= '2019-12-29'"""
    actual = rows(estimates.session_order_model(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(fetch_sql_rows(expected_sql, data_dir))
    _, labels, probabilities = zip(*actual, strict=True)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == medium_dir:
        assert compute_auc(labels, probabilities) >= 0.7
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_session_features_do_not_leak_later_actions(spark):
    first_action = {
        "session_id": "s",
        "action_time": format_action_time(0),
        "user_id": 1,
        "search_keyword": "lamp",
    }
    later_action = {
        "session_id": "s",
        "action_time": format_action_time(1),
        "user_id": 2,
        "order_category_ids": "1",
    }
    users_df = create_df(
        spark, USERS, [(1, "", "", 31, " Nurse", "F"), (2, "", "", 60, "clerk", "M")]
    )
    prefix_features, full_features = (
        session_orders.build_session_features(
            create_df(spark, ACTIONS, actions), users_df
        )
        .first()
        .asDict()
        for actions in ([first_action], [first_action, later_action])
    )
    assert (prefix_features.pop("has_order"), full_features.pop("has_order")) == (
        False,
        True,
    )
    assert prefix_features == full_features and prefix_features["trade"] == "nurse"


def test_abuse_model_scores_all_holdout_examples(spark, data_dir, medium_dir):
    expected_sql = f"""
        WITH {sql.CLICKS_CTE} SELECT click_day, user_id, ad_id, count(*) >= 100 FROM clicks
        WHERE click_day >= '2019-12-27' GROUP BY ALL HAVING count(*) >= 5"""
    actual = rows(estimates.click_abuse_model(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(fetch_sql_rows(expected_sql, data_dir))
    *_, labels, probabilities = zip(*actual, strict=True)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == medium_dir:
        assert compute_auc(labels, probabilities) >= 0.9


def test_early_click_features_use_only_first_five_arrivals(spark):
    first_clicks = [
        (second, make_log_line(at=T0 + second * 1000)) for second in range(10, 15)
    ]
    late_clicks = [(20, make_log_line(at=T0, city="Bergen"))] * 95
    prefix_features, full_features = (
        click_abuse.build_early_click_features(
            parse_clicks(create_df(spark, AD_LOG, make_messages(log)))
        )
        .first()
        .asDict()
        for log in (first_clicks, late_clicks + first_clicks)
    )
    assert (
        prefix_features.pop("reaches_threshold"),
        full_features.pop("reaches_threshold"),
    ) == (False, True)
    assert prefix_features == full_features


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir, medium_dir
):
    clicks_sql = f"""
        SELECT DISTINCT user_id, click_product_id,
            {sql.parse_date_strict("action_date")} < '2019-12-29' AS old
        FROM user_visit_action
        WHERE user_id IS NOT NULL AND click_product_id > 0 AND old IS NOT NULL"""
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for user, product, before_cutoff in fetch_sql_rows(clicks_sql, data_dir):
        (seen if before_cutoff else holdout)[user].add(product)
    popularity = Counter(product for products in seen.values() for product in products)
    for user, rank, product in rows(estimates.product_recommendations(spark, data_dir)):
        recommended[user].append(product)
        assert (
            rank == len(recommended[user])
            and product in popularity
            and product not in seen[user]
        )
    for user, products in seen.items():
        assert len(set(recommended[user])) == min(10, len(popularity) - len(products))

    if data_dir == medium_dir:
        popular_products = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        hits = baseline_hits = 0
        for user, products in seen.items():
            unseen = [
                p for p in popular_products[: len(products) + 10] if p not in products
            ]
            hits += not holdout[user].isdisjoint(recommended[user])
            baseline_hits += not holdout[user].isdisjoint(unseen[:10])
        assert hits > 1.15 * baseline_hits


def test_recommends_all_remaining_products_when_few_are_unseen(spark):
    def make_clicks(user, products, day="2019-12-20"):
        return [
            {"user_id": user, "click_product_id": p, "action_date": day}
            for p in products
        ]

    actions = (
        make_clicks(1, range(1, 201))
        + make_clicks(2, range(1, 204))
        + make_clicks(1, [202], "2019-12-29")
    )
    history_df = recommendations.get_click_history(
        create_df(spark, ACTIONS, actions), CUTOFF
    )
    assert rows(recommendations.recommend(history_df)) == [
        (1, 1, 201),
        (1, 2, 202),
        (1, 3, 203),
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "medium_dir"])
def test_segments_have_exact_counts_and_form_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    action_types = ("search", "click", "order", "pay")
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{action_type}')" for action_type in action_types
    )
    expected_sql = f"""
        SELECT user_id, {count_exprs} FROM (SELECT user_id, {sql.ACTION_KIND_EXPR} AS kind FROM user_visit_action)
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    actual = rows(estimates.shopper_segments(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(fetch_sql_rows(expected_sql, data_dir))
    points = np.log1p([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    inertia = distances[np.arange(len(labels)), labels].sum()
    assert inertia <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_segmentation_handles_fewer_points_than_clusters(spark):
    actions = [
        {"user_id": 1},
        {"user_id": 2},
        {"user_id": 3, "click_category_id": 0},
        {},
    ]
    assert rows(segments.segment_users(create_df(spark, ACTIONS, actions))) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 0, 1, 0, 0, 1),
    ]


def test_evasion_scores_rank_injected_evaders_first_and_exclude_banned_users(
    spark, small_dir
):
    # Synthetic bots: one stops at 99 clicks a day, one spreads clicks over many ads, one gets banned.
    bot_lines = [
        make_log_line("stopper", "1", T0 + d * DAY_MS + n * 400)
        for d in range(3)
        for n in range(99)
    ]
    bot_lines += [
        make_log_line("spreader", str(n % 60), T0 + n * 700) for n in range(600)
    ]
    bot_lines += [make_log_line("offender", "1", T0 + n) for n in range(100)]
    messages_df, actions_df = read_all(spark, small_dir, AD_LOG, ACTIONS)
    messages_df = messages_df.union(
        create_df(spark, AD_LOG, make_messages((0, line) for line in bot_lines))
    )
    scores_df = evasion.score_evasion(
        evasion.build_click_features(parse_clicks(messages_df), actions_df)
    )
    ranked = scores_df.orderBy(F.desc("evasion_score")).collect()
    assert {row.user_id for row in ranked[:2]} == {"stopper", "spreader"}
    assert "offender" not in {row.user_id for row in ranked}
    assert np.mean([row.evasion_score < 1 for row in ranked]) > 0.8


def test_robot_probabilities_agree_with_holdout_reviews(spark, medium_dir):
    log_df, partner_log_df, reviews_df = read_all(
        spark, medium_dir, AD_LOG, PARTNER_AD_LOG, CLICKER_REVIEWS
    )
    is_holdout = F.crc32("user_id") % 3 == 0
    features_df = robots.build_robot_features(
        parse_clicks(log_df.union(partner_log_df))
    )
    scored_df = robots.score_robots(features_df, reviews_df.where(~is_holdout)).drop(
        "reviewed_as_robot"
    )
    holdout_pdf = scored_df.join(
        robots.get_majority_labels(reviews_df.where(is_holdout)), "user_id"
    ).toPandas()
    probabilities = holdout_pdf.robot_chance.to_numpy()
    is_robot = holdout_pdf.reviewed_as_robot.to_numpy()
    assert (probabilities[is_robot, None] > probabilities[~is_robot]).mean() > 0.9
