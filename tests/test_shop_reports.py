"""Tests for cohorts, rankings and session reports against hand-computed results."""

import pytest

from footfall.operators import categories, cohorts, navigation, products, sessions
from footfall.operators.conditions import (
    DEFAULT_DOCUMENT,
    DEFAULT_CONDITIONS,
    Conditions,
    parse_document,
)
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from tests.support import format_action_time, create_df, rows


def test_age_bounds_are_inclusive_and_unknown_users_are_excluded(spark):
    ages = {1: 19, 2: 20, 3: 50, 4: 51, 5: None}
    users_df = create_df(
        spark, USERS, [{"user_id": u, "age": a} for u, a in [*ages.items(), (2, 30)]]
    )
    actions_df = create_df(
        spark, ACTIONS, [{"user_id": user_id} for user_id in [*ages, 99, None]]
    )

    def get_cohort_user_ids(**bounds):
        cohort_df = cohorts.select_cohort_actions(
            actions_df, users_df, Conditions(**bounds)
        )
        return [user_id for (user_id,) in rows(cohort_df.select("user_id"))]

    assert get_cohort_user_ids(start_age=20, end_age=50) == [2, 2, 3]
    assert get_cohort_user_ids(start_age=50) == [3, 4]
    assert get_cohort_user_ids() == [1, 2, 2, 3, 4, 5]


def test_parse_document_extracts_bounds_and_page_flow(spark):
    document = """{startDate: "it's", endDate: "", endAge: 45, targetPageFlow: "1,,2", x: [1]}"""
    assert parse_document(spark, document) == Conditions(
        "it's", None, None, 45, ("1", "2")
    )
    assert parse_document(spark, DEFAULT_DOCUMENT) == DEFAULT_CONDITIONS


@pytest.mark.parametrize(
    "document",
    [
        "",
        "[]",
        "{",
        "{} x",
        "{}, {}",
        "{'endAge': '1'}",
        '{endAge: "old"}',
        "{endAge: 1.5}",
    ],
)
def test_parse_document_rejects_invalid_input(spark, document):
    with pytest.raises(ValueError, match="invalid conditions document"):
        parse_document(spark, document)


def test_categories_rank_by_clicks_then_orders_then_payments_then_id_as_string(spark):
    sorted_rows = [
        ("9", 5, 0, 0),
        ("8", 4, 9, 9),
        ("7", 4, 9, 8),
        ("10", 4, 8, 99),
        ("2", 4, 8, 99),
    ]
    counts_df = spark.createDataFrame(
        sorted_rows[::-1],
        "category_id string, click_count long, order_count long, pay_count long",
    )
    ranked_df = categories.get_top_categories(counts_df, k=4).select(
        "category_rank", "category_id"
    )
    assert rows(ranked_df) == [(1, "9"), (2, "8"), (3, "7"), (4, "10")]


def test_area_ranking_keeps_ties_and_ranks_before_dropping_unknown_products(spark):
    clicks_by_product = {1: 5, 2: 4, 3: 3, 4: 3, 5: 2, 0: 9}
    actions = [
        {"click_product_id": p, "city_id": 1}
        for p, n in clicks_by_product.items()
        for _ in range(n)
    ]
    cities_df = create_df(spark, CITIES, [(1, "A", "N")])
    city_clicks_df = products.with_cities(
        products.get_product_clicks(create_df(spark, ACTIONS, actions)), cities_df
    )
    products_df = create_df(
        spark, PRODUCTS, [(product_id, "same", None) for product_id in (0, 2, 3, 4, 5)]
    )
    assert rows(products.build_area_report(city_clicks_df, products_df)) == [
        ("N", "same", count, "A:100.0%") for count in (3, 3, 4)
    ]


def test_flow_conversion_handles_repeated_pages_and_multi_hour_sessions(spark):
    page_views = [(0, 2), (0, 2), (3599, 3), (3600, 2), (90_000, 1)]
    actions = [
        {"session_id": "s", "action_time": format_action_time(t), "page_id": page}
        for t, page in page_views
    ]
    assert rows(
        navigation.compute_flow_conversion(
            create_df(spark, ACTIONS, actions), [9, 2, 2, 3, 2, 1]
        )
    ) == [
        (2, 1, 3, 1, 1 / 3),
        (2, 2, 3, 1, 1 / 3),
        (2, 3, 3, 1, 1 / 3),
        (3, 2, 1, 1, 1.0),
        (9, 2, 0, 0, None),
    ]


def test_funnel_requires_click_order_and_payment_in_sequence(spark):
    fields_by_step = {
        "c": {"click_category_id": 1},
        "o": {"order_category_ids": "1"},
        "p": {"pay_category_ids": "1"},
    }
    actions = [
        {
            "session_id": path,
            "action_time": format_action_time(second),
            **fields_by_step[step],
        }
        for path in ("cop", "ocp", "cpo", "op", "ocpop", "ocpo")
        for second, step in enumerate(path)
    ]
    [(_, *stage_counts)] = rows(
        sessions.compute_daily_funnel(create_df(spark, ACTIONS, actions))
    )
    assert stage_counts == [6, 5, 4, 2]


def test_click_through_counts_clicks_1_to_300_seconds_after_search(spark):
    actions = []
    for start in (0, 150, 299):
        for delay in (-1, 0, 1, 300, 301):
            session = {"session_id": f"{start}/{delay}"}
            actions.append(
                {
                    **session,
                    "action_time": format_action_time(start),
                    "search_keyword": str(delay),
                }
            )
            actions.append(
                {
                    **session,
                    "action_time": format_action_time(start + delay),
                    "click_product_id": 1,
                }
            )
    report_df = sessions.compute_keyword_click_through(
        create_df(spark, ACTIONS, actions)
    )
    click_through_counts = dict(rows(report_df.select("keyword", "followed_count")))
    assert click_through_counts == {"-1": 0, "0": 0, "1": 3, "300": 3, "301": 0}
