"""Test column expressions against hand-computed values. The malformed lines are synthetic."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from footfall.functions import ad_lines, shares, text, times
from footfall.functions.actions import action_kind
from footfall.functions.leaderboards import leaderboard_json
from footfall.sources.schemas import ACTIONS
from tests.support import create_df, millis_to_datetime, rows

CITY_CLICKS_TYPE = "array<struct<city_name: string, click_count: bigint>>"


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [row[1] for row in rows(df.select("place", function(F.col("value"))))]


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def remark(cities):
    total = F.aggregate(
        cities, F.lit(0).cast("bigint"), lambda acc, city: acc + city.click_count
    )
    return shares.format_city_remark(cities, total)


def test_tokens_preserves_duplicates_and_padding_but_drops_empty_strings(spark):
    cases = {
        "1,1,,2,": ("1", "1", "2"),
        " 7,07": (" 7", "07"),
        "": (),
        ",": (),
        None: None,
    }
    assert_cases(spark, text.tokens, cases)


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "1000": None,
        "": None,
        "-1": None,
        "1\n": None,
        "١": None,
        " 1": None,
    }
    assert_cases(spark, lambda value: text.parse_unsigned_int(value, 3), cases)


def test_is_number_list_validates_lists_of_any_length(spark):
    long_list = ",".join(map(str, range(100_000)))
    values = [
        "1",
        "1,02",
        long_list,
        ",1",
        "1,",
        "1,,2",
        "1, 2",
        "1\n",
        long_list + ",,1",
    ]
    assert (
        apply_column_function(spark, text.is_number_list, values)
        == [True] * 3 + [False] * 6
    )


def test_keyword_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    assert_cases(
        spark, text.normal_keyword, {"  Red LAMP ": "red lamp", "ÉMILE\t": "Émile\t"}
    )


def test_date_and_timestamp_parsing_is_strict(spark):
    bad_dates = dict.fromkeys(
        ["2019-02-29", "2019-2-01", "2019-02-01 ", "2019-02-01\n", None]
    )
    assert_cases(
        spark, times.exact_date, {"2020-02-29": datetime.date(2020, 2, 29), **bad_dates}
    )
    bad_times = dict.fromkeys(
        ["1970-01-01 24:00:00", "1970-01-01T00:00:01", "1970-01-01"]
    )
    assert_cases(
        spark,
        times.exact_time,
        {"1970-01-01 00:00:01": millis_to_datetime(1000), **bad_times},
    )


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("UTC", ["2024-01-01", "1969-12-31"]),
        ("Asia/Shanghai", ["2024-01-02", "1970-01-01"]),
    ],
)
def test_to_local_date_uses_given_time_zone(spark, zone, days):
    timestamps = [millis_to_datetime(1704124800000), millis_to_datetime(-1)]
    actual = apply_column_function(
        spark, lambda value: times.to_local_date(value, zone), timestamps, "timestamp"
    )
    assert [day.isoformat() for day in actual] == days


def test_time_buckets_are_epoch_aligned(spark):
    timestamps = [millis_to_datetime(millis) for millis in (-1, 0, 4999, 5000)]
    floors = apply_column_function(
        spark, lambda value: times.floor_time(value, 5), timestamps, "timestamp"
    )
    ceilings = apply_column_function(
        spark, lambda value: times.ceil_time(value, 5), timestamps, "timestamp"
    )
    assert floors == [millis_to_datetime(millis) for millis in (-5000, 0, 0, 5000)]
    assert ceilings == [millis_to_datetime(millis) for millis in (0, 0, 5000, 5000)]


def test_action_kind_returns_first_match(spark):
    actions = [
        {"user_id": 1, "click_category_id": 0, "order_category_ids": "2"},
        {
            "user_id": 2,
            "click_category_id": -1,
            "order_category_ids": ",",
            "pay_category_ids": "1",
        },
        {
            "user_id": 3,
            "order_category_ids": "",
            "pay_category_ids": "1",
            "search_keyword": "x",
        },
        {"user_id": 4, "search_keyword": " "},
        {"user_id": 5, "click_product_id": 9},
    ]
    kinds = rows(create_df(spark, ACTIONS, actions).select("user_id", action_kind()))
    assert [kind for _, kind in kinds] == ["click", "order", "pay", "search", "other"]


def test_reject_reasons(spark):
    cases = {
        None: "empty",
        "   ": "empty",
        "1 N A": "short",
        "1 N A 1   ": "short",
        "1\tN\tA\t1\t2": "short",
        "x N A 1 2": "bad_time",
        " 1 N A 1 2": "bad_time",
        "12345678901234 N A 1 2": "bad_time",
        "1 N A 1 2 extra": None,
        "1    2": None,
        "1 N A 1  x": None,
    }
    assert_cases(spark, ad_lines.reject_reason, cases)


def test_format_city_remark(spark):
    cases = {
        (1,): "A:100.0%",
        (2, 1): "A:66.7%,B:33.3%",
        (1, 1, 1): "A:33.3%,B:33.3%,其他:33.4%",
        (5000, 5001, 1): "A:50.0%,B:50.0%,其他:0.0%",
        (57, 23): "A:71.3%,B:28.8%",
        (201, 199): "A:50.2%,B:49.8%",
        (1, 2, 3): "C:50.0%,B:33.3%,其他:16.7%",
    }
    groups = [list(zip("ABC", counts, strict=False)) for counts in cases]
    assert apply_column_function(spark, remark, groups, CITY_CLICKS_TYPE) == list(
        cases.values()
    )


def test_city_ratio_sql_function_matches_column_function(spark):
    rng = random.Random(0)
    groups = [
        [(name, rng.randint(1, 400)) for name in rng.sample("ABCDE", rng.randint(1, 5))]
        for _ in range(2000)
    ]
    shares.register_city_ratio(spark)
    sql_results = apply_column_function(
        spark, lambda _: F.expr("city_ratio(value)"), groups, CITY_CLICKS_TYPE
    )
    assert sql_results == apply_column_function(spark, remark, groups, CITY_CLICKS_TYPE)


def test_city_ratio_merges_duplicate_city_names(spark):
    shares.register_city_ratio(spark)
    groups = [[("A", 1), ("B", 1), ("A", 1)]]
    assert apply_column_function(
        spark, lambda _: F.expr("city_ratio(value)"), groups, CITY_CLICKS_TYPE
    ) == ["A:66.7%,B:33.3%"]


def test_share_rounding_matches_double_precision_arithmetic(spark):
    pairs_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(1, id)) AS part"
    )
    per_mille = shares.share_per_mille(F.col("part"), F.col("whole"))
    for whole, part, label in rows(
        pairs_df.select("*", shares.format_share_label(F.lit(""), per_mille))
    ):
        assert label == f":{math.floor(part / whole * 1000 + 0.5) / 10:.1f}%"


def test_leaderboard_json_escapes_only_required_characters(spark):
    ads = [[('a"b', 9), ("北/😀", 7), ("\\\r", 1)]]
    actual = apply_column_function(
        spark,
        leaderboard_json,
        ads,
        "array<struct<ad_id: string, click_count: bigint>>",
    )
    assert actual == [r'[{"a\"b":9},{"北/😀":7},{"\\\r":1}]']
