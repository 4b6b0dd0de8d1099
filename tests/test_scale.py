"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import OwnFolder
from footfall.operators.joins import lookup
from footfall.plans.catalog import QUERIES
from footfall.session import session_defaults
from footfall.sinks.keyed import Commit, KeyedStore, build_pushdown_filter
from footfall.streaming.gate import COUNTERS, read_counters_near_threshold
from tests.support import rows

# These settings make a few thousand rows behave like tables that are too large to broadcast or
# to fit in one partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, tiny_dir, plan_of, monkeypatch):
    """Return a function that explains a query's intermediate writes and its final result."""
    captured_dfs = []

    def capture_writes(write_fn):
        return lambda *args: captured_dfs.append(args[-1]) or write_fn(*args)

    monkeypatch.setattr(OwnFolder, "save", capture_writes(OwnFolder.save))
    monkeypatch.setattr(Commit, "write", capture_writes(Commit.write))
    monkeypatch.setattr(Commit, "append", capture_writes(Commit.append))

    def explain(query_name: str) -> str:
        captured_dfs.append(QUERIES[query_name](spark, tiny_dir))
        return "".join(map(plan_of, captured_dfs))

    return explain


def test_cohort_filters_are_pushed_down_and_columns_are_pruned(
    spark, tiny_dir, plan_of
):
    plan = plan_of(QUERIES["category_top10"](spark, tiny_dir))
    assert "LessThanOrEqual(action_date,2019-12-28)" in plan
    assert "GreaterThanOrEqual(age,20)" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search("session_id|search_keyword|product_id|full_name", plan)


@pytest.mark.parametrize(
    "name",
    [
        "category_session_top10",
        "area_product_dense_rank",
        "top_k_ads",
        "multi_cohort_report",
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert re.search(r"(row_number|dense_rank)\(.*\d+, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ad_order_attribution",
        "blacklist_threshold_sweep",
        "city_ratio_sql",
        "city_share_remark",
        "click_rings",
        "extended_cohort_filter",
        "frequent_page_paths",
        "page_flow_conversion",
        "product_recommendations",
        "products_ordered_together",
        "search_click_through",
    ],
)
def test_queries_use_only_equi_joins_and_no_python_udfs(all_plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas", all_plans_of(name)
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("ad_backfill", 2), ("serving_keys", 1), ("ad_click_rollup", 1)]
)
def test_archive_is_parsed_once(all_plans_of, name, scans):
    assert len(re.findall("ReadSchema: .*raw_line", all_plans_of(name))) == scans


def test_log_line_is_split_once_regardless_of_filters(spark, tiny_dir, plan_of):
    clicks_df = QUERIES["parse_ad_log"](spark, tiny_dir).where(
        "user_id > '1' AND ad_id != area"
    )
    assert plan_of(clicks_df).count("split(") == 1


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, plan_of):
    ids_df = spark.range(60_000, numPartitions=8)
    facts_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id % 500) AS key", "id")
    weights_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    with session_defaults(spark, LARGE_SCALE_CONF):
        totals_df = (
            lookup(facts_df, weights_df, "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("id"))
        )
        assert sum(row[1] for row in totals_df.collect()) == 120_000
    assert "skew=true" in plan_of(totals_df)


def test_micro_batch_reads_only_affected_days_from_store(spark, tmp_path, plan_of):
    counters_df = spark.range(9).selectExpr(
        "date_add(DATE '2019-12-20', int(id)) AS click_day",
        "'u' AS user_id",
        "'a' AS ad_id",
        "id AS click_count",
    )
    store = KeyedStore(spark, tmp_path, [COUNTERS])
    store.seed(COUNTERS, counters_df)
    affected_df = store.snapshot().read(
        COUNTERS, build_pushdown_filter(counters_df.limit(1), "click_day")
    )
    assert "EqualTo(click_day,2019-12-20)" in plan_of(affected_df)


def test_pushdown_filter_stays_compact_and_matches_all_days(spark):
    days_df = spark.range(20_000).selectExpr(
        "date_add(DATE '0001-01-01', int(id * 99)) AS day"
    )
    predicate = build_pushdown_filter(days_df, "day")
    assert len(str(predicate)) < 5000 and days_df.where(predicate).count() == 20_000


def test_reads_only_counters_near_threshold(spark, tmp_path):
    def create_counters_df(num_users: int, count_expr: str) -> DataFrame:
        key_exprs = (
            "DATE '2019-12-20' AS click_day",
            "string(id) AS user_id",
            "'a' AS ad_id",
        )
        return spark.range(num_users).selectExpr(
            *key_exprs, f"bigint({count_expr}) AS click_count"
        )

    store = KeyedStore(spark, tmp_path, [COUNTERS])
    for count_expr in ("2", "2", "CASE id WHEN 7 THEN 95 WHEN 8 THEN 50 ELSE 1 END"):
        with store.commit() as commit:
            commit.write(COUNTERS, create_counters_df(5000, count_expr))
    with store.commit() as commit:
        near_threshold_df = read_counters_near_threshold(
            commit, create_counters_df(1000, "1").drop("click_count"), 100
        )
        assert rows(near_threshold_df.select("user_id", "click_count")) == [("7", 99)]
