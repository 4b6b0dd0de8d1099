"""Check that every catalog query with reference SQL returns exactly the same rows as that SQL."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import categories
from footfall.plans.catalog import QUERIES, get_query_sql
from tests.support import assert_matches_sql, rows

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_query_sql(name)]
QUERIES_WITH_FIXED_ROWS = [
    "action_quality_report",
    "blacklist_threshold_sweep",
    "page_flow_conversion",
    "warehouse_load_job",
]


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since on small data they mostly wait on Spark."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), get_query_sql(name), data_dir
        )

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [*QUERIES_WITH_FIXED_ROWS, "ad_click_rollup", "ad_stream_job"]
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), get_query_sql(name), empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_is_empty_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_category_report_job_returns_expected_rows_with_single_task_uuid(
    spark, data_dir
):
    report_df = categories.category_report_job(spark, data_dir)
    [(task_id,)] = rows(report_df.select("task_id").distinct())
    assert str(uuid.UUID(task_id)) == task_id
    assert_matches_sql(
        report_df.drop("task_id"), categories.CATEGORIES_WITH_SESSIONS_SQL, data_dir
    )


def test_assert_matches_sql_detects_missing_duplicate_row(spark, empty_dir):
    with pytest.raises(AssertionError, match="missing"):
        assert_matches_sql(spark.range(1), "SELECT unnest([0, 0]) AS id", empty_dir)
