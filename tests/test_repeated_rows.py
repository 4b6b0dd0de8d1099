"""Duplicate counting scales by adding tasks as the table grows, keeping task size bounded."""

import re

import pytest

from footfall.operators import quality, shuffles
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from tests.support import create_df, rows


@pytest.fixture
def actions(spark, monkeypatch):
    """Return enough rows for 30 tasks, with a third of the rows being duplicates."""
    monkeypatch.setattr(shuffles, "_ROWS_PER_TASK", 100)
    return create_df(
        spark, ACTIONS, [{"user_id": n % 2000, "city_id": n % 2} for n in range(3000)]
    )


def get_full_row_task_counts(df, capsys) -> list[int]:
    df.explain("formatted")
    matches = re.findall(
        r"hashpartitioning\(.*search_keyword.*, (\d+)\)", capsys.readouterr().out
    )
    return [int(task_count) for task_count in matches]


def test_quality_report_limits_rows_per_task(spark, actions, capsys):
    dimension_dfs = (
        create_df(spark, schema, []) for schema in (USERS, PRODUCTS, CITIES)
    )
    report_df = quality.count_rule_violations(actions, *dimension_dfs)
    assert get_full_row_task_counts(report_df, capsys) == [30]
    assert ("repeated_row", 1000, 3000) in rows(report_df)


def test_distinct_row_count_limits_rows_per_task(actions, capsys):
    counts_df = quality.count_total_and_distinct_rows(actions, "city_id")
    assert get_full_row_task_counts(counts_df, capsys) == [30]
    assert rows(counts_df) == [(0, 1500, 1000), (1, 1500, 1000)]
