"""Tests for the totals a commit writes to the serving store and the scans that compute them."""

import datetime
import re

import pytest

from footfall.streaming import outputs
from footfall.streaming.gate import COUNTERS, INHERITED_COUNTERS
from footfall.streaming.outputs import CITY_COUNTS
from tests.support import rows

DAY = datetime.date(2019, 12, 20)
DAY_KEY = "user_click_ad:2019-12-20"
CITY_KEY = "day_area_city_ad_count"
# The first two counters map to the same serving field. One user ID and the area are empty strings.
CHANGES = [
    (COUNTERS, [(DAY, "a_b", "c", 1), (DAY, "a", "b_c", 2), (DAY, "", "c", 4)]),
    (CITY_COUNTS, [(DAY, "", "Oslo", "c", 5)]),
]


class FakeServingStore:
    """Fake serving store that records the entries passed to `put`."""

    def put(self, entries):
        self.entries, self.rows = entries, rows(entries)


def run_serving_writer(spark, store_path, prior_changes, changes) -> FakeServingStore:
    store = outputs.open_ad_store(spark, store_path)
    serving_store = FakeServingStore()
    for table, records in prior_changes:
        with store.commit() as commit:
            commit.write(table, spark.createDataFrame(records, table.schema))
    with store.commit() as commit:
        for table, records in changes:
            commit.write(table, spark.createDataFrame(records, table.schema))
        outputs.make_serving_writer(serving_store)(None, commit)
    return serving_store


def test_initial_counts_are_scanned_once_without_joins(spark, tmp_path, capsys):
    run_serving_writer(spark, tmp_path, [], CHANGES).entries.explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert len(set(re.findall(r"\) Scan parquet \nOutput .*", plan))) == len(CHANGES)


@pytest.mark.parametrize(
    ("earlier", "shared_field", "city"),
    [
        ([], "3", "5"),
        ([(INHERITED_COUNTERS, [(DAY, "a_b_c", 10), (DAY, "idle_c", 9)])], "13", "5"),
        (
            [(CITY_COUNTS, [(DAY, "", "Oslo", "c", 10), (DAY, "", "Rome", "c", 9)])],
            "3",
            "15",
        ),
        ([(COUNTERS, [(DAY, "a", "b_c", 10), (DAY, "idle", "c", 9)])] * 2, "23", "5"),
    ],
)
def test_writes_totals_only_for_changed_entries(
    spark, tmp_path, earlier, shared_field, city
):
    assert run_serving_writer(spark, tmp_path, earlier, CHANGES).rows == [
        (CITY_KEY, "2019-12-20::Oslo:c", city),
        (DAY_KEY, "_c", "4"),
        (DAY_KEY, "a_b_c", shared_field),
    ]


@pytest.mark.parametrize("earlier", [[], CHANGES])
def test_commit_without_clicks_writes_no_entries(spark, tmp_path, earlier):
    assert (
        run_serving_writer(
            spark, tmp_path, earlier, [(COUNTERS, []), (CITY_COUNTS, [])]
        ).rows
        == []
    )
