"""Tests for applying the ban rule to an archived ad click log."""

import pytest

from footfall.operators import bans
from footfall.operators.bans import BanRule
from footfall.plans.inputs import read_all
from footfall.sources.schemas import AD_LOG, BANNED_USERS
from tests import brute_force
from tests.support import DAY_MS, T0, create_df, make_log_line, make_messages, rows

HOUR_MS = 3_600_000
LATER_CLICK = (60, make_log_line(ad="other", at=T0 + 5 * DAY_MS))


def count_admitted(spark, arrivals, rule=bans.DEFAULT_RULE) -> int:
    messages_df = create_df(spark, AD_LOG, make_messages(arrivals))
    empty_bans_df = create_df(spark, BANNED_USERS, [])
    return (
        bans.apply_bans_to_log(messages_df, empty_bans_df, rule)
        .filter("admitted")
        .count()
    )


@pytest.mark.parametrize(
    ("arrivals", "admitted"),
    [
        pytest.param([(0, make_log_line())] * 99, 100, id="99 clicks do not ban"),
        pytest.param(
            [(0, make_log_line())] * 99 + [(5, make_log_line())],
            100,
            id="the 100th does",
        ),
        pytest.param(
            [(at, make_log_line()) for at in [0] * 99 + [5, 6, 7, 8, 9.999]],
            104,
            id="full batch",
        ),
        pytest.param(
            [(0, make_log_line(ad=ad)) for ad in "ab" * 60], 121, id="two ads"
        ),
        pytest.param(
            [(0, make_log_line(at=at)) for at in (T0 - 1, T0) * 60], 121, id="two days"
        ),
    ],
)
def test_admitted_click_count_with_default_rule(spark, arrivals, admitted):
    assert count_admitted(spark, [*arrivals, LATER_CLICK]) == admitted


def test_threshold_interval_and_time_zone_are_configurable(spark):
    arrivals = [
        (0, make_log_line(at=T0 - HOUR_MS)),
        (1, make_log_line(at=T0 + HOUR_MS)),
        LATER_CLICK,
    ]
    assert count_admitted(spark, arrivals, BanRule(2)) == 3
    assert count_admitted(spark, arrivals, BanRule(2, zone="Asia/Shanghai")) == 2
    assert count_admitted(spark, arrivals, BanRule(2, 120, "Asia/Shanghai")) == 3
    with pytest.raises(ValueError):
        BanRule(threshold=0)


@pytest.mark.parametrize("threshold", [1, 3, 100])
def test_apply_bans_to_log_matches_micro_batch_replay(spark, awkward_dir, threshold):
    messages_df, banned_df = read_all(spark, awkward_dir, AD_LOG, BANNED_USERS)
    expected = brute_force.replay(
        rows(messages_df), [u for (u,) in rows(banned_df)], threshold=threshold
    )
    result_df = bans.apply_bans_to_log(messages_df, banned_df, BanRule(threshold))
    assert rows(result_df.filter("admitted").select("message_id")) == sorted(
        (click.message_id,) for click in expected.admitted
    )
