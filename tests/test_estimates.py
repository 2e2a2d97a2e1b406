"""Tests that approximate aggregates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import brute_force
from weektwo.queries import audits, engagement, training
from weektwo.queries.snapshot import FIRST_DATE, YESTERDAY
from weektwo.queries.sql import expected_sql
from weektwo.schemas import EVENT_SCHEMAS, PLAYER_KEY


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(
    sorted_values: list[int], quantile: float, estimate: int, error: float
) -> None:
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + error) * len(sorted_values) + 1
    assert upper_rank >= (quantile - error) * len(sorted_values) - 1


def test_approx_active_players_within_error_bounds(spark, data_dir):
    active_players = defaultdict(set)
    for row in brute_force.query(data_dir, expected_sql("return_events")):
        if FIRST_DATE <= row["ts"].date() <= YESTERDAY:
            active_players[row["app_name"], row["ts"].date()].add(
                tuple(map(row.get, PLAYER_KEY))
            )
    estimates = engagement.approx_active_players(spark, data_dir).collect()
    assert len(estimates) == len({app for app, _ in active_players}) * 61 * 3
    for app, end_date, window_days, estimate in estimates:
        daily_players = (
            active_players[app, end_date - timedelta(n)] for n in range(window_days)
        )
        exact_count = len(set().union(*daily_players))
        assert estimate == pytest.approx(exact_count, rel=0.03, abs=min(exact_count, 1))


def test_approx_arrival_delay_within_error_bounds(spark, data_dir):
    delays = {
        source: sorted(
            (row["received_ts"] - row["ts"]) // timedelta(seconds=1)
            for row in brute_force.query(
                data_dir, f"FROM {source} WHERE ts IS NOT NULL"
            )
        )
        for source in EVENT_SCHEMAS
    }
    estimates = audits.approx_arrival_delay(spark, data_dir).collect()
    assert len(estimates) == 7 * 5
    for source, permille, n_rows, estimate in estimates:
        assert n_rows == len(delays[source])
        assert_quantile(delays[source], permille / 1000, estimate, error=0.0002)
