"""The initial build and the following late-arrival upsert can share one scan of the events."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

import pytest

from tests.comparison import assert_same_rows, tuples
from tests.made_up import event, install, write_tables
from weektwo.plans.late_arrivals import LateArrivalIngestor
from weektwo.queries import jobs
from weektwo.queries.snapshot import Snapshot

BUILT, LATER, LATEST = (datetime(2024, 1, day, 12) for day in (3, 5, 7))


@pytest.fixture(scope="module")
def game(spark, tmp_path_factory):
    challenge = event(1, "2024-01-02", challenge_date=BUILT.date())
    plays = [
        event(2, "2024-01-02", level=1),
        event(2, "2024-01-02", level=2, received_ts=LATER),
        event(2, "2024-01-02", level=3, received_ts=LATEST),
        event(3, "2024-01-02", received_ts=BUILT),
        event(3, "2024-01-02", level=4, received_ts=None),
        event(None, "2024-01-08", level=9),
        event(1, "2024-01-08", level=9) | {"ts": None},
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("late"),
        player_install_date=[install(user_id) for user_id in (1, 2, 3, 3, None)],
        play_levels=plays * 2,
        challenge_play_levels=[
            challenge,
            challenge,
            challenge | {"received_ts": LATER},
        ],
    )
    return Snapshot(spark, data_dir)


@pytest.mark.parametrize(
    ("shared", "until", "levels"),
    [(False, None, (3, 4)), (True, None, (3, 4)), (True, LATEST, (2, None))],
)
def test_shared_scan_preserves_results_for_nulls_duplicates_and_bounds(
    game, shared, until, levels
):
    report = game.empty_report()
    ingestor = LateArrivalIngestor(game.tables, report)
    with ingestor.scanning_once(BUILT) if shared else nullcontext():
        ingestor.build(BUILT, game.models())
        changes_df = ingestor.take_in(until)
    assert_same_rows(
        tuples(changes_df.select("user_id", "action")),
        [(2, "updated"), (3, "inserted")],
    )
    stored_df = report.read().select("user_id", "level_max", "challenge_games")
    assert_same_rows(
        tuples(stored_df), [(1, None, 1), (2, levels[0], 0), (3, levels[1], 0)]
    )
    assert report.log("arrivals").last()["until"] == LATEST.isoformat()
    assert ingestor.take_in(until).isEmpty()


def test_empty_tables_produce_empty_report(spark, tmp_path):
    assert jobs.report_late_upsert(spark, write_tables(tmp_path)).isEmpty()
