"""Tests that the retrain loop makes the same decisions regardless of batching and loses no events."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.changing_game import DAYS, FAST_TRAINING, write_drifting_game, model_versions
from tests.comparison import assert_same_rows, tuples
from tests.made_up import event, write_tables
from tests.stops import stopping
from weektwo.operators.report import build_report
from weektwo.queries.snapshot import Snapshot
from weektwo.settings import CohortScope, Settings
from weektwo.sources.tables import GameTables
from weektwo.streaming.retrain_loop import RetrainLoop
from weektwo.streaming.runner import event_stream

TABLES = ("play_levels", "coin_gains")
SECOND_MATURES = datetime(2024, 4, 30, 6)
THIRD_MATURES = datetime(2024, 5, 1, 6)
# A return event for the first cohort that arrives two days after that cohort is evaluated.
LATE_RETURN = event(0, "2024-04-23", received_ts=THIRD_MATURES)


class RetrainScenario:
    def __init__(self, spark, folder, review_days=1):
        snapshot = Snapshot(spark, write_drifting_game(folder / "data"))
        self.spark, self.inbox = spark, folder / "inbox"
        self.plays = snapshot.tables.table("play_levels").toArrow().to_pylist()
        self.installs = snapshot.tables.installs().toArrow().to_pylist()
        self.report, self.store = snapshot.copies()
        job_args = (
            snapshot.installs,
            self.report,
            self.store,
            DAYS[0],
            Settings(training=FAST_TRAINING),
        )
        self.job = RetrainLoop(spark, str(folder / "job"), *job_args, review_days)
        self.builds = self.job._live.as_known = Mock(wraps=self.job._live.as_known)

    def deliver(self, **tables):
        write_tables(self.inbox, player_install_date=self.installs, **tables)
        return self

    def stream(self, files_per_batch=None):
        return event_stream(
            self.spark, str(self.inbox), *TABLES, files_per_batch=files_per_batch
        )

    def catch_up(self, files_per_batch=None):
        self.job.catch_up(self.stream(files_per_batch))
        return self

    def decisions(self):
        columns = ["install_date", "model_version", "score", "retrained_version"]
        return sorted(tuples(self.job.decisions().select(columns)))


def in_one_batch(game):
    return game.deliver(play_levels=game.plays, coin_gains=[LATE_RETURN]).catch_up()


def with_a_small_table_far_ahead(game):
    game.deliver(play_levels=game.plays[::2], coin_gains=[LATE_RETURN])
    return game.deliver(play_levels=game.plays[1::2]).catch_up(files_per_batch=1)


def day_by_day_with_a_stop(game):
    with stopping(game.store, "publish", after=True):
        game.deliver(play_levels=[*game.plays, event(999, SECOND_MATURES)]).catch_up()
    return game.deliver(coin_gains=[LATE_RETURN]).catch_up()


DELIVERY_SCENARIOS = [
    in_one_batch,
    with_a_small_table_far_ahead,
    day_by_day_with_a_stop,
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    def run_scenario(delivery, review_days, folder):
        return delivery(RetrainScenario(spark, folder, review_days))

    cases = [(delivery, 1) for delivery in DELIVERY_SCENARIOS] + [(in_one_batch, 2)]
    with ThreadPoolExecutor(len(cases)) as pool:
        return {
            case: pool.submit(run_scenario, *case, tmp_path_factory.mktemp("loop"))
            for case in cases
        }


@pytest.mark.parametrize("delivery", DELIVERY_SCENARIOS)
def test_failed_gate_retrains_once_and_next_evaluation_uses_new_model(
    finished, delivery
):
    scenario = finished[delivery, 1].result()
    assert scenario.decisions() == [
        (DAYS[0], 3, 1, None),
        (DAYS[1], 3, 0, 4),
        (DAYS[2], 4, 1, None),
    ]
    assert model_versions(scenario.store) == [3, 4]


@pytest.mark.parametrize("delivery", DELIVERY_SCENARIOS)
def test_stored_report_includes_events_arriving_after_evaluation(
    spark, finished, delivery
):
    scenario = finished[delivery, 1].result()
    mature_scope = CohortScope(start=DAYS[0], end=DAYS[-2])
    stored_df = scenario.report.cohorts(mature_scope)
    expected_df = build_report(
        GameTables.from_parquet(spark, str(scenario.inbox)), mature_scope
    )
    assert_same_rows(
        *(tuples(df.drop("retention_predict")) for df in (stored_df, expected_df))
    )
    misclassified_df = stored_df.filter(
        "NOT retention_predict <=> int(retention_ts IS NOT NULL)"
    )
    assert tuples(misclassified_df.select("user_id", "retention_ts")) == [
        (0, LATE_RETURN["ts"])
    ]


def test_backlog_is_built_once_for_all_evaluations_and_once_per_retraining(finished):
    build_calls = finished[in_one_batch, 1].result().builds.call_args_list
    eval_scope = CohortScope(start=DAYS[0], end=DAYS[2])
    train_scope = CohortScope(start=DAYS[0], end=DAYS[1])
    assert [call.args[0] for call in build_calls] == [eval_scope, train_scope]


def test_failures_in_same_review_interval_trigger_one_retraining(finished):
    scenario = finished[in_one_batch, 2].result()
    assert scenario.decisions() == [
        (DAYS[0], 3, 1, None),
        (DAYS[1], 3, 0, 4),
        (DAYS[2], 3, 0, 4),
    ]
    with pytest.raises(ValueError, match="only to catch up"):
        scenario.job.start(scenario.stream(files_per_batch=1), every="1 hour")
