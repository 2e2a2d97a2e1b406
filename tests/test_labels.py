"""Training never treats incomplete labels as churn, whichever job wrote the immature cohort."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import pytest

from tests.comparison import tuples
from tests.made_up import event, install, report_row, write_tables
from tests.stops import stopping
from weektwo import cli
from weektwo.plans import maintenance
from weektwo.plans.labels import IncompleteLabelsError, require_complete_labels
from weektwo.plans.late_arrivals import LateArrivalIngestor
from weektwo.queries.snapshot import Snapshot
from weektwo.settings import CohortScope
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import ReportTable
from weektwo.streaming.retrain_loop import RetrainLoop
from weektwo.streaming.runner import event_stream

DAY = date(2024, 3, 1)
YOUNG = DAY + timedelta(8)
MATURE = DAY + timedelta(15)
COHORT = CohortScope("word", "En", DAY, DAY)
TRAINING_ARGS = [
    f"--before={DAY + timedelta(1)}",
    *"--folds 2 --depths 1 --leaf-caps 2".split(),
]


class LateReturnScenario:
    """A 40-player cohort whose 20 higher-level players return on day 9, after the day 8 run."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.data = Snapshot(spark, str(folder / "data"))
        self.report = ReportTable(spark, str(folder / "report"))
        self.store = ModelStore(spark, str(folder / "models"))
        write_tables(
            folder / "data",
            player_install_date=[install(n, DAY) for n in range(40)],
            play_levels=[event(n, DAY, level=n // 20) for n in range(40)]
            + [event(99, YOUNG)],
            stored_report=[report_row(n, DAY) for n in range(40)],
        )

    def let_players_return(self):
        return_events = [event(n, DAY + timedelta(9)) for n in range(20, 40)]
        write_tables(self.folder / "data", play_levels=return_events)

    def run(self, command, path_names, *options, today=YOUNG):
        path_args = [f"--{name}={self.folder / name}" for name in path_names.split()]
        cli.main([command, *path_args, *options, f"--today={today}"])

    def loop(self):
        spark = self.data.spark
        path = str(self.folder / "loop")
        job = RetrainLoop(spark, path, self.data.installs, self.report, self.store, DAY)
        job.catch_up(event_stream(spark, str(self.folder / "data"), "play_levels"))


WRITERS = {
    "adopt": lambda s: s.run("adopt", "data report models"),
    "rebuild": lambda s: s.run(
        "rebuild", "data report", f"--start={DAY}", f"--end={DAY}"
    ),
    "backfill": lambda s: s.run("backfill", "data report", f"--start={DAY}"),
    "refresh": lambda s: s.run("refresh", "data report models", f"--start={DAY}"),
    "append": lambda s: maintenance.append_missing_cohorts(
        s.data.tables, s.report, YOUNG
    ),
    "young": lambda s: maintenance.refresh_immature_cohorts(
        s.data.tables, s.report, s.data.models(), YOUNG
    ),
    "arrivals": lambda s: LateArrivalIngestor(s.data.tables, s.report).build(
        datetime.combine(YOUNG, time()), s.data.models()
    ),
    "loop": LateReturnScenario.loop,
}


@pytest.mark.parametrize("writer", WRITERS)
def test_training_rejects_cohort_with_incomplete_labels(spark, tmp_path, writer):
    scenario = LateReturnScenario(spark, tmp_path)
    WRITERS[writer](scenario)
    for command, *edition_args in (
        ["retrain", "--app=word", "--language=En"],
        ["first-models"],
    ):
        with pytest.raises(SystemExit, match=f"labels were complete for {DAY}"):
            scenario.run(
                command, "report models", *edition_args, *TRAINING_ARGS, today=MATURE
            )
    assert scenario.store.catalog().isEmpty()


def test_training_backfills_labels_when_given_raw_tables(spark, tmp_path):
    scenario = LateReturnScenario(spark, tmp_path)
    WRITERS["adopt"](scenario)
    scenario.let_players_return()
    with pytest.raises(SystemExit, match="15 days old"):
        scenario.run(
            "first-models",
            "data report models",
            *TRAINING_ARGS,
            today=MATURE - timedelta(1),
        )
    scenario.run(
        "first-models",
        "data report models",
        *TRAINING_ARGS,
        "--test-share=0",
        today=MATURE,
    )
    leaves_df = scenario.store.models().forest.nodes.filter("left_no = -1")
    assert sorted(tuples(leaves_df.select("n_churned", "n_retained"))) == [
        (0, 20),
        (20, 0),
    ]


def test_interrupted_rebuild_does_not_mark_immature_labels_complete(spark, tmp_path):
    scenario = LateReturnScenario(spark, tmp_path)
    for today, after in ((YOUNG, True), (MATURE, False)):
        with stopping(scenario.report, "replace_cohorts", after=after):
            maintenance.rebuild_cohorts(
                scenario.data.tables, scenario.report, COHORT, today
            )
        with pytest.raises(IncompleteLabelsError):
            require_complete_labels(scenario.report, COHORT)
