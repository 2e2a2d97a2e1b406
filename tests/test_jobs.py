"""Multi-step jobs: their outcomes, and that an interruption at any step does not change results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.changing_game import (
    DAYS,
    LAST_STORED,
    FAST_TRAINING,
    write_drifting_game,
    model_versions,
)
from tests.comparison import assert_same_rows, tuples
from tests.made_up import event, install, write_tables
from tests.stops import stopping
from weektwo import cli
from weektwo.operators.scoring import score
from weektwo.plans import maintenance
from weektwo.plans.backfill import backfill
from weektwo.plans.exports import read_export
from weektwo.plans.labels import find_incomplete_label_dates
from weektwo.plans.refresh import RefreshJob
from weektwo.plans.retraining import Cohort, retrain, train_initial_models
from weektwo.queries.snapshot import TODAY, Snapshot
from weektwo.schemas import LABEL_COLUMN, PREDICTION_COLUMN, TABLE_SCHEMAS
from weektwo.settings import CohortScope, Settings
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

DATE_RANGE_SCOPE = CohortScope("word", "En", DAYS[0], DAYS[-1])


def refresh(snapshot, report, store, scope=DATE_RANGE_SCOPE):
    return RefreshJob(
        snapshot.tables, report, store, scope, TODAY, Settings(training=FAST_TRAINING)
    ).run()


def assert_range_was_refreshed(outcomes, report, store):
    assert [
        (o.mode, o.n_rows, o.score, o.retrained, o.model_version) for o in outcomes
    ] == [
        ("evaluate", 10, 1.0, False, 3),
        ("evaluate", 10, 0.0, True, 4),
        ("evaluate", 10, 1.0, False, 4),
        ("predict", 10, None, False, 4),
        *[("predict", 0, None, False, 4)] * 6,
        ("skip", 0, None, False, 4),
    ]
    assert (outcomes[1].score_after, outcomes[1].model_name) == (1.0, "2024-04-14(56)")
    metrics = outcomes[1].training
    assert (
        metrics["n_read"]
        == metrics["n_kept"]
        == metrics["n_train"] + metrics["n_test"]
        == 110
    )
    assert model_versions(store) == [3, 4]
    rows = report.read().collect()
    scored_rows = [row for row in rows if row.retention_predict is not None]
    assert (len(rows), len(scored_rows)) == (141, 40)
    assert all(
        row.retention_predict == (row.retention_ts is not None) for row in scored_rows
    )


def test_failed_evaluation_retrains_once_and_later_dates_use_new_model(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    report, store = snapshot.copies()
    outcomes = refresh(snapshot, report, store)
    assert refresh(snapshot, report, store) == outcomes
    assert_range_was_refreshed(outcomes, report, store)


def test_refresh_recovers_from_repeated_interruptions(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    report, store = snapshot.copies()
    with stopping(ModelStore, "publish", after=True):
        refresh(snapshot, report, store)
    with stopping(ReportTable, "replace_together"):
        refresh(snapshot, report, store)
    assert_range_was_refreshed(refresh(snapshot, report, store), report, store)


@pytest.mark.parametrize("history", [True, False])
def test_refresh_trains_initial_model_only_if_history_exists(spark, tmp_path, history):
    snapshot = Snapshot(
        spark, write_drifting_game(tmp_path / "data", history, model=False)
    )
    report = snapshot.report_copy()
    store = ModelStore(spark, str(tmp_path / "models"))
    cohort = CohortScope("word", "En", DAYS[1], DAYS[1])
    [outcome] = refresh(snapshot, report, store, cohort)
    assert (outcome.score, outcome.first_model_id, outcome.retrained) == (
        None,
        None,
        history,
    )
    assert model_versions(store) == [1] * history
    assert (
        report.cohorts(cohort).filter("retention_predict IS NOT NULL").count()
        == 10 * history
    )


def test_empty_cohort_is_cleared_without_retraining(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    report, store = snapshot.copies()
    [outcome] = refresh(
        snapshot, report, store, CohortScope("word", "En", LAST_STORED, LAST_STORED)
    )
    assert (outcome.n_rows, outcome.passed, outcome.retrained) == (0, None, False)
    assert model_versions(store) == [3] and report.read().count() == 1


def test_incomplete_labels_are_backfilled_before_retraining(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    report, store = snapshot.copies()
    first_cohort = CohortScope("word", "En", DAYS[0], DAYS[0])
    as_of_date = DAYS[0] + timedelta(8)
    first_plays_df = snapshot.tables.table("play_levels").filter("level IS NOT NULL")
    as_of_tables = GameTables(
        spark,
        lambda name: (
            first_plays_df if name == "play_levels" else snapshot.tables.table(name)
        ),
    )
    maintenance.refresh_immature_cohorts(
        as_of_tables, report, store.models(), as_of_date
    )
    agg_exprs = ["count(retention_ts)", "sum(retention_predict)"]
    assert tuples(report.cohorts(first_cohort).selectExpr(agg_exprs)) == [(0, 5)]
    assert find_incomplete_label_dates(report, first_cohort, TODAY) == [DAYS[0]]

    [outcome] = refresh(
        snapshot, report, store, CohortScope("word", "En", DAYS[1], DAYS[1])
    )
    assert (
        outcome.retrained
        and find_incomplete_label_dates(report, first_cohort, TODAY) == []
    )
    assert tuples(report.cohorts(first_cohort).selectExpr(agg_exprs)) == [(5, 5)]


def test_partially_written_model_is_never_served(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    store = snapshot.store_copy()
    cohorts = [Cohort("word", "En", DAYS[0])]
    with stopping(store, "_append", after=True):
        retrain(snapshot.report(), store, cohorts, FAST_TRAINING)
    assert store.latest("word", "En").model_id == 1

    [(model, scores)] = retrain(
        snapshot.report(), store, cohorts, FAST_TRAINING
    ).published
    assert (model.model_id, model.model_version) == (3, 4) and store.latest(
        "word", "En"
    ) == model
    assert scores["n_train"] + scores["n_test"] == 100 and scores["all_test_score"] == 1
    assert (
        score(snapshot.report(), store.models())
        .filter(f"{LABEL_COLUMN} = {PREDICTION_COLUMN}")
        .count()
        == 100
    )


def test_initial_models_are_trained_only_for_editions_with_enough_history(
    spark, tmp_path
):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path, model=False))
    store = snapshot.store_copy()
    result = train_initial_models(snapshot.report(), store, TODAY, FAST_TRAINING)
    assert [(m.app_name, m.model_version) for m, _ in result.published] == [("word", 1)]
    assert result.too_little_history == [Cohort("other", "En", TODAY)]
    assert (
        train_initial_models(snapshot.report(), store, TODAY, FAST_TRAINING).published
        == []
    )


def test_append_missing_cohorts_is_idempotent(spark, tmp_path):
    snapshot = Snapshot(spark, write_drifting_game(tmp_path))
    report = snapshot.report_copy()
    inserted = [
        maintenance.append_missing_cohorts(snapshot.tables, report, TODAY)
        for _ in range(2)
    ]
    assert inserted == [{("word", "En"): 40}, {}]


def test_cli_commands_run_end_to_end(spark, tmp_path, capsys):
    data_arg = f"--data={write_drifting_game(tmp_path / 'data')}"
    report_arg = f"--report={tmp_path}/report"
    models_arg = f"--models={tmp_path}/models"
    start_arg = f"--start={DAYS[0]}"
    cli.main(["adopt", data_arg, report_arg, models_arg])
    cli.main(
        [
            "refresh",
            data_arg,
            report_arg,
            models_arg,
            start_arg,
            "--app=word",
            "--language=En",
        ]
    )
    assert "evaluate" in capsys.readouterr().out
    cli.main(["score", report_arg, models_arg])
    cli.main(["export", report_arg, f"--out={tmp_path}/export", "--app=word"])
    counts_df = (
        read_export(spark, f"{tmp_path}/export").groupBy("retention_predict").count()
    )
    assert_same_rows(tuples(counts_df), [(0, 55), (1, 55)])
    cli.main(["query", data_arg, "--name=latest_model"])
    assert "2023-12-01(56)" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="new or empty"):
        cli.main(["adopt", data_arg, report_arg, models_arg])


def test_daily_job_runs_for_every_edition_on_catalog_tables(spark, tmp_path, capsys):
    data_dir = write_drifting_game(tmp_path / "data")
    new_installs = [install(1, DAYS[1], app_name=app) for app in ("quiet", "new")]
    plays = [event(1, DAYS[1], app_name="new")]
    write_tables(tmp_path / "data", player_install_date=new_installs, play_levels=plays)
    for schema in ("facts", "raw", "reports"):
        spark.sql(f"CREATE SCHEMA {schema}")
    for table in TABLE_SCHEMAS:
        name = "facts.installs" if table == "player_install_date" else f"raw.{table}"
        spark.catalog.createTable(name, f"{data_dir}/{table}.parquet")
    table_args = ["--database=raw", "--table=player_install_date=facts.installs"]
    report_arg = "--report-table=reports.retention"
    models_arg = f"--models={tmp_path}/models"
    grid_args = "--folds 2 --depths 1 2 --leaf-caps 4 --min-split-permilles 5 --scoring f1".split()

    cli.main(
        [
            "adopt",
            *table_args,
            report_arg,
            models_arg,
            f"--report={tmp_path}/it's a report",
        ]
    )
    cli.main(
        [
            "refresh",
            *table_args,
            report_arg,
            models_arg,
            f"--start={DAYS[1]}",
            *grid_args,
        ]
    )
    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    for app, outcome in (
        ("new", "too_little_history"),
        ("quiet", "empty"),
        ("word", "retrained"),
    ):
        assert any(
            line.startswith(f"|{app}|En|{DAYS[1]}|evaluate|{outcome}|")
            for line in lines
        )
    stored_df = spark.table("reports.retention").filter(f"install_date = '{DAYS[1]}'")
    counts_df = stored_df.groupBy("app_name", "retention_predict").count()
    expected = [("new", None, 1), ("other", None, 1), ("word", 0, 5), ("word", 1, 5)]
    assert_same_rows(tuples(counts_df), expected)

    cli.main(
        [
            "tune",
            report_arg,
            "--app=word",
            "--language=En",
            f"--before={DAYS[2]}",
            *grid_args,
        ]
    )
    assert (
        "Best: --depths 1 --leaf-caps 4 --min-split-permilles 5"
        in capsys.readouterr().out
    )
    cli.main(["outline", report_arg, models_arg])
    assert capsys.readouterr().out.count("level_max <= 4.5") == 2


@pytest.mark.parametrize("start", ["2024-02-30", "14.04.2024", "yesterday"])
def test_malformed_dates_are_rejected(start, capsys):
    with pytest.raises(SystemExit):
        cli.main(["backfill", "--data=data", "--report=report", f"--start={start}"])
    assert "not a date of the form YYYY-MM-DD" in capsys.readouterr().err
