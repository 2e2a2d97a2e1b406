"""Tests that report table writes affect only their target scope and recover from interruptions."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.made_up import EDGE_CASE_TEXTS, create_report_df, report_row
from tests.stops import stopping
from weektwo.schemas import PREDICTION_COLUMN, SchemaError
from weektwo.settings import CohortScope
from weektwo.sources import partitioned
from weektwo.sources.folders import materialized, make_scratch_path
from weektwo.sources.partitioned import PartitionedTable
from weektwo.sources.report_table import ReportTable

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)
COHORT = CohortScope("word", "En", DAY, DAY)
STALE_ROWS = [report_row(1), report_row(2, platform="web")]
OTHER_COHORT_ROWS = [
    report_row(1, NEXT_DAY, retention_predict=0),
    report_row(3, app_name=""),
    report_row(4, puzzle_language="en"),
    report_row(4, puzzle_language="en"),
]
FRESH_ROWS = [report_row(9, load_days=5)]


@pytest.fixture(
    params=[None, NEXT_DAY, date.min], ids=["by-date", "mixed", "by-edition"]
)
def table(request, spark, tmp_path):
    table = ReportTable(
        spark, str(tmp_path / "report"), editions_apart_from=request.param
    )
    assert table.append(create_report_df(spark, STALE_ROWS + OTHER_COHORT_ROWS)) == (
        6,
        {str(DAY), str(NEXT_DAY)},
    )
    return table


def assert_table_rows(table, expected_rows):
    assert_same_rows(
        tuples(table.read()), tuples(create_report_df(table.spark, expected_rows))
    )


def get_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.folder.path).rglob("*.*")
    }


def test_replacing_one_edition_does_not_rewrite_other_partitions(spark, tmp_path):
    apps = [
        *EDGE_CASE_TEXTS,
        "word",
        "Word",
        "word ",
        "../word",
        "a=b/c",
        "all",
        "x" * 400,
    ]
    table = ReportTable(spark, str(tmp_path / "report"))
    table.append(create_report_df(spark, [report_row(1, app_name=app) for app in apps]))
    updated_apps = ["word", "", "𝒜", "../word", "x" * 400]
    for app in updated_apps:
        scope, mtimes_before = CohortScope(app, "En", DAY, DAY), get_file_mtimes(table)
        table.replace_cohorts(
            scope, create_report_df(spark, [report_row(2, app_name=app)])
        )
        assert (
            len(
                {
                    path.parent
                    for path, _ in mtimes_before.items()
                    ^ get_file_mtimes(table).items()
                }
            )
            == 1
        )
        assert len(table.cohorts(scope).inputFiles()) == 1
    assert_table_rows(
        table, [report_row(1 + (app in updated_apps), app_name=app) for app in apps]
    )


def test_replace_cohorts_is_idempotent_and_preserves_other_cohorts(spark, table):
    other_partition = Path(table.folder.path, f"install_date={NEXT_DAY}")
    files_before = set(other_partition.iterdir())
    for _ in range(2):
        table.replace_cohorts(COHORT, create_report_df(spark, FRESH_ROWS))
        assert_table_rows(table, OTHER_COHORT_ROWS + FRESH_ROWS)
    assert set(other_partition.iterdir()) == files_before
    assert not list(Path(table.folder.path).glob("_staging/*"))
    assert spark.read.parquet(table.folder.path).count() == 5


@pytest.mark.parametrize("edition", [("word", "En"), (None, None)])
def test_empty_replacement_clears_date_partition(spark, table, edition):
    table.replace_cohorts(
        CohortScope(*edition, NEXT_DAY, NEXT_DAY), create_report_df(spark, [])
    )
    assert_table_rows(table, STALE_ROWS + OTHER_COHORT_ROWS[1:])


@pytest.mark.parametrize("scope", [COHORT, CohortScope(start=DAY, end=DAY)])
def test_failed_replacement_leaves_table_unchanged(spark, table, scope):
    partly_out_of_scope_df = create_report_df(
        spark, [*FRESH_ROWS, report_row(7, NEXT_DAY)]
    ).distinct()
    with pytest.raises(Exception, match="lies outside"):
        table.replace_cohorts(scope, partly_out_of_scope_df)
    assert_table_rows(
        ReportTable(spark, table.folder.path), STALE_ROWS + OTHER_COHORT_ROWS
    )


@pytest.mark.parametrize("new_process", [True, False])
def test_next_write_recovers_interrupted_overwrite(spark, table, new_process):
    [stale_file] = table.cohorts(COHORT).inputFiles()
    with stopping(PartitionedTable, "_overwrite"):
        table.change_cohorts(COHORT, lambda _: create_report_df(spark, FRESH_ROWS))
    # Simulate a worst-case crash: the old partition is deleted but the new one is not yet in place.
    shutil.rmtree(Path(stale_file.removeprefix("file://")).parent)
    reopened_table = ReportTable(spark, table.folder.path) if new_process else table
    mtimes_before = get_file_mtimes(table)
    assert_table_rows(reopened_table, OTHER_COHORT_ROWS + FRESH_ROWS)
    assert tuples(reopened_table.cohorts(COHORT)) == tuples(
        create_report_df(spark, FRESH_ROWS)
    )
    assert get_file_mtimes(table) == mtimes_before

    reopened_table.replace_cohorts(COHORT, create_report_df(spark, STALE_ROWS))
    assert_table_rows(
        ReportTable(spark, table.folder.path), OTHER_COHORT_ROWS + STALE_ROWS
    )


def test_write_predictions_updates_only_matching_install(spark, table):
    scored_df = create_report_df(spark, [STALE_ROWS[0], STALE_ROWS[0]]).withColumn(
        PREDICTION_COLUMN, F.lit(1)
    )
    table.write_predictions(CohortScope(), scored_df)
    assert_table_rows(
        table,
        [STALE_ROWS[0] | {"retention_predict": 1}, STALE_ROWS[1], *OTHER_COHORT_ROWS],
    )


def test_large_write_splits_skewed_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    rows = [report_row(user_id) for user_id in range(6000)] + OTHER_COHORT_ROWS
    table = ReportTable(session, str(tmp_path / "report"))
    table.append(create_report_df(session, rows))
    assert len(table.read([str(DAY)]).inputFiles()) > 1
    assert len(table.read([str(NEXT_DAY)]).inputFiles()) == 1
    assert_table_rows(table, rows)


def test_partition_is_compacted_only_after_append_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(partitioned, "_APPENDS_BEFORE_COMPACTION", 2)
    file_counts = []
    for _ in range(2):
        table.append(create_report_df(spark, OTHER_COHORT_ROWS[:1]))
        table.compact([str(NEXT_DAY)], lambda df: df.distinct())
        file_counts.append(len(table.read([str(NEXT_DAY)]).inputFiles()))
    assert file_counts == [2, 1]
    assert_table_rows(table, STALE_ROWS + OTHER_COHORT_ROWS)


def test_append_rejects_schema_mismatch_and_ignores_empty_input(spark, table):
    with pytest.raises(SchemaError, match="load_days is double"):
        table.append(
            create_report_df(spark, FRESH_ROWS).withColumn("load_days", F.lit(1.5))
        )
    assert table.append(create_report_df(spark, [])) == (0, set())
    assert_table_rows(table, STALE_ROWS + OTHER_COHORT_ROWS)


def test_run_log_preserves_order_and_is_queryable(spark, table):
    log = table.log("example")
    assert log.last() is None
    for n in range(11):
        log.record({"n": n, "even": n % 2 == 0, "day": DAY})
    assert log.last() == {"n": 10, "even": True, "day": "2024-01-01"}
    assert [entry["n"] for entry in log.entries(even=False)] == [1, 3, 5, 7, 9]
    assert spark.read.json(log.folder.path).count() == 11


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert make_scratch_path(spark, "example").startswith(checkpoint_dir)
    with materialized(spark.range(3)) as df:
        scratch_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(checkpoint_dir) and df.count() == 3
    assert not scratch_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "example"
        )
