"""A stream's first batch is shuffled once and stored the same way as later batches."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.made_up import event, install, write_tables
from weektwo.sources.partitioned import PartitionedTable
from weektwo.streaming.daily_activity import DailyActivity
from weektwo.streaming.ingest import EventIngest
from weektwo.streaming.runner import event_stream, make_install_reader

INVALID_EVENTS = [event(None, "2024-01-01"), event(1, "2024-01-01") | {"ts": None}]
SKEWED_EVENTS = [
    event(1, datetime(2024, 1, 1) + timedelta(seconds=n)) for n in range(3000)
]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the last write to each table, keyed by table name."""
    plans = {}
    original_observe = PartitionedTable._observe

    def capture_plan(table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans[table.folder.path.rpartition("/")[2]] = plan.splitlines()
        return original_observe(table, df)

    monkeypatch.setattr(PartitionedTable, "_observe", capture_plan)
    return plans


def find_shuffles(plan):
    return [line for line in plan if "- Exchange" in line]


def rows_per_file(table, partition):
    return [
        n
        for _, n in tuples(table.read({partition}).groupBy(F.input_file_name()).count())
    ]


def count_plays(spark, folder, plays):
    installs = [install(1), install(1), install(1, "2023-12-30"), install(None)]
    input_dir = write_tables(
        folder / "inbox", player_install_date=installs, play_levels=plays
    )
    job = DailyActivity(
        spark, str(folder / "job"), make_install_reader(spark, input_dir)
    )
    job.catch_up(event_stream(spark, input_dir, "play_levels"))
    return job


def test_plays_are_shuffled_once_and_skewed_account_is_distributed(
    spark, tmp_path, written_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = count_plays(session, tmp_path, SKEWED_EVENTS * 2)
    assert len(find_shuffles(written_plans["plays"])) == 1
    player_shuffles = [
        line for line in find_shuffles(written_plans["counts"]) if "user_id" in line
    ]
    assert len(player_shuffles) == 2
    row_counts = rows_per_file(job.plays, "2024-01-01")
    assert sum(row_counts) == 3000 and max(row_counts) < 900


def test_initial_load_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weektwo.session.TASK_INPUT_BYTES", 4000)
    job = count_plays(spark, tmp_path, SKEWED_EVENTS)
    assert (
        len(rows_per_file(job.plays, "2024-01-01"))
        > spark.sparkContext.defaultParallelism
    )


def test_initial_and_later_batches_handle_nulls_and_duplicates(spark, tmp_path):
    assert count_plays(spark, tmp_path, []).current().isEmpty()
    assert count_plays(spark, tmp_path, INVALID_EVENTS).current().isEmpty()
    play = event(1, "2024-01-01")
    first_batch = [
        play,
        play,
        play | {"received_ts": datetime(2024, 2, 1)},
        play | {"level": 0},
        *INVALID_EVENTS,
    ]
    key = (date(2024, 1, 1), "word", "ios")
    assert_same_rows(
        tuples(count_plays(spark, tmp_path, first_batch).current()), [(*key, 2, 1, 1)]
    )
    later_batch = [
        play,
        play | {"level": 1},
        play | {"level": 1},
        event(2, "2024-01-01"),
    ]
    assert_same_rows(
        tuples(count_plays(spark, tmp_path, later_batch).current()), [(*key, 4, 2, 1)]
    )


def ingest(spark, folder, plays):
    job = EventIngest(spark, str(folder / "job"))
    job.catch_up(event_stream(spark, write_tables(folder / "inbox", play_levels=plays)))
    return job


def test_events_are_shuffled_once_and_skewed_date_is_distributed(
    spark, tmp_path, written_plans
):
    job = ingest(spark, tmp_path, SKEWED_EVENTS * 2)
    assert [
        len(find_shuffles(written_plans[name])) for name in ("events", "quarantine")
    ] == [1, 0]
    row_counts = rows_per_file(job.events, "2024-01-01")
    assert sum(row_counts) == 3000 and max(row_counts) < 900


@pytest.mark.parametrize("measured_dates", [1, 1000])
def test_edge_cases_are_deduplicated_or_quarantined(
    spark, tmp_path, monkeypatch, measured_dates
):
    monkeypatch.setattr("weektwo.operators.date_ranges._LARGEST_DATES", measured_dates)
    assert ingest(spark, tmp_path, []).events.read().isEmpty()
    assert ingest(spark, tmp_path, INVALID_EVENTS).events.read().isEmpty()
    days = [date(1969, 12, 31), date(2024, 1, 1), date(2036, 2, 7)]
    expected = [(day, level) for day in days for level in (None, 0)]
    job = ingest(
        spark,
        tmp_path,
        [*(event(1, day, level=n) for day, n in expected), *INVALID_EVENTS] * 2,
    )
    assert_same_rows(tuples(job.events.read().select("event_date", "level")), expected)
    assert spark.read.parquet(job.events.folder.path).columns == job.events.schema.names
    verdict_counts_df = job.quarantine.read().groupBy("verdict").count()
    assert_same_rows(tuples(verdict_counts_df), [("null_player", 3), ("null_ts", 3)])
