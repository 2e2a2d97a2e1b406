"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.comparison import tuples
from tests.made_up import generate_edge_case_tables, event, install, write_tables
from tests.stops import stopping
from weektwo.operators.events import broken_events
from weektwo.queries.snapshot import FIRST_DATE, TODAY, Snapshot
from weektwo.schemas import SchemaError
from weektwo.streaming.daily_activity import DailyActivity
from weektwo.streaming.ingest import EventIngest
from weektwo.streaming.lapse_alerts import LapseAlerts
from weektwo.streaming.live_gate import LiveQualityGate
from weektwo.streaming.live_report import LiveReport
from weektwo.streaming.play_sessions import PlaySessions
from weektwo.streaming.player_state import STATE_TABLES, PlayerState
from weektwo.streaming.runner import (
    event_stream,
    make_install_reader,
    read_table_stream,
)


def plays(spark, inbox):
    return event_stream(spark, inbox, "play_levels")


# Maps each query name to its (job factory, stream factory, result reader).
JOBS = {
    "stream_event_ingest": (
        lambda data, path: EventIngest(data.spark, path),
        event_stream,
        lambda job: job.events.read(),
    ),
    "retention_report": (
        lambda data, path: LiveReport(data.spark, path, data.installs),
        event_stream,
        lambda job: job.report.read(),
    ),
    "stream_player_state": (
        lambda data, path: PlayerState(data.spark, path),
        lambda spark, inbox: event_stream(spark, inbox, *STATE_TABLES),
        PlayerState.current,
    ),
    "stream_daily_activity": (
        lambda data, path: DailyActivity(data.spark, path, data.installs),
        plays,
        DailyActivity.current,
    ),
    "stream_play_sessions": (
        lambda data, path: PlaySessions(data.spark, path),
        plays,
        PlaySessions.current,
    ),
    "stream_lapse_alerts": (
        lambda data, path: LapseAlerts(data.spark, path, FIRST_DATE, lambda: TODAY),
        plays,
        lambda job: job.alerts.read(),
    ),
    "stream_score_and_gate": (
        lambda data, path: LiveQualityGate(data.spark, path, data.models()),
        lambda spark, inbox: read_table_stream(spark, inbox, "stored_report"),
        LiveQualityGate.current,
    ),
}


def deliver_shuffled(data, name, folder):
    """Feed the rows in three random batches. The second fails after processing and is replayed."""
    make_job, open_stream, _ = JOBS[name]
    rng = random.Random(3)
    tables = {
        table: rng.sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }
    for batch_index in range(3):
        inbox = write_tables(
            folder / "inbox",
            **{table: rows[batch_index::3] for table, rows in tables.items()},
        )
        if batch_index == 1:
            job = make_job(data, str(folder / "job"))
            with stopping(job, "absorb", after=True):
                job.catch_up(open_stream(data.spark, inbox))
        job = make_job(data, str(folder / "job"))
        job.catch_up(open_stream(data.spark, inbox))
    return job


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    snapshot = Snapshot(spark, awkward_dir)
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                deliver_shuffled, snapshot, name, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


def test_quarantine_and_prediction_rows_are_written_exactly_once(
    spark, finished, awkward_dir
):
    snapshot = Snapshot(spark, awkward_dir)
    quarantine = finished["stream_event_ingest"].result().quarantine
    assert quarantine.read().count() == broken_events(snapshot.events()).count() > 0
    predictions = finished["stream_score_and_gate"].result().predictions
    assert predictions.read().count() == snapshot.scored().count()


def make_batch_feeder(spark, job, folder):
    def feed_batch(*timestamps):
        if timestamps:
            write_tables(folder, play_levels=[event(1, ts) for ts in timestamps])
        job.catch_up(plays(spark, str(folder)))

    return feed_batch


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    job = PlaySessions(spark, str(tmp_path / "job"))
    feed_batch = make_batch_feeder(spark, job, tmp_path / "inbox")
    feed_batch("2024-03-01 23:20", "2024-03-02 00:20")
    assert job.current().count() == 2
    feed_batch("2024-03-01 23:50", "2024-03-02 00:20")
    assert tuples(job.current().select("session_start", "session_end", "n_plays")) == [
        (datetime(2024, 3, 1, 23, 20), datetime(2024, 3, 2, 0, 20), 3)
    ]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = PlayerState(spark, str(tmp_path / "job"))
    query = job.start(
        plays(spark, write_tables(tmp_path / "inbox")), every="100 milliseconds"
    )
    try:
        for ts, coins in (("2024-03-02", 20), ("2024-03-01", 99), ("2024-03-03", None)):
            write_tables(
                tmp_path / "inbox", play_levels=[event(1, ts, coin_after=coins)]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    state_df = job.current().selectExpr("day(first_ts)", "day(last_ts)", "coin_after")
    assert tuples(state_df) == [(1, 3, 20)]


def test_lapse_alert_fires_without_new_events_then_is_updated_and_retracted(
    spark, tmp_path
):
    today = date(2024, 3, 8)
    job = LapseAlerts(spark, str(tmp_path / "job"), FIRST_DATE, lambda: today)
    feed_batch = make_batch_feeder(spark, job, tmp_path / "inbox")

    def read_alerts():
        return tuples(
            job.alerts.read().selectExpr("day(alert_date)", "day(return_date)")
        )

    feed_batch("2024-03-01 12:00")
    assert read_alerts() == []
    today = date(2024, 3, 9)
    feed_batch()
    assert read_alerts() == [(9, None)]
    today = date(2024, 3, 12)
    feed_batch("2024-03-11 12:00")
    assert read_alerts() == [(9, 11)]
    feed_batch("2024-03-05 12:00")
    assert read_alerts() == []


def track_partition_reads(table, monkeypatch):
    scanned_partitions = set()
    original_read = table.read

    def read_and_track(partitions=None):
        scanned_partitions.update(
            table.partitions() if partitions is None else partitions
        )
        return original_read(partitions)

    monkeypatch.setattr(table, "read", read_and_track)
    return scanned_partitions


def test_late_event_scans_only_nearby_session_and_alert_partitions(
    spark, tmp_path, monkeypatch
):
    sessions_job = PlaySessions(spark, str(tmp_path / "sessions"))
    alerts_job = LapseAlerts(spark, str(tmp_path / "alerts"), FIRST_DATE, lambda: TODAY)
    for job, table in (
        (sessions_job, sessions_job.sessions),
        (alerts_job, alerts_job.alerts),
    ):
        feed_batch = make_batch_feeder(spark, job, tmp_path / f"inbox-{table.column}")
        feed_batch("2024-03-01", "2024-03-20", "2024-04-10")
        scanned_partitions = track_partition_reads(table, monkeypatch)
        feed_batch("2024-03-21")
        assert "2024-03-20" in scanned_partitions and not scanned_partitions & {
            "2024-03-01",
            "2024-04-10",
        }


def test_new_event_extends_multi_day_session(spark, tmp_path):
    job = PlaySessions(spark, str(tmp_path / "job"))
    feed_batch = make_batch_feeder(spark, job, tmp_path / "inbox")
    *earlier_timestamps, last_ts = (
        datetime(2024, 3, 1) + timedelta(minutes=30 * n) for n in range(300)
    )
    feed_batch(*earlier_timestamps)
    feed_batch(last_ts)
    assert tuples(job.current().select("session_end", "n_plays")) == [(last_ts, 300)]


def test_events_join_late_arriving_install_and_replay_does_not_duplicate_facts(
    spark, tmp_path
):
    initial_events = [event(1, "2024-01-01", level=3), event(2, "2024-01-02", level=4)]
    inbox = write_tables(
        tmp_path / "inbox", player_install_date=[install(1)], play_levels=initial_events
    )
    job = LiveReport(spark, str(tmp_path / "job"), make_install_reader(spark, inbox))
    with stopping(job, "absorb", after=True):
        job.catch_up(plays(spark, inbox))
    job.catch_up(plays(spark, inbox))
    assert (job.facts.read().count(), job.report.read().count()) == (2, 1)

    next_batch = dict(
        player_install_date=[install(2, "2024-01-02")],
        play_levels=[event(9, "2024-02-01")],
    )
    job.catch_up(plays(spark, write_tables(tmp_path / "inbox", **next_batch)))
    assert sorted(tuples(job.report.read().select("user_id", "level_max"))) == [
        (1, 3),
        (2, 4),
    ]


def test_stream_rejects_files_with_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "play_levels.parquet"))
    with pytest.raises(SchemaError, match="column ts is missing"):
        plays(spark, str(tmp_path))
