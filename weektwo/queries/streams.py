"""Streaming jobs, each run until it has processed all available files in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weektwo.queries.snapshot import FIRST_DATE, TODAY, Snapshot
from weektwo.sources.folders import make_scratch_path
from weektwo.streaming.daily_activity import DailyActivity
from weektwo.streaming.ingest import EventIngest
from weektwo.streaming.lapse_alerts import LapseAlerts
from weektwo.streaming.live_gate import LiveQualityGate
from weektwo.streaming.live_report import LiveReport
from weektwo.streaming.play_sessions import PlaySessions
from weektwo.streaming.player_state import STATE_TABLES, PlayerState
from weektwo.streaming.retrain_loop import RetrainLoop
from weektwo.streaming.runner import (
    event_stream,
    make_install_reader,
    read_table_stream,
)

REVIEW_DAYS = 21


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the seven event streams into a single deduplicated activity table."""
    job = EventIngest(spark, make_scratch_path(spark, "ingest"))
    job.catch_up(event_stream(spark, data_dir))
    return job.events.read()


def stream_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the retention report incrementally as events arrive."""
    job = LiveReport(
        spark,
        make_scratch_path(spark, "live-report"),
        make_install_reader(spark, data_dir),
    )
    job.catch_up(event_stream(spark, data_dir))
    return job.report.read()


def stream_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per player with the last known balance and enjoyment response."""
    job = PlayerState(spark, make_scratch_path(spark, "player-state"))
    job.catch_up(event_stream(spark, data_dir, *STATE_TABLES))
    return job.current()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of plays, players and first-week players."""
    job = DailyActivity(
        spark,
        make_scratch_path(spark, "activity"),
        make_install_reader(spark, data_dir),
    )
    job.catch_up(event_stream(spark, data_dir, "play_levels"))
    return job.current()


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's play events."""
    job = PlaySessions(spark, make_scratch_path(spark, "sessions"))
    job.catch_up(event_stream(spark, data_dir, "play_levels"))
    return job.current()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a player is inactive for a week."""
    job = LapseAlerts(
        spark, make_scratch_path(spark, "lapses"), FIRST_DATE, today=lambda: TODAY
    )
    job.catch_up(event_stream(spark, data_dir, "play_levels"))
    return job.alerts.read()


def stream_score_and_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming report rows and update each cohort's quality gate result."""
    job = LiveQualityGate(
        spark, make_scratch_path(spark, "live-gate"), Snapshot(spark, data_dir).models()
    )
    job.catch_up(read_table_stream(spark, data_dir, "stored_report"))
    return job.current()


def stream_retrain_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full pipeline, with daily gate results and a model review every three weeks."""
    report, store = Snapshot(spark, data_dir).copies(by_edition=False)
    path = make_scratch_path(spark, "retrain-loop")
    install_reader = make_install_reader(spark, data_dir)
    job = RetrainLoop(
        spark, path, install_reader, report, store, FIRST_DATE, review_days=REVIEW_DAYS
    )
    job.catch_up(event_stream(spark, data_dir))
    return job.decisions()
