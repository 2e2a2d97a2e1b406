"""Player engagement and retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weektwo.analytics import audience, cohorts, first_week
from weektwo.operators import event_log, installs, report
from weektwo.operators.inputs import add_presence_flags
from weektwo.queries.snapshot import (
    FIRST_DATE,
    MATURE_COHORTS,
    TODAY,
    YESTERDAY,
    Snapshot,
)
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialize

WINDOW_LENGTHS = (1, 3, 7, 14)


def cohort_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cohort as too recent, ready for prediction or also ready for evaluation."""
    snapshot = Snapshot(spark, data_dir)
    return installs.cohort_maturity(snapshot.installs(), snapshot.report(), TODAY)


def observation_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unified, deduplicated event log of each new player's first week."""
    return event_log.build_observation_log(*Snapshot(spark, data_dir).activity())


def first_return_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each new player first returned, per event source."""
    return event_log.first_return_by_source(*Snapshot(spark, data_dir).activity())


def daily_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new player's features as of the end of each day in their first week."""
    return report.daily_feature_snapshots(*Snapshot(spark, data_dir).activity())


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate by days since install."""
    return cohorts.retention_curve(*Snapshot(spark, data_dir).activity(), TODAY)


def retention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored retention by app, language, platform, nation and month, with subtotals."""
    return cohorts.retention_cube(Snapshot(spark, data_dir).report())


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs at each stage from the raw table to the report."""
    snapshot = Snapshot(spark, data_dir)
    return cohorts.cohort_funnel(snapshot.returns(), snapshot.tables.installs())


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window lengths on installs old enough to be evaluated with all of them."""
    longest_windows = Windows(max(WINDOW_LENGTHS))
    activity = Snapshot(spark, data_dir).activity(
        CohortScope(end=longest_windows.last_evaluable(TODAY)), longest_windows
    )
    return cohorts.window_length_sweep(*activity, WINDOW_LENGTHS)


def lifetime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for new players, treating still-active players as censored."""
    return cohorts.lifetime_survival(*Snapshot(spark, data_dir).activity(), TODAY)


def level_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the levels at which new players churn."""
    return first_week.level_dropoff(*Snapshot(spark, data_dir).activity(MATURE_COHORTS))


def first_week_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new player's first-week session features and retention label."""
    return first_week.first_week_sessions(*Snapshot(spark, data_dir).activity())


def activity_mix_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by the mix of activity types in a player's first week."""
    return first_week.activity_mix_retention(
        *Snapshot(spark, data_dir).activity(MATURE_COHORTS)
    )


def first_week_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transitions between event types for retained and churned players."""
    snapshot = Snapshot(spark, data_dir)
    labelled_df = add_presence_flags(
        report.build_report(snapshot.tables, MATURE_COHORTS)
    )
    observation_log = event_log.build_observation_log(
        *snapshot.activity(MATURE_COHORTS)
    )
    return first_week.event_paths(observation_log, labelled_df)


def weekly_player_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned players per week."""
    return audience.weekly_player_flow(
        Snapshot(spark, data_dir).returns(), FIRST_DATE, YESTERDAY
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day active players from materialized daily sketches."""
    return_events = Snapshot(spark, data_dir).returns()
    sketches = audience.daily_player_sketches(return_events, FIRST_DATE, YESTERDAY)
    return audience.active_players(
        materialize(sketches, "player-sketches"), FIRST_DATE, YESTERDAY
    )
