"""Validate tables, writing invalid rows and their rejection reasons to a new quarantine path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.analytics.event_audits import count_events_by_status
from weektwo.analytics.report_audits import reconcile, rule_counts, rule_violations
from weektwo.operators.events import broken_events, normalize_events
from weektwo.operators.installs import (
    is_eligible,
    merge_installs,
    rejected_installs,
    select_cohort,
)
from weektwo.operators.report import build_report
from weektwo.schemas import REPORT_SCHEMA, conform_to_schema
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialize, write_and_read
from weektwo.sources.tables import GameTables


def validate_installs(tables: GameTables, quarantine_path: str) -> DataFrame:
    """Quarantine ineligible install records and return the eligible installs."""
    rejected_installs(tables.installs()).write.parquet(quarantine_path)
    return merge_installs(tables.installs())


def validate_events(
    tables: GameTables, quarantine_path: str, windows: Windows = Windows()
) -> DataFrame:
    """Quarantine events missing a player ID or timestamp, and count rows by table and status."""
    events = normalize_events(tables.events())
    broken_events(events).hint("rebalance").write.parquet(quarantine_path)
    return count_events_by_status(events, select_cohort(tables.installs()), windows)


def validate_report(
    report: DataFrame, quarantine_path: str, windows: Windows = Windows()
) -> DataFrame:
    """Quarantine report rows that violate validation rules, and count them by edition and rule."""
    report = conform_to_schema(report, REPORT_SCHEMA, "report")
    return rule_counts(
        report, write_and_read(rule_violations(report, windows), quarantine_path)
    )


def reconcile_report(
    tables: GameTables, stored_df: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compare the stored report with a fresh build on their shared install dates.

    Only the range of dates that have both stored rows and installs is rebuilt.
    """
    shared_dates = _distinct_install_dates(stored_df).intersect(
        _distinct_install_dates(tables.installs().filter(is_eligible()))
    )
    [(start, end)] = shared_dates.selectExpr(
        "min(install_date)", "max(install_date)"
    ).collect()
    if start is None:
        return reconcile(stored_df.filter("false"), stored_df.filter("false"))
    scope = CohortScope(start=start, end=end)
    rebuilt_df = materialize(build_report(tables, scope, windows), "fresh-report")
    stored_df = stored_df.filter(scope.holds())
    return reconcile(
        _filter_to_shared_dates(stored_df, rebuilt_df),
        _filter_to_shared_dates(rebuilt_df, stored_df),
    )


def _distinct_install_dates(df: DataFrame) -> DataFrame:
    return df.select("install_date").distinct()


def _filter_to_shared_dates(df: DataFrame, other_df: DataFrame) -> DataFrame:
    # Safe to broadcast: there is at most one row per calendar date.
    return df.join(
        F.broadcast(_distinct_install_dates(other_df)), "install_date", "left_semi"
    )
