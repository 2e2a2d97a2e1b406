"""Data quality checks for the raw tables and the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weektwo.analytics import coin_ledger, event_audits, report_audits
from weektwo.plans import screening
from weektwo.queries.snapshot import MATURE_COHORTS, Snapshot
from weektwo.sources.folders import make_scratch_path


def eligible_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs eligible for a cohort and quarantine the rest with a rejection reason."""
    tables = Snapshot(spark, data_dir).tables
    return screening.validate_installs(
        tables, make_scratch_path(spark, "rejected-installs")
    )


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events the report uses or excludes, by reason, and quarantine invalid events."""
    tables = Snapshot(spark, data_dir).tables
    return screening.validate_events(tables, make_scratch_path(spark, "broken-events"))


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the stored rows that violate each validation rule."""
    report = Snapshot(spark, data_dir).report()
    return screening.validate_report(
        report, make_scratch_path(spark, "broken-report-rows")
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored report with a fresh build at the install level."""
    snapshot = Snapshot(spark, data_dir)
    return screening.reconcile_report(snapshot.tables, snapshot.report())


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate events per table and load date."""
    return event_audits.duplicate_event_audit(Snapshot(spark, data_dir).tables.events())


def late_event_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohorts that need reprocessing because events arrived after their evaluation."""
    snapshot = Snapshot(spark, data_dir)
    return event_audits.late_event_cohorts(
        snapshot.tables.events(), snapshot.installs()
    )


def coin_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with coin balance mismatches between consecutive events."""
    tables = Snapshot(spark, data_dir).tables
    return coin_ledger.find_balance_mismatches(
        tables.events(*coin_ledger.LEDGER_TABLES)
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delays, which indicate how long to wait before evaluating a cohort."""
    return event_audits.arrival_delays(Snapshot(spark, data_dir).events())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test accounts and bots that generate a disproportionate share of a table's events."""
    return event_audits.heavy_users(Snapshot(spark, data_dir).events())


def unfinished_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained players who would be labelled as churned if cohorts were built too early."""
    return report_audits.unfinished_label_audit(
        *Snapshot(spark, data_dir).activity(MATURE_COHORTS)
    )


def reinstall_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose activity after a reinstall counts as retention for an earlier install."""
    return report_audits.reinstall_overlaps(*Snapshot(spark, data_dir).activity())


def false_churn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players labelled as churned who returned in another app, platform or language."""
    snapshot = Snapshot(spark, data_dir)
    return report_audits.false_churn(
        snapshot.returns(), snapshot.installs(MATURE_COHORTS)
    )
