"""Prevent incomplete labels in immature cohorts from being treated as churn during training.

A cohort built before its outcome window ends is missing later returns. Every job that writes
cohorts therefore records its as-of date, and no model is trained on an immature build.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.operators.report import build_report
from weektwo.schemas import INSTALL_KEY
from weektwo.settings import CohortMode, CohortScope, Windows
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

logger = logging.getLogger(__name__)


class IncompleteLabelsError(ValueError):
    """The training data contains cohorts that were written before their labels were complete."""


@contextmanager
def building(
    report: ReportTable, scope: CohortScope, today: date, windows: Windows = Windows()
) -> Iterator[None]:
    """Record in the build log that the `with` block writes the cohorts in scope as of `today`.

    Immature cohorts are logged before the block and mature ones only after it, so an interruption
    at any point causes at worst an unnecessary rebuild.
    """
    log = report.log(f"builds/{today}")
    first_immature_date = max(
        scope.start or date.min, windows.last_evaluable(today) + timedelta(1)
    )
    if first_immature_date <= (scope.end or date.max):
        log.record(asdict(replace(scope, start=first_immature_date)))
    yield
    if first_immature_date != scope.start:
        log.record(asdict(scope))


def find_immature_builds(
    report: ReportTable, scope: CohortScope, windows: Windows
) -> dict[date, date]:
    """Map one edition's install dates last built with incomplete labels to their build dates."""
    build_dates = map(date.fromisoformat, report.log("builds").folder.names())
    last_built = {}
    for as_of in (day for day in build_dates if day >= scope.start):
        for build in report.log(f"builds/{as_of}").entries():
            if build["app"] in (None, scope.app) and build["language"] in (
                None,
                scope.language,
            ):
                start, end = build["start"] or "", build["end"] or str(as_of)
                last_built |= {
                    day: as_of for day in scope.dates() if start <= str(day) <= end
                }
    return {
        day: built_on
        for day, built_on in last_built.items()
        if windows.mode(day, built_on) != CohortMode.EVALUATE
    }


def find_incomplete_label_dates(
    report: ReportTable, scope: CohortScope, today: date, windows: Windows = Windows()
) -> list[date]:
    """Return one edition's install dates last built before `today` with incomplete labels."""
    return sorted(
        day
        for day, built_on in find_immature_builds(report, scope, windows).items()
        if built_on < today
    )


def complete_labels(
    tables: GameTables,
    report: ReportTable,
    scope: CohortScope,
    today: date,
    windows: Windows = Windows(),
) -> None:
    """Rebuild one edition's cohorts that have incomplete labels, preserving existing predictions."""
    for batch in scope.spans(
        find_incomplete_label_dates(report, scope, today, windows)
    ):
        with building(report, batch, today, windows):
            _replace_preserving_predictions(
                report, batch, build_report(tables, batch, windows)
            )
        logger.info("Brought the labels of %s up to date", batch)


def require_complete_labels(
    report: ReportTable, scope: CohortScope, windows: Windows = Windows()
) -> None:
    """Raise `IncompleteLabelsError` if the edition has stored rows from an immature build."""
    immature_rows = report.read(
        set(map(str, find_immature_builds(report, scope, windows)))
    )
    if dates := sorted(report.partitions_of(immature_rows.filter(scope.holds()))):
        raise IncompleteLabelsError(
            f"{scope.app}/{scope.language} was stored before its labels were complete for"
            f" {', '.join(dates)}. Rebuild these dates from the raw tables once they are"
            f" {windows.evaluate_age} days old, or train on the cohorts before {dates[0]}."
        )


def _replace_preserving_predictions(
    report: ReportTable, scope: CohortScope, rebuilt: DataFrame
) -> None:
    def merge_predictions(stored: DataFrame) -> DataFrame:
        predictions = stored.groupBy(INSTALL_KEY).agg(
            F.min("retention_predict").alias("retention_predict")
        )
        return rebuilt.drop("retention_predict").join(predictions, INSTALL_KEY, "left")

    report.change_cohorts(scope, merge_predictions)
