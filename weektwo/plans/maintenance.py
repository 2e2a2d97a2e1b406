"""Single-step maintenance operations on the report table."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import functions as F

from weektwo.operators.installs import select_cohort
from weektwo.operators.joins import prefilter_by_users
from weektwo.operators.report import build_report, read_facts, build_report_from_facts
from weektwo.operators.scoring import Models, with_predictions
from weektwo.plans.labels import building
from weektwo.schemas import COHORT_KEY, EDITION_KEY
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialized
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

logger = logging.getLogger(__name__)


def rebuild_cohorts(
    tables: GameTables,
    report: ReportTable,
    scope: CohortScope,
    today: date,
    windows: Windows = Windows(),
) -> None:
    """Overwrite the cohorts in scope with rebuilt, unscored rows. A failed build has no effect."""
    with building(report, scope, today, windows):
        report.replace_cohorts(scope, build_report(tables, scope, windows))


def append_missing_cohorts(
    tables: GameTables, report: ReportTable, today: date, windows: Windows = Windows()
) -> Counter[tuple[str, str]]:
    """Backfill fully observed cohorts with no stored rows and return insert counts by edition.

    Only events within those cohorts' date windows are read.
    """
    scope = CohortScope(end=windows.last_predictable(today))
    stored_cohorts = report.cohorts(scope).select(COHORT_KEY).distinct()
    missing_installs = select_cohort(tables.installs(), scope).join(
        stored_cohorts, COHORT_KEY, "left_anti"
    )
    with materialized(missing_installs) as installs:
        date_ranges = scope.spans(
            map(date.fromisoformat, report.partitions_of(installs))
        )
        date_filters = (
            date_range.holds("event_date", windows.both.last)
            for date_range in date_ranges
        )
        facts = read_facts(tables, scope, windows).filter(
            reduce(or_, date_filters, F.lit(False))
        )
        report_df = build_report_from_facts(
            prefilter_by_users(facts, installs), installs, windows
        )
        # Preserve the build metadata of older cohorts that are already stored.
        immature_build = building(
            report, _immature_cohort_scope(today, windows), today, windows
        )
        with materialized(report_df) as new_df, immature_build:
            insert_counts = Counter(
                {
                    row[:2]: row[2]
                    for row in new_df.groupBy(EDITION_KEY).count().collect()
                }
            )
            logger.info(
                "Inserted %d rows into %s",
                report.append(new_df).n_rows,
                report.folder.path,
            )
    return insert_counts


def score_stored_rows(
    report: ReportTable, models: Models, scope: CohortScope = CohortScope()
) -> None:
    """Write the latest models' predicted class to every scorable row in scope."""
    report.rewrite(
        report.partitions_in(scope), lambda df: with_predictions(df, models, scope)
    )


def rebuild_and_score(
    tables: GameTables,
    report: ReportTable,
    models: Models,
    scope: CohortScope,
    today: date,
    windows: Windows = Windows(),
) -> None:
    """Overwrite the cohorts in scope with rebuilt rows scored by the latest models.

    Rows and predictions are stored in the same write, so readers never see them unscored.
    """
    scored_df = with_predictions(build_report(tables, scope, windows), models)
    with building(report, scope, today, windows):
        report.replace_cohorts(scope, scored_df)


def refresh_immature_cohorts(
    tables: GameTables,
    report: ReportTable,
    models: Models,
    today: date,
    windows: Windows = Windows(),
) -> CohortScope:
    """Rebuild and score cohorts ready for prediction but not evaluation, and return their scope."""
    scope = _immature_cohort_scope(today, windows)
    rebuild_and_score(tables, report, models, scope, today, windows)
    return scope


def _immature_cohort_scope(today: date, windows: Windows) -> CohortScope:
    start = windows.last_evaluable(today) + timedelta(1)
    return CohortScope(start=start, end=windows.last_predictable(today))
