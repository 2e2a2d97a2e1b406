"""Resumable backfill of a long range of install dates, without scoring."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from weektwo.functions.columns import alias_columns
from weektwo.plans.maintenance import rebuild_cohorts
from weektwo.schemas import BIGINT, DATE, build_schema
from weektwo.session import create_small_df
from weektwo.settings import CohortScope, Windows
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

logger = logging.getLogger(__name__)


def backfill(
    tables: GameTables,
    report: ReportTable,
    start: date,
    today: date,
    windows: Windows = Windows(),
    *,
    app: str | None = None,
    language: str | None = None,
    dates_per_step: int = 28,
    run_name: str | None = None,
) -> DataFrame:
    """Rebuild every date from `start` to one window before `today` and return a summary per date.

    Dates are built in batches of `dates_per_step`. Adjacent cohorts read mostly the same events, so
    larger batches read less in total, while smaller ones lose less work if interrupted. Rerunning
    with the same `run_name`, which defaults to `today`, processes only the unfinished dates.
    """
    scope = CohortScope(app, language, start, today - timedelta(windows.days))
    log = report.log(f"backfill/{run_name or today}")
    run_params = {"app": app, "language": language, "window_days": windows.days}

    def read_checkpoints(step: str) -> dict[date, dict]:
        entries = log.entries(step=step, **run_params)
        return {date.fromisoformat(entry["install_date"]): entry for entry in entries}

    # Record row counts before overwriting anything, since a resumed run cannot recover them.
    counted = read_checkpoints("counted")
    if new_dates := [day for day in scope.dates() if day not in counted]:
        stored_counts = dict(
            report.cohorts(scope).groupBy("install_date").count().collect()
        )
        log.record(
            *(
                dict(
                    run_params,
                    step="counted",
                    install_date=d,
                    n_rows=stored_counts.get(d, 0),
                )
                for d in new_dates
            )
        )

    for batch in scope.spans(
        set(scope.dates()) - read_checkpoints("finished").keys(), dates_per_step
    ):
        rebuild_cohorts(tables, report, batch, today, windows)
        log.record(
            *(
                dict(run_params, step="finished", install_date=day)
                for day in batch.dates()
            )
        )
        logger.info("Rebuilt %s to %s", batch.start, batch.end)

    counted = read_checkpoints("counted")
    return _summarize_backfill(
        report, scope, {day: counted[day]["n_rows"] for day in scope.dates()}
    )


def _summarize_backfill(
    report: ReportTable, scope: CohortScope, replaced_counts: dict[date, int]
) -> DataFrame:
    before = create_small_df(
        report.spark,
        (
            {"install_date": day, "n_replaced": n_rows}
            for day, n_rows in replaced_counts.items()
        ),
        build_schema(install_date=DATE, n_replaced=BIGINT),
    )
    aggregates = alias_columns(
        n_rows="count(*)",
        n_retained="count(retention_ts)",
        sum_load_days="sum(load_days)",
        sum_coin_after="sum(coin_after)",
    )
    after = report.cohorts(scope).groupBy("install_date").agg(*aggregates)
    return before.join(after, "install_date", "left").fillna(0)
