"""Incrementally update the retention report as events arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.operators.events import return_events, filter_events_to_scope
from weektwo.operators.joins import join_daily_summaries, prefilter_by_users
from weektwo.operators.report import (
    FACT_KEY,
    RECEIVED_DATE,
    build_event_facts,
    merge_facts,
    build_report_from_facts,
)
from weektwo.plans.labels import building
from weektwo.schemas import DATE, FACT_SCHEMA, INSTALL_KEY, PLAYER_KEY, build_schema
from weektwo.session import run_in_parallel
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialized
from weektwo.sources.report_table import ReportTable
from weektwo.sources.run_log import RunLog
from weektwo.streaming.runner import InstallReader, StreamJob

_STORED_FACT_SCHEMA = build_schema(FACT_SCHEMA, **{RECEIVED_DATE: DATE})


class Progress(NamedTuple):
    """The latest received date and the install dates changed up to log offset `mark`."""

    today: date | None
    changed: set[date]
    mark: int


class LiveReport(StreamJob):
    """Maintains `report` so that it matches a batch build over all events received.

    Each micro-batch appends its new or changed merged facts to `facts`, partitioned by event date.
    Report rows for the affected installs are then rebuilt with the same code as a batch build.
    Events may arrive before their install: facts are stored even without a matching install, and
    any install date whose rows have changed is rebuilt in the next micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        installs: InstallReader,
        windows: Windows = Windows(),
    ) -> None:
        super().__init__(spark, path)
        self._installs, self._windows = installs, windows
        self._log = RunLog(spark, f"{path}/batches")
        self.facts = self._table("facts", _STORED_FACT_SCHEMA, "event_date")
        self.report = ReportTable(spark, f"{path}/report", editions_apart_from=None)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events = filter_events_to_scope(return_events(batch_df)).withColumn(
            RECEIVED_DATE, F.expr("date(received_ts)")
        )
        installs = self._installs()
        last_entry = self._log.last() or {"today": None, "digests": {}}
        with materialized(merge_facts(build_event_facts(events))) as batch_facts:
            _, checksums, (max_received_date,) = run_in_parallel(
                self.spark,
                partial(self._keep, batch_facts),
                partial(_compute_install_checksums, installs),
                batch_facts.selectExpr(f"string(max({RECEIVED_DATE}))").first,
            )
            today = max(
                filter(None, (max_received_date, last_entry["today"])), default=None
            )
            if today is None:
                return
            stale_dates = {
                day
                for day, checksum in checksums.items()
                if last_entry["digests"].get(day) != checksum
            }
            if stale_dates != checksums.keys():
                installs = self._touched(installs, batch_facts, stale_dates)
            changed_dates = self._rebuild(installs, date.fromisoformat(today))
        self._log.record(
            {"today": today, "changed": sorted(changed_dates), "digests": checksums}
        )

    def progress(self, offset: int = 0) -> Progress:
        """Return the progress made since `offset`, a previous `Progress.mark`."""
        entries = self._log.entries(skip=offset)
        today = date.fromisoformat(entries[-1]["today"]) if entries else None
        changed_dates = {
            date.fromisoformat(day) for entry in entries for day in entry["changed"]
        }
        return Progress(today, changed_dates, offset + len(entries))

    def as_known(self, scope: CohortScope, as_of: Column) -> DataFrame:
        """Build a point-in-time report for `scope` from events received before the `as_of` date."""
        facts = self._facts_of(scope.dates())
        installs = self._installs().filter(scope.holds())
        return build_report_from_facts(
            facts, installs, self._windows, as_of, are_merged=True
        )

    def _keep(self, batch_facts: DataFrame) -> None:
        if not self.facts.partitions():
            self.facts.append(batch_facts)
            return
        dates = self.facts.partitions_of(batch_facts)
        existing = self.facts.matching(
            batch_facts, [*FACT_KEY, RECEIVED_DATE], dates
        ).select(batch_facts.columns)
        self.facts.append(merge_facts(batch_facts.union(existing)).subtract(existing))
        self.facts.compact(dates, merge_facts)

    def _touched(
        self, installs: DataFrame, facts: DataFrame, stale_dates: set[str]
    ) -> DataFrame:
        is_stale = F.col("install_date").isin(
            list(map(date.fromisoformat, stale_dates))
        )
        player_days = facts.select(*PLAYER_KEY, "event_date").distinct()
        candidates = prefilter_by_users(installs.filter(~is_stale), facts)
        affected = (
            join_daily_summaries(player_days, candidates, self._windows.both)
            .select(installs.columns)
            .distinct()
        )
        return affected.union(installs.filter(is_stale))

    def _rebuild(self, installs: DataFrame, today: date) -> set[str]:
        with materialized(installs) as installs:
            dates = self.report.partitions_of(installs)
            facts = self._facts_of(map(date.fromisoformat, dates)).drop(RECEIVED_DATE)
            facts = prefilter_by_users(facts, installs)
            report_df = build_report_from_facts(
                facts, installs, self._windows, are_merged=True
            )
            with building(self.report, CohortScope(), today, self._windows):
                self.report.upsert(report_df, INSTALL_KEY)
        return dates

    def _facts_of(self, install_dates: Iterable[date]) -> DataFrame:
        day_offsets = range(self._windows.both.last + 1)
        return self.facts.read(
            {str(day + timedelta(n)) for day in install_dates for n in day_offsets}
        )


def _compute_install_checksums(installs: DataFrame) -> dict[str, int]:
    """Return a checksum of the rows for each install date, used for change detection."""
    checksum = F.bit_xor(F.xxhash64(*installs.columns))
    return dict(
        installs.groupBy(F.col("install_date").cast("string")).agg(checksum).collect()
    )
