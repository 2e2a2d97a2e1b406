"""Incrementally update an existing report with late-arriving events."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.operators.events import (
    normalize_events,
    player_days,
    return_events,
    filter_events_to_scope,
)
from weektwo.operators.installs import select_cohort
from weektwo.operators.joins import join_daily_summaries, prefilter_by_users
from weektwo.operators.report import (
    build_arrival_facts,
    merge_arrivals,
    build_report_from_facts,
)
from weektwo.operators.scoring import Models, with_predictions
from weektwo.plans.labels import building
from weektwo.schemas import (
    BUILT_COLUMNS,
    FACT_SCHEMA,
    INSTALL_KEY,
    REPORT_SCHEMA,
    STRING,
    build_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialized, make_unique_name
from weektwo.sources.report_table import ReportTable
from weektwo.sources.run_log import Entry
from weektwo.sources.tables import GameTables


class LateArrivalIngestor:
    """Ingests events into a report table in `received_ts` order.

    The table's log tracks the ingestion watermark. Each batch stages its changed rows alongside
    the table before applying them, so the next run can complete an interrupted batch.
    """

    def __init__(
        self, tables: GameTables, report: ReportTable, windows: Windows = Windows()
    ) -> None:
        self._report, self._windows = report, windows
        self._installs = select_cohort(tables.installs())
        self._events = filter_events_to_scope(
            return_events(normalize_events(tables.events()))
        )
        self._log = report.log("arrivals")
        self._scanned: dict[datetime, DataFrame] = {}

    @contextmanager
    def scanning_once(self, cutoff: datetime) -> Iterator[None]:
        """Share one event scan between a build up to `cutoff` and ingestion of all later events.

        Within this context, both read merged facts materialized in scratch storage. Events that
        arrive in the meantime are deferred to the next batch.
        """
        merged = merge_arrivals(
            build_arrival_facts(self._events, ~_received_before(cutoff))
        )
        with materialized(merged) as facts:
            self._scanned = {cutoff: facts}
            try:
                yield
            finally:
                self._scanned = {}

    def build(self, until: datetime, models: Models) -> None:
        """Build, score and write the initial report from events received before `until`."""
        facts, are_merged = self._facts(late_from=until)
        on_time_facts = facts.filter("NOT is_late").select(FACT_SCHEMA.names)
        report_df = build_report_from_facts(
            on_time_facts, self._installs, self._windows, are_merged=are_merged
        )
        with building(self._report, CohortScope(), until.date(), self._windows):
            self._report.replace(with_predictions(report_df, models))
        self._log.record({"until": until.isoformat(), "applied": True})

    def take_in(self, until: datetime | None = None) -> DataFrame:
        """Upsert the installs changed by events received before `until` (all events if None).

        Returns the changed rows with an `action` of `inserted` or `updated`. Their predictions
        are cleared because they were computed from stale values.
        """
        last_batch = self._log.last()
        if last_batch is None:
            raise ValueError("there is no first table to bring up to date; build one")
        resumed = [] if last_batch["applied"] else [self._apply(last_batch)]
        facts, are_merged = self._facts(
            datetime.fromisoformat(last_batch["until"]), until
        )
        with materialized(self._touched(facts)) as affected_installs:
            bounds = affected_installs.selectExpr(
                "min(install_date)", "max(install_date)", "max(arrival)"
            )
            [(start, end, latest_arrival)] = bounds.collect()
            if latest_arrival is None:
                return self._read_changes(*resumed)
            batch_name = make_unique_name("intake")
            scope = CohortScope(start=start, end=end)
            changes = self._changes(
                facts, are_merged, affected_installs.drop("arrival"), scope
            )
            changes.write.parquet(self._path(batch_name))
        # The next batch rereads the latest timestamp, as its load may still have been in progress.
        batch = {
            "until": (until or latest_arrival).isoformat(),
            "changes": batch_name,
            "applied": False,
        }
        self._log.record(batch)
        return self._read_changes(*resumed, self._apply(batch))

    def _facts(
        self, late_from: datetime, until: datetime | None = None
    ) -> tuple[DataFrame, bool]:
        """Return the facts received before `until` (all if None) and whether they are merged."""
        if until is None and late_from in self._scanned:
            return self._scanned[late_from], True
        events = self._events.filter(_received_before(until)) if until else self._events
        return build_arrival_facts(events, ~_received_before(late_from)), False

    def _touched(self, facts: DataFrame) -> DataFrame:
        """Return installs with late events in their windows, each with its latest `arrival`."""
        late_facts = facts.filter("is_late").withColumnRenamed("first_ts", "ts")
        daily_summaries = player_days(late_facts, arrival="max(received_ts)")
        affected_installs = join_daily_summaries(
            daily_summaries, self._installs, self._windows.both
        )
        return affected_installs.groupBy(self._installs.columns).agg(
            F.max("arrival").alias("arrival")
        )

    def _changes(
        self,
        facts: DataFrame,
        are_merged: bool,
        installs: DataFrame,
        scope: CohortScope,
    ) -> DataFrame:
        """Recompute the installs from all their facts and return only new or changed rows."""
        scoped_facts = filter_events_to_scope(facts, scope, self._windows).select(
            FACT_SCHEMA.names
        )
        facts = prefilter_by_users(scoped_facts, installs)
        values = F.struct(*BUILT_COLUMNS)
        stored_df = self._report.cohorts(scope).select(
            *INSTALL_KEY, values.alias("stored")
        )
        return (
            build_report_from_facts(
                facts, installs, self._windows, are_merged=are_merged
            )
            .join(stored_df, INSTALL_KEY, "left")
            .filter(~values.eqNullSafe(F.col("stored")))
            .selectExpr(
                *REPORT_SCHEMA.names,
                "IF(stored IS NULL, 'inserted', 'updated') AS action",
            )
        )

    def _apply(self, batch: Entry) -> str:
        as_of = datetime.fromisoformat(batch["until"]).date()
        with building(self._report, CohortScope(), as_of, self._windows):
            self._report.upsert(self._read_changes(batch["changes"]), INSTALL_KEY)
        self._log.record({**batch, "applied": True})
        return batch["changes"]

    def _read_changes(self, *batch_names: str) -> DataFrame:
        spark = self._report.spark
        schema = build_schema(self._report.schema, action=STRING)
        if not batch_names:
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*map(self._path, batch_names))

    def _path(self, batch_name: str) -> str:
        return f"{self._report.folder.path}/_changes/{batch_name}"


def _received_before(cutoff: datetime) -> Column:
    return F.col("received_ts") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
