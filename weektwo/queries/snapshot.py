"""A point-in-time snapshot of the input tables, and the dates used by the predefined queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weektwo.operators.events import (
    normalize_events,
    return_events,
    filter_events_to_scope,
)
from weektwo.operators.inputs import prepare_model_inputs
from weektwo.operators.installs import select_cohort
from weektwo.operators.scoring import Models, score
from weektwo.session import run_in_parallel
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import make_scratch_path
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

TODAY = date(2024, 5, 1)
YESTERDAY = TODAY - timedelta(1)
# Raw events are available from this date on. Earlier timestamps are caused by clock skew.
FIRST_DATE = date(2024, 3, 1)
APP, LANGUAGE = "word", "En"

FIRST_COHORT = CohortScope(APP, LANGUAGE, FIRST_DATE, FIRST_DATE)
MATURE_COHORTS = CohortScope(end=Windows().last_evaluable(TODAY))


class Snapshot:
    """Provides query inputs and writable scratch copies of the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.tables = GameTables.from_parquet(spark, data_dir)

    def installs(self, scope: CohortScope = CohortScope()) -> DataFrame:
        return select_cohort(self.tables.installs(), scope)

    def events(self, *table_names: str) -> DataFrame:
        return normalize_events(self.tables.events(*table_names))

    def returns(self) -> DataFrame:
        return return_events(self.events())

    def activity(
        self, scope: CohortScope = CohortScope(), windows: Windows = Windows()
    ) -> tuple[DataFrame, DataFrame]:
        """Load the return events and installs relevant to the cohorts in scope."""
        return filter_events_to_scope(self.returns(), scope, windows), self.installs(
            scope
        )

    def report(self) -> DataFrame:
        return self.tables.table("stored_report")

    def prepared(self) -> DataFrame:
        return prepare_model_inputs(self.report())

    def models(self) -> Models:
        return Models.load(*self.tables.several("saved_models", "tree_nodes").values())

    def report_and_models(self) -> tuple[DataFrame, Models]:
        return tuple(run_in_parallel(self.spark, self.report, self.models))

    def scored(self) -> DataFrame:
        return score(*self.report_and_models())

    def empty_report(self, by_edition: bool = False) -> ReportTable:
        """Create an empty report table. Edition-agnostic jobs need not partition by edition."""
        path = make_scratch_path(self.spark, "report")
        return ReportTable(self.spark, path, FIRST_DATE if by_edition else None)

    def report_copy(self, by_edition: bool = False) -> ReportTable:
        report = self.empty_report(by_edition)
        report.append(self.report())
        return report

    def store_copy(self) -> ModelStore:
        store = ModelStore(self.spark, make_scratch_path(self.spark, "models"))
        store.add(*self.tables.several("saved_models", "tree_nodes").values())
        return store

    def copies(self, by_edition: bool = True) -> tuple[ReportTable, ModelStore]:
        return tuple(
            run_in_parallel(
                self.spark, lambda: self.report_copy(by_edition), self.store_copy
            )
        )
