"""Daily job that builds, scores and writes cohorts, retraining on quality gate failures."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from weektwo.operators.inputs import label_counts, prepare_model_inputs
from weektwo.operators.installs import is_eligible
from weektwo.operators.metrics import GATE_COLUMNS, confusion_counts, apply_quality_gate
from weektwo.operators.report import build_report
from weektwo.operators.scoring import with_assigned_predictions
from weektwo.plans.labels import building, complete_labels
from weektwo.plans.retraining import RECORD_SCHEMA, Cohort, retrain
from weektwo.schemas import (
    BIGINT,
    BOOLEAN,
    COHORT_KEY,
    DATE,
    DOUBLE,
    EDITION_KEY,
    INT,
    STRING,
    build_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import CohortMode, CohortScope, Settings
from weektwo.sources.folders import materialized
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

logger = logging.getLogger(__name__)

# Cohort processing states: evaluated and awaiting retraining, final model assigned, written.
MEASURED = "measured"
DECIDED = "decided"
FINISHED = "finished"


@dataclass(frozen=True)
class CohortOutcome:
    """Result of processing one cohort. Metrics without an `_after` suffix are pre-retraining.

    After a quality gate failure, `training` holds the attempt's metadata; see `RECORD_SCHEMA`.
    """

    app_name: str
    puzzle_language: str
    install_date: date
    mode: str
    step: str
    n_rows: int = 0
    n_retained: int = 0
    first_model_id: int | None = None
    score: float | None = None
    right_in_predictwrong: float | None = None
    passed: bool | None = None
    retrained: bool = False
    training: dict | None = None
    model_id: int | None = None
    model_version: int = 0
    model_name: str | None = None
    score_after: float | None = None
    right_in_predictwrong_after: float | None = None
    passed_after: bool | None = None

    @property
    def cohort(self) -> Cohort:
        return Cohort(self.app_name, self.puzzle_language, self.install_date)

    @property
    def in_a_word(self) -> str:
        if self.mode == CohortMode.SKIP:
            return "skipped"
        if not self.n_rows:
            return "empty"
        if self.mode == CohortMode.PREDICT:
            return "predicted"
        if self.passed:
            return "passed"
        return "retrained" if self.retrained else "too_little_history"

    def __str__(self) -> str:
        parts = [
            self.in_a_word,
            f"{self.n_rows} rows",
            f"model version {self.model_version}",
        ]
        if self.score is not None:
            parts.append(f"accuracy {self.score} at the gate")
        if self.retrained:
            parts.append(f"accuracy {self.score_after} after retraining")
        return f"{self.app_name}/{self.puzzle_language} {self.install_date}: {', '.join(parts)}"


OUTCOME_SCHEMA = build_schema(
    app_name=STRING,
    puzzle_language=STRING,
    install_date=DATE,
    mode=STRING,
    outcome=STRING,
    n_rows=BIGINT,
    n_retained=BIGINT,
    first_model_id=BIGINT,
    score=DOUBLE,
    right_in_predictwrong=DOUBLE,
    passed=BOOLEAN,
    retrained=BOOLEAN,
    **{field.name: field.dataType for field in RECORD_SCHEMA},
    model_id=BIGINT,
    model_version=INT,
    model_name=STRING,
    score_after=DOUBLE,
    right_in_predictwrong_after=DOUBLE,
    passed_after=BOOLEAN,
)
_MODEL_ASSIGNMENT_SCHEMA = build_schema(
    app_name=STRING, puzzle_language=STRING, model_id=BIGINT
)


class RefreshJob:
    """Refreshes an install date range for one edition or all editions with installs in that range.

    All cohorts are built in one pass, staged in scratch storage and written once with their
    predictions. Only the quality gate runs date by date, because a model retrained for one date
    scores the next. Editions that fail on the same date are retrained together.

    Progress is logged per cohort under `run_name`, which defaults to `today`. Rerunning with the
    same name resumes the run and never publishes a model twice. A new name starts a new run that
    picks up late-arriving events.
    """

    def __init__(
        self,
        tables: GameTables,
        report: ReportTable,
        store: ModelStore,
        scope: CohortScope,
        today: date,
        settings: Settings = Settings(),
        run_name: str | None = None,
    ) -> None:
        self._tables = tables
        self._report = report
        self._store = store
        self._scope = scope
        self._today = today
        self._settings = settings
        self._modes = {day: settings.windows.mode(day, today) for day in scope.dates()}
        self._log = report.log(f"refresh/{run_name or today}")
        self._models = store.latest_by_edition(scope)
        self._editions = self._find_editions()
        self._measured: dict[Cohort, Row] | None = None

    def run(self) -> list[CohortOutcome]:
        """Process the dates in order and return the outcome of each cohort."""
        outcomes = self._logged()
        pending = [
            c
            for c in self._cohorts()
            if c not in outcomes or outcomes[c].step != FINISHED
        ]
        if pending_dates := [
            c.install_date
            for c in pending
            if self._modes[c.install_date] != CohortMode.SKIP
        ]:
            build_scope = replace(
                self._scope, start=pending_dates[0], end=pending_dates[-1]
            )
            with materialized(
                build_report(self._tables, build_scope, self._settings.windows)
            ) as staged_df:
                for day in build_scope.dates():
                    outcomes |= self._decide(day, outcomes, build_scope, staged_df)
                self._store_scored(build_scope, staged_df, outcomes.values())
        finished = (outcomes.get(cohort) or self._begin(cohort) for cohort in pending)
        outcomes |= self._record(
            replace(outcome, step=FINISHED) for outcome in finished
        )
        return [outcomes[cohort] for cohort in self._cohorts()]

    def run_record(self) -> DataFrame:
        """Return one row per cohort from this run's log."""
        logged = self._logged()
        return self._table_of(
            logged[cohort] for cohort in self._cohorts() if cohort in logged
        )

    def _find_editions(self) -> list[tuple[str, str]]:
        if self._scope.one_edition:
            return [(self._scope.app, self._scope.language)]
        installs = self._tables.installs().filter(is_eligible() & self._scope.holds())
        return sorted(map(tuple, installs.select(EDITION_KEY).distinct().collect()))

    def _cohorts(self, *days: date) -> list[Cohort]:
        return [
            Cohort(*edition, day)
            for day in days or self._modes
            for edition in self._editions
        ]

    def _decide(
        self,
        day: date,
        logged: dict[Cohort, CohortOutcome],
        build_scope: CohortScope,
        staged_df: DataFrame,
    ) -> dict[Cohort, CohortOutcome]:
        outcomes = {cohort: logged.get(cohort) for cohort in self._cohorts(day)}
        outcomes |= self._record(
            self._judge(c, staged_df) for c in outcomes if c not in logged
        )
        if failed := [
            outcome for outcome in outcomes.values() if outcome.step == MEASURED
        ]:
            outcomes |= self._record(self._retrain(failed, build_scope, staged_df))
        for outcome in outcomes.values():
            logger.info("%s", outcome)
        return outcomes

    def _begin(self, cohort: Cohort) -> CohortOutcome:
        mode = self._modes[cohort.install_date]
        model = self._model_fields(cohort)
        return CohortOutcome(
            *cohort, mode.value, DECIDED, first_model_id=model.get("model_id"), **model
        )

    def _judge(self, cohort: Cohort, staged_df: DataFrame) -> CohortOutcome:
        """Count the cohort's rows and apply the quality gate if its labels are complete."""
        outcome = self._begin(cohort)
        stats = self._measure(staged_df).get(cohort)
        if stats:
            outcome = replace(outcome, n_rows=stats.n_rows, n_retained=stats.n_retained)
        if stats and outcome.mode == CohortMode.EVALUATE:
            metrics = {name: stats[name] for name in GATE_COLUMNS}
            outcome = replace(
                outcome, step=DECIDED if stats.passed else MEASURED, **metrics
            )
        return outcome

    def _retrain(
        self,
        failed: list[CohortOutcome],
        build_scope: CohortScope,
        staged_df: DataFrame,
    ) -> Iterable[CohortOutcome]:
        records = {}
        if cohorts := [
            outcome.cohort for outcome in failed if not self._has_successor(outcome)
        ]:
            history = self._history(cohorts, build_scope, staged_df)
            result = retrain(history, self._store, cohorts, self._settings.training)
            records = result.records
            for model, _ in result.published:
                self._models[model.app_name, model.puzzle_language], self._measured = (
                    model,
                    None,
                )
        for outcome in failed:
            changes = {"step": DECIDED, "training": records.get(outcome.cohort)}
            if self._has_successor(outcome):
                new_metrics, model = self._measure(staged_df)[
                    outcome.cohort
                ], self._model_fields(outcome.cohort)
                changes |= model | {
                    f"{name}_after": new_metrics[name] for name in GATE_COLUMNS
                }
                changes |= {
                    "retrained": True,
                    "training": self._store.record(model["model_id"]),
                }
            yield replace(outcome, **changes)

    def _has_successor(self, outcome: CohortOutcome) -> bool:
        """Check if this run, including earlier attempts, published a model for the failed cohort."""
        model = self._model_fields(outcome.cohort)
        expected_name = self._settings.training.model_name(outcome.install_date)
        return (
            model.get("model_name") == expected_name
            and model["model_version"] > outcome.model_version
        )

    def _history(
        self, cohorts: list[Cohort], build_scope: CohortScope, staged_df: DataFrame
    ) -> DataFrame:
        """Complete the labels of stored rows before `build_scope` and union with `staged_df`."""
        start = self._settings.training.history(*cohorts[0]).start
        if start >= build_scope.start:
            return staged_df
        prior_scope = replace(
            build_scope, start=start, end=build_scope.start - timedelta(1)
        )
        for app, language, _ in cohorts:
            edition_scope = replace(prior_scope, app=app, language=language)
            complete_labels(
                self._tables,
                self._report,
                edition_scope,
                self._today,
                self._settings.windows,
            )
        self._report.settle_layout(staged_df)
        return self._report.cohorts(prior_scope).unionByName(staged_df)

    def _measure(self, staged_df: DataFrame) -> dict[Cohort, Row]:
        """Return per-cohort counts and metrics for the current models, cached until one changes."""
        if self._measured is None:
            models = self._models.values()
            edition_models = create_small_df(
                staged_df.sparkSession, map(asdict, models), _MODEL_ASSIGNMENT_SCHEMA
            )
            inputs_df = prepare_model_inputs(staged_df).join(
                F.broadcast(edition_models), EDITION_KEY, "left"
            )
            scored_df = self._store.forest(
                [model.model_id for model in models]
            ).predict(inputs_df)
            counts = scored_df.groupBy(COHORT_KEY).agg(
                *label_counts(), *confusion_counts()
            )
            cohort_metrics = apply_quality_gate(counts, self._settings.gate).collect()
            self._measured = {
                Cohort(*(row[name] for name in COHORT_KEY)): row
                for row in cohort_metrics
            }
        return self._measured

    def _store_scored(
        self,
        build_scope: CohortScope,
        staged_df: DataFrame,
        outcomes: Iterable[CohortOutcome],
    ) -> None:
        outcomes = list(outcomes)
        cohort_models = F.broadcast(
            self._table_of(outcomes).select(*COHORT_KEY, "model_id")
        )
        forest = self._store.forest({outcome.model_id for outcome in outcomes})
        scored_df = with_assigned_predictions(
            staged_df.join(cohort_models, COHORT_KEY, "left"), forest
        )
        scopes = [
            replace(build_scope, app=app, language=language)
            for app, language in self._editions
        ]
        with ExitStack() as stack:
            for scope in scopes:
                stack.enter_context(
                    building(self._report, scope, self._today, self._settings.windows)
                )
            self._report.replace_together(scopes, scored_df)

    def _model_fields(self, cohort: Cohort) -> dict:
        model = self._models.get((cohort.app, cohort.language))
        field_names = ("model_id", "model_version", "model_name") if model else ()
        return {name: getattr(model, name) for name in field_names}

    def _table_of(self, outcomes: Iterable[CohortOutcome]) -> DataFrame:
        rows = (
            {**(o.training or {}), **asdict(o), "outcome": o.in_a_word}
            for o in outcomes
        )
        return create_small_df(self._report.spark, rows, OUTCOME_SCHEMA)

    def _record(self, outcomes: Iterable[CohortOutcome]) -> dict[Cohort, CohortOutcome]:
        if by_cohort := {outcome.cohort: outcome for outcome in outcomes}:
            self._log.record(*map(asdict, by_cohort.values()))
        return by_cohort

    def _logged(self) -> dict[Cohort, CohortOutcome]:
        outcomes = (
            CohortOutcome(
                **{**entry, "install_date": date.fromisoformat(entry["install_date"])}
            )
            for entry in self._log.entries()
        )
        return {outcome.cohort: outcome for outcome in outcomes}
