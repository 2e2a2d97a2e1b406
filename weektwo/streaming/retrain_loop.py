"""Streaming version of the daily job: evaluate cohorts as they mature and retrain continuously."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weektwo.operators.inputs import prepare_model_inputs
from weektwo.operators.metrics import confusion_counts, apply_quality_gate
from weektwo.operators.scoring import with_assigned_predictions
from weektwo.plans.labels import building, require_complete_labels
from weektwo.plans.retraining import Cohort, retrain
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
from weektwo.settings import CohortScope, Settings
from weektwo.sources.folders import materialized
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import ReportTable
from weektwo.sources.run_log import RunLog
from weektwo.streaming.live_report import LiveReport
from weektwo.streaming.runner import InstallReader, StreamJob, is_rate_limited

_MODEL_VERSION_KEY = [*EDITION_KEY, "model_version"]
VERDICT_SCHEMA = build_schema(
    app_name=STRING,
    puzzle_language=STRING,
    install_date=DATE,
    model_version=INT,
    n_rows=BIGINT,
    score=DOUBLE,
    right_in_predictwrong=DOUBLE,
    passed=BOOLEAN,
    judged_on=DATE,
    review_on=DATE,
)


class RetrainLoop(StreamJob):
    """Update a report table and a model store from the event streams, for every edition.

    The clock is driven by the data: the current date is the latest event arrival date, and each
    day uses only the events received before it. Backlogs are processed in date order, so the same
    files produce the same verdicts and model versions regardless of micro-batch boundaries.

    Each cohort installed on or after `first_date` is evaluated on the day it matures. A review
    runs on the first such day and every `review_days` after it, retraining together all editions
    that have failed the quality gate since the previous review. The new models rescore the failed
    cohorts and are used to evaluate later ones.

    Late-arriving events update the stored report but do not change existing verdicts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        install_reader: InstallReader,
        report: ReportTable,
        model_store: ModelStore,
        first_date: date,
        settings: Settings = Settings(),
        review_days: int = 1,
    ) -> None:
        if review_days < 1:
            raise ValueError("reviews are at least one day apart")
        super().__init__(spark, path)
        self._report = report
        self._store = model_store
        self._settings = settings
        self._first_date = first_date
        self._review_days = review_days
        self._clock_log = RunLog(spark, f"{path}/clock")
        self._live = LiveReport(spark, f"{path}/live", install_reader, settings.windows)
        self._holds_clock = False
        self.verdicts = self._table("verdicts", VERDICT_SCHEMA, "review_on")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # With a per-trigger file limit, a small table can get ahead of a large one,
        # and this cannot be detected from within a micro-batch.
        self._holds_clock = is_rate_limited(stream)
        if every and self._holds_clock:
            raise ValueError(
                "limit the files of a batch only to catch up, not to keep running"
            )
        self._report.settle_layout(stream)
        return super().start(stream, every)

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self._advance()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._live.absorb(batch_df, batch_id)
        if not self._holds_clock:
            self._advance()

    def decisions(self) -> DataFrame:
        """Return all verdicts and, for failures, the model version their review published, if any."""
        retrained_versions_df = self._store.catalog().selectExpr(
            *EDITION_KEY,
            "model_version - 1 AS model_version",
            f"date_add(train_end, {self._settings.windows.evaluate_age + 1}) AS review_on",
            "false AS passed",
            "model_version AS retrained_version",
        )
        verdicts_df = self.verdicts.read().join(
            retrained_versions_df, [*_MODEL_VERSION_KEY, "review_on", "passed"], "left"
        )
        return verdicts_df.select(*VERDICT_SCHEMA.names, "retrained_version")

    def _advance(self) -> None:
        """Process each day up to the latest arrival date and rewrite the changed cohorts."""
        checkpoint = self._clock_log.last() or {"mark": 0, "stored": 0, "judged": 0}
        today, changed_dates, high_water_mark = self._live.progress(checkpoint["mark"])
        if today is None:
            return
        windows = self._settings.windows
        review_days = self._review_days
        # Cohorts are indexed by their offset in days from `first_date`.
        last_mature_offset = (windows.last_evaluable(today) - self._first_date).days
        if checkpoint["judged"] <= last_mature_offset:
            backlog_scope = self._span(checkpoint["judged"], last_mature_offset)
            with materialized(
                self._live.as_known(backlog_scope, self._judged_on())
            ) as snapshot_df:
                self._work_through(snapshot_df, checkpoint, last_mature_offset)

        last_predictable_offset = (
            windows.last_predictable(today) - self._first_date
        ).days
        predictable_dates = [
            self._date(offset) for offset in range(last_predictable_offset + 1)
        ]
        if checkpoint.get("today") != str(today):
            changed_dates.update(
                predictable_dates[max(0, checkpoint["stored"] - review_days + 1) :]
            )
        for scope in CohortScope().spans(changed_dates.intersection(predictable_dates)):
            with building(self._report, scope, today, windows):
                self._report.replace_cohorts(scope, self._scored(scope))
        self._clock_log.record(
            checkpoint
            | {"mark": high_water_mark, "stored": checkpoint["judged"], "today": today}
        )

    def _work_through(
        self, known: DataFrame, checkpoint: dict, last_mature_offset: int
    ) -> None:
        """Evaluate cohorts through `last_mature_offset` and run any reviews that are due.

        `known` is a point-in-time snapshot of the rows and is the same for every model.
        """
        windows = self._settings.windows
        review_days = self._review_days
        while (start_offset := checkpoint["judged"]) <= last_mature_offset:
            review_offset = start_offset + -start_offset % review_days
            review_date = self._date(review_offset + windows.evaluate_age)
            self._judge(
                known.filter(
                    self._span(
                        start_offset, min(review_offset, last_mature_offset)
                    ).holds()
                ),
                review_date,
            )
            if review_offset <= last_mature_offset:
                self._review(self._date(review_offset), review_date)
            checkpoint["judged"] = min(review_offset, last_mature_offset) + 1
            self._clock_log.record(checkpoint)

    def _judged_on(self) -> Column:
        return F.date_add("install_date", self._settings.windows.evaluate_age)

    def _date(self, offset: int) -> date:
        return self._first_date + timedelta(offset)

    def _span(self, start_offset: int, end_offset: int) -> CohortScope:
        return CohortScope(start=self._date(start_offset), end=self._date(end_offset))

    def _judge(self, mature_df: DataFrame, review_date: date) -> None:
        """Record quality gate results. Cohorts without a model get version 0 and fail."""
        models = self._store.models().latest
        inputs_df = prepare_model_inputs(mature_df)
        inputs_df = models.assign(inputs_df, "model_version", how="left").fillna(
            0, ["model_version"]
        )
        confusion_df = (
            models.forest.predict(inputs_df)
            .groupBy(*COHORT_KEY, "model_version")
            .agg(F.count("*").alias("n_rows"), *confusion_counts())
        )
        date_columns = {"judged_on": self._judged_on(), "review_on": F.lit(review_date)}
        self.verdicts.append_new(
            apply_quality_gate(confusion_df, self._settings.gate).withColumns(
                date_columns
            ),
            COHORT_KEY,
        )

    def _review(self, latest_cohort_date: date, review_date: date) -> None:
        """Retrain editions with a failed verdict for which no new model has been published yet."""
        windows = self._settings.windows
        training = self._settings.training
        failed_df = self.decisions().filter("NOT passed AND retrained_version IS NULL")
        editions = (
            failed_df.filter(F.col("review_on") == review_date)
            .select(EDITION_KEY)
            .distinct()
            .collect()
        )
        cohorts = sorted(Cohort(*edition, latest_cohort_date) for edition in editions)
        if not cohorts:
            return
        lookback_start = latest_cohort_date - timedelta(training.lookback_days)
        streamed_scope = CohortScope(
            start=max(lookback_start, self._first_date), end=latest_cohort_date
        )
        lookback_df = self._live.as_known(streamed_scope, F.lit(review_date))
        if lookback_start < self._first_date:
            pre_stream_range = {"start": lookback_start, "end": self._date(-1)}
            for app, language, _ in cohorts:
                require_complete_labels(
                    self._report,
                    CohortScope(app, language, **pre_stream_range),
                    windows,
                )
            lookback_df = lookback_df.unionByName(
                self._report.cohorts(CohortScope(**pre_stream_range))
            )
        # Filter each key column separately so the predicates are pushed down to both join sides.
        for column, values in zip(EDITION_KEY, zip(*editions)):
            lookback_df = lookback_df.filter(F.col(column).isin(sorted(set(values))))
        with materialized(lookback_df) as history_df:
            retrain(history_df, self._store, cohorts, training)

    def _scored(self, scope: CohortScope) -> DataFrame:
        """Score evaluated cohorts with their final model version, and the rest with the latest."""
        models = self._store.models()
        versions_df = models.forest.lookup(
            models.catalog.select(*_MODEL_VERSION_KEY, "model_id")
        )
        cohort_models_df = F.broadcast(
            self.decisions()
            .filter(scope.holds())
            .withColumn(
                "model_version", F.coalesce("retrained_version", "model_version")
            )
            .join(versions_df, _MODEL_VERSION_KEY, "left")
            .selectExpr(*COHORT_KEY, "judged_on", "model_id AS decided_id")
        )
        assigned_df = (
            models.latest.assign(self._live.report.cohorts(scope), how="left")
            .join(cohort_models_df, COHORT_KEY, "left")
            .withColumn(
                "model_id", F.expr("IF(judged_on IS NULL, model_id, decided_id)")
            )
        )
        return with_assigned_predictions(assigned_df, models.forest)
