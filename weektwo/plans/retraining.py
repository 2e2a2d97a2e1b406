"""Train on the cohorts before a date and publish the result as a new model version."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.learning.tuning import LIMIT_COLUMNS, tune
from weektwo.operators.inputs import is_usable, prepare_model_inputs
from weektwo.operators.metrics import HOLDOUT_SCORES
from weektwo.operators.sampling import split_train_test
from weektwo.plans.labels import complete_labels, require_complete_labels
from weektwo.schemas import BIGINT, DATE, DOUBLE, EDITION_KEY, INT, STRING, build_schema
from weektwo.session import run_in_parallel, create_small_df
from weektwo.settings import CohortScope, Settings, TrainingConfig
from weektwo.sources.model_store import FittedModel, ModelStore, SavedModel
from weektwo.sources.report_table import ReportTable

logger = logging.getLogger(__name__)

_HISTORY_SCHEMA = build_schema(
    study=INT,
    app_name=STRING,
    puzzle_language=STRING,
    window_start=DATE,
    window_end=DATE,
)
# `n_read` counts all history rows; `n_kept` counts the usable rows split into train and test sets.
RECORD_SCHEMA = build_schema(
    **dict.fromkeys(("n_read", "n_kept", "n_train", "n_test"), BIGINT),
    **dict.fromkeys(LIMIT_COLUMNS, INT),
    **dict.fromkeys(("mean_test_score", *HOLDOUT_SCORES), DOUBLE),
)
_MODEL_SCHEMA = build_schema(
    app_name=STRING, puzzle_language=STRING, model_name=STRING, model_version=INT
)


class Cohort(NamedTuple):
    app: str
    language: str
    install_date: date


class Published(NamedTuple):
    """A newly published model's catalog entry and training metadata."""

    model: SavedModel
    scores: dict[str, Any]


@dataclass(frozen=True)
class RetrainingResult:
    """Published models, cohorts with insufficient history, and per-cohort training metadata."""

    published: list[Published]
    too_little_history: list[Cohort]
    records: dict[Cohort, dict[str, Any]]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per published model with its training metadata."""
        rows = ({**scores, **asdict(model)} for model, scores in self.published)
        return create_small_df(
            spark, rows, build_schema([*_MODEL_SCHEMA, *RECORD_SCHEMA])
        )


def select_training_history(
    report: DataFrame,
    cohorts: Sequence[Cohort],
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Select the report rows in each cohort's training window; `study` is that cohort's index."""
    scopes = [config.history(*cohort) for cohort in cohorts]
    records = (
        dict(
            zip(
                _HISTORY_SCHEMA.names,
                (study, scope.app, scope.language, scope.start, scope.end),
            )
        )
        for study, scope in enumerate(scopes)
    )
    combined_scope = CohortScope(
        start=min(s.start for s in scopes), end=max(s.end for s in scopes)
    )
    training_windows = F.broadcast(
        create_small_df(report.sparkSession, records, _HISTORY_SCHEMA)
    )
    return (
        report.filter(combined_scope.holds())
        .join(training_windows, EDITION_KEY)
        .filter("install_date BETWEEN window_start AND window_end")
        .select(*report.columns, "study")
    )


def retrain(
    report: DataFrame,
    store: ModelStore,
    cohorts: Sequence[Cohort],
    config: TrainingConfig = TrainingConfig(),
) -> RetrainingResult:
    """Clean and split each cohort's history, then tune, evaluate on the holdout set and publish.

    All cohorts share the same passes over the data. The best model is fitted on the training set
    only and published regardless of its score; the quality gate evaluates it on later cohorts.
    """
    if not cohorts:
        return RetrainingResult([], [], {})
    history = select_training_history(report, cohorts, config)
    counts_df = history.groupBy("study").agg(F.count("*"), F.count_if(is_usable()))
    run_tuning = partial(
        tune, split_train_test(prepare_model_inputs(history), config), config
    )
    row_counts, best_models = run_in_parallel(
        report.sparkSession, counts_df.collect, run_tuning
    )
    records = [{"n_read": 0, "n_kept": 0} for _ in cohorts]
    for study, n_read, n_kept in row_counts:
        records[study] = {"n_read": n_read, "n_kept": n_kept}

    fitted = []
    for best in best_models:
        (app, language, day), record = cohorts[best.study], records[best.study]
        record |= {
            k: value for k, value in best.scores.items() if k in RECORD_SCHEMA.names
        }
        name = config.model_name(day)
        window_end = config.history(app, language, day).end
        fitted.append(
            FittedModel(app, language, name, window_end, best.limits, best.tree, record)
        )
    published = [
        Published(row, model.record)
        for row, model in zip(store.publish(fitted), fitted)
    ]

    trained_studies = {best.study for best in best_models}
    skipped = [
        cohort for study, cohort in enumerate(cohorts) if study not in trained_studies
    ]
    for model, record in published:
        logger.info("Published %s after a training with %s", model, record)
    for cohort in skipped:
        logger.warning(
            "Too little history to train a model for %s/%s before %s", *cohort
        )
    return RetrainingResult(published, skipped, dict(zip(cohorts, records)))


def find_cohorts_without_model(
    report: DataFrame, store: ModelStore, cutoff_date: date
) -> list[Cohort]:
    """Return a cohort dated `cutoff_date` for every edition in the report that has no model yet."""
    editions = (
        report.select(EDITION_KEY)
        .distinct()
        .join(store.catalog(), EDITION_KEY, "left_anti")
    )
    return [
        Cohort(app, language, cutoff_date)
        for app, language in sorted(editions.collect())
    ]


def train_initial_models(
    report: DataFrame,
    store: ModelStore,
    cutoff_date: date,
    config: TrainingConfig = TrainingConfig(),
) -> RetrainingResult:
    """Train and publish version 1 for every edition in the report that has no model yet."""
    return retrain(
        report, store, find_cohorts_without_model(report, store, cutoff_date), config
    )


def retrain_on_complete_labels(
    report: ReportTable,
    store: ModelStore,
    cohorts: Sequence[Cohort],
    today: date,
    settings: Settings = Settings(),
    tables: GameTables | None = None,
) -> RetrainingResult:
    """Retrain on a report table, requiring complete labels throughout the training history.

    If the raw `tables` are provided, cohorts stored with incomplete labels are rebuilt first.
    Raises `IncompleteLabelsError` if any remain.
    """
    for cohort in cohorts:
        history_scope = settings.training.history(*cohort)
        if tables is not None:
            complete_labels(tables, report, history_scope, today, settings.windows)
        require_complete_labels(report, history_scope, settings.windows)
    return retrain(report.read(), store, cohorts, settings.training)
