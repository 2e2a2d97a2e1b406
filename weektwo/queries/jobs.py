"""Build, write, scoring and retraining jobs. Results are read back from the persisted output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.analytics.explanations import tree_outlines
from weektwo.functions.columns import alias_columns
from weektwo.operators.inputs import prepare_model_inputs
from weektwo.operators.metrics import gate_cohorts, prediction_counts
from weektwo.operators.report import build_report
from weektwo.operators.scoring import score
from weektwo.plans import exports, maintenance
from weektwo.plans.backfill import backfill
from weektwo.plans.late_arrivals import LateArrivalIngestor
from weektwo.plans.refresh import RefreshJob
from weektwo.plans.retraining import Cohort, retrain, train_initial_models
from weektwo.queries.snapshot import (
    APP,
    FIRST_COHORT,
    FIRST_DATE,
    LANGUAGE,
    MATURE_COHORTS,
    TODAY,
    Snapshot,
)
from weektwo.schemas import (
    BIGINT,
    DATE,
    EDITION_KEY,
    INSTALL_KEY,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
    STRING,
    build_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import CohortScope, TrainingConfig
from weektwo.sources.folders import make_scratch_path
from weektwo.sources.tables import run_query

SPOT_CHECK_SQL = """
    SELECT app_name, install_date, count(*) AS n_rows, count(retention_ts) AS n_retained,
           count_if(retention_predict IS NULL) AS n_unscored
    FROM {report}
    WHERE puzzle_language = :language AND install_date BETWEEN :start AND :end
    GROUP BY app_name, install_date
"""
SPOT_CHECK_SCHEMA = build_schema(
    install_date=DATE,
    app_name=STRING,
    n_rows=BIGINT,
    n_retained=BIGINT,
    n_unscored=BIGINT,
)
_APPENDED_SCHEMA = build_schema(
    app_name=STRING, puzzle_language=STRING, n_appended=BIGINT
)


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store first-week features and second-week retention for every new player."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.empty_report()
    maintenance.rebuild_cohorts(snapshot.tables, report, CohortScope(), TODAY)
    return report.read()


def cohort_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and overwrite one cohort in the report, and return the full table."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.report_copy(by_edition=True)
    maintenance.rebuild_cohorts(snapshot.tables, report, FIRST_COHORT, TODAY)
    return report.read()


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every date that still has raw events, and return a summary per date."""
    snapshot = Snapshot(spark, data_dir)
    return backfill(snapshot.tables, snapshot.report_copy(), FIRST_DATE, TODAY)


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing cohorts to the report, and count each edition's rows before and after."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.report_copy()
    inserted_counts = maintenance.append_missing_cohorts(snapshot.tables, report, TODAY)
    records = (
        dict(zip(_APPENDED_SCHEMA.names, (*edition, n)))
        for edition, n in inserted_counts.items()
    )
    appended_df = create_small_df(spark, records, _APPENDED_SCHEMA)
    before_df = (
        snapshot.report().groupBy(EDITION_KEY).agg(F.count("*").alias("n_before"))
    )
    after_df = report.read().groupBy(EDITION_KEY).agg(F.count("*").alias("n_after"))
    counts_df = (
        after_df.join(before_df, EDITION_KEY, "left")
        .join(appended_df, EDITION_KEY, "left")
        .fillna(0)
    )
    return counts_df.select(*EDITION_KEY, "n_before", "n_appended", "n_after")


def report_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report as of mid-April, upsert late-arriving data and flag the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.empty_report()
    ingestor = LateArrivalIngestor(snapshot.tables, report)
    cutoff_ts = datetime(2024, 4, 15)
    with ingestor.scanning_once(cutoff_ts):
        ingestor.build(cutoff_ts, snapshot.models())
        actions_df = ingestor.take_in().select(*INSTALL_KEY, "action")
    return (
        report.read()
        .join(actions_df, INSTALL_KEY, "left")
        .fillna("unchanged", ["action"])
    )


def score_and_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest model's prediction to every row, and return the full table."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.report_copy()
    maintenance.score_stored_rows(report, snapshot.models())
    return report.read()


def young_cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and score cohorts whose labels are not yet final; return prediction counts."""
    snapshot = Snapshot(spark, data_dir)
    report = snapshot.report_copy()
    immature_scope = maintenance.refresh_immature_cohorts(
        snapshot.tables, report, snapshot.models(), TODAY
    )
    return prediction_counts(report.cohorts(immature_scope))


def mature_cohort_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score every cohort with complete labels, and apply the quality gate to each."""
    snapshot = Snapshot(spark, data_dir)
    return gate_cohorts(
        score(build_report(snapshot.tables, MATURE_COHORTS), snapshot.models())
    )


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a tree on the history before one cohort, and publish it as the next model version."""
    snapshot = Snapshot(spark, data_dir)
    cohort = Cohort(APP, LANGUAGE, FIRST_DATE)
    summary_df = retrain(snapshot.report(), snapshot.store_copy(), [cohort]).summary(
        spark
    )
    result_df = summary_df.drop("n_read", "min_split_permille", "mean_test_score")
    return result_df.withColumnRenamed("n_kept", "n_rows")


def published_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a readable tree outline per model version, and evaluate its rules on later data."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store_copy()
    return store.store_outlines(tree_outlines(snapshot.report(), store.models()))


def first_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial model for each edition without one, then reload it and score its rows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store_copy()
    published = train_initial_models(snapshot.report(), store, FIRST_DATE).published
    models = store.models().latest
    inputs_df = models.assign(snapshot.prepared(), "model_version", "model_name")
    inputs_df = inputs_df.filter(
        F.col("model_id").isin([model.model_id for model, _ in published])
    )
    model_columns = ["model_version", "model_name", "probability"]
    return models.forest.predict(inputs_df).select(
        *INSTALL_KEY, LABEL_COLUMN, *model_columns, PREDICTION_COLUMN
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for one cohort, and return each player's prediction before and after."""
    snapshot = Snapshot(spark, data_dir)
    report, store = snapshot.copies()
    [outcome] = RefreshJob(snapshot.tables, report, store, FIRST_COHORT, TODAY).run()
    first_model_id = F.lit(outcome.first_model_id).cast("bigint")
    inputs_df = prepare_model_inputs(report.cohorts(FIRST_COHORT)).withColumn(
        "model_id", first_model_id
    )
    audit_columns = alias_columns(
        first_predict=PREDICTION_COLUMN,
        retrained=F.lit(outcome.retrained),
        model_name=F.lit(outcome.model_name).cast("string"),
    )
    scored_df = store.forest([outcome.first_model_id]).predict(inputs_df)
    return scored_df.select(
        *INSTALL_KEY, LABEL_COLUMN, *audit_columns, "retention_predict"
    )


def date_range_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over dates that are evaluated, predicted and skipped, in that order."""
    snapshot = Snapshot(spark, data_dir)
    scope = CohortScope(APP, LANGUAGE, date(2024, 4, 14), date(2024, 4, 25))
    job = RefreshJob(snapshot.tables, *snapshot.copies(), scope, TODAY)
    job.run()
    return job.run_record().select(
        "install_date",
        "mode",
        "n_rows",
        "n_retained",
        "score",
        "right_in_predictwrong",
        "retrained",
        "model_version",
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and encoded report, recording how many rows were dropped."""
    report_df = Snapshot(spark, data_dir).report()
    return exports.write_model_inputs(
        report_df, make_scratch_path(spark, "model-inputs")
    )


def report_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as sorted, pipe-delimited text, and read it back losslessly."""
    path = make_scratch_path(spark, "export")
    exports.export_report(Snapshot(spark, data_dir).report(), path)
    return exports.read_export(spark, path)


def report_named_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check training history row counts by install date and app with parameterized SQL."""
    history_scope = TrainingConfig().history(APP, LANGUAGE, FIRST_DATE)
    params = {
        "language": history_scope.language,
        "start": history_scope.start,
        "end": history_scope.end,
    }
    report_df = Snapshot(spark, data_dir).report()
    return run_query(spark, SPOT_CHECK_SQL, params, SPOT_CHECK_SCHEMA, report=report_df)
