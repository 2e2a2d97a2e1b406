"""Scoring, evaluation and explainability queries that apply saved models to the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.analytics import explanations, model_quality, model_versions, smaller_trees
from weektwo.operators import metrics
from weektwo.queries.snapshot import Snapshot
from weektwo.schemas import EDITION_KEY, INSTALL_KEY, LABEL_COLUMN, PREDICTION_COLUMN

LEAF_CAPS = (5, 10, 20, 40, 80)


def score_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player's leaf, retention probability and class from the latest model."""
    scored_df = Snapshot(spark, data_dir).scored()
    return scored_df.select(
        *INSTALL_KEY,
        "model_id",
        "leaf_no",
        "probability",
        PREDICTION_COLUMN,
        LABEL_COLUMN,
    )


def churn_risk_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the highest churn risk in each cohort."""
    return model_quality.top_churn_risks(Snapshot(spark, data_dir).scored())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention confusion matrix per app, language and platform."""
    return metrics.confusion_matrix(
        Snapshot(spark, data_dir).scored(), [*EDITION_KEY, "platform"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest models' ROC AUC per app, language and install month."""
    install_month = F.trunc("install_date", "month")
    scored_df = (
        Snapshot(spark, data_dir).scored().withColumn("install_month", install_month)
    )
    return metrics.roc_auc(scored_df, [*EDITION_KEY, "install_month"])


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to stored predictions and track consecutive failures."""
    return model_quality.gate_history(Snapshot(spark, data_dir).report())


def gate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each cohort's accuracy."""
    return model_quality.gate_bootstrap(Snapshot(spark, data_dir).scored())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy, false negatives and quality gate results across probability thresholds."""
    return model_quality.threshold_sweep(Snapshot(spark, data_dir).scored())


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binned predicted probabilities with observed retention rates."""
    return model_quality.calibration_bins(Snapshot(spark, data_dir).scored())


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player segments where the latest models have the highest error rates."""
    return model_quality.error_slices(Snapshot(spark, data_dir).scored())


def latest_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest model for each app and language, with the number of rows awaiting one."""
    return model_versions.latest_model_coverage(
        *Snapshot(spark, data_dir).report_and_models()
    )


def saved_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's accuracy on its training window and on later installs."""
    return model_versions.saved_model_holdout(
        *Snapshot(spark, data_dir).report_and_models()
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model with its previous version at the player level."""
    return model_versions.version_comparison(
        *Snapshot(spark, data_dir).report_and_models()
    )


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each cohort with the model available when it could first be scored."""
    return model_versions.point_in_time_backtest(
        *Snapshot(spark, data_dir).report_and_models()
    )


def purchase_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data leakage from purchases after the first week inflates model metrics."""
    return model_versions.purchase_leak_audit(
        *Snapshot(spark, data_dir).report_and_models()
    )


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the player segments defined by each of the latest trees."""
    return explanations.tree_segments(*Snapshot(spark, data_dir).report_and_models())


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each player's predicted probability into additive feature contributions."""
    return explanations.prediction_reasons(
        *Snapshot(spark, data_dir).report_and_models()
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates retained from churned players in the latest trees."""
    return explanations.feature_importance(
        *Snapshot(spark, data_dir).report_and_models()
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the latest models' accuracy when each feature is permuted."""
    return explanations.permutation_importance(
        *Snapshot(spark, data_dir).report_and_models()
    )


def tree_leaf_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the loss in model quality from capping the number of leaves in the latest trees."""
    return smaller_trees.evaluate_leaf_caps(
        *Snapshot(spark, data_dir).report_and_models(), LEAF_CAPS
    )


def tree_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune branches of the latest trees that do not improve predictions on later installs."""
    return smaller_trees.prune_trees(*Snapshot(spark, data_dir).report_and_models())
