"""Evaluate saved models: coverage, holdout accuracy, version comparison, backtests and leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.dates import start_of_day
from weektwo.operators.forest import IS_LEAF
from weektwo.operators.inputs import (
    is_usable,
    prepare_model_inputs,
    has_purchase_leakage,
)
from weektwo.operators.metrics import (
    GATE_COLUMNS,
    IS_CORRECT,
    gate_cohorts,
    holdout_report,
)
from weektwo.operators.scoring import Models
from weektwo.schemas import COHORT_KEY, EDITION_KEY, FEATURE_COLUMNS, LABEL_COLUMN
from weektwo.settings import Settings, TrainingConfig, Windows


def latest_model_coverage(report: DataFrame, models: Models) -> DataFrame:
    """Return each edition's latest model, if any, and the number of report rows pending scoring."""
    leaf_counts = models.forest.nodes.groupBy("model_id").agg(
        F.expr(f"count_if({IS_LEAF}) n_leaves")
    )
    count_aggs = {
        "n_rows": "count(*)",
        "n_usable": F.count_if(is_usable()),
        "n_waiting": F.count_if(is_usable() & F.isnull("retention_predict")),
    }
    return (
        models.latest.catalog.join(leaf_counts, "model_id")
        .select(*EDITION_KEY, "model_id", "model_version", "model_name", "n_leaves")
        .join(
            report.groupBy(EDITION_KEY).agg(*alias_columns(**count_aggs)),
            EDITION_KEY,
            "full",
        )
        .fillna(0, list(count_aggs))
    )


def saved_model_holdout(
    report: DataFrame, models: Models, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute each saved model's accuracy on its training period and on all later install dates."""
    split_expr = "IF(install_date <= train_end, 'train', 'test')"
    model_inputs = (
        models.assign(prepare_model_inputs(report), "train_end")
        .filter(F.datediff("train_end", "install_date") < config.lookback_days)
        .select(
            "*", *alias_columns(side=split_expr, n_rows="1", n_retained=LABEL_COLUMN)
        )
    )
    scores = holdout_report(models.forest.predict(model_inputs))
    all_model_scores = models.catalog.select("model_id").join(
        scores, "model_id", "left"
    )
    return all_model_scores.fillna(0, ["n_train", "n_test"])


def version_comparison(report: DataFrame, models: Models) -> DataFrame:
    """Compare each model with its previous version on installs after both training periods."""
    version_window = Window.partitionBy(EDITION_KEY).orderBy("model_version")
    version_pairs = models.catalog.withColumns(
        {
            "previous_model_id": F.lag("model_id").over(version_window),
            "seen_until": F.greatest(
                "train_end", F.lag("train_end").over(version_window)
            ),
        }
    ).filter("previous_model_id IS NOT NULL")
    holdout = (
        Models(version_pairs, models.forest)
        .assign(prepare_model_inputs(report), "previous_model_id", "seen_until")
        .filter("install_date > seen_until")
    )
    new_model_results = models.forest.predict(holdout).selectExpr(
        *FEATURE_COLUMNS,
        LABEL_COLUMN,
        "model_id new_id",
        "previous_model_id model_id",
        f"{IS_CORRECT} new_right",
    )
    count_aggs = {
        "n_rows": "count(*)",
        "both_right": f"count_if(new_right AND {IS_CORRECT})",
        "only_new_right": f"count_if(new_right AND NOT {IS_CORRECT})",
        "only_old_right": f"count_if(NOT new_right AND {IS_CORRECT})",
        "both_wrong": f"count_if(NOT new_right AND NOT {IS_CORRECT})",
    }
    grouped_results = models.forest.predict(new_model_results).groupBy(
        F.col("new_id").alias("model_id")
    )
    return (
        version_pairs.select("model_id", "previous_model_id")
        .join(grouped_results.agg(*alias_columns(**count_aggs)), "model_id", "left")
        .fillna(0, list(count_aggs))
        .selectExpr(
            "*", "try_divide(only_new_right - only_old_right, n_rows) AS accuracy_gain"
        )
    )


def point_in_time_backtest(
    report: DataFrame, models: Models, settings: Settings = Settings()
) -> DataFrame:
    """Apply the quality gate to each cohort using the latest model as of its first scoring time."""
    newer_versions_window = (
        Window.partitionBy(EDITION_KEY)
        .orderBy(F.desc("model_version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_periods = models.catalog.withColumn(
        "replaced_ts", F.min("saved_ts").over(newer_versions_window)
    )
    model_inputs = (
        Models(validity_periods, models.forest)
        .assign(prepare_model_inputs(report), "saved_ts", "replaced_ts")
        .withColumn("scored_ts", start_of_day(settings.windows.predict_age))
        .filter(
            "saved_ts < scored_ts AND (replaced_ts IS NULL OR replaced_ts >= scored_ts)"
        )
    )
    gate_results = gate_cohorts(models.forest.predict(model_inputs), settings.gate)
    return gate_results.selectExpr(
        *COHORT_KEY, "model_id", "tn + fp + fn + tp AS n_rows", *GATE_COLUMNS
    )


def purchase_leak_audit(
    report: DataFrame, models: Models, windows: Windows = Windows()
) -> DataFrame:
    """Compare each edition's accuracy with and without leakage from post-observation purchases."""
    model_inputs = models.latest.assign(prepare_model_inputs(report)).withColumn(
        "leaks", has_purchase_leakage(windows)
    )
    leak_free_inputs = (
        models.latest.forest.predict(model_inputs)
        .selectExpr(*model_inputs.columns, f"{IS_CORRECT} AS was_right")
        .withColumn("iap_status_m", F.expr("IF(leaks, 0, iap_status_m)"))
    )
    metrics = alias_columns(
        n_rows="count(*)",
        n_payers="count(first_iap_date)",
        n_leaked="count_if(leaks)",
        n_flipped=f"count_if(was_right != ({IS_CORRECT}))",
        accuracy="count_if(was_right) / count(*)",
        accuracy_without_leak=f"count_if({IS_CORRECT}) / count(*)",
    )
    return (
        models.latest.forest.predict(leak_free_inputs)
        .groupBy(EDITION_KEY)
        .agg(*metrics)
    )
