"""Model evaluation metrics. `scored` is the output of `operators.scoring.score`.

Every function aggregates the player-level rows first. Subsequent windows run over cohorts,
leaves or slices, whose cardinality does not grow with the number of players.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.inputs import label_counts, add_presence_flags
from weektwo.operators.metrics import (
    GATE_COLUMNS,
    IS_CORRECT,
    confusion_counts,
    apply_quality_gate,
)
from weektwo.schemas import (
    COHORT_KEY,
    EDITION_KEY,
    INSTALL_KEY,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
)
from weektwo.settings import QualityGate

SLICE_DIMENSIONS = [
    "platform",
    "first_nation",
    "load_days",
    "enjoy_status_m",
    "iap_status_m",
]


def gate_history(report: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Apply the quality gate to each cohort's stored predictions and count consecutive failures."""
    predicted = report.where("retention_predict IN (0, 1)")
    scored = add_presence_flags(predicted).withColumnRenamed(
        "retention_predict", PREDICTION_COLUMN
    )
    cohort_counts = scored.groupBy(COHORT_KEY).agg(
        F.count("*").alias("n_rows"), *confusion_counts()
    )
    date_window = Window.partitionBy(EDITION_KEY).orderBy("install_date")
    last_passed_cohort = F.max(F.expr("IF(passed, cohort_no, 0)")).over(date_window)
    consecutive_failures = (F.col("cohort_no") - last_passed_cohort).alias(
        "failed_in_a_row"
    )
    return (
        apply_quality_gate(cohort_counts, gate)
        .withColumn("cohort_no", F.count("*").over(date_window))
        .select(*COHORT_KEY, "n_rows", *GATE_COLUMNS, consecutive_failures)
    )


def threshold_sweep(scored: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Compute each edition's confusion matrix and quality gate result at thresholds from 0 to 100%."""
    # Use exact arithmetic so that a probability equal to the threshold does not exceed it.
    above_threshold = "100BD * leaf_retained > decimal(cutoff_pct) * leaf_rows"
    confusion_aggs = alias_columns(
        tn=f"sum(IF({above_threshold}, 0, n_rows - n_retained))",
        fp=f"sum(IF({above_threshold}, n_rows - n_retained, 0))",
        fn=f"sum(IF({above_threshold}, 0, n_retained))",
        tp=f"sum(IF({above_threshold}, n_retained, 0))",
    )
    leaf_thresholds = _label_counts_per_leaf(scored).selectExpr(
        "*", "explode(sequence(0, 100)) AS cutoff_pct"
    )
    return apply_quality_gate(
        leaf_thresholds.groupBy(*EDITION_KEY, "cutoff_pct").agg(*confusion_aggs), gate
    )


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and actual retention in equal-width probability bins, with Brier scores."""
    bin_no = F.expr(
        f"int(least({n_bins}BD * leaf_retained DIV leaf_rows, {n_bins - 1})) AS bin"
    )
    squared_error = "n_retained * pow(1 - probability, 2) + (n_rows - n_retained) * pow(probability, 2)"
    metrics = alias_columns(
        n_rows="sum(n_rows)",
        mean_probability="sum(n_rows * probability) / sum(n_rows)",
        retained_share="sum(n_retained) / sum(n_rows)",
        brier=f"sum({squared_error}) / sum(n_rows)",
    )
    return _label_counts_per_leaf(scored).groupBy(*EDITION_KEY, bin_no).agg(*metrics)


def error_slices(scored: DataFrame) -> DataFrame:
    """Compute the error rate of each single-dimension slice and its ratio to the edition's rate."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in SLICE_DIMENSIONS)
    count_aggs = {
        "n_rows": "count(*)",
        "n_wrong": f"count_if(NOT {IS_CORRECT})",
        "n_missed": f"count_if({LABEL_COLUMN} > {PREDICTION_COLUMN})",
    }
    dimension_window = Window.partitionBy(*EDITION_KEY, "dimension")
    overall_rate = F.sum("n_wrong").over(dimension_window) / F.sum("n_rows").over(
        dimension_window
    )
    return (
        scored.groupBy(*EDITION_KEY, *SLICE_DIMENSIONS)
        .agg(*alias_columns(**count_aggs))
        .selectExpr(
            "*", f"stack({len(SLICE_DIMENSIONS)}, {stack_args}) AS (dimension, slice)"
        )
        .groupBy(*EDITION_KEY, "dimension", "slice")
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
        .withColumn("error_rate", F.expr("n_wrong / n_rows"))
        .withColumn("error_ratio", F.try_divide("error_rate", overall_rate))
    )


def gate_bootstrap(
    scored: DataFrame,
    gate: QualityGate = QualityGate(),
    n_resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each cohort's accuracy to separate failure from noise.

    When sampling n rows with replacement, the number of correct predictions is binomial. Resamples
    are therefore drawn from two counts per cohort, without replicating any player rows.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_interval(
        n_rows: pd.Series, accuracy: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        samples = (
            np.random.default_rng(cohort_seed).binomial(n, p, n_resamples) / n
            for n, p, cohort_seed in zip(n_rows, accuracy, seeds)
        )
        return pd.Series(
            [np.quantile(accuracies, [0.025, 0.975]) for accuracies in samples]
        )

    cohort_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *COHORT_KEY), 1)
    interval_columns = alias_columns(
        accuracy_low="bounds[0]",
        accuracy_high="bounds[1]",
        clearly_failing=F.col("bounds")[1] < gate.min_score,
    )
    return (
        scored.groupBy(COHORT_KEY)
        .agg(
            *alias_columns(
                n_rows="count(*)", accuracy=f"count_if({IS_CORRECT}) / count(*)"
            )
        )
        .withColumn("bounds", bootstrap_interval("n_rows", "accuracy", cohort_seed))
        .select(*COHORT_KEY, "n_rows", "accuracy", *interval_columns)
    )


def top_churn_risks(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return each cohort's `n` predicted churners with the lowest retention probability.

    Spark applies the top-`n` limit within each task before shuffling by cohort.
    """
    risk_window = Window.partitionBy(COHORT_KEY).orderBy(
        "probability", "user_id", "platform"
    )
    return (
        scored.where(f"{PREDICTION_COLUMN} = 0")
        .groupBy(INSTALL_KEY)
        .agg(F.min("probability").alias("probability"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .where(F.col("risk_rank") <= n)
        .select(*COHORT_KEY, "risk_rank", "user_id", "platform", "probability")
    )


def _label_counts_per_leaf(scored: DataFrame) -> DataFrame:
    grouped_by_leaf = scored.groupBy(
        *EDITION_KEY, "leaf_rows", "leaf_retained", "probability"
    )
    return grouped_by_leaf.agg(*label_counts())
