"""Evaluate predictions against labels and apply the quality gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.scores import round_to_four_places
from weektwo.operators.inputs import label_counts
from weektwo.operators.ordering import running_totals
from weektwo.schemas import COHORT_KEY, LABEL_COLUMN, PREDICTION_COLUMN
from weektwo.settings import QualityGate

# Confusion matrix cells, as (label, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
GATE_COLUMNS = ["score", "right_in_predictwrong", "passed"]
HOLDOUT_SCORES = ["all_train_score", "all_test_score", "all_score_diff"]
IS_CORRECT = f"{LABEL_COLUMN} = {PREDICTION_COLUMN}"


def confusion_counts() -> list[Column]:
    """Return the `tn`, `fp`, `fn` and `tp` aggregate expressions for scored rows."""
    return [
        F.expr(
            f"count_if({LABEL_COLUMN} = {label} AND {PREDICTION_COLUMN} = {predicted}) AS {cell}"
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group with each cell's `n_rows` and `share`, including empty cells."""
    stack_args = ", ".join(
        f"{label}, {predicted}, {cell}"
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    )
    return (
        scored.groupBy(*group_by)
        .agg(*confusion_counts(), F.count("*").alias("n_group"))
        .selectExpr(
            *group_by,
            "n_group",
            f"stack(4, {stack_args}) AS ({LABEL_COLUMN}, {PREDICTION_COLUMN}, n_rows)",
        )
        .selectExpr(
            *group_by,
            LABEL_COLUMN,
            PREDICTION_COLUMN,
            "n_rows",
            "try_divide(n_rows, n_group) AS share",
        )
    )


def with_prediction_metrics(counts: DataFrame) -> DataFrame:
    """Add `score` (accuracy) and `right_in_predictwrong` (false omission rate) to confusion counts.

    The false omission rate is the share of predicted churners who returned, or null if there are
    no predicted churners.
    """
    return counts.withColumns(
        {
            "score": round_to_four_places(
                F.expr("try_divide(tn + tp, tn + fp + fn + tp)")
            ),
            "right_in_predictwrong": round_to_four_places(
                F.expr("try_divide(fn, tn + fn)")
            ),
        }
    )


def apply_quality_gate(
    counts: DataFrame, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Add the prediction metrics and `passed`. A model that never predicts churn fails the gate."""
    meets_min_score = F.col("score") >= gate.min_score
    within_max_omission = F.col("right_in_predictwrong") <= gate.max_omission
    passed = F.coalesce(meets_min_score & within_max_omission, F.lit(False))
    return with_prediction_metrics(counts).withColumn("passed", passed)


def gate_cohorts(scored: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Return confusion counts, metrics and the quality gate result per cohort and model."""
    return apply_quality_gate(
        scored.groupBy(*COHORT_KEY, "model_id").agg(*confusion_counts()), gate
    )


def prediction_counts(report: DataFrame) -> DataFrame:
    """Count players by stored prediction, install date, app, platform and language."""
    return (
        report.filter("retention_predict IS NOT NULL")
        .groupBy(
            "install_date",
            "retention_predict",
            "app_name",
            "platform",
            "puzzle_language",
        )
        .agg(F.count("*").alias("n_players"))
    )


def auc_from_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC from label counts per group and `probability`.

    A retained/churned pair counts as 1 if the retained row has the higher probability and 0.5 if tied.
    A tree has one probability per leaf, so a window partition is bounded by the tree's leaf count.
    """
    counts = counts.withColumn("n_churned", F.expr("n_rows - n_retained"))
    u_statistic = "sum(n_retained * (n_churned_before + n_churned / 2))"
    aggregates = alias_columns(
        n_retained="sum(n_retained)",
        n_churned="sum(n_churned)",
        auc=f"try_divide({u_statistic}, double(sum(n_retained)) * sum(n_churned))",
    )
    return (
        running_totals(counts, group_by, ["probability"], ["n_churned"])
        .groupBy(*group_by)
        .agg(*aggregates)
    )


def roc_auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC AUC of tree-scored rows. It is null for groups missing either class."""
    return auc_from_counts(
        scored.groupBy(*group_by, "probability").agg(*label_counts()), group_by
    )


def holdout_report(scored: DataFrame) -> DataFrame:
    """Return each model's `train` and `test` accuracy, and their gap as a measure of overfitting.

    Each scored row represents `n_rows` players, of whom `n_retained` were retained.
    """

    def sum_expr(split: str, value: str = "n_rows") -> str:
        return f"sum(IF(side = '{split}', {value}, 0))"

    def accuracy_expr(split: str) -> str:
        n_correct = f"IF({PREDICTION_COLUMN} = 1, n_retained, n_rows - n_retained)"
        return f"try_divide({sum_expr(split, n_correct)}, {sum_expr(split)})"

    aggregates = alias_columns(
        n_train=sum_expr("train"),
        n_test=sum_expr("test"),
        all_train_score=accuracy_expr("train"),
        all_test_score=accuracy_expr("test"),
        all_score_diff=f"abs({accuracy_expr('train')} - {accuracy_expr('test')})",
    )
    return scored.groupBy("model_id").agg(*aggregates)
