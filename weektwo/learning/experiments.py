"""Experiments for evaluating a tree before publishing it. Test rows are never used for training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.learning.growth import fit_trees
from weektwo.learning.tree import ROOT
from weektwo.learning.tuning import (
    FOLD_SCORE_COLUMNS,
    LIMIT_COLUMNS,
    fold_examples,
    grid_search,
    tune,
)
from weektwo.operators.inputs import (
    label_counts,
    prepare_model_inputs,
    aggregate_by_inputs,
)
from weektwo.operators.metrics import (
    CONFUSION_CELLS,
    HOLDOUT_SCORES,
    IS_CORRECT,
    auc_from_counts,
    confusion_counts,
)
from weektwo.operators.report import build_report
from weektwo.operators.sampling import split_by_date
from weektwo.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    EDITION_KEY,
    FEATURE_COLUMNS,
    INT,
    LABEL_COLUMN,
    build_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import TreeLimits, CohortScope, Settings, TrainingConfig, Windows
from weektwo.sources.folders import materialize
from weektwo.sources.tables import GameTables

# Baseline heuristic that a tree must match: players active on most days are retained.
BASELINE_RULE = "load_days > 3"

FINALIST_SCHEMA = build_schema(
    place=INT,
    n_train=BIGINT,
    n_test=BIGINT,
    max_depth=INT,
    max_leaf_nodes=INT,
    rank_test_score=INT,
    **dict.fromkeys([*FOLD_SCORE_COLUMNS, *HOLDOUT_SCORES], DOUBLE),
)


def fit_and_score(df: DataFrame, limits: TreeLimits) -> DataFrame:
    """Fit one tree on the `train` split and score both splits; return no rows if `train` is empty."""
    df = df.selectExpr("*", "side = 'train' AS is_train", "0L AS model_id")
    forest = fit_trees(aggregate_by_inputs(df.filter("is_train"), ["model_id"]), limits)
    return forest.predict(df).filter("leaf_no IS NOT NULL")


def early_churn_model(
    tables: GameTables,
    scope: CohortScope,
    observed_days: int,
    test_start: date,
    limits: TreeLimits,
) -> DataFrame:
    """Fit and score a tree from the raw tables, using features from the first `observed_days`."""
    windows = Windows(observed_days=observed_days, hide_late_purchases=True)
    report = materialize(build_report(tables, scope, windows), "early-report")
    return fit_and_score(
        split_by_date(prepare_model_inputs(report), test_start), limits
    )


def cross_validate(
    prepared: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return each grid candidate's fold scores and rank, treating all `n_rows` as one dataset."""
    df = prepared.selectExpr("*", "0 AS study", "'train' AS side")
    search = grid_search(materialize(fold_examples(df, training), "folds"), training)
    roots = [tree.nodes[ROOT] for tree in search.trees.values()]
    n_rows = sum(root.n_churned + root.n_retained for root in roots)
    return search.results.selectExpr(
        *LIMIT_COLUMNS, f"{n_rows}L n_rows", "rank_test_score", *FOLD_SCORE_COLUMNS
    )


def best_limits(results: DataFrame) -> TreeLimits | None:
    """Return the top-ranked `cross_validate` limits, for `fit_trees` and `TrainingConfig.only`."""
    best = (
        results.orderBy("rank_test_score", *LIMIT_COLUMNS).select(LIMIT_COLUMNS).first()
    )
    return TreeLimits(*best) if best else None


def top_candidates_holdout(
    df: DataFrame, training: TrainingConfig, n: int = 5
) -> DataFrame:
    """Select and refit the top `n` candidates on the `train` split and evaluate them on `test`."""
    top_candidates = tune(df.withColumn("study", F.lit(0)), training, n)
    holdout_scores = (
        candidate.scores for candidate in top_candidates if candidate.scores["n_test"]
    )
    return create_small_df(df.sparkSession, holdout_scores, FINALIST_SCHEMA)


def walk_forward_validate(
    prepared: DataFrame,
    test_starts: Sequence[date],
    test_days: int,
    limits: TreeLimits,
    settings: Settings = Settings(),
) -> DataFrame:
    """For each start date, fit on earlier cohorts and evaluate on the `test_days` from that date.

    The training period ends one window before the start date, so it includes only cohorts whose
    labels are complete on the day the first test cohort is scored.
    """
    train_end_offset = -settings.windows.days
    train_start_offset = train_end_offset - settings.training.lookback_days + 1
    day_offset = F.datediff("install_date", "test_start")
    df = (
        prepared.select(
            "*", F.explode(F.lit(sorted(set(test_starts)))).alias("test_start")
        )
        .filter(
            day_offset.between(train_start_offset, train_end_offset)
            | day_offset.between(0, test_days - 1)
        )
        .select(
            "*",
            *alias_columns(
                model_id="bigint(unix_date(test_start))", is_train=day_offset < 0
            ),
        )
    )
    forest = fit_trees(aggregate_by_inputs(df.filter("is_train"), ["model_id"]), limits)
    scored = forest.predict(
        df.withColumn("model_id", F.expr("IF(is_train, NULL, model_id)"))
    )
    size_exprs = {
        "n_train": "count_if(is_train)",
        "n_test": "count_if(NOT is_train)",
        "n_test_retained": f"count_if(NOT is_train AND {LABEL_COLUMN} = 1)",
    }
    counts = scored.groupBy("test_start").agg(
        *alias_columns(**size_exprs), *confusion_counts()
    )
    start_records = ({"test_start": start} for start in set(test_starts))
    metric_exprs = {
        **{cell: cell for cell in CONFUSION_CELLS},
        "accuracy": "(tn + tp) / n_test",
    }
    return (
        create_small_df(
            prepared.sparkSession, start_records, build_schema(test_start=DATE)
        )
        .join(counts, "test_start", "left")
        .selectExpr(
            "test_start",
            *(f"nvl({name}, 0) AS {name}" for name in size_exprs),
            *(
                f"IF(least(n_train, n_test) > 0, {v}, NULL) AS {k}"
                for k, v in metric_exprs.items()
            ),
        )
    )


def compare_edition_and_pooled_models(df: DataFrame, limits: TreeLimits) -> DataFrame:
    """For each edition, compare the test accuracy of its tree, a pooled tree and the baseline."""
    stack_expr = f"stack(2, true, xxhash64({', '.join(EDITION_KEY)}), false, 0L) AS (is_own, model_id)"
    df = df.selectExpr("*", "side = 'test' AS is_test", stack_expr)
    forest = fit_trees(
        aggregate_by_inputs(df.filter("NOT is_test"), ["model_id"]), limits
    )

    def accuracy_expr(is_correct: str, condition: str) -> str:
        return f"avg(int({is_correct})) FILTER (WHERE is_test AND {condition})"

    comparison_aggs = alias_columns(
        n_train="count_if(is_own AND NOT is_test)",
        n_test="count_if(is_own AND is_test)",
        rule_accuracy=accuracy_expr(f"int({BASELINE_RULE}) = {LABEL_COLUMN}", "is_own"),
        own_accuracy=accuracy_expr(IS_CORRECT, "is_own"),
        pooled_accuracy=accuracy_expr(IS_CORRECT, "NOT is_own"),
    )
    edition_metrics = forest.predict(df).groupBy(EDITION_KEY).agg(*comparison_aggs)
    return edition_metrics.filter("n_train > 0 AND n_test > 0")


def evaluate_candidate_features(
    df: DataFrame, candidates: Sequence[str], limits: TreeLimits
) -> DataFrame:
    """For each candidate column, fit a tree with it as an extra feature and evaluate on `test`.

    The `none` candidate uses only the standard features. All trees are trained in the same passes.
    """
    candidate_names = ["none", *candidates]
    feature_columns = [*FEATURE_COLUMNS, "candidate"]
    candidate_values = F.posexplode(F.array(F.lit(0), *candidates)).alias(
        "model_id", "candidate"
    )
    trials = df.select("*", candidate_values).withColumn(
        "model_id", F.col("model_id").cast("bigint")
    )
    forest = fit_trees(
        aggregate_by_inputs(trials.filter("side = 'train'"), ["model_id", "candidate"]),
        limits,
        feature_columns,
    )
    tree_aggs = alias_columns(
        n_train="max(n_churned + n_retained)",
        n_splits="int(count_if(feature = 'candidate'))",
    )
    scored = forest.predict(trials.filter("side = 'test'"))
    counts = materialize(
        scored.groupBy("model_id", "probability").agg(*label_counts()), "trials"
    )
    n_correct = "sum(IF(probability > 0.5, n_retained, n_rows - n_retained))"
    return (
        counts.groupBy("model_id")
        .agg(
            *alias_columns(n_test="sum(n_rows)", accuracy=f"{n_correct} / sum(n_rows)")
        )
        .join(auc_from_counts(counts, ["model_id"]), "model_id")
        .join(forest.nodes.groupBy("model_id").agg(*tree_aggs), "model_id")
        .withColumn("candidate", F.lit(candidate_names)[F.col("model_id")])
        .select("candidate", "n_train", "n_test", "n_splits", "accuracy", "auc")
    )
