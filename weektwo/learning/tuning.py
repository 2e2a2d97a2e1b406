"""Run a cross-validated grid search over tree limits and refit the best candidates.

A *study* is one independent search, for example for a single app and language. Every function
accepts any number of studies and processes them in the same passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, product
from typing import Any

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weektwo.functions.columns import alias_columns
from weektwo.learning.growth import build_forest, grow_trees
from weektwo.learning.tree import Tree
from weektwo.operators.inputs import summed_label_counts, aggregate_by_inputs
from weektwo.operators.metrics import auc_from_counts, holdout_report
from weektwo.operators.sampling import aggregate_by_fold
from weektwo.schemas import BIGINT, DOUBLE, INT, has_string_ids, build_schema
from weektwo.session import create_small_df
from weektwo.settings import CLASS_METRICS, TreeLimits, TrainingConfig
from weektwo.sources.folders import materialized

LIMIT_COLUMNS = list(TreeLimits._fields)
FOLD_SCORE_COLUMNS = [
    "mean_test_score",
    "mean_train_score",
    "std_test_score",
    "std_train_score",
]

_LEAF_KEY = ["model_id", "leaf_no"]
_LEAF_SCHEMA = build_schema(
    model_id=BIGINT,
    leaf_no=INT,
    train_rows=BIGINT,
    train_retained=BIGINT,
    probabilities=ArrayType(DOUBLE),
)


@dataclass(frozen=True)
class GridSearch:
    """`results` has one row per study and candidate; `trees` are fitted on all training rows."""

    results: DataFrame
    trees: dict[int, Tree]


@dataclass(frozen=True)
class Finalist:
    """A candidate refitted on all training rows, with its cross-validation and holdout scores."""

    study: int
    limits: TreeLimits
    tree: Tree
    scores: dict[str, Any]


def fold_examples(rows: DataFrame, training: TrainingConfig) -> DataFrame:
    """Assign prepared rows to folds and aggregate them within each `study`, `side` and `fold`."""
    if training.fold_by == "user_id":
        numeric_id = (
            F.xxhash64("user_id") if has_string_ids(rows.schema) else F.col("user_id")
        )
        fold = F.pmod(numeric_id, F.lit(training.folds)).cast("int")
        return aggregate_by_inputs(
            rows.withColumn("fold", fold), ["study", "side", "fold"]
        )
    return aggregate_by_fold(rows, ["study", "side"], training)


def grid_search(examples_df: DataFrame, training: TrainingConfig) -> GridSearch:
    """Score every candidate on every fold of the materialized output of `fold_examples`.

    A study is skipped if either label has fewer training rows than there are folds. When folds
    are assigned by user, it is skipped if any fold is empty instead.
    """
    n_folds = training.folds
    n_slots = training.folds + 1
    train_df = examples_df.filter("side = 'train'")
    count_expr = "least(sum(n_retained), sum(n_rows - n_retained))"
    if training.fold_by == "user_id":
        count_expr = "count(DISTINCT fold)"
    eligible_studies = (
        train_df.groupBy("study")
        .agg(*alias_columns(n=count_expr))
        .filter(F.col("n") >= n_folds)
        .collect()
    )
    train_df = train_df.filter(
        F.col("study").isin([row.study for row in eligible_studies])
    )

    # The tree in slot k holds out fold k. The last slot trains on all folds.
    slot = F.explode(F.array_remove(F.lit(list(range(n_slots))), F.col("fold")))
    per_tree_df = train_df.withColumn("slot", slot).selectExpr(
        "*", f"study * {n_slots}L + slot model_id"
    )
    max_limits = max(training.depths), max(training.leaf_caps)
    trees = grow_trees(
        per_tree_df,
        *(
            TreeLimits(*max_limits, permille)
            for permille in training.min_split_permilles
        ),
    )
    refit_trees = {
        model_id // n_slots: tree
        for model_id, tree in trees.items()
        if model_id % n_slots == n_folds
    }
    fold_trees = {
        model_id: tree
        for model_id, tree in trees.items()
        if model_id % n_slots < n_folds
    }

    validation_df = train_df.selectExpr("*", f"study * {n_slots}L + fold AS model_id")
    scores_df = _fold_scores(validation_df, fold_trees, training)
    scores_df = scores_df.withColumn("study", F.expr(f"int(model_id DIV {n_slots})"))
    return GridSearch(_summarize_fold_scores(scores_df, training), refit_trees)


def top_candidates(results_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` candidates per study with their `place`. Ties go to the smaller tree."""
    window = Window.partitionBy("study").orderBy("rank_test_score", *LIMIT_COLUMNS)
    return results_df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def tune(rows: DataFrame, training: TrainingConfig, n: int = 1) -> list[Finalist]:
    """Grid search the training set, refit the top `n` and score them on train and holdout data."""
    spark = rows.sparkSession
    with materialized(fold_examples(rows, training)) as examples_df:
        search = grid_search(examples_df, training)
        if not search.trees:
            return []
        top_rows = sorted(top_candidates(search.results, n).collect(), key=_rank_key)
        limits = [
            TreeLimits(*(row[name] for name in LIMIT_COLUMNS)) for row in top_rows
        ]
        trees = {
            i: search.trees[row.study].cut(*limits[i]) for i, row in enumerate(top_rows)
        }
        forest = build_forest(spark, trees)
        studies_df = create_small_df(
            spark,
            ({"model_id": i, "study": row.study} for i, row in enumerate(top_rows)),
            build_schema(model_id=BIGINT, study=INT),
        )
        predictions_df = forest.predict(
            examples_df.join(forest.lookup(studies_df), "study")
        )
        holdout_scores = {
            r.model_id: r.asDict() for r in holdout_report(predictions_df).collect()
        }
    return [
        Finalist(row.study, limits[i], trees[i], {**row.asDict(), **holdout_scores[i]})
        for i, row in enumerate(top_rows)
    ]


def _rank_key(row: Row) -> tuple[int, int]:
    return row.study, row.place


def _leaf_records(
    model_id: int, tree: Tree, training: TrainingConfig
) -> Iterator[dict[str, Any]]:
    """Yield each leaf's training counts and its predicted probability under every candidate."""
    max_splits = max(training.leaf_caps) - 1
    param_grid = product(training.depths, training.min_split_permilles)
    split_orders = {
        params: list(islice(tree.best_first(*params), max_splits))
        for params in param_grid
    }
    probabilities: dict[int, list[float]] = {leaf: [] for leaf in tree.leaves()}
    for depth, max_leaf_nodes, permille in training.candidates:
        for candidate_leaf in tree.keep_splits(
            set(split_orders[depth, permille][: max_leaf_nodes - 1])
        ).leaves():
            probability = tree.nodes[candidate_leaf].probability
            for leaf in tree.leaves_under(candidate_leaf):
                probabilities[leaf].append(probability)
    for leaf, values in probabilities.items():
        n_churned, n_retained, *_ = tree.nodes[leaf]
        row = (model_id, leaf, n_churned + n_retained, n_retained, values)
        yield dict(zip(_LEAF_SCHEMA.names, row))


def _fold_scores(
    validation_df: DataFrame, trees: Mapping[int, Tree], training: TrainingConfig
) -> DataFrame:
    """Compute the training and validation `score` for each fold and `candidate`.

    Validation rows traverse the full tree only once. Every candidate is a pruned version of that
    tree, so its leaf counts are sufficient to score them all.
    """
    spark = validation_df.sparkSession
    records = (
        r
        for model_id, tree in trees.items()
        for r in _leaf_records(model_id, tree, training)
    )
    predictions_df = build_forest(spark, trees).predict(validation_df)
    group_cols = ["model_id", "candidate", "is_test"]
    unpivot_expr = (
        "stack(2, false, train_rows, train_retained, true, n_rows, n_retained)"
    )
    counts_df = (
        create_small_df(spark, records, _LEAF_SCHEMA)
        .join(
            predictions_df.groupBy("model_id", "leaf_no").agg(*summed_label_counts()),
            _LEAF_KEY,
            "left",
        )
        .selectExpr(
            "model_id",
            "probabilities",
            f"{unpivot_expr} AS (is_test, n_rows, n_retained)",
        )
        .filter("n_rows > 0")
        .selectExpr("*", "posexplode(probabilities) AS (candidate, probability)")
        .groupBy(*group_cols, "probability")
        .agg(*summed_label_counts())
    )
    if training.scoring == "roc_auc":
        return auc_from_counts(counts_df, group_cols).selectExpr(
            *group_cols, "auc AS score"
        )
    confusion_matrix_aggs = alias_columns(
        tp="sum(IF(probability > 0.5, n_retained, 0))",
        fp="sum(IF(probability > 0.5, n_rows - n_retained, 0))",
        fn="sum(IF(probability > 0.5, 0, n_retained))",
        tn="sum(IF(probability > 0.5, 0, n_rows - n_retained))",
    )
    score_expr = f"nvl({CLASS_METRICS[training.scoring]}, 0) AS score"
    return (
        counts_df.groupBy(group_cols)
        .agg(*confusion_matrix_aggs)
        .selectExpr(*group_cols, score_expr)
    )


def _summarize_fold_scores(scores_df: DataFrame, training: TrainingConfig) -> DataFrame:
    # Sum in sorted order so identical trees get bit-identical means, and therefore equal ranks.
    def mean_sql(array_col: str, term: str = "x") -> str:
        return f"try_divide(aggregate({array_col}, 0D, (sum, x) -> sum + {term}), size({array_col}))"

    grid = (", ".join(map(str, values)) for values in zip(*training.candidates))
    score_arrays = alias_columns(
        test="sort_array(collect_list(IF(is_test, score, NULL)))",
        train="sort_array(collect_list(IF(is_test, NULL, score)))",
    )
    summary_cols = alias_columns(
        **{
            name: f"array({values})[candidate]"
            for name, values in zip(LIMIT_COLUMNS, grid)
        },
        mean_test_score=mean_sql("test"),
        mean_train_score=mean_sql("train"),
        std_test_score=f"sqrt({mean_sql('test', 'pow(x - mean_test_score, 2)')})",
        std_train_score=f"sqrt({mean_sql('train', 'pow(x - mean_train_score, 2)')})",
    )
    study_scores = F.collect_list("mean_test_score").over(Window.partitionBy("study"))
    candidate_score = F.col("mean_test_score")
    rank = 1 + F.size(
        F.filter(
            study_scores, lambda score: score - candidate_score > training.tie_tolerance
        )
    )
    return (
        scores_df.groupBy("study", "candidate")
        .agg(*score_arrays)
        .select("study", *summary_cols)
        .select(
            "study", *LIMIT_COLUMNS, rank.alias("rank_test_score"), *FOLD_SCORE_COLUMNS
        )
    )
