"""Gradient-boosted trees for binary classification, using only DataFrame operations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weektwo.sources.folders import materialized

MAX_BIN = 255

# Gradients are summed as integer multiples of this unit so results do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree count, depth, learning rate and regularization."""

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.5
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A binary tree where node n has children 2n and 2n + 1. Rows go left if bin <= threshold."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf_sql(self, node: int = 1, as_value: bool = False) -> str:
        if node not in self.splits:
            return f"{self.values[node]!r}D" if as_value else str(node)
        feature, threshold = self.splits[node]
        left, right = (self.leaf_sql(2 * node + side, as_value) for side in (0, 1))
        return f"IF(`{feature}` <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    base_margin: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the feature columns used in training."""
        terms = [
            f"{self.base_margin!r}D",
            *(tree.leaf_sql(as_value=True) for tree in self.trees),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_boosted_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit boosted trees with logistic loss on all rows, using features binned from 0 to `MAX_BIN`.

    Rows with identical features are aggregated up front. Each tree level then takes one
    aggregation, and only its histogram by node, feature and bin is collected. Training stops early
    when no split exceeds `min_gain`. For empty input, the model always predicts 0.5.
    """
    bin_cols = [
        F.least(F.col(name), F.lit(MAX_BIN)).cast("int").alias(name)
        for name in feature_cols
    ]
    aggregated_df = df.groupBy(*bin_cols).agg(
        F.count("*").alias("_rows"), F.sum(label_col).alias("_ones")
    )
    with materialized(aggregated_df) as counts_df:
        n_rows, n_positive = (
            n or 0 for n in counts_df.agg(F.sum("_rows"), F.sum("_ones")).first()
        )
        model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
        for _ in range(params.trees):
            tree = _grow_tree(counts_df, feature_cols, model, params)
            if not tree.splits:
                break
            model = replace(model, trees=(*model.trees, tree))
    return model


def _grow_tree(
    counts_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    gradients_df = counts_df.withColumn("_chance", model.probability()).selectExpr(
        *(f"`{name}`" for name in feature_cols),
        f"bigint((_rows * _chance - _ones) / {_FIXED_POINT_UNIT!r}D) AS _gradient",
        f"bigint(_rows * _chance * (1 - _chance) / {_FIXED_POINT_UNIT!r}D) AS _curvature",
    )
    feature_bins = F.posexplode(F.array(*feature_cols)).alias("_feature", "_bin")
    tree, frontier = Tree(), [1]
    for _ in range(params.depth):
        histogram_df = (
            gradients_df.withColumn("_node", F.expr(tree.leaf_sql()))
            .filter(F.col("_node").isin(frontier))
            .select("_node", feature_bins, "_gradient", "_curvature")
            .groupBy("_node", "_feature", "_bin")
            .agg(F.sum("_gradient"), F.sum("_curvature"))
        )
        frontier = []
        for node, (feature_idx, threshold, child_sums) in _best_splits(
            histogram_df.collect(), params
        ).items():
            tree.splits[node] = feature_cols[feature_idx], threshold
            for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                tree.values[child] = (
                    -params.learning_rate * gradient / (hessian + params.ridge)
                )
                frontier.append(child)
        if not frontier:
            break
    return tree


def _best_splits(histogram: Iterable[Row], params: BoostingParams) -> dict[int, tuple]:
    """Return each node's best feature and bin, with the gradient and Hessian sums of both children.

    Ties go to the lowest feature index, then the lowest bin.
    """
    feature_histograms = defaultdict(list)
    for node, feature_idx, bin_idx, gradient, hessian in sorted(histogram):
        feature_histograms[node, feature_idx].append(
            (bin_idx, gradient * _FIXED_POINT_UNIT, hessian * _FIXED_POINT_UNIT)
        )

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + params.ridge) / 2

    best_splits, best_gains = {}, {}
    for (node, feature_idx), bins in feature_histograms.items():
        total = [sum(bin_stats[i] for bin_stats in bins) for i in (1, 2)]
        left = (0.0, 0.0)
        for bin_idx, gradient, hessian in bins[:-1]:
            left = left[0] + gradient, left[1] + hessian
            right = total[0] - left[0], total[1] - left[1]
            gain = score_leaf(*left) + score_leaf(*right) - score_leaf(*total)
            if gain > best_gains.get(node, params.min_gain):
                best_splits[node], best_gains[node] = (
                    feature_idx,
                    bin_idx,
                    (left, right),
                ), gain
    return best_splits
