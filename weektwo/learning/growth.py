"""Train exact Gini decision trees level by level, sharing each data pass across many trees.

MLlib's trees bin their features, merge leaves that predict the same class and do not support a
leaf limit, which is half of the search grid. Here each level takes one aggregation that returns a
few candidate splits per expandable leaf, regardless of the row count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import batched, islice
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weektwo.learning.splits import BLOCK_WIDTH, GINI_TOLERANCE, best_cuts, value_counts
from weektwo.learning.tree import ROOT, Node, Tree
from weektwo.operators.forest import Forest, traverse_trees
from weektwo.operators.inputs import summed_label_counts
from weektwo.schemas import (
    BIGINT,
    DOUBLE,
    FEATURE_COLUMNS,
    INT,
    NODE_SCHEMA,
    build_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import TreeLimits
from weektwo.sources.folders import materialized

# Limits the number of nodes broadcast and candidate splits collected in a single pass.
TREES_PER_PASS = 128

_LAYOUT_SCHEMA = build_schema(
    model_id=BIGINT,
    _root=INT,
    _tested=ArrayType(INT),
    _threshold=ArrayType(DOUBLE),
    _left=ArrayType(INT),
    _right=ArrayType(INT),
    _open=ArrayType(ArrayType(INT)),
)


def grow_trees(
    examples_df: DataFrame, *limits: TreeLimits, inputs: Sequence[str] = FEATURE_COLUMNS
) -> dict[int, Tree]:
    """Grow one tree per `model_id` from examples with aggregated label counts.

    Each tree is grown just enough for `Tree.cut` to return the exact best-first tree for each of
    `limits`, or for any lower depth or leaf limit, so one run covers an entire search grid.
    """
    with materialized(
        examples_df.groupBy("model_id", *inputs).agg(*summed_label_counts())
    ) as counts_df:
        root_counts = (
            counts_df.groupBy("model_id")
            .agg(*summed_label_counts(), F.count("*"))
            .collect()
        )
        trees = {
            model_id: Tree({ROOT: Node(n_rows - n_retained, n_retained)})
            for model_id, n_rows, n_retained, _ in sorted(root_counts)
        }
        in_blocks = any(
            size > BLOCK_WIDTH for *_, size in root_counts
        ) and _has_high_cardinality(counts_df, inputs)
        for batch in batched(trees.items(), TREES_PER_PASS):
            for depth in range(max(limit.max_depth for limit in limits)):
                if not _add_level(
                    counts_df, dict(batch), depth, limits, in_blocks, inputs
                ):
                    break
    return trees


def fit_trees(
    examples_df: DataFrame, limits: TreeLimits, inputs: Sequence[str] = FEATURE_COLUMNS
) -> Forest:
    """Fit one tree per `model_id` within `limits` and return a `Forest` for prediction."""
    grown_trees = grow_trees(examples_df, limits, inputs=inputs)
    trees = {model_id: tree.cut(*limits) for model_id, tree in grown_trees.items()}
    return replace(build_forest(examples_df.sparkSession, trees), inputs=inputs)


def build_forest(spark: SparkSession, trees: Mapping[int, Tree]) -> Forest:
    """Convert trees keyed by `model_id` to a node table that is scored like a saved model."""
    records = [
        record for model_id, tree in trees.items() for record in tree.records(model_id)
    ]
    depth = max((len(list(tree.levels())) - 1 for tree in trees.values()), default=0)
    return Forest(create_small_df(spark, records, NODE_SCHEMA), len(records), depth)


def _has_high_cardinality(examples_df: DataFrame, inputs: Sequence[str]) -> bool:
    cardinality_df = value_counts(examples_df, [], inputs).groupBy("input_no").count()
    return not cardinality_df.filter(F.col("count") > BLOCK_WIDTH).isEmpty()


def _add_level(
    examples_df: DataFrame,
    trees: dict[int, Tree],
    depth: int,
    limits: Sequence[TreeLimits],
    in_blocks: bool,
    inputs: Sequence[str],
) -> bool:
    """Split the expandable leaves at `depth` in place and return whether any were split."""
    layouts = [
        _layout(model_id, tree, expandable_leaves, inputs)
        for model_id, tree in trees.items()
        if (
            expandable_leaves := {
                leaf
                for limit in limits
                for leaf in _expandable_leaves(tree, depth, limit)
            }
        )
    ]
    if not layouts:
        return False
    layouts_df = F.broadcast(
        create_small_df(examples_df.sparkSession, layouts, _LAYOUT_SCHEMA)
    )
    # Use the same number of traversal steps at every level so code is generated and compiled once.
    n_steps = max(limit.max_depth for limit in limits) - 1
    traversed_df = traverse_trees(
        examples_df.join(layouts_df, "model_id"), n_steps, inputs
    )
    leaf_examples_df = traversed_df.selectExpr(
        *examples_df.columns, "explode(get(_open, _at)) AS node_no"
    )

    candidates: dict[tuple[int, int], list[Row]] = defaultdict(list)
    for split in best_cuts(
        leaf_examples_df, ["model_id", "node_no"], in_blocks, inputs
    ).collect():
        candidates[split.model_id, split.node_no].append(split)
    for (model_id, node_no), splits in candidates.items():
        gini_cutoff = min(split.gini for split in splits) + GINI_TOLERANCE
        tied_splits = (split for split in splits if split.gini <= gini_cutoff)
        best = min(tied_splits, key=lambda split: (split.input_no, split.threshold))
        left = Node(best.n_left - best.retained_left, best.retained_left)
        trees[model_id].split(node_no, inputs[best.input_no], best.threshold, left)
    return bool(candidates)


def _expandable_leaves(tree: Tree, depth: int, limits: TreeLimits) -> set[int]:
    """Return the impure leaves at `depth` that best-first growth can reach within `limits`.

    Deeper splits only add candidates for the same leaf budget, so a leaf excluded now can never
    qualify later.
    """
    _, max_leaf_nodes, permille = limits
    level = next(
        islice(tree.cut(depth, max_leaf_nodes, permille).levels(), depth, None), []
    )
    return {
        n
        for n in level
        if tree.nodes[n].impurity > 0 and tree.holds_permille(n, permille)
    }


def _layout(
    model_id: int, tree: Tree, expandable_leaves: set[int], inputs: Sequence[str]
) -> dict[str, Any]:
    """Flatten a tree into the arrays expected by `traverse_trees`.

    A node's `_open` entry contains its node number if it is to be split, and is empty otherwise.
    """
    index_by_node = {node_no: i for i, node_no in enumerate(tree.nodes)}
    nodes = list(tree.nodes.values())
    return {
        "model_id": model_id,
        "_root": index_by_node[ROOT],
        "_tested": [
            inputs.index(node.feature) if node.children else 0 for node in nodes
        ],
        "_threshold": [node.threshold for node in nodes],
        "_left": [index_by_node.get(node.left_no, i) for i, node in enumerate(nodes)],
        "_right": [index_by_node.get(node.right_no, i) for i, node in enumerate(nodes)],
        "_open": [
            [node_no] if node_no in expandable_leaves else [] for node_no in tree.nodes
        ],
    }
