"""Evaluate the effect of leaf caps and pruning on the latest trees.

Spark counts the stored rows at each leaf. Truncating or pruning a tree is sequential, so it runs
as one small Python task per model, using only the tree's nodes and those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from weektwo.functions.columns import alias_columns
from weektwo.learning import tree as tree_module
from weektwo.learning.tree import Tree
from weektwo.operators.scoring import Models, score
from weektwo.schemas import BIGINT, BOOLEAN, INT, LABEL_COLUMN, build_schema

# Pickle the tree module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_module)

# Maps each node number to the counts of stored rows that reach it, indexed by label.
LeafCounts = dict[int, list[int]]


def evaluate_leaf_caps(
    report: DataFrame, models: Models, leaf_caps: Sequence[int]
) -> DataFrame:
    """Truncate each tree best-first to each leaf cap and count correct and changed predictions."""

    def evaluate_tree(tree: Tree, node_counts: LeafCounts) -> Iterator[tuple]:
        for cap in leaf_caps:
            new_leaves = tree.cut(max_leaf_nodes=cap).leaves()
            predictions = {
                new_leaf: tree.nodes[new_leaf].predicted_class
                for new_leaf in new_leaves
            }
            n_changed = sum(
                sum(node_counts[leaf])
                for new_leaf in new_leaves
                for leaf in tree.leaves_under(new_leaf)
                if tree.nodes[leaf].predicted_class != predictions[new_leaf]
            )
            n_rows = sum(sum(node_counts[new_leaf]) for new_leaf in new_leaves)
            n_correct = sum(
                node_counts[new_leaf][predictions[new_leaf]] for new_leaf in new_leaves
            )
            yield cap, len(new_leaves), n_rows, n_correct, n_changed

    columns = {"leaf_cap": INT, "n_leaves": INT, "n_rows": BIGINT, "n_right": BIGINT}
    return _apply_per_tree(report, models, evaluate_tree, **columns, n_changed=BIGINT)


def prune_trees(report: DataFrame, models: Models) -> DataFrame:
    """Prune each tree on installs after its training period and return the remaining nodes."""

    def prune_tree(tree: Tree, node_counts: LeafCounts) -> Iterator[tuple]:
        misclassified = {
            node_no: node_counts[node_no][1 - node.predicted_class]
            for node_no, node in tree.nodes.items()
        }
        pruned, errors = tree.prune(misclassified)
        for node_no, node in pruned.nodes.items():
            yield node_no, not node.children, sum(node_counts[node_no]), errors[node_no]

    holdout = models.latest.assign(report, "train_end").where(
        "install_date > train_end"
    )
    columns = {"node_no": INT, "is_leaf": BOOLEAN, "n_rows": BIGINT, "n_errors": BIGINT}
    return _apply_per_tree(
        holdout.select(report.columns), models, prune_tree, **columns
    )


def _apply_per_tree(
    report: DataFrame,
    models: Models,
    study: Callable[[Tree, LeafCounts], Iterator[tuple]],
    **columns: DataType,
) -> DataFrame:
    schema = build_schema(model_id=BIGINT, **columns)
    arrow_schema = to_arrow_schema(schema)

    def process_tree(nodes: pa.Table) -> pa.Table:
        records = {record["node_no"]: record for record in nodes.to_pylist()}
        tree = Tree.from_records(records.values())
        node_counts = {
            node_no: [
                sum(
                    records[leaf][count_column] or 0
                    for leaf in tree.leaves_under(node_no)
                )
                for count_column in ("reached_churned", "reached_retained")
            ]
            for node_no in records
        }
        rows = (
            (nodes["model_id"][0].as_py(), *row) for row in study(tree, node_counts)
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )

    count_aggs = alias_columns(
        reached_churned=f"count_if({LABEL_COLUMN} = 0)",
        reached_retained=f"sum({LABEL_COLUMN})",
    )
    by_leaf = score(report, models).groupBy(
        "model_id", F.col("leaf_no").alias("node_no")
    )
    return (
        models.latest.forest.nodes.join(
            by_leaf.agg(*count_aggs), ["model_id", "node_no"], "left"
        )
        .groupBy("model_id")
        .applyInArrow(process_tree, schema)
    )
