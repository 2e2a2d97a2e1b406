"""Score rows with decision trees stored as a table of nodes.

Each tree is packed into a few parallel arrays and traversed with a short chain of array lookups.
The generated code is therefore the same for one tree or thousands, and scoring needs no shuffle of
the rows and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.schemas import FEATURE_COLUMNS, PREDICTION_COLUMN

# About 100 MB once packed. Larger forests use a shuffle join with adaptive skew handling.
MAX_BROADCAST_NODES = 1_000_000

IS_LEAF = "left_no = -1"
PROBABILITY = "n_retained / (n_churned + n_retained)"
NODE_CLASS = "int(n_retained > n_churned)"


def traverse_trees(
    df: DataFrame, depth: int, inputs: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Traverse `depth` levels from node index `_root` and add the final node index as `_at`.

    `df` must contain the input columns and four arrays indexed by node: `_tested` (an index into
    `inputs`), `_threshold`, `_left` and `_right`. Both children of a leaf point to the leaf itself.
    """
    step_exprs = [
        f"array({', '.join(f'double({name})' for name in inputs)}) AS _inputs"
    ]
    node_col = "_root"
    for step in range(depth):
        goes_left = (
            f"get(_inputs, get(_tested, {node_col})) <= get(_threshold, {node_col})"
        )
        step_exprs.append(
            f"get(IF({goes_left}, _left, _right), {node_col}) AS _step{step}"
        )
        node_col = f"_step{step}"
    return df.selectExpr("*", *step_exprs).selectExpr(*df.columns, f"{node_col} AS _at")


@dataclass(frozen=True)
class Forest:
    """Decision trees keyed by `model_id`, with upper bounds on their node count and depth."""

    nodes: DataFrame
    n_nodes: int
    depth: int
    inputs: Sequence[str] = tuple(FEATURE_COLUMNS)

    @property
    def is_small(self) -> bool:
        return self.n_nodes <= MAX_BROADCAST_NODES

    def lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the forest is small. `df` must have at most one row per node."""
        return F.broadcast(df) if self.is_small else df

    def only(self, models: DataFrame) -> Forest:
        """Filter to the trees of the given models, recounting the nodes if the forest is large."""
        nodes = self.nodes.join(
            self.lookup(models.select("model_id")), "model_id", "left_semi"
        )
        return replace(
            self, nodes=nodes, n_nodes=self.n_nodes if self.is_small else nodes.count()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with the tree matching its `model_id`.

        Adds `leaf_no`, the leaf's stored `leaf_rows` and `leaf_retained`, its `probability`
        and its predicted class. All are null for rows with no matching tree.
        """
        with_trees = df.join(self.lookup(self._packed()), "model_id", "left")
        traversed = traverse_trees(with_trees, self.depth, self.inputs)
        depth_error_expr = (
            f"raise_error('a tree is more than {self.depth} splits deep')"
        )
        leaf_expr = (
            f"IF(_at IS NULL, NULL, coalesce(get(_leaves, _at), {depth_error_expr}))"
        )
        # The generator also blocks predicate pushdown into the traversal, which would inline
        # each step's expression into the next.
        return traversed.selectExpr(*df.columns, f"inline(array({leaf_expr}))")

    def paths(self) -> DataFrame:
        """Return each node with its stored `probability` and `node_class` and its `path` from the root.

        Each path step contains an ancestor's `node_no`, `feature`, `threshold` and
        `probability`, plus `went_left` for the branch taken.
        """

        def collect_edges(child_col: str, went_left: str) -> str:
            step_expr = f"struct(node_no, feature, threshold, probability, {went_left} AS went_left)"
            return f"collect_list(IF({IS_LEAF}, NULL, struct({child_col} AS child, {step_expr} AS step)))"

        prediction_cols = alias_columns(probability=PROBABILITY, node_class=NODE_CLASS)
        nodes = self.nodes.select("*", *prediction_cols).drop("n_churned", "n_retained")
        tree_aggs = alias_columns(
            members=F.collect_list(F.struct(*nodes.columns)),
            parents=f"map_from_entries({collect_edges('left_no', 'true')} || {collect_edges('right_no', 'false')})",
        )
        path_expr = f"""aggregate(
            sequence(1, {self.depth}),
            slice(map_values(parents), 1, 0),
            (path, _) -> array_compact(
                array_prepend(path, parents[coalesce(get(path, 0).node_no, node_no)])))"""
        return (
            nodes.groupBy("model_id")
            .agg(*tree_aggs)
            .selectExpr("inline(members)", "parents")
            .selectExpr(*nodes.columns, f"{path_expr} AS path")
        )

    def _packed(self) -> DataFrame:
        """Pack each tree into one row with the arrays for `traverse_trees` and the leaf predictions."""
        quoted_inputs = ", ".join(f"'{name}'" for name in self.inputs)
        node_expr = f"""struct(
            node_no,
            int(greatest(array_position(array({quoted_inputs}), feature), 1)) - 1 AS tested,
            threshold,
            IF({IS_LEAF}, node_no, left_no) AS left_no,
            IF({IS_LEAF}, node_no, right_no) AS right_no,
            IF({IS_LEAF}, struct(
                node_no AS leaf_no,
                n_churned + n_retained AS leaf_rows,
                n_retained AS leaf_retained,
                {PROBABILITY} AS probability,
                {NODE_CLASS} AS {PREDICTION_COLUMN}), NULL) AS leaf)"""
        to_node_index = "no -> int(array_position(numbers, no)) - 1"
        return (
            self.nodes.groupBy("model_id")
            .agg(F.expr(f"collect_list({node_expr}) AS tree"))
            .selectExpr("*", "transform(tree, node -> node.node_no) AS numbers")
            .selectExpr(
                "model_id",
                "int(array_position(numbers, 0)) - 1 AS _root",
                "tree.tested AS _tested",
                "tree.threshold AS _threshold",
                f"transform(tree.left_no, {to_node_index}) AS _left",
                f"transform(tree.right_no, {to_node_index}) AS _right",
                "tree.leaf AS _leaves",
            )
        )
