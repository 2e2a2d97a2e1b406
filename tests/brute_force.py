"""Brute-force reference implementations of the tree algorithms, in plain Python over lists of rows."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import pairwise

from tests.comparison import connect
from weektwo.queries.sql import expected_sql
from weektwo.queries.training import TEST_START
from weektwo.schemas import FEATURE_COLUMNS, LABEL_COLUMN

Nodes = dict[int, dict]


def query(data_dir: str, sql: str) -> list[dict]:
    return connect(data_dir).sql(sql).to_arrow_table().to_pylist()


def usable_rows(data_dir: str) -> list[dict]:
    features_sql = expected_sql("model_features")
    sql = f"SELECT * REPLACE (install_date::DATE AS install_date) FROM ({features_sql})"
    return query(data_dir, sql)


def split_rows(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    train = [row for row in rows if row["install_date"] < TEST_START]
    return train, [row for row in rows if row["install_date"] >= TEST_START]


def get_latest_trees(data_dir: str) -> list[tuple[dict, Nodes, list[dict]]]:
    """Return each latest model with its nodes and the feature rows for its app and language."""
    nodes = query(data_dir, "FROM tree_nodes")
    rows = usable_rows(data_dir)
    return [
        (
            model,
            {
                node["node_no"]: node
                for node in nodes
                if node["model_id"] == model["model_id"]
            },
            [row for row in rows if edition(row) == edition(model)],
        )
        for model in query(data_dir, expected_sql("latest_model"))
    ]


def edition(row: dict) -> tuple[str, str]:
    return row["app_name"], row["puzzle_language"]


def path(nodes: Nodes, row: dict) -> list[dict]:
    visited = [nodes[0]]
    while (node := visited[-1])["left_no"] != -1:
        goes_left = row[node["feature"]] <= node["threshold"]
        visited.append(nodes[node["left_no"] if goes_left else node["right_no"]])
    return visited


def predicted_class(node: dict) -> int:
    return int(node["n_retained"] > node["n_churned"])


def probability(nodes: Nodes, row: dict) -> float:
    leaf = path(nodes, row)[-1]
    return leaf["n_retained"] / (leaf["n_churned"] + leaf["n_retained"])


def accuracy(nodes: Nodes, rows: list[dict]) -> float:
    return sum(
        predicted_class(path(nodes, row)[-1]) == row[LABEL_COLUMN] for row in rows
    ) / len(rows)


def f1(nodes: Nodes, rows: list[dict]) -> float:
    confusion = Counter(
        (row[LABEL_COLUMN], predicted_class(path(nodes, row)[-1])) for row in rows
    )
    return (
        2
        * confusion[1, 1]
        / max(1, 2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def rule_accuracy(rows: list[dict]) -> float:
    return sum((row["load_days"] > 3) == row[LABEL_COLUMN] for row in rows) / len(rows)


def auc(scores: list[float], labels: list[int]) -> float:
    churned, retained = (
        Counter(s for s, y in zip(scores, labels) if y == label) for label in (0, 1)
    )
    u_statistic = sum(
        n_pos * n_neg * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score, n_pos in retained.items()
        for neg_score, n_neg in churned.items()
    )
    return u_statistic / (retained.total() * churned.total())


def impurity(n_rows: int, n_retained: int) -> Fraction:
    return Fraction(2 * n_retained * (n_rows - n_retained), n_rows)


def grow_tree(
    rows: list[dict],
    max_depth: int,
    max_leaves: int | None = None,
    min_split_permille: int = 0,
    inputs: list[str] = FEATURE_COLUMNS,
) -> Nodes:
    """Grow a tree best-first using exact fractions. Node k has children 2k + 1 and 2k + 2."""
    nodes, best_splits = {}, {}

    def add_leaf(node_no: int, samples: list[dict], depth: int) -> None:
        n_retained = sum(row[LABEL_COLUMN] for row in samples)
        counts = dict(n_churned=len(samples) - n_retained, n_retained=n_retained)
        nodes[node_no] = dict(
            node_no=node_no,
            feature="",
            threshold=0.0,
            left_no=-1,
            right_no=-1,
            **counts,
        )
        can_split = depth < max_depth and 1000 * len(
            samples
        ) >= min_split_permille * len(rows)
        if (
            can_split
            and 0 < n_retained < len(samples)
            and (splits := _candidate_splits(samples, inputs))
        ):
            split_impurity, feature_idx, threshold = min(splits)
            gain = impurity(len(samples), n_retained) - split_impurity
            best_splits[node_no] = (
                gain,
                inputs[feature_idx],
                threshold,
                samples,
                depth,
            )

    add_leaf(0, rows, 0)
    while best_splits and (max_leaves is None or len(nodes) < 2 * max_leaves - 1):
        node_no = max(best_splits, key=lambda k: (best_splits[k][0], -k))
        _, feature, threshold, samples, depth = best_splits.pop(node_no)
        children = dict(left_no=2 * node_no + 1, right_no=2 * node_no + 2)
        nodes[node_no] |= dict(feature=feature, threshold=threshold, **children)
        add_leaf(
            2 * node_no + 1,
            [row for row in samples if row[feature] <= threshold],
            depth + 1,
        )
        add_leaf(
            2 * node_no + 2,
            [row for row in samples if row[feature] > threshold],
            depth + 1,
        )
    return nodes


def _candidate_splits(
    rows: list[dict], inputs: list[str]
) -> list[tuple[Fraction, int, float]]:
    splits = []
    total_retained = sum(row[LABEL_COLUMN] for row in rows)
    for feature_idx, feature in enumerate(inputs):
        value_counts = Counter(row[feature] for row in rows)
        retained_counts = Counter(row[feature] for row in rows if row[LABEL_COLUMN])
        n_left = retained_left = 0
        for low, high in pairwise(sorted(value_counts)):
            n_left = n_left + value_counts[low]
            retained_left = retained_left + retained_counts[low]
            right_impurity = impurity(
                len(rows) - n_left, total_retained - retained_left
            )
            splits.append(
                (
                    impurity(n_left, retained_left) + right_impurity,
                    feature_idx,
                    (low + high) / 2,
                )
            )
    return splits
