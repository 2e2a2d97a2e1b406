"""Decision tree structure. Stores only nodes and label counts, never player rows."""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import islice
from typing import Any, NamedTuple

ROOT = 0
NO_CHILD = -1
# Splits whose gains are within this tolerance are treated as tied.
GAIN_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A node with label counts. Internal nodes send rows left when `feature <= threshold`."""

    n_churned: int
    n_retained: int
    feature: str = ""
    threshold: float = 0.0
    left_no: int = NO_CHILD
    right_no: int = NO_CHILD

    @property
    def children(self) -> tuple[int, ...]:
        return () if self.left_no == NO_CHILD else (self.left_no, self.right_no)

    @property
    def n_rows(self) -> int:
        return self.n_churned + self.n_retained

    @property
    def probability(self) -> float:
        return self.n_retained / self.n_rows

    @property
    def predicted_class(self) -> int:
        return int(self.n_retained > self.n_churned)

    @property
    def impurity(self) -> float:
        return 2 * self.n_churned * self.n_retained / self.n_rows


class Tree:
    """A decision tree stored as a mapping from node number to node, with the root at 0."""

    def __init__(self, nodes: Mapping[int, Node]) -> None:
        self.nodes = dict(nodes)

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Tree:
        return cls(
            {r["node_no"]: Node(*(r[name] for name in Node._fields)) for r in records}
        )

    def records(self, model_id: int) -> list[dict[str, Any]]:
        """Serialize the tree to node table records."""
        return [
            {"model_id": model_id, "node_no": node_no, **node._asdict()}
            for node_no, node in sorted(self.nodes.items())
        ]

    def levels(self) -> Iterator[list[int]]:
        """Yield the node numbers at each depth, starting from the root."""
        level = [ROOT]
        while level:
            yield level
            level = [
                child for node_no in level for child in self.nodes[node_no].children
            ]

    def leaves(self) -> list[int]:
        return [node_no for node_no, node in self.nodes.items() if not node.children]

    def split(self, node_no: int, feature: str, threshold: float, left: Node) -> None:
        """Split leaf k into children 2k + 1 (`left`) and 2k + 2 (the remaining label counts)."""
        n_churned, n_retained, *_ = self.nodes[node_no]
        left_no = 2 * node_no + 1
        right_no = 2 * node_no + 2
        self.nodes[node_no] = Node(
            n_churned, n_retained, feature, threshold, left_no, right_no
        )
        self.nodes[left_no] = left
        self.nodes[right_no] = Node(
            n_churned - left.n_churned, n_retained - left.n_retained
        )

    def gain(self, node_no: int) -> float:
        """Return the impurity decrease from an internal node's split."""
        node = self.nodes[node_no]
        return node.impurity - sum(
            self.nodes[child].impurity for child in node.children
        )

    def holds_permille(self, node_no: int, permille: int) -> bool:
        """Return whether a node contains at least `permille` thousandths of the tree's rows."""
        return 1000 * self.nodes[node_no].n_rows >= permille * self.nodes[ROOT].n_rows

    def best_first(
        self, max_depth: int | None = None, min_split_permille: int = 0
    ) -> Iterator[int]:
        """Yield internal node numbers in best-first order, expanding the highest gain each step."""
        depths, gains = {}, {}

        def enqueue_if_eligible(node_no: int, depth: int) -> None:
            can_split = self.nodes[node_no].children and (
                max_depth is None or depth < max_depth
            )
            if can_split and self.holds_permille(node_no, min_split_permille):
                depths[node_no], gains[node_no] = depth, self.gain(node_no)

        enqueue_if_eligible(ROOT, 0)
        while gains:
            gain_cutoff = max(gains.values()) - GAIN_TOLERANCE
            best_no = min(
                node_no for node_no, gain in gains.items() if gain >= gain_cutoff
            )
            yield best_no
            del gains[best_no]
            for child in self.nodes[best_no].children:
                enqueue_if_eligible(child, depths[best_no] + 1)

    def cut(
        self,
        max_depth: int | None = None,
        max_leaf_nodes: int | None = None,
        min_split_permille: int = 0,
    ) -> Tree:
        """Return the subtree produced by best-first growth within the given limits."""
        n_splits = None if max_leaf_nodes is None else max_leaf_nodes - 1
        split_order = self.best_first(max_depth, min_split_permille)
        return self.keep_splits(set(islice(split_order, n_splits)))

    def keep_splits(self, splits: Container[int]) -> Tree:
        """Return a copy of the tree with every node not in `splits` collapsed into a leaf."""
        nodes, stack = {}, [ROOT]
        while stack:
            node_no = stack.pop()
            node = self.nodes[node_no]
            nodes[node_no] = (
                node if node_no in splits else Node(node.n_churned, node.n_retained)
            )
            stack += nodes[node_no].children
        return Tree(nodes)

    def leaves_under(self, node_no: int) -> Iterator[int]:
        stack = [node_no]
        while stack:
            node_no = stack.pop()
            children = self.nodes[node_no].children
            stack += children
            if not children:
                yield node_no

    def prune(self, node_errors: Mapping[int, int]) -> tuple[Tree, dict[int, int]]:
        """Apply reduced-error pruning, keeping only subtrees with fewer errors than a single leaf.

        Returns the pruned tree and the error count of the subtree rooted at each node.
        """
        subtree_errors = dict(node_errors)
        splits_to_keep = set()
        for level in reversed(list(self.levels())):
            for node_no in level:
                children = self.nodes[node_no].children
                child_errors = sum(subtree_errors[child] for child in children)
                if children and child_errors < subtree_errors[node_no]:
                    subtree_errors[node_no] = child_errors
                    splits_to_keep.add(node_no)
        return self.keep_splits(splits_to_keep), subtree_errors
