"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def component_labels(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def jaccard_rows(
    texts: Sequence[str | None], width: int = 5, threshold: str = "0.75"
) -> list[tuple]:
    """Return (index, shingle count, smallest index in its connected component) for each text."""
    sets = [shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= min_jaccard * (len(sets[a]) + len(sets[b]) - n)
    ]
    return list(
        zip(range(len(sets)), map(len, sets), component_labels(len(sets), edges))
    )


def cosine_rows(vectors: np.ndarray, threshold: float) -> list[tuple]:
    """Return (index, neighbor count, component id, kept) for each vector.

    The component id is the smallest index in the component, and only that vector is marked as kept.
    """
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    labels = component_labels(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()), label, label == n)
        for n, label in enumerate(labels)
    ]


def license_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def rightmost_minima(values: Sequence[int], window: int) -> list[int]:
    starts = range(max(1, len(values) - window + 1))
    windows = (range(start, min(start + window, len(values))) for start in starts)
    return sorted({min(indices, key=lambda n: (values[n], -n)) for indices in windows})
