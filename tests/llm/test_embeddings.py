"""Test that the grid order join matches an all-pairs comparison and prunes distant candidates."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.comparison import assert_same_rows, tuples
from tests.llm.brute_force import cosine_rows
from tests.llm.made_up import with_conflicting_columns, create_df
from weektwo.llm.embeddings import (
    CosinePrefilter,
    candidate_block_pairs,
    candidate_interval_pairs,
    embedding_duplicates,
    assign_blocks_to_tiles,
)


def make_clustered_vectors(n_vectors: int, width: int) -> np.ndarray:
    """Generate clustered vectors with many pairs near the threshold. One third are identical."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_vectors // 6, width))
    vectors = (
        rng.choice(centroids, n_vectors) + rng.normal(size=(n_vectors, width)) * 0.22
    )
    vectors[rng.choice(n_vectors, n_vectors // 3, replace=False)] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "width, threshold, block_rows", [(48, 0.95, None), (3, 0.999, 25)]
)
def test_edges_and_components_match_brute_force(spark, width, threshold, block_rows):
    vectors = make_clustered_vectors(1800, width)
    df = create_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    result_df = embedding_duplicates(df, threshold, block_rows=block_rows)
    assert_same_rows(
        tuples(result_df), cosine_rows(vectors.astype(np.float64), threshold)
    )


def test_batched_tiles_find_all_edges_with_mixed_dimensions(spark):
    low_dim = make_clustered_vectors(600, 24)
    high_dim = make_clustered_vectors(300, 32)
    rows = enumerate(low_dim.tolist() + high_dim.tolist())
    df = create_df(spark, "vec_id long, embedding array<float>", rows)
    result_df = embedding_duplicates(df, block_rows=8, wave_blocks=300)
    expected = cosine_rows(low_dim.astype(np.float64), 0.95) + [
        (len(low_dim) + n, degree, len(low_dim) + component_id, is_kept)
        for n, degree, component_id, is_kept in cosine_rows(
            high_dim.astype(np.float64), 0.95
        )
    ]
    assert_same_rows(tuples(result_df), expected)


def test_tiles_cover_each_pair_once_with_bounded_block_replication(spark):
    pairs = list(combinations_with_replacement(range(64), 2))
    assignments = assign_blocks_to_tiles(
        create_df(spark, "a long, b long", pairs), 64
    ).collect()
    assert (
        sorted((row.block, partner) for row in assignments for partner in row.partners)
        == pairs
    )
    assert len(assignments) == 64 * 8


@pytest.mark.parametrize("width", [1, 2, 64, 1500])
def test_prefilter_keeps_pairs_exactly_at_threshold(width):
    rng = np.random.default_rng(width)
    for _ in range(200):
        # The bound is tight for vectors that differ only in the first coordinate.
        pair = np.tile(rng.normal(size=width), (2, 1))
        pair[1, 0] += rng.normal()
        normalized = pair / np.linalg.norm(pair, axis=1, keepdims=True)
        rows, columns = CosinePrefilter(
            normalized, normalized[0] @ normalized[1]
        ).candidates(slice(0, 1), slice(1, 2))
        assert (rows.tolist(), columns.tolist()) == ([0], [1])


def test_prefilter_prunes_dissimilar_vectors():
    vectors = np.random.default_rng(2).normal(size=(400, 64))
    vectors[250] = vectors[7]
    prefilter = CosinePrefilter(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0.95
    )
    rows, columns = prefilter.candidates(slice(0, 200), slice(200, 400))
    assert (rows.tolist(), columns.tolist()) == ([7], [250])


def test_prunes_distant_interval_pairs():
    points = np.linspace(0, 16, 4096, endpoint=False)[:, None]
    pairs = candidate_interval_pairs(
        points, slice(0, 4096), slice(0, 4096), epsilon=0.5
    )
    expected = [(a, b) for a in range(16) for b in (a, a + 1) if b < 16]
    assert sorted((a.start // 256, b.start // 256) for a, b in pairs) == expected


def test_prunes_distant_block_pairs(spark):
    corners = [(float(n // 15), float(n % 15)) for n in range(300)]
    rows = ((n, [x, y], [x + 0.5, y + 0.5]) for n, (x, y) in enumerate(corners))
    blocks_df = create_df(
        spark, "block long, low array<double>, high array<double>", rows
    )
    pairs = combinations_with_replacement(range(300), 2)
    adjacent_pairs = [
        (a, b) for a, b in pairs if math.dist(corners[a], corners[b]) <= 1
    ]
    assert (
        sorted(tuples(candidate_block_pairs(blocks_df, 300, epsilon=0.6)))
        == adjacent_pairs
    )


def test_invalid_vectors_have_no_matches_and_null_or_duplicate_ids_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [
        (22, [-1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [1.0] * 3000),
        (None, [0.0, 1.0]),
    ]
    df = create_df(
        spark,
        "vec_id long, embedding array<double>",
        [*enumerate(invalid_vectors), *rows],
    )
    assert_same_rows(
        tuples(
            embedding_duplicates(
                with_conflicting_columns(df, "key", "vector", "n_links", "kept")
            )
        ),
        [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23, 24)]
        + [
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(None, 0, None, False)],
    )
    assert embedding_duplicates(df.limit(0)).collect() == []
