"""Test that the grouped prefix join finds the same components as an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, tuples
from tests.llm.brute_force import jaccard_rows, component_labels
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    mutate_text,
    random_text,
    create_documents_df,
)
from weektwo.llm import jaccard, shingles
from weektwo.llm.arrays import lengths_to_offsets
from weektwo.llm.group_join import GroupJoin
from weektwo.llm.jaccard import drop_near_duplicates, jaccard_components


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate duplicate clusters, edit chains, templated texts and shared passages.

    Many pairs are close to the similarity threshold.
    """
    rng = random.Random(5)
    base = random_text(rng, 90)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 70)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    long_text = random_text(rng, 30_000)
    texts = (
        [mutate_text(rng, base, rng.randrange(6)) for _ in range(150)]
        + [base.upper()] * 60
        + chain
    )
    texts += [f"{passage} {random_text(rng, rng.randrange(1, 30))}" for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(120)]
    texts += (
        [random_text(rng, 50) for _ in range(20)]
        + [long_text, mutate_text(rng, long_text, 300)]
        + EDGE_CASE_TEXTS * 2
    )
    return rng.sample(texts, len(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=4), st.integers(0, 1)), min_size=1
    ),
    st.sampled_from([Fraction(1, 2), Fraction(2, 3), Fraction(3, 4)]),
)
def test_group_join_matches_brute_force(sets, threshold):
    sizes = np.array([len(tokens) + n_unshared for tokens, n_unshared in sets])
    flat_tokens = np.array([token for tokens, _ in sets for token in sorted(tokens)])
    overlaps = {
        (a, b): len(sets[a][0] & sets[b][0])
        for a, b in combinations(range(len(sets)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]
    join = GroupJoin(
        sizes,
        flat_tokens,
        lengths_to_offsets([len(tokens) for tokens, _ in sets]),
        threshold,
    )
    assert join.components().tolist() == component_labels(len(sets), edges)


def test_avoids_pairwise_comparison_of_below_threshold_sets_with_shared_edits(
    monkeypatch,
):
    rng = random.Random(3)
    comparison_counts = []
    original_overlaps = GroupJoin._overlaps
    edits = (set(rng.sample(range(400), 90)) for _ in range(300))
    sets = [
        sorted(n if n in changed else 400 + n for n in range(400)) for changed in edits
    ]
    sets.append(sets[-1])

    def overlaps_spy(join, member, candidates):
        comparison_counts.append(len(candidates))
        return original_overlaps(join, member, candidates)

    monkeypatch.setattr(GroupJoin, "_overlaps", overlaps_spy)
    sizes = np.full(len(sets), 400)
    join = GroupJoin(
        sizes, np.concatenate(sets), lengths_to_offsets(sizes), Fraction(3, 4)
    )
    assert join.components().tolist() == [*range(300), 299]
    assert sum(comparison_counts) < 2 * len(sets)


def test_batches_small_cells_into_few_udf_calls(spark, monkeypatch):
    rng = random.Random(4)
    group_counts = []
    original_map_groups = jaccard.map_groups
    originals = [random_text(rng, 80) for _ in range(200)]
    texts = originals + [f"{text} more" for text in originals]

    def map_groups_spy(df, by, *args):
        group_counts.append(df.select(by).distinct().count())
        return original_map_groups(df, by, *args)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    result_df = jaccard_components(documents(spark, texts))
    assert_same_rows(tuples(result_df), jaccard_rows(texts, 5, "0.75"))
    assert sum(group_counts) < 20


@pytest.mark.parametrize(
    "width, threshold, block_sets, common",
    [(5, "0.75", 1024, shingles.MAX_COMMON), (5, "0.75", 8, 20), (3, "0.9", 16, 0)],
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, width, threshold, block_sets, common
):
    monkeypatch.setattr(shingles, "MAX_COMMON", common)
    texts = make_near_duplicate_corpus()
    result_df = jaccard_components(
        documents(spark, texts), width, float(threshold), block_sets
    )
    assert_same_rows(tuples(result_df), jaccard_rows(texts, width, threshold))


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    seven_words, eight_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (7, 8, 10)
    )
    rows = [
        (9, seven_words),
        (4, eight_words),
        (4, eight_words),
        (None, seven_words),
        (2, ten_words),
        (9, "x"),
        (None, "y"),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (0, None), (1, " ")]),
        "key",
        "component_id",
        "row",
    )
    assert_same_rows(
        tuples(jaccard_components(corpus_df)),
        [
            (9, 3, 4),
            (4, 4, 4),
            (4, 4, 4),
            (None, 3, 4),
            (2, 6, 2),
            (9, 1, 9),
            (None, 1, None),
        ]
        + [(0, 0, 0), (1, 0, 1)],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(corpus_df, "identity")
    )
    assert deduplicated_df.columns == [*corpus_df.columns, "identity"]
    assert_same_rows(
        tuples(deduplicated_df.select("doc_id", "text")),
        [(4, eight_words), (2, ten_words), (9, "x"), (None, "y"), (0, None), (1, " ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
