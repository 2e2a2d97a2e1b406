"""Tests for winnowing fingerprint selection and its match detection guarantee."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import tuples
from tests.llm.brute_force import rightmost_minima
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
)
from weektwo.llm.winnowing import (
    Winnowing,
    jaccard_similarity,
    matches,
    rolling_hashes,
    window_minima,
)


def fingerprint(text: str | None, winnowing: Winnowing) -> list[tuple[int, int]]:
    [result] = winnowing.fingerprint_batch(pa.array([text], pa.string())).to_pylist()
    return list(zip(result["hashes"], result["positions"]))


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 20))
def test_selects_rightmost_minimum_per_window(values, window):
    hashes = np.array(values, np.uint64) << np.uint64(16)
    assert window_minima(hashes, window).tolist() == rightmost_minima(values, window)


@given(st.lists(st.integers(1, 0x110000), min_size=6, max_size=40))
def test_rolling_hashes_match_individual_kgram_hashes(values):
    symbols = np.array(values, np.uint32)
    expected = [
        rolling_hashes(symbols[n : n + 6], 6)[0] for n in range(len(values) - 5)
    ]
    assert rolling_hashes(symbols, 6).tolist() == expected


@settings(deadline=None)
@given(
    st.text("abç𝒜", min_size=8, max_size=8),
    st.lists(st.text("abc "), min_size=4, max_size=4),
)
def test_shared_passage_matches_at_same_relative_offset(passage, contexts):
    winnowing = Winnowing(k=4, window=5)
    fingerprints = [
        {
            (value, offset - len(prefix))
            for value, offset in fingerprint(prefix + passage + suffix, winnowing)
        }
        for prefix, suffix in (contexts[:2], contexts[2:])
    ]
    assert any(
        0 <= offset <= len(passage) - winnowing.k
        for _, offset in fingerprints[0] & fingerprints[1]
    )


def test_long_text_fingerprint_matches_brute_force():
    winnowing = Winnowing(3, 7)
    text = "".join(random.Random(1).choices("abcd", k=140_000))
    kgrams = [text[n : n + 3] for n in range(len(text) - 2)]
    hash_by_kgram = {
        kgram: fingerprint(kgram, winnowing)[0][0] for kgram in set(kgrams)
    }
    positions = rightmost_minima([hash_by_kgram[kgram] % 2**64 for kgram in kgrams], 7)
    assert fingerprint(text, winnowing) == [
        (hash_by_kgram[kgrams[n]], n) for n in positions
    ]


def test_jaccard_similarity_and_match_offsets_reflect_text_overlap(spark):
    rng = random.Random(2)
    shared, suffix, prefix = (random_text(rng, 400) for _ in range(3))
    pairs = [
        (shared, "  " + shared.upper()),
        (shared + suffix, prefix + shared),
        ("abc", "xyz"),
    ]
    pairs += [(None, " "), ("", "x"), ("short", "Short")]
    left, right = (Winnowing().fingerprint(column) for column in "ab")
    pairs_df = create_df(spark, "a string, b string", pairs).select(
        left.alias("a"), right.alias("b")
    )
    rows = tuples(
        pairs_df.select(
            jaccard_similarity(F.col("a"), F.col("b")), matches(F.col("a"), F.col("b"))
        )
    )
    assert [round(similarity, 1) for similarity, _ in rows] == [1, 0.3, 0, 1, 0, 1]
    shifts = [
        {match["right"] - match["left"] for match in pair_matches}
        for _, pair_matches in rows
    ]
    assert shifts == [{2}, {len(prefix)}, set(), set(), set(), {0}]


def test_fingerprint_handles_edge_cases_duplicates_and_empty_input(spark):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "hashes", "positions"
    )
    actual = [
        result for (result,) in tuples(input_df.select(Winnowing().fingerprint("text")))
    ]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert [bool(result["hashes"]) for result in actual] == [
        bool((t or "").strip()) for t in EDGE_CASE_TEXTS * 2
    ]
    assert documents(spark, []).select(Winnowing().fingerprint("text")).collect() == []
