"""Test that packing preserves all tokens, fills sequences and balances each step across ranks."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, tuples
from tests.llm.brute_force import packed
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    random_text,
    create_documents_df,
)
from weektwo.llm import tokens
from weektwo.llm.packing import (
    PackedSequence,
    balance_steps,
    pack_documents,
    plan_sequences,
)
from weektwo.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from weektwo.llm.tokens import TextEncoder, tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.integers(1, 80)), st.sets(st.integers(1, 32), min_size=1, max_size=3)
)
def test_each_token_is_packed_once_and_only_last_sequence_needs_padding(lengths, tiers):
    plan = list(plan_sequences(lengths, list(tiers)))
    positions = [
        (p.row, p.start + n)
        for _, pieces in plan
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(positions) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    padding = [tier - sum(piece.length for piece in pieces) for tier, pieces in plan]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_fills_long_sequences_from_shorter_tiers_without_splitting():
    plan = plan_sequences([27, 9, 7, 4, 1, 2, 2], tiers=[4, 16])
    assert [(tier, [piece.length for piece in pieces]) for tier, pieces in plan] == [
        (16, [16]),
        (16, [11, 4, 1]),
        (16, [9, 7]),
        (4, [2, 2]),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS[1:-1]) | st.text()).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode_batch(pa.array(texts)).to_pylist() == [
        packed(ids_of(t)) for t in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 500)
    small_cache_encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), by_word=True)
    rng = random.Random(1)
    for text in (random_text(rng, 20) for _ in range(20)):
        assert small_cache_encoder.encode_batch(pa.array([text])).to_pylist() == [
            packed(ids_of(text))
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, by_word=True)
    expected = packed(Tokenizer.from_file(str(path)).encode("a  b").ids)
    assert TextEncoder(path).encode_batch(pa.array(["a  b", None])).to_pylist() == [
        expected,
        b"",
    ]


def test_pieces_reconstruct_documents_and_fill_sequences(spark, encoder, ids_of):
    rng = random.Random(2)
    texts = [random_text(rng, int(rng.lognormvariate(4, 1.3))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, random_text(rng, 50_000)]
    corpus_df = with_conflicting_columns(
        documents(spark, texts), "start", "length", "tier", "ids"
    ).coalesce(2)
    pieces = pack_documents(corpus_df, encoder, 1, pool_tokens=100_000).collect()

    by_document = defaultdict(bytes)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(by_document[piece.doc_id])
        assert (len(piece.ids), zlib.crc32(piece.ids)) == (
            4 * piece.length,
            piece.ids_crc32,
        )
        by_document[piece.doc_id] += piece.ids
        by_sequence[piece.sequence_id, piece.tier].append((piece.offset, piece.length))
    assert by_document == {
        n: packed([*ids_of(text), 1]) for n, text in enumerate(texts)
    }
    assert all(
        4 * piece.doc_tokens == len(by_document[piece.doc_id]) for piece in pieces
    )

    padding = []
    for (_, tier), spans in by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        padding.append(tier - sum(lengths))
    assert min(padding) == 0 and sum(map(bool, padding)) <= 2
    assert {tier for _, tier in by_sequence} == {128, 512, 2048}

    assignments = {
        (piece.step, piece.rank, piece.tier, piece.sequence_id) for piece in pieces
    }
    assert len(assignments) == len(by_sequence)
    assert len({(step, tier) for step, _, tier, _ in assignments}) == len(
        {step for step, *_ in assignments}
    )
    assert all(
        n * tier <= 2048
        for (*_, tier), n in Counter(row[:3] for row in assignments).items()
    )


def test_steps_are_full_and_costs_are_balanced_across_ranks():
    rng, sequences = random.Random(3), []
    for _ in range(12_000):
        tier = rng.choice([512, 2048])
        split_point = rng.randrange(tier)
        sequences.append(
            PackedSequence(tier, split_point**2 + (tier - split_point) ** 2)
        )
    steps = list(balance_steps(batched(sequences, 4000), ranks=4, rank_tokens=2048))
    assert Counter(sequence for step in steps for _, sequence in step) == Counter(
        sequences
    )
    costs = defaultdict(Counter)
    token_counts = defaultdict(Counter)
    for step, assignments in enumerate(steps):
        for rank, sequence in assignments:
            costs[sequence.tier, step][rank] += sequence.cost
            token_counts[sequence.tier, step][rank] += sequence.tier
    full_steps = [
        step
        for step, ranks in token_counts.items()
        if ranks == dict.fromkeys(range(4), 2048)
    ]
    assert len(full_steps) >= len(token_counts) - 2
    assert all(
        max(costs[step].values()) <= 1.03 * min(costs[step].values())
        for step in full_steps
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, encoder):
    corpus_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]).coalesce(
        1
    )
    pieces_df = pack_documents(corpus_df, encoder, 1).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert_same_rows(tuples(pieces_df), [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)])
    assert pack_documents(documents(spark, []), encoder, 1).collect() == []
