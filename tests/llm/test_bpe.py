"""Test that batched BPE encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import json
import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparison import tuples
from tests.llm.brute_force import packed
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    random_text,
)
from weektwo.llm import bpe
from weektwo.llm.bpe import ByteBpe
from weektwo.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from weektwo.llm.tokens import tokenizer_path, unpack_ids

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "ll",
    "re",
    "a",
    "0",
    ".",
    "=",
    "<|",
    "endoftext|>",
]


@pytest.fixture(scope="module")
def ours():
    return ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_batch_matches_library(ours, library, texts):
    expected = [
        packed(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert ours.encode_batch(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), min_size=1)
)
def test_decode_batch_matches_library_including_unknown_ids_and_invalid_utf8(
    ours, library, id_lists
):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        ours.decode_batch(pa.array(map(packed, id_lists), pa.binary())).to_pylist()
        == expected
    )


def test_round_trips_edge_case_long_and_duplicate_texts(spark, ours, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(rng, 400_000),
        random_text(rng, 3000).replace(" ", ""),
        "=" * 9001,
    ]
    encoded_df = with_conflicting_columns(documents(spark, texts), "ids").withColumn(
        "ids", ours.encode("text")
    )
    assert tuples(encoded_df.select(unpack_ids("ids"), ours.decode("ids"))) == [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert documents(spark, []).select(ours.encode("text")).collect() == []


def build_tokenizer(merges):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *(a + b for a, b in merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def assert_same_ids(tokenizer, texts):
    actual = ByteBpe(json.loads(tokenizer.to_str())).encode_batch(pa.array(texts))
    assert actual.to_pylist() == [packed(tokenizer.encode(text).ids) for text in texts]


def test_long_words_match_library_with_random_merges():
    rng = random.Random(2)
    for _ in range(300):
        tokens, merges = list("abc"), []
        for _ in range(rng.randrange(25)):
            a, b = rng.choices(tokens, k=2)
            if a + b not in tokens:
                tokens.append(a + b)
                merges.append((a, b))
        runs = [rng.choice(tokens) * rng.choice([1, 1, 2, 15]) for _ in range(120)]
        assert_same_ids(
            build_tokenizer(merges), ["".join(runs[:60]), "".join(runs[60:])]
        )


@pytest.mark.parametrize(
    "merges, word",
    [
        ([("a", "b"), ("ab", "c"), ("abc", "d"), ("abcd", "e"), ("e", "f")], "abcdef"),
        ([("e", "f"), ("d", "ef"), ("c", "def"), ("b", "cdef"), ("a", "b")], "abcdef"),
        ([("b", "a"), ("a", "a")], "b" + "a" * 20),
    ],
    ids=[
        "chain from the left",
        "chain from the right",
        "run that loses its first symbol",
    ],
)
def test_respects_merge_priority_across_chained_merges(merges, word):
    assert_same_ids(build_tokenizer(merges), [word])


def test_encodes_very_long_word_in_few_passes(ours, library):
    subwords = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    word = "".join(random.Random(3).choices(subwords, k=100_000))
    with patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_pass_spy:
        assert ours.encode_batch(pa.array([word])).to_pylist() == [
            packed(library.encode(word).ids)
        ]
    assert merge_pass_spy.call_count < 100


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.from_file(tokenizer_path(WORD_TOKENIZER))
    definition = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text())
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        ByteBpe(definition)
