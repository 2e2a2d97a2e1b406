"""Byte-level BPE with merges vectorized across words using flat arrays."""

from __future__ import annotations

import json
import re
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from weektwo.llm.arrays import binary_column, flatten_bytes, run_starts
from weektwo.llm.tasks import map_column
from weektwo.llm.tokens import ID_TYPE, concat_binary_rows

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer splits into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """A tokenizer that reads the `tokenizers` library's JSON format and produces the same IDs.

    Added tokens are recognized in the text but never prepended or appended. Truncation and padding
    settings are ignored. Configs that require other features, such as a normalizer, are rejected.
    """

    def __init__(self, config: dict) -> None:
        _require_byte_level(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._size = max([*vocabulary.values(), *added_tokens.values()]) + 1
        self._byte_ids = np.array([vocabulary[char] for char in char_to_byte], np.int32)
        self._added_words = pa.array(
            [text.encode() for text in added_tokens], pa.binary()
        )
        self._added_ids = binary_column(
            np.array([*added_tokens.values()], ID_TYPE),
            np.arange(len(added_tokens) + 1),
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

        token_bytes = [b""] * (self._size + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = b"".join(
                char_to_byte.get(char) or char.encode() for char in token
            )
        for text, token_id in added_tokens.items():
            token_bytes[token_id] = text.encode()
        self._spellings = pa.array(token_bytes, pa.binary())

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        _require_ordered(left, right, self._merged, self._size)
        self._reach = _max_merge_depth(left, right, self._merged, self._size)
        keys = left * self._size + right
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, _NO_MERGE).astype(np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed IDs (see `tokens`). Null or empty text yields no IDs."""
        return map_column(text, self.encode_batch, "binary", feeds_python=True)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token IDs to text, returning an empty string for null.

        Unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return map_column(ids, self.decode_batch, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `ids` and `decoded` text, using one Python worker instead of two."""
        return map_column(
            text, self.round_trip_batch, "struct<ids: binary, decoded: string>"
        )

    def round_trip_batch(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_batch(ids)], ["ids", "decoded"]
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        added_ids = self._added_ids.take(
            pc.index_in(dict_encoded.dictionary, self._added_words)
        )
        ids = pc.coalesce(added_ids, self._merge(dict_encoded.dictionary))
        return concat_binary_rows(ids.take(dict_encoded.indices), offsets)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        token_bytes = self._spellings.take(np.minimum(data.view(ID_TYPE), self._size))
        raw_texts = concat_binary_rows(
            token_bytes, offsets // ID_TYPE.itemsize
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and return it with each text's offsets."""
        data, text_offsets = flatten_bytes(texts)
        joined_text = data.tobytes().decode()
        char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_char_offsets = np.searchsorted(char_byte_offsets, text_offsets)
        added_spans = [
            match.span()
            for start, stop in pairwise(text_char_offsets.tolist())
            for match in self._added_pattern.finditer(joined_text, start, stop)
        ]
        is_boundary = np.zeros(len(joined_text) + 1, bool)
        is_boundary[text_char_offsets] = is_boundary[
            np.array(added_spans, np.int64)
        ] = True
        is_word_start = _word_starts(
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32), is_boundary
        )
        for start, stop in added_spans:
            is_word_start[start + 1 : stop] = False
        word_offsets = char_byte_offsets[np.flatnonzero(is_word_start)]
        return binary_column(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word, merging its lowest-ranked pair on every pass.

        Each pass also merges any pair with the lowest rank within `_reach` positions. Only a chain
        of nested merges starting from a lower-ranked pair could consume one of its symbols first,
        and no chain is longer than `_reach`. Very long words thus merge at many positions per pass.
        """
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        byte_positions = np.arange(len(data), dtype=np.int32)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        is_stale = np.ones(len(data), bool)
        result = np.full(len(data), -1, np.int32)
        while len(symbols):
            stale_idx = np.flatnonzero(is_stale & ~is_word_end)
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            result[byte_positions[finished_idx]] = symbols[finished_idx]

            is_candidate = (ranks == min_ranks) | (
                ranks == _sliding_min(ranks, self._reach)
            )
            merge_idx = _without_overlaps(
                np.flatnonzero(is_candidate & (ranks != _NO_MERGE)), ranks
            )
            symbols[merge_idx], is_word_end[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_word_end[merge_idx + 1],
            )
            ranks[merge_idx], is_active[merge_idx + 1] = _NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            byte_positions = byte_positions[active_idx]
            ranks = ranks[active_idx]
            is_word_end = is_word_end[active_idx]
            is_stale = is_stale[active_idx]
        token_idx = np.flatnonzero(result >= 0)
        return binary_column(
            result[token_idx].astype(ID_TYPE), np.searchsorted(token_idx, offsets)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._size + right
        idx = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[idx] == keys, self._pair_ranks[idx], _NO_MERGE)


def _sliding_min(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum rank within `radius` of each position."""
    min_ranks = np.pad(ranks, radius, constant_values=_NO_MERGE)
    window_size = 1
    while step := min(window_size, 2 * radius + 1 - window_size):
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        window_size += step
    return min_ranks


def _without_overlaps(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as `aaaa`.

    A run is deferred if its first pair is not in `pairs`, since another merge may still consume
    its first symbol.
    """
    starts = run_starts(pairs - np.arange(len(pairs)))
    first_in_run = np.repeat(pairs[starts], np.diff(starts, append=len(pairs)))
    return pairs[
        ((pairs - first_in_run) & 1 == 0)
        & (ranks[first_in_run - 1] != ranks[first_in_run])
    ]


def _max_merge_depth(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
) -> int:
    """Return the length of the longest chain of merges where each uses the previous result."""
    depths = [0] * size
    for a, b, token in zip(left.tolist(), right.tolist(), merged.tolist()):
        depths[token] = max(depths[token], depths[a] + 1, depths[b] + 1)
    return max(depths)


def _word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts over the code points, with an extra entry for the end.

    A word is a run of letters, numbers, whitespace or other characters. The last whitespace
    character before a word is split off, and is attached to that word if it is a space. Words never
    cross a position marked in `is_boundary`.
    """
    char_classes = _character_classes().take(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_space_idx = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_word_start[last_space_idx] = True
    is_word_start[last_space_idx[code_points[last_space_idx] == ord(" ")] + 1] = False

    apostrophe_idx = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        match_idx = apostrophe_idx
        for offset, char in enumerate(suffix[1:], 1):
            match_idx = match_idx[~is_boundary[match_idx + offset]]
            match_idx = match_idx[code_points[match_idx + offset] == ord(char)]
        is_word_start[match_idx + 1], is_word_start[match_idx + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _byte_alphabet() -> dict[str, bytes]:
    """Map vocabulary characters to bytes 0 to 255.

    Spaces and non-printable bytes are represented by code points above 255.
    """
    substitutes = map(chr, range(256, 512))
    chars = [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
    return {char: bytes([value]) for value, char in enumerate(chars)}


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _require_ordered(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
) -> None:
    """Validate that no merge depends on a token produced by a later merge.

    Merging all identical pairs in a word at once is only correct under this condition.
    """
    ranks = np.arange(len(merged))
    token_merge_ranks = np.full(size, -1)
    np.maximum.at(token_merge_ranks, merged, ranks)
    if (np.maximum(token_merge_ranks[left], token_merge_ranks[right]) >= ranks).any():
        raise ValueError("a merge uses a token that a later merge makes")
