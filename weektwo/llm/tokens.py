"""Token id utilities and tokenization with the `tokenizers` library.

Ids are packed into one binary value per row as little-endian unsigned 32-bit integers, the layout
that training data loaders memory-map.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from weektwo.llm.arrays import (
    WHITE_SPACE,
    binary_column,
    lengths_to_offsets,
    make_translation_table,
    flatten_bytes,
    list_column,
    slice_by_size,
    split_words,
)
from weektwo.llm.tasks import map_column

ID_TYPE = np.dtype("<u4")

_FOLDING = make_translation_table(WHITE_SPACE, lower_case=False)
_PROBE_TEXT = "It's  a test,\n\tof 12 words ."
_MEMO_BYTES = 48 << 20
_BYTES_PER_CALL = 32 << 10


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""
    return map_column(ids, _unpack, "array<bigint>")


def _unpack(ids: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(ids)
    return list_column(data.view(ID_TYPE).astype(np.int64), offsets // ID_TYPE.itemsize)


def concat_binary_rows(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets."""
    data, part_offsets = flatten_bytes(parts)
    return binary_column(data, part_offsets[offsets])


class TextEncoder:
    """Encodes text with a `tokenizers` file, without special tokens, truncation or padding.

    A tokenizer that discards whitespace encodes each word independently. For such tokenizers,
    `by_word` enables a size-limited cache of ids per word on each worker, so only cache misses are
    tokenized. The file is read on the driver, so executors do not need a copy.
    """

    def __init__(self, path: str | Path, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        if by_word:
            text_ids, *word_ids = _encode(
                self._load(), pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
            ).to_pylist()
            if text_ids != b"".join(word_ids):
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied by word"
                )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null text is treated as empty."""
        if not self._by_word:
            return _encode(self._tokenizer, texts.fill_null(""))
        words, offsets = split_words(texts, _FOLDING)
        encoded = words.dictionary_encode()
        return concat_binary_rows(
            self._look_up(encoded.dictionary).take(encoded.indices), offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, _encode(self._tokenizer, words.take(misses))]
        )
        if self._words.nbytes + ids.nbytes <= _MEMO_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    packed = [pa.array([], pa.binary())]
    for row_slice in slice_by_size(texts, _BYTES_PER_CALL):
        strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        packed.append(
            binary_column(
                flat_ids, lengths_to_offsets([len(text_ids) for text_ids in ids])
            )
        )
    return pa.concat_arrays(packed)
