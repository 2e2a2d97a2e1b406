"""Detect license text with an exact set-containment join between text blocks and templates.

Words are ranked by ascending corpus frequency. A block that contains enough of a template's words
must contain one of its rarest few, so only blocks around those words are checked. The template
index is shipped to the executors, so the texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weektwo.llm.arrays import (
    make_translation_table,
    distinct,
    slice_by_size,
    split_words,
)
from weektwo.llm.license_templates import TEMPLATES, Template
from weektwo.llm.tasks import map_batches, map_column

_TRANSLATION_TABLE = make_translation_table(
    bytes(n for n in range(128) if not chr(n).isalnum()), lower_case=True
)
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "containment": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
_UNKNOWN = -1


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all `matches` for each (`doc_id`, `text`) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. For each
    template, the text is split into blocks of `2 * block_stride` words with 50% overlap, so any
    passage of the template's length is fully contained in a block. A block matches if the fraction
    of the template's distinct words that it contains is at least `threshold`.

    Each match has the `template` index, its `label`, the block's `start` word offset and the
    `containment` score. A verbatim template requires all its words, and matches once per
    occurrence of the exact phrase.

    Null or empty text has no words and no matches. Duplicate rows and null ids are kept, and
    other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted(
        {word for template in templates for word in tokenize_words(template.text)}
    )
    count_words = partial(_count_words, vocabulary=vocabulary)
    counts = map_batches(documents.select("text"), count_words, "word string, n long")
    frequencies = dict(counts.groupBy("word").agg(F.sum("n")).collect())
    index = TemplateIndex(
        templates, dict.fromkeys(vocabulary, 0) | frequencies, threshold
    )
    scan_result = map_column(
        "text", index.scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    return documents.select("doc_id", scan_result.alias("scan")).select(
        "doc_id", "scan.*"
    )


def tokenize_words(text: str) -> list[str]:
    return split_words(pa.array([text]), _TRANSLATION_TABLE)[0].to_pylist()


def block_stride(template_length: int) -> int:
    """Return the stride between blocks: the template's word count, rounded up to a power of two."""
    return 1 << (template_length - 1).bit_length()


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word ranks, with the minimum distinct-word overlap needed to match."""

    number: int
    template: Template
    sequence: list[int]
    tokens: frozenset[int]
    needed: int


class TemplateIndex:
    """An inverted index over template prefixes for each block size."""

    def __init__(
        self,
        templates: Sequence[Template],
        frequencies: Mapping[str, int],
        threshold: float,
    ) -> None:
        sorted_words = sorted(frequencies, key=lambda word: (frequencies[word], word))
        rank_by_word = {word: rank for rank, word in enumerate(sorted_words)}
        self._vocabulary = pa.array(sorted_words, pa.string())
        self._prefixes: dict[int, dict[int, list[tuple[_IndexedTemplate, int]]]] = (
            defaultdict(dict)
        )
        for template_id, template in enumerate(templates):
            sequence = [rank_by_word[word] for word in tokenize_words(template.text)]
            if not sequence:
                raise ValueError(f"the template for {template.label} has no words")
            tokens = sorted(set(sequence))
            min_overlap = math.ceil(
                len(tokens) * Fraction(1 if template.verbatim else str(threshold))
            )
            entry = _IndexedTemplate(
                template_id, template, sequence, frozenset(tokens), min_overlap
            )
            postings = self._prefixes[block_stride(len(sequence))]
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                postings.setdefault(token, []).append((entry, position))

    def scan_batch(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = split_words(texts, _TRANSLATION_TABLE)
        ranks = pc.index_in(words, self._vocabulary).fill_null(_UNKNOWN).to_numpy()
        matches = [[] for _ in range(len(texts))]
        for stride, postings in self._prefixes.items():
            hits = np.flatnonzero(np.isin(ranks, list(postings), kind="table"))
            for row, start in _find_candidate_blocks(hits, offsets, stride):
                block = ranks[
                    start : min(start + 2 * stride, offsets[row + 1])
                ].tolist()
                for entry in _find_candidate_templates(block, postings):
                    matches[row] += _verify_candidate(
                        entry, block, int(start - offsets[row]), stride
                    )
        results = [
            (stop - start, sorted(row_matches))
            for (start, stop), row_matches in zip(pairwise(offsets), matches)
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)


def _find_candidate_blocks(
    hits: np.ndarray, offsets: np.ndarray, stride: int
) -> Iterator[tuple[int, int]]:
    """Apply the prefix filter: return the row index and start of each block that contains a hit."""
    text_starts = offsets[np.searchsorted(offsets, hits, "right") - 1]
    aligned_starts = hits - (hits - text_starts) % stride
    starts = distinct(
        np.concatenate(
            [aligned_starts, np.maximum(aligned_starts - stride, text_starts)]
        )
    )
    return zip(
        (np.searchsorted(offsets, starts, "right") - 1).tolist(), starts.tolist()
    )


def _find_candidate_templates(
    block: list[int], postings: Mapping[int, list]
) -> list[_IndexedTemplate]:
    """Return the templates that pass the prefix, length and positional filters for this block."""
    tokens = sorted(set(block) - {_UNKNOWN})
    overlaps, candidates = defaultdict(int), {}
    for block_pos, token in enumerate(tokens):
        for entry, template_pos in postings.get(token, ()):
            if len(tokens) < entry.needed:
                continue
            max_remaining = min(
                len(tokens) - block_pos, len(entry.tokens) - template_pos
            )
            candidates[entry.number] = (
                entry
                if overlaps[entry.number] + max_remaining >= entry.needed
                else None
            )
            overlaps[entry.number] += 1
    return [entry for entry in candidates.values() if entry]


def _verify_candidate(
    entry: _IndexedTemplate, block: list[int], start: int, stride: int
) -> list[tuple]:
    overlap = len(entry.tokens.intersection(block))
    if overlap < entry.needed:
        return []
    match_offsets = [0]
    if entry.template.verbatim:
        # A match that starts in the second half is reported by the next block.
        length = len(entry.sequence)
        match_offsets = [
            n for n in range(stride) if block[n : n + length] == entry.sequence
        ]
    containment = overlap / len(entry.tokens)
    return [
        (entry.number, entry.template.label, start + n, containment)
        for n in match_offsets
    ]


def _count_words(
    batches: Iterator[pa.RecordBatch], vocabulary: list[str]
) -> Iterator[pa.RecordBatch]:
    vocab_array = pa.array(vocabulary, pa.string())
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            word_ids = pc.index_in(
                split_words(batch["text"][row_slice], _TRANSLATION_TABLE)[0],
                vocab_array,
            )
            counts += np.bincount(
                word_ids.drop_null().to_numpy(), minlength=len(counts)
            )
    yield pa.record_batch({"word": vocab_array, "n": counts}).filter(
        pa.array(counts > 0)
    )
