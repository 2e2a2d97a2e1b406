"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from weektwo.llm.arrays import lengths_to_offsets, list_column, run_starts
from weektwo.llm.tasks import map_column

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"

_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Long texts are processed in overlapping segments, so a position within a segment fits in 16 bits.
_SEGMENT_SIZE = 1 << 16
_POSITION_MASK = np.uint64(_SEGMENT_SIZE - 1)


@dataclass(frozen=True)
class Winnowing:
    """Hash each character k-gram and keep the minimum in each sliding window of `window` hashes.

    Case and whitespace are ignored. Texts with a common substring of `guarantee` characters share
    a hash from that substring. Matches shorter than `k` characters are not detected.
    """

    k: int = 16
    window: int = 25

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1 or self.guarantee > _SEGMENT_SIZE // 2:
            raise ValueError(
                f"k and window must be positive and together under {_SEGMENT_SIZE // 2}"
            )

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected `hashes` in text order, with their start `positions` in code points.

        Ties within a window go to the rightmost hash. A text shorter than `k` is hashed whole, and
        one with fewer than `window` hashes is treated as a single window. Null, empty and blank
        texts have no hashes.
        """
        return map_column(text, self.fingerprint_batch, FINGERPRINT_TYPE)

    def fingerprint_batch(self, texts: pa.Array) -> pa.StructArray:
        hashes, positions = zip(
            *(self._of_text(text or "") for text in texts.to_pylist())
        )
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        columns = np.concatenate(hashes).view(np.int64), np.concatenate(
            positions
        ).astype(np.int32)
        list_arrays = [list_column(column, offsets) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    def _of_text(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        symbols = _build_symbol_table().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        nonspace_positions = np.flatnonzero(symbols != 0)
        if not len(nonspace_positions):
            return np.empty(0, np.uint64), nonspace_positions
        k = min(self.k, len(nonspace_positions))
        overlap = self.guarantee - 1
        hashes, positions = [], []
        for start in range(
            0, max(1, len(nonspace_positions) - overlap), _SEGMENT_SIZE - overlap
        ):
            segment = nonspace_positions[start : start + _SEGMENT_SIZE]
            kgram_hashes = rolling_hashes(symbols[segment], k)
            min_indices = window_minima(kgram_hashes, self.window)
            hashes.append(kgram_hashes[min_indices])
            positions.append(segment[min_indices])
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        first_occurrences = run_starts(positions)
        return hashes[first_occurrences], positions[first_occurrences]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return the first position of each shared hash in the `left` and `right` texts."""

    def build_entries(fingerprint: Column, side: int) -> Column:
        return F.zip_with(
            fingerprint["hashes"],
            fingerprint["positions"],
            lambda value, position: F.struct(
                value.alias("hash"),
                F.lit(side).alias("side"),
                (position * side).alias("signed"),
            ),
        )

    # Negating left positions sorts a shared hash's first left entry just before its first right entry.
    sorted_entries = F.sort_array(
        F.concat(build_entries(left, -1), build_entries(right, 1))
    )
    position_pairs = F.zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, F.size(sorted_entries)),
        lambda a, b: F.when(
            (a["hash"] == b["hash"]) & (a["side"] < b["side"]),
            F.struct((-a["signed"]).alias("left"), b["signed"].alias("right")),
        ),
    )
    return F.sort_array(F.array_compact(position_pairs))


def rolling_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each k-gram in a segment, then mix its bits."""
    num_kgrams = len(symbols) - k + 1
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(_BASE)[: len(symbols)], out=prefix_sums[1:])
    hashes = (prefix_sums[k:] - prefix_sums[:num_kgrams]) * _powers(
        pow(_BASE, -1, 1 << 64)
    )[:num_kgrams]
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX_MULTIPLIER
    return hashes


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost window minima, comparing the upper 48 bits."""
    # Pack the distance from the segment's end into the low bits to break ties and recover the position.
    keys = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    window = min(window, len(hashes))
    while step := min(current_width, window - current_width):
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (~keys[run_starts(keys)] & _POSITION_MASK).astype(np.int64)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_SEGMENT_SIZE, base, np.uint64))


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to its lowercase code point plus one, or to 0 for whitespace."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    cased_planes = map(chr, range(0x20000))
    symbols[:0x20000] = [
        0 if char.isspace() else ord(char.lower()[0]) + 1 for char in cased_planes
    ]
    return symbols
