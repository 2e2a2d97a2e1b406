"""Flat views of Arrow columns for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BLANK = ord(" ")


def slice_by_size(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most `max_size` bytes or list items.

    A row that exceeds the limit gets its own slice.
    """
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, stop)` for each start and stop pair."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and row offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of the items between consecutive offsets."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def list_column(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from the items between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `split_words` table mapping ASCII separators to spaces and optionally A-Z to a-z."""
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets."""
    data, offsets = flatten_bytes(texts)
    space_terminated = pc.binary_join_element_wise(
        binary_column(data, offsets), b"", b" "
    )
    data, offsets = flatten_bytes(space_terminated)
    normalized = data.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _BLANK, prepend=False)
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = binary_column(word_bytes, lengths_to_offsets(stops - starts)).view(
        pa.string()
    )
    return words, np.searchsorted(starts, offsets)
