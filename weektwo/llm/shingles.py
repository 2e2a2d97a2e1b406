"""Build word-shingle sets with tokens in a global frequency order, rarest first.

Most shingles occur in only one set and cannot contribute to an intersection. Each shingle is
therefore shuffled to a counting task once, in packed arrays, and only shared shingles are shuffled
back to their sets, encoded as tokens that sort by frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from weektwo.llm.arrays import (
    WHITE_SPACE,
    binary_column,
    lengths_to_offsets,
    make_translation_table,
    distinct,
    flatten_bytes,
    list_column,
    concat_ranges,
    run_starts,
    slice_by_size,
    split_words,
)
from weektwo.llm.tasks import map_batches, map_column, map_groups

# Token layout, from high to low bits: frequency level, counting bucket, index within the bucket.
LEVEL_SHIFT = 56
COMMON_LEVEL = 127
_BUCKET_SHIFT = 28

# A shingle is common if it occurs in several sets of one slice. The most common are broadcast,
# ranked last and not recounted, so these hot keys do not skew the counting tasks.
MAX_COMMON = 1 << 18
_COMMON_SHINGLE_THRESHOLD = 4

_SLICE_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 3_000_000
_FOLDING = make_translation_table(WHITE_SPACE, lower_case=True)
_KEY_DTYPE = np.dtype([("digest", "<u8"), ("size", "<u4")])
_SET_SUMMARY_TYPE = "struct<key: binary, n_shingles: bigint, common: array<bigint>>"
_SHUFFLE_SCHEMA = "bucket long, keys binary, lengths binary, items binary"
_SET_SCHEMA = "key binary, size long, tokens binary, prefix array<long>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles."""
    words, offsets = split_words(texts, _FOLDING)
    encoded = words.view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    multipliers = np.array(
        [xxh3_64_intdigest(b"", i) | 1 for i in range(width)], np.uint64
    )
    shingles = hashes * multipliers[0]
    for i in range(1, width):
        shingles[:-i] += hashes[i:] * multipliers[i]

    def get_text_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            return distinct(shingles[start : stop - width + 1])
        terms = hashes[start:stop] * multipliers[: stop - start]
        return terms.sum(keepdims=True) if len(terms) else terms

    return [
        get_text_shingles(start, stop) for start, stop in pairwise(offsets.tolist())
    ]


def with_set_keys(texts: DataFrame, width: int) -> DataFrame:
    """Replace `text` with its set's `key` (null if empty), `n_shingles` and `common` candidates."""
    summary = map_column(
        "text", partial(_summarize_sets, width=width), _SET_SUMMARY_TYPE, _SLICE_BYTES
    )
    other_columns = [name for name in texts.columns if name != "text"]
    return texts.select(*other_columns, summary.alias("_set")).select(
        *other_columns, "_set.*"
    )


def build_ordered_sets(
    texts: DataFrame, keyed_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to reach the Jaccard threshold.

    Each row has the set's `key`, its `size`, its shared `tokens` packed in ascending order, and a
    `prefix` of those tokens for prefix filtering: similar sets must have overlapping prefixes.
    `keyed_df` is the materialized result of `with_set_keys` for the same texts.
    """
    context = texts.sparkSession.sparkContext
    counts_df = (
        keyed_df.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    )
    most_common = (
        counts_df.orderBy(F.desc("count"), "shingle").limit(MAX_COMMON).toArrow()
    )
    common = context.broadcast(
        _CommonShingles(most_common["shingle"].to_numpy().view(np.uint64)[::-1])
    )
    total_shingles = keyed_df.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        -(-total_shingles // _SHINGLES_PER_BUCKET), context.defaultParallelism
    )

    partition_fn = partial(
        _partition_shingles, width=width, common=common, buckets=buckets
    )
    bucketed_df = map_batches(texts.select("text"), partition_fn, _SHUFFLE_SCHEMA)
    shared_df = map_groups(
        bucketed_df,
        ["bucket"],
        partial(_count, common=common, buckets=buckets),
        _SHUFFLE_SCHEMA,
    )
    return map_groups(
        shared_df, ["bucket"], partial(_assemble_sets, threshold=threshold), _SET_SCHEMA
    )


class _CommonShingles:
    """Lookup table of common shingles, with a bitmap prefilter that skips most binary searches."""

    _SHIFT = np.uint64(64 - 22)

    def __init__(self, rarest_first: np.ndarray) -> None:
        self._ranks = np.argsort(rarest_first)
        self._sorted = rarest_first[self._ranks]
        self._marked = np.zeros(1 << 22, bool)
        self._marked[self._sorted >> self._SHIFT] = True

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the common shingles in `shingles` and their frequency ranks."""
        candidates = np.flatnonzero(
            self._marked[(shingles >> self._SHIFT).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted[:-1], shingles[candidates])
        is_match = self._sorted[positions] == shingles[candidates]
        return candidates[is_match], self._ranks[positions[is_match]]


def _deduplicate_sets(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all set keys, plus the row index and hash of each shingle in the first set per key."""
    keys = np.array(
        [(xxh3_64_intdigest(shingles), len(shingles)) for shingles in sets], _KEY_DTYPE
    )
    first_rows = np.flatnonzero(_is_first_occurrence(_factorize_keys(keys)))
    return (
        keys,
        np.repeat(first_rows, keys["size"][first_rows]),
        np.concatenate([sets[i] for i in first_rows]),
    )


def _key_column(keys: np.ndarray) -> pa.Array:
    return binary_column(keys, np.arange(len(keys) + 1))


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first occurrence."""
    return _key_column(keys).dictionary_encode().indices.to_numpy()


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _summarize_sets(texts: pa.Array, width: int) -> pa.StructArray:
    keys, _, shingles = _deduplicate_sets(shingle_sets(texts, width))
    shingles.sort()
    shifted = shingles[_COMMON_SHINGLE_THRESHOLD - 1 :]
    common = distinct(shifted[shifted == shingles[: len(shifted)]]).view(np.int64)
    columns = [
        pa.array([key.tobytes() if key["size"] else None for key in keys], pa.binary()),
        pa.array(keys["size"].astype(np.int64)),
        # Emit the common shingles of the whole slice on its first row.
        list_column(common, np.append(0, np.full(len(keys), len(common)))),
    ]
    return pa.StructArray.from_arrays(columns, ["key", "n_shingles", "common"])


def _pack_buckets(
    keys: np.ndarray, set_ids: np.ndarray, items: np.ndarray, buckets: np.ndarray
) -> pa.Table:
    """Pack items into one row per bucket, grouped into runs by set key. `set_ids` must be ascending."""
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    set_ids = set_ids[order]
    items = items[order]
    buckets = buckets[order]
    run_offsets = np.append(run_starts(buckets, set_ids), len(items))
    bucket_offsets = np.append(run_starts(buckets), len(items))
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    return pa.table(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "keys": binary_column(keys[set_ids[run_offsets[:-1]]], bucket_run_offsets),
            "lengths": binary_column(
                np.diff(run_offsets).astype(np.int32), bucket_run_offsets
            ),
            "items": binary_column(items, bucket_offsets),
        }
    )


def _unpack_buckets(parcels: pa.Table) -> list[np.ndarray]:
    dtypes = {"keys": _KEY_DTYPE, "lengths": np.int32, "items": np.uint64}
    return [
        flatten_bytes(parcels[name].combine_chunks())[0].view(dtype)
        for name, dtype in dtypes.items()
    ]


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).view(np.int64)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, common: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash, except common shingles, which are partitioned by set key."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _SLICE_BYTES):
            keys, set_ids, shingles = _deduplicate_sets(
                shingle_sets(batch["text"][row_slice], width)
            )
            partition_keys, (common_indices, _) = shingles.copy(), common.value.find(
                shingles
            )
            partition_keys[common_indices] = keys["digest"][set_ids[common_indices]]
            yield from _pack_buckets(
                keys, set_ids, shingles, _assign_buckets(partition_keys, buckets)
            ).to_batches()


def _count(parcels: pa.Table, common: Broadcast, buckets: int) -> pa.Table:
    """Count shingles and emit a token for each set's shared shingles, bucketed by set key."""
    keys, lengths, shingles = _unpack_buckets(parcels)
    is_first = _is_first_occurrence(_factorize_keys(keys))
    shingles = shingles[np.repeat(is_first, lengths)]
    keys = keys[is_first]
    offsets = lengths_to_offsets(lengths[is_first])

    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    levels = np.minimum(6 * np.log2(counts), COMMON_LEVEL - 1).astype(np.int64)
    shingle_ids = parcels["bucket"][0].as_py() << _BUCKET_SHIFT | np.arange(len(counts))
    tokens = np.zeros(len(shingles), np.int64)
    tokens[order] = np.repeat(levels << LEVEL_SHIFT | shingle_ids, counts)
    common_indices, ranks = common.value.find(shingles)
    tokens[common_indices] = COMMON_LEVEL << LEVEL_SHIFT | ranks

    shared_indices = np.flatnonzero(tokens)
    set_ids = np.searchsorted(offsets, shared_indices, "right") - 1
    return _pack_buckets(
        keys,
        set_ids,
        tokens[shared_indices],
        _assign_buckets(keys["digest"], buckets)[set_ids],
    )


def _assemble_sets(parcels: pa.Table, threshold: Fraction) -> pa.Table:
    keys, lengths, tokens = _unpack_buckets(parcels)
    set_ids = _factorize_keys(keys)
    keys = keys[_is_first_occurrence(set_ids)]
    sizes = keys["size"].astype(np.int64)
    shared_counts = np.bincount(set_ids, lengths).astype(np.int64)
    overlap_slack = (
        shared_counts + sizes * threshold.numerator // -threshold.denominator
    )
    is_candidate = overlap_slack >= 0

    runs = np.argsort(set_ids)
    runs = runs[is_candidate[set_ids[runs]]]
    run_offsets = lengths_to_offsets(lengths)
    tokens = tokens.view(np.int64)[
        concat_ranges(run_offsets[runs], run_offsets[runs + 1])
    ]
    offsets = lengths_to_offsets(shared_counts[is_candidate])
    prefix_lengths = overlap_slack[is_candidate] + 1
    for start, stop in pairwise(offsets):
        tokens[start:stop].sort()
    prefixes = tokens[concat_ranges(offsets[:-1], offsets[:-1] + prefix_lengths)]
    return pa.table(
        {
            "key": _key_column(keys[is_candidate]),
            "size": sizes[is_candidate],
            "tokens": binary_column(tokens, offsets),
            "prefix": list_column(prefixes, lengths_to_offsets(prefix_lengths)),
        }
    )
