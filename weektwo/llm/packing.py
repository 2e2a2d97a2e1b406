"""Pack documents into training sequences of several lengths and group them into balanced steps.

Short documents do not need a long context, and attention cost is quadratic in a piece's length.
Each document is therefore assigned to the smallest context size (tier) that fits it, and each
training step uses sequences of similar cost from a single tier.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from weektwo.llm.arrays import flatten_bytes, slice_by_size
from weektwo.llm.tasks import map_batches
from weektwo.llm.tokens import ID_TYPE, TextEncoder

TIERS = (128, 512, 2048)

_PIECE_COLUMNS = ("start", "length", "doc_tokens", "offset")
_ASSIGNMENT_COLUMNS = ("sequence_id", "tier", "step", "rank")
_TEXT_BYTES_PER_CALL = 4 << 20
_STEPS_PER_BATCH = 64


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` of the document in `row`. Pieces sort by length."""

    length: int
    row: int
    start: int


class PackedSequence(NamedTuple):
    """A training sequence with its tier, total attention cost and each piece's column values."""

    tier: int
    cost: int
    pieces: Sequence[tuple] = ()


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row, append `end_id`, and return one row per packed piece.

    Each piece has its `doc_id`, `start` and `length` in the document, the document's `doc_tokens`,
    its packed `ids` and their `ids_crc32`, and its `offset` in the sequence `sequence_id`. That
    sequence is `tier` tokens long and is assigned to device `rank` of `ranks` in `step`. Every token
    belongs to exactly one piece. Sequence and step ids are unique but not consecutive.

    Each task packs its own partition, about `pool_tokens` at a time, so there is no shuffle and no
    key skew. Every sequence is full except a pool's last, and every step is full except a task's
    last in each tier. Repartition the documents first to mix their sources.

    Null or empty text is encoded as just `end_id`. Duplicate rows and null ids are packed normally,
    other columns are ignored, and empty input produces empty output.
    """
    if not tiers or min(*tiers, ranks) < 1:
        raise ValueError("tiers and ranks must be positive")
    # Sort so that a retried task produces the same sequences.
    texts = documents.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    int_fields = dict.fromkeys((*_PIECE_COLUMNS, *_ASSIGNMENT_COLUMNS), pa.int64())
    doc_id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    schema = pa.schema({"doc_id": doc_id_type, "ids": pa.binary(), **int_fields})
    pack_partition = partial(
        _pack_batches,
        encoder=documents.sparkSession.sparkContext.broadcast(encoder),
        end_id=end_id,
        tiers=tiers,
        ranks=ranks,
        pool_tokens=pool_tokens,
        schema=schema,
    )
    pieces = map_batches(texts, pack_partition, from_arrow_schema(schema).toDDL())
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding the tier and pieces of each sequence.

    Long documents are split into full context windows, and each remainder is queued in its tier.
    Starting from the longest tier, each sequence is greedily filled with the longest pending pieces
    that fit, first from its own tier and then from shorter ones. A piece is split only when none
    fits the remaining capacity.
    """
    tiers = sorted(set(tiers))
    pending: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(pending[bisect_left(tiers, piece.length)], piece)

    for row, length in enumerate(lengths):
        remainder = length % tiers[-1]
        for start in range(0, length - remainder, tiers[-1]):
            yield tiers[-1], [Piece(tiers[-1], row, start)]
        if remainder:
            enqueue(Piece(remainder, row, length - remainder))

    for tier_index, tier in reversed(list(enumerate(tiers))):
        while pending[tier_index]:
            pieces, capacity = [], tier
            for queue in reversed(pending[: tier_index + 1]):
                while num_fitting := bisect_left(queue, (capacity + 1,)):
                    pieces.append(queue.pop(num_fitting - 1))
                    capacity -= pieces[-1].length
            if capacity and (lowest_tier_queue := next(filter(None, pending), None)):
                length, row, start = lowest_tier_queue.pop()
                pieces.append(Piece(capacity, row, start + length - capacity))
                enqueue(Piece(length - capacity, row, start))
            yield tier, pieces


def balance_steps(
    pools: Iterable[Iterable[PackedSequence]], ranks: int, rank_tokens: int
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Group sequences into training steps, yielding each step as a list of (rank, sequence) pairs.

    In each step, each of `ranks` devices gets `rank_tokens` tokens' worth of sequences from one tier.
    A pool's sequences are sorted by descending cost and assigned to ranks in snake order to avoid
    stragglers. Sequences that do not fill a step carry over to the next pool.
    """

    def assign_ranks(
        sequences: Sequence[PackedSequence],
    ) -> list[tuple[int, PackedSequence]]:
        positions = (n % (2 * ranks) for n in count())
        return [
            (min(pos, 2 * ranks - 1 - pos), seq)
            for pos, seq in zip(positions, sequences)
        ]

    pending: dict[int, list[PackedSequence]] = defaultdict(list)
    for pool in pools:
        for sequence in pool:
            pending[sequence.tier].append(sequence)
        for tier, queue in pending.items():
            queue.sort(key=attrgetter("cost"), reverse=True)
            sequences_per_step = ranks * max(1, rank_tokens // tier)
            num_ready = len(queue) - len(queue) % sequences_per_step
            yield from map(assign_ranks, batched(queue[:num_ready], sequences_per_step))
            del queue[:num_ready]
    yield from map(assign_ranks, filter(None, pending.values()))


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    tiers: Sequence[int],
    ranks: int,
    pool_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    pools = (
        _build_sequences(pool, tiers)
        for pool in _tokenize_into_pools(batches, encoder.value, end_id, pool_tokens)
    )
    steps = enumerate(balance_steps(pools, ranks, max(tiers)), first_id)
    sequence_ids = count(first_id)
    for step_batch in batched(steps, _STEPS_PER_BATCH):
        rows = [
            (*piece, sequence_id, sequence.tier, step, rank)
            for step, assignments in step_batch
            for (rank, sequence), sequence_id in zip(assignments, sequence_ids)
            for piece in sequence.pieces
        ]
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _build_sequences(
    pool: pa.RecordBatch, tiers: Sequence[int]
) -> Iterator[PackedSequence]:
    token_bytes, doc_offsets = flatten_bytes(pool["ids"])
    token_ids = token_bytes.view(ID_TYPE)
    doc_offsets = (doc_offsets // ID_TYPE.itemsize).tolist()
    doc_ids = pool["doc_id"].to_pylist()
    lengths = np.diff(doc_offsets).tolist()
    for tier, pieces in plan_sequences(lengths, tiers):
        piece_rows, offset = [], 0
        for length, row, start in pieces:
            piece_bytes = token_ids[doc_offsets[row] + start :][:length].tobytes()
            piece_rows.append(
                (doc_ids[row], piece_bytes, start, length, lengths[row], offset)
            )
            offset += length
        yield PackedSequence(tier, sum(piece.length**2 for piece in pieces), piece_rows)


def _tokenize_into_pools(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    pool, num_tokens = [], 0
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _TEXT_BYTES_PER_CALL):
            token_ids = pc.binary_join_element_wise(
                encoder.encode_batch(batch["text"][row_slice]), b"", end_id_bytes
            )
            pool.append(
                pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": token_ids}
                )
            )
            num_tokens += token_ids.total_values_length // ID_TYPE.itemsize
            if num_tokens >= pool_tokens:
                yield pa.concat_batches(pool)
                pool, num_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)
