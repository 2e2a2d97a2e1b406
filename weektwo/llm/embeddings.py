"""Exact near-duplicate vector search using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
as do their projections onto the leading principal axes. Vectors are sorted by their cell in a grid
with cell width epsilon. Two intervals of the sorted sequence are joined by recursively splitting
both, pruning pairs whose bounding boxes are more than epsilon apart. Spark splits intervals down
to blocks. The candidate pairs between two ranges of blocks form a tile. The task for a tile
receives each block once and continues the recursion within each pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.llm.arrays import lengths_to_offsets
from weektwo.llm.components import merge_labels, with_component_ids
from weektwo.llm.skew import salted_lookup_join
from weektwo.llm.tasks import map_batches, map_column, map_groups, workspace
from weektwo.operators.ordering import running_totals
from weektwo.sources.folders import materialize

# PCA uses at most this many leading coordinates; the join is exact for any subspace.
_MAX_COORDINATES = 1024
_NUMBERS_PER_BLOCK = 1 << 19
_FAN_OUT = 16
_LEAF_ROWS = 256
_BLOCKS_PER_SIDE = 8
# By default, a batch of tiles shuffles about max(_WAVE_COPIES * n_blocks, _WAVE_BLOCKS) blocks.
_WAVE_COPIES, _WAVE_BLOCKS = 2, 512
_KEY_BYTES = 16
_ROUNDING = 1e-12
_BLOCK_SCHEMA = "block long, length int, low array<double>, high array<double>, content array<binary>"
_LINK_SCHEMA = "key binary, other binary, links long"


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_axes: int = 8,
    block_rows: int | None = None,
    wave_blocks: int | None = None,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows match if their cosine similarity, in double precision, is at least `threshold`.
    `n_links` counts a row's direct matches, `component_id` is the smallest id in its connected
    component, and `kept` flags the rows with that id.

    `n_axes` is the number of grid dimensions. `block_rows` is the number of vectors per block and
    defaults to a few megabytes' worth. About `wave_blocks` blocks are shuffled per batch, by
    default the larger of twice the table and a gigabyte. These three do not affect the result.

    Identical vectors are deduplicated before comparison and weighted by their count. Vectors that
    are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of
    different lengths never match. Duplicate rows match each other. A row with a null id is never
    kept. Other columns are ignored.

    The speedup depends on the data: if the leading axes explain little of the variance, few
    interval pairs are pruned and the cost approaches that of comparing all pairs of blocks.
    """
    if not -1 <= threshold <= 1 or n_axes < 1:
        raise ValueError("threshold must be a cosine, and axes positive")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    keyed = embeddings.select(
        "vec_id", vector.alias("vector"), _vector_key(vector).alias("key")
    )
    with workspace(embeddings.sparkSession) as checkpoint:
        dedup_aggs = F.first("vector").alias("vector"), F.count("*").alias("copies")
        vectors = checkpoint(
            keyed.filter("key IS NOT NULL").groupBy("key").agg(*dedup_aggs)
        )
        dim = F.size("vector")
        n_vectors, max_dim, mean_dim = vectors.agg(
            F.count("*"), F.max(dim), F.avg(dim)
        ).first()
        directions = _principal_axes(
            vectors, min(max_dim or 1, _MAX_COORDINATES), n_axes
        )
        grid = Grid(
            directions, threshold, np.dtype(np.float32 if is_float32 else np.float64)
        )
        block_rows = block_rows or max(
            _LEAF_ROWS, int(_NUMBERS_PER_BLOCK / (mean_dim or 1))
        )

        assigned = _with_blocks(checkpoint(_sort_by_grid(vectors, grid)), block_rows)
        blocks = checkpoint(
            map_groups(assigned, ["block", "length"], grid.pack_block, _BLOCK_SCHEMA)
        )
        n_blocks = math.ceil(n_vectors / block_rows)
        assignments = checkpoint(
            assign_blocks_to_tiles(
                candidate_block_pairs(blocks, n_blocks, grid.epsilon), n_blocks
            )
        )
        wave_blocks = wave_blocks or max(_WAVE_BLOCKS, _WAVE_COPIES * n_blocks)
        matches = _join_tiles_in_batches(
            assignments, blocks, grid, wave_blocks, checkpoint
        )

        duplicate_counts = vectors.select("key", (F.col("copies") - 1).alias("links"))
        match_counts = (
            matches.select("key", "links").union(duplicate_counts).filter("links > 0")
        )
        degrees = materialize(
            match_counts.groupBy("key").agg(F.sum("links").alias("links")), "degrees"
        )
        members = materialize(keyed.select("vec_id", "key"), "vector-keys")
        members = with_component_ids(members, matches.select("key", "other"), "vec_id")
    return salted_lookup_join(members, degrees, "key", "vec_id").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
    )


@dataclass(frozen=True)
class Grid:
    """Epsilon grid over projected vectors.

    `directions` has one orthonormal axis per column. `stored_as` is the dtype of packed vectors.
    """

    directions: np.ndarray
    threshold: float
    stored_as: np.dtype

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _ROUNDING)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        width = min(unit_vectors.shape[1], len(self.directions))
        return unit_vectors[:, :width] @ self.directions[:width]

    def cells(self, vectors: pa.ListArray) -> pa.Array:
        cells = np.zeros((len(vectors), self.directions.shape[1]), np.int32)
        for rows, matrix in _group_by_length(vectors):
            cells[rows] = np.floor(self.project(_l2_normalize(matrix)) / self.epsilon)
        cell_array = pa.FixedSizeListArray.from_arrays(
            pa.array(cells.ravel()), cells.shape[1]
        )
        return cell_array.cast(pa.list_(pa.int32()))

    def pack_block(self, rows: pa.Table) -> pa.Table:
        """Pack a block into one row with its bounding box and serialized keys, counts and vectors."""
        rows = rows.sort_by("place")
        ((_, matrix),) = _group_by_length(rows["vector"].combine_chunks())
        points = self.project(_l2_normalize(matrix))
        keys = b"".join(rows["key"].to_pylist())
        counts = rows["copies"].to_numpy().tobytes()
        return pa.table(
            {
                "block": rows["block"][:1],
                "length": rows["length"][:1],
                "low": [points.min(axis=0)],
                "high": [points.max(axis=0)],
                "content": [[keys, counts, matrix.tobytes()]],
            }
        )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector's degree and component representative within the tile."""
        tile = tile.sort_by("block")
        keys, counts, vectors = zip(*tile["content"].to_pylist())
        offsets = lengths_to_offsets(
            [len(block_keys) // _KEY_BYTES for block_keys in keys]
        ).tolist()
        block_slices = dict(
            zip(tile["block"].to_pylist(), map(slice, offsets, offsets[1:]))
        )
        # A partner block is missing if it has no vectors of the length this tile handles.
        pairs = (
            (block_slice, block_slices[partner])
            for block_slice, partners in zip(
                block_slices.values(), tile["partners"].to_pylist()
            )
            for partner in partners
            if partner in block_slices
        )
        matrix = np.frombuffer(b"".join(vectors), self.stored_as).reshape(
            offsets[-1], -1
        )
        unit_vectors = np.empty(matrix.shape)
        for block_slice in block_slices.values():
            unit_vectors[block_slice] = _l2_normalize(matrix[block_slice])
        degrees, labels = self._link(
            unit_vectors, np.frombuffer(b"".join(counts), np.int64), pairs
        )

        key_buffer = pa.py_buffer(b"".join(keys))
        matched = np.flatnonzero(degrees)
        key_array = pa.Array.from_buffers(
            pa.binary(_KEY_BYTES), len(unit_vectors), [None, key_buffer]
        )
        key, other = (
            key_array.take(idx).cast(pa.binary()) for idx in (matched, labels[matched])
        )
        return pa.table({"key": key, "other": other, "links": degrees[matched]})

    def _link(
        self,
        unit_vectors: np.ndarray,
        counts: np.ndarray,
        pairs: Iterable[tuple[slice, slice]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the given interval pairs and return each vector's degree and component label."""
        degrees = np.zeros(len(unit_vectors), np.int64)
        labels = np.arange(len(unit_vectors))
        points = self.project(unit_vectors)
        prefilter = CosinePrefilter(unit_vectors, self.threshold)
        for first, second in pairs:
            for a, b in candidate_interval_pairs(points, first, second, self.epsilon):
                rows, columns = prefilter.candidates(a, b)
                if len(rows):
                    left, right = np.nonzero(
                        unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
                    )
                    left, right = rows[left], columns[right]
                    left, right = left[left < right], right[left < right]
                    np.add.at(degrees, left, counts[right])
                    np.add.at(degrees, right, counts[left])
                    labels = merge_labels(labels, left, right)
        return degrees, labels


class CosinePrefilter:
    """Prunes most pairs of unit vectors using an upper bound on their cosine similarity.

    Each float32 sketch holds the first third of a vector's coordinates and the L2 norm of the rest.
    By the Cauchy-Schwarz inequality, the dot product of two sketches is at least the similarity.
    """

    def __init__(self, unit_vectors: np.ndarray, threshold: float) -> None:
        head, tail = np.hsplit(unit_vectors, [unit_vectors.shape[1] // 3 + 1])
        self._sketches = np.empty((len(unit_vectors), head.shape[1] + 1), np.float32)
        self._sketches[:, :-1] = head
        self._sketches[:, -1] = np.sqrt(np.einsum("ij,ij->i", tail, tail))
        tolerance = (self._sketches.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._least = threshold - tolerance

    def candidates(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the vectors in each interval that may have a match in the other."""
        upper_bounds = self._sketches[a] @ self._sketches[b].T
        if upper_bounds.max() < self._least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        mask = upper_bounds >= self._least
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        return a.start + rows, b.start + columns


def candidate_interval_pairs(
    points: np.ndarray, first: slice, second: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively split two intervals into leaf pairs that may contain points within epsilon."""
    box_cache: dict[slice, tuple[np.ndarray, np.ndarray]] = {}

    def get_bounding_box(interval: slice) -> tuple[np.ndarray, np.ndarray]:
        if interval not in box_cache:
            box_cache[interval] = points[interval].min(axis=0), points[interval].max(
                axis=0
            )
        return box_cache[interval]

    def join_intervals(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        gaps = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        if gaps @ gaps > epsilon**2:
            return
        pairs = [
            (x, y)
            for x in _split_in_half(a)
            for y in _split_in_half(b)
            if x.start <= y.start
        ]
        if pairs == [(a, b)]:
            yield a, b
        else:
            for pair in pairs:
                yield from join_intervals(*pair)

    return join_intervals(first, second)


def candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, epsilon: float
) -> DataFrame:
    """Return the block pairs `a <= b` whose bounding boxes (`low`, `high`) are within epsilon.

    The search starts with the whole sequence paired with itself. Each level splits both intervals
    of every remaining pair and prunes the resulting pairs that are more than epsilon apart.
    """
    bounds = blocks.select(
        "block", F.posexplode(F.arrays_zip("low", "high")).alias("axis", "side")
    )
    gaps = F.zip_with(
        "box_a",
        "box_b",
        lambda a, b: F.greatest(F.lit(0.0), a.low - b.high, b.low - a.high),
    )
    is_close = (
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )
    spans = [1]
    while spans[0] * _FAN_OUT < n_blocks:
        spans.insert(0, spans[0] * _FAN_OUT)

    pairs = blocks.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for span in spans:
        intervals = (
            bounds.groupBy(F.expr(f"block DIV {span}").alias("interval"), "axis")
            .agg(F.min("side.low").alias("low"), F.max("side.high").alias("high"))
            .groupBy("interval")
            .agg(
                F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias(
                    "box"
                )
            )
        )
        for side in "ab":
            children = intervals.selectExpr(
                f"interval DIV {_FAN_OUT} AS {side}", "interval", f"box AS box_{side}"
            )
            pairs = (
                pairs.join(children, side)
                .drop(side)
                .withColumnRenamed("interval", side)
            )
        pairs = pairs.filter((F.col("a") <= F.col("b")) & is_close).select("a", "b")
    return pairs


def assign_blocks_to_tiles(pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per (`tile`, `block`), with the blocks to join it to in `partners`.

    A tile covers the pairs `a <= b` between two contiguous ranges of blocks. The ranges are
    shortened when larger tiles would leave cores idle.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    tile_size = min(_BLOCKS_PER_SIDE, max(1, n_blocks // math.isqrt(2 * cores)))
    tile_expr = f"struct(a DIV {tile_size} AS row, b DIV {tile_size} AS column) AS tile"
    tile_blocks = pairs.selectExpr(
        tile_expr, "stack(2, a, b, b, NULL) AS (block, partner)"
    )
    return tile_blocks.groupBy("tile", "block").agg(
        F.collect_list("partner").alias("partners")
    )


def _vector_key(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector cannot be normalized."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (0, 1)
    ]
    return F.when(
        is_finite & F.exists(vector, lambda x: x != 0), F.unhex(F.concat(*hashes))
    )


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(-1, length)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit L2 norm.

    Scaling by a power of two first is exact and avoids overflow and underflow when squaring.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_in_half(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Compute the Gram matrix of a constant 1 and the first `width` normalized coordinates."""
    sums = np.zeros((width + 1, width + 1))
    for batch in batches:
        for _, matrix in _group_by_length(batch["vector"]):
            terms = np.column_stack(
                [np.ones(len(matrix)), _l2_normalize(matrix)[:, :width]]
            )
            sums[: terms.shape[1], : terms.shape[1]] += terms.T @ terms
    yield pa.record_batch({"entry": np.arange(sums.size), "total": sums.ravel()})


def _principal_axes(vectors: DataFrame, width: int, n_axes: int) -> np.ndarray:
    compute_moments = partial(_moments, width=width)
    partial_sums = map_batches(
        vectors.select("vector"), compute_moments, "entry long, total double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes].copy()


def _sort_by_grid(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Sort vectors by grid cell, adding the partition id (`run`) and index within it (`place`)."""
    cells = map_column("vector", grid.cells, "array<int>")
    sorted_df = vectors.withColumn("cells", cells).orderBy("cells", "key").drop("cells")
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return sorted_df.withColumns({"run": F.spark_partition_id(), "place": row_index})


def _with_blocks(sorted_df: DataFrame, block_rows: int) -> DataFrame:
    # The offsets have one row per sort partition, so they are small enough to broadcast.
    offsets = running_totals(
        sorted_df.groupBy("run").agg(F.count("*").alias("n")), [], ["run"], ["n"]
    )
    indexed_df = sorted_df.join(F.broadcast(offsets), "run").withColumn(
        "place", F.expr("n_before + place")
    )
    block_expr = f"place DIV {block_rows:d} AS block"
    length_expr = "size(vector) AS length"
    return indexed_df.selectExpr(
        "key", "vector", "copies", "place", block_expr, length_expr
    )


def _join_tiles_in_batches(
    assignments: DataFrame,
    blocks: DataFrame,
    grid: Grid,
    wave_blocks: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join tiles in batches, checkpointing each to free its shuffle data before the next starts."""
    spark = assignments.sparkSession
    n_assignments = assignments.count()
    n_batches = max(1, math.ceil(n_assignments / wave_blocks))
    # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        n_assignments // n_batches // (2 * _BLOCKS_PER_SIDE),
    )
    results = []
    for batch_id in range(n_batches):
        tiles = assignments.filter(
            F.pmod(F.xxhash64("tile"), F.lit(n_batches)) == batch_id
        ).join(blocks, "block")
        tiles = tiles.repartition(n_partitions, "tile", "length")
        results.append(
            checkpoint(
                map_groups(tiles, ["tile", "length"], grid.join_tile, _LINK_SCHEMA)
            )
        )
    return reduce(DataFrame.union, results)
