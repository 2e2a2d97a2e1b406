"""Exact near-duplicate clustering by word-shingle Jaccard similarity, using a grouped prefix join.

1. Deduplicate identical sets and order shingles from rare to common (`shingles`).
2. Group sets that have the same size and prefix.
3. For each prefix token, pick one of the groups containing it as the leader, and assign each group
   to the cells of its tokens' leaders. Any two groups that share a prefix token then share a cell,
   so candidate pairs are never materialized.
4. Within each cell, filter group pairs and verify their members (`group_join`). Large cells are
   joined in blocks; a second pass compares members not yet connected to the leader with all others.
   Small cells are batched, since a Python worker call costs more than joining a few sets.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektwo.llm.arrays import flatten_bytes, run_starts
from weektwo.llm.components import connected_components, with_component_ids
from weektwo.llm.group_join import GroupJoin
from weektwo.llm.shingles import (
    COMMON_LEVEL,
    LEVEL_SHIFT,
    build_ordered_sets,
    with_set_keys,
)
from weektwo.llm.skew import salt, salted_lookup_join, with_group_totals
from weektwo.llm.tasks import map_groups, workspace
from weektwo.sources.folders import materialize

SETS_PER_BLOCK = 1024

# A set with more tokens than this counts as multiple sets toward a block's capacity.
_TOKENS_PER_SET = 1024
_BUCKETS_PER_BLOCK = 16
_TILE_RESULT_SCHEMA = "cell long, key binary, other binary, settled boolean"


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each (`doc_id`, `text`) row.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains every run of
    `width` words; a shorter text forms a single shingle. Documents share an edge if their Jaccard
    similarity is at least `threshold`, and `component_id` is the smallest id in the connected
    component. The result is exact apart from 64-bit hash collisions. Each task holds about
    `2 * sets_per_block` sets.

    Null or blank text has an empty set and no edges. Every row is returned and matched on its own
    text, even if its id is duplicated or null; a component with only null ids has a null
    `component_id`. Other columns are ignored.
    """
    with workspace(documents.sparkSession) as store:
        keyed_df, edges = _find_links(
            documents.select("doc_id", "text"), width, threshold, sets_per_block, store
        )
        return with_component_ids(keyed_df, edges, "doc_id").drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep one row, with all its columns, per component of `jaccard_components`.

    The row with the smallest id is kept, with nulls ordered last. Rows without words are all kept,
    except that rows with the same id and text are always deduplicated.
    """
    row_hash = F.unhex(
        F.md5(F.to_json(F.struct("doc_id", F.md5("text").alias("text"))))
    )
    texts = documents.select("doc_id", "text", row_hash.alias("identity"))
    with workspace(documents.sparkSession) as store:
        keyed_df, edges = _find_links(texts, width, threshold, sets_per_block, store)
        labeled_df = salted_lookup_join(
            keyed_df, connected_components(edges), "key", "identity"
        )
    canonical_hash = F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity"))[
        "identity"
    ]
    canonical_df = labeled_df.groupBy(F.coalesce("component", "key", "identity")).agg(
        canonical_hash.alias("identity")
    )
    hashed_df = documents.select(row_hash.alias("identity"), F.struct("*").alias("row"))
    return (
        hashed_df.dropDuplicates(["identity"])
        .join(canonical_df, "identity")
        .select("row.*")
    )


def _find_links(
    texts: DataFrame,
    width: int,
    threshold: float,
    sets_per_block: int,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set keys, and enough edges between keys to span every component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    keyed_df = materialize(with_set_keys(texts, width), "shingle-sets")
    sets = store(
        _with_groups(build_ordered_sets(texts, keyed_df, width, threshold_fraction))
    )
    assignments = store(
        _with_blocks(store(_assign_sets_to_cells(sets)), sets_per_block)
    )

    hashed_block = F.array(F.pmod(F.xxhash64("key"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("settled"), all_blocks).otherwise(hashed_block)
    first_pass_df = store(
        _join_tiles(assignments.withColumn("tiles", blocks), sets, threshold_fraction)
    )
    edges = first_pass_df.select("key", "other")

    multi_block_df = assignments.filter("blocks > 1").select(
        "lot", "cell", "key", "room"
    )
    if not multi_block_df.isEmpty():
        status_df = first_pass_df.select("cell", "key", "settled").distinct()
        remaining_df = _with_remaining_tiles(
            multi_block_df.join(status_df, ["cell", "key"]), sets_per_block
        )
        edges = edges.union(
            _join_tiles(remaining_df, sets, threshold_fraction).select("key", "other")
        )
    return keyed_df.drop("common"), edges


def _is_common(token: Column) -> Column:
    return token >= COMMON_LEVEL << LEVEL_SHIFT


def _with_groups(sets: DataFrame) -> DataFrame:
    """Add a `group` id that orders sets by fewest unique shingles, then by lowest rarity.

    A set with a low id is central among its near-duplicates, so it makes the best leader. Group id
    collisions only cause groups to be compared in more cells. Only groups whose prefix consists of
    common tokens can be very large, so those are salted with `part`.
    """
    shared_count = F.length("tokens") / 8
    rarest_token = F.col("prefix")[0]
    unique_count = F.least(F.col("size") - shared_count, F.lit(255)).cast("long")
    rarity = COMMON_LEVEL - F.shiftright(rarest_token, LEVEL_SHIFT)
    group_hash = F.shiftrightunsigned(F.xxhash64("size", "prefix"), 16)
    return sets.withColumns(
        {
            "group": F.shiftleft(unique_count, 55)
            + F.shiftleft(rarity, 48)
            + group_hash,
            "part": F.when(
                _is_common(rarest_token), salt(sets.sparkSession, "key")
            ).otherwise(0),
            "room": F.ceil(shared_count / _TOKENS_PER_SET),
        }
    )


def _assign_sets_to_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and `cell` in which that set may have a match."""
    groups = sets.groupBy("group", "part", "prefix").agg(F.count("*").alias("members"))
    postings = groups.select(
        "group", "part", "members", F.explode("prefix").alias("token")
    )
    aggregations = {"cell": F.min("group"), "holders": F.sum("members")}
    token_window = Window.partitionBy("token")
    rare_df = postings.filter(~_is_common(F.col("token")))
    rare_df = rare_df.withColumns(
        {name: agg.over(token_window) for name, agg in aggregations.items()}
    )
    # Safe to broadcast: there are at most `MAX_COMMON` common tokens, regardless of the group count.
    common_df = postings.filter(_is_common(F.col("token")))
    leaders = common_df.groupBy("token").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    assigned_df = rare_df.unionByName(common_df.join(F.broadcast(leaders), "token"))
    cells = assigned_df.filter("holders > 1").select("group", "part", "cell").distinct()
    return sets.select("group", "part", "key", "room").join(cells, ["group", "part"])


def _with_blocks(assignments: DataFrame, sets_per_block: int) -> DataFrame:
    """Add each cell's bucket (`lot`) and number of `blocks`, and mark one leader set as `settled`."""
    sets_per_bucket = -(-sets_per_block // _BUCKETS_PER_BLOCK)
    num_buckets = (
        assignments.agg(F.sum("room")).first()[0] or 0
    ) // sets_per_bucket + 1
    small_cell_bucket = F.when(
        F.col("filled") < sets_per_bucket,
        F.pmod(F.xxhash64("cell"), F.lit(num_buckets)),
    )
    aggregations = {
        "filled": (F.sum, "room"),
        "leader": (F.min, F.struct("group", "key")),
    }
    return with_group_totals(assignments, "cell", "key", **aggregations).select(
        "cell",
        "key",
        "room",
        F.coalesce(small_cell_bucket, "cell").alias("lot"),
        F.ceil(F.col("filled") / sets_per_block).alias("blocks"),
        (F.col("key") == F.col("leader.key")).alias("settled"),
    )


def _with_remaining_tiles(assignments: DataFrame, sets_per_block: int) -> DataFrame:
    """Add the `tiles` needed to compare every unsettled set with every other set in its cell.

    A set is settled once it is connected to the leader. Unsettled sets are hashed into a cell's
    first blocks and settled sets into the rest. A tile is a pair of blocks, at least one of which
    is unsettled.
    """
    is_settled = F.col("settled")
    aggregations = {
        "all": (F.sum, "room"),
        "unsettled": (F.sum, F.when(~is_settled, F.col("room"))),
    }
    counted_df = with_group_totals(assignments, "cell", "key", **aggregations).filter(
        "unsettled > 0"
    )
    unsettled_blocks = F.ceil(F.col("unsettled") / sets_per_block)
    settled_blocks = F.ceil((F.col("all") - F.col("unsettled")) / sets_per_block)
    key_hash = F.xxhash64("key")
    block = F.when(
        is_settled, unsettled_blocks + F.pmod(key_hash, settled_blocks)
    ).otherwise(F.pmod(key_hash, unsettled_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_settled, unsettled_blocks).otherwise(
            unsettled_blocks + settled_blocks
        )
        - 1,
    )
    tiles = F.transform(
        paired_blocks,
        lambda n: F.least(block, n) * (unsettled_blocks + settled_blocks)
        + F.greatest(block, n),
    )
    return counted_df.withColumn("tiles", tiles)


def _join_tiles(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    assigned_sets = assignments.join(sets.select("key", "size", "tokens"), "key")
    tile = F.explode("tiles").alias("tile")
    tiles = assigned_sets.select(
        "lot", tile, "cell", "key", "settled", "size", "tokens"
    )
    return map_groups(
        tiles,
        ["lot", "tile"],
        partial(_join_tile, threshold=threshold),
        _TILE_RESULT_SCHEMA,
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Within each cell, link each set to its component's first set and flag the leader's component."""
    tile = tile.sort_by(
        [("cell", "ascending"), ("settled", "descending"), ("key", "ascending")]
    )
    token_bytes, offsets = flatten_bytes(tile["tokens"].combine_chunks())
    tokens = token_bytes.view(np.int64)
    labels = np.arange(len(tile))
    cells, sizes, is_settled = (
        tile[name].to_numpy() for name in ("cell", "size", "settled")
    )
    for start, stop in pairwise([*run_starts(cells), len(tile)]):
        token_offsets = offsets[start : stop + 1] // 8
        cell_tokens = tokens[token_offsets[0] : token_offsets[-1]]
        join = GroupJoin(
            sizes[start:stop], cell_tokens, token_offsets - token_offsets[0], threshold
        )
        labels[start:stop] = start + join.components(
            connected=is_settled[start:stop].sum()
        )
    root_keys = tile["key"].take(labels)
    root_settled = tile["settled"].take(labels)
    return pa.table(
        {
            "cell": tile["cell"],
            "key": tile["key"],
            "other": root_keys,
            "settled": root_settled,
        }
    )
