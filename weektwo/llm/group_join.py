"""Grouped prefix join (Bouros, Ge and Mamoulis, 2012) for set similarity within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np

from weektwo.llm.arrays import lengths_to_offsets, distinct, concat_ranges

_INITIAL_PROBE_SIZE = 16
_PREFILTER_BATCH_SIZE = 256
# float32 represents integers exactly up to this power of two.
_MAX_BITMAP_POWER = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class GroupJoin:
    """Clusters sets by connecting pairs whose Jaccard similarity is at least `threshold`.

    Set i has `sizes[i]` elements. Those shared with any other set are stored in ascending order in
    `tokens[offsets[i]:offsets[i + 1]]`; the rest are treated as rarer than every shared token.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self._sizes = sizes
        self._tokens = tokens
        self._bounds = offsets
        self._above = threshold.numerator
        self._below = threshold.denominator
        self._prefix_stops = offsets[1:] + sizes * self._above // -self._below + 1

        group_ids: dict[tuple, int] = {}
        self._groups = np.array(
            [
                group_ids.setdefault((size, self._prefix(i).tobytes()), i)
                for i, size in enumerate(sizes)
            ]
        )
        # Index only the first set of each group, which represents the group during filtering.
        self._firsts = representatives = np.array([*group_ids.values()])
        positions = concat_ranges(
            offsets[representatives], self._prefix_stops[representatives]
        )
        set_ids = np.repeat(
            representatives,
            self._prefix_stops[representatives] - offsets[representatives],
        )
        order = np.argsort(tokens[positions])
        self._index_tokens = tokens[positions[order]]
        self._index_groups = set_ids[order]
        self._index_ahead = (offsets[set_ids + 1] - positions)[order]

    def components(self, connected: int = 1) -> np.ndarray:
        """Label each set with the smallest set index in its connected component.

        The first `connected` sets are already known to be connected, and all others are compared
        with set 0 in one pass. Sets in that component skip probing, since any set outside it finds
        those edges during its own probe. A large cluster of near-duplicates therefore costs about
        one comparison per set. Less similar sets probe only candidates that pass the bitmap filter.
        """
        labels = np.arange(len(self._sizes))
        labels[:connected] = 0
        if len(remaining := np.flatnonzero(labels)):
            labels[
                remaining[self._is_enough(self._overlaps(0, remaining), 0, remaining)]
            ] = 0
        if len(labels) <= 2 or not labels.any():
            return labels

        probed = np.zeros(len(labels), bool)
        get_group_mask = cache(self._partner_groups)
        for set_id, is_candidate in self._close_sets(np.flatnonzero(labels)):
            candidates = np.flatnonzero(
                is_candidate & ~probed & (labels != labels[set_id])
            )
            if labels[set_id] and len(candidates):
                filtered = candidates[
                    get_group_mask(self._groups[set_id])[self._groups[candidates]]
                ]
                probed[set_id] = self._link(set_id, filtered, labels)
        return labels

    def _close_sets(self, set_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set id, candidate mask) for each given set with candidates other than set 0.

        This is the bitmap filter of Sandes, Teodoro and Melo. Every token flips one bit of its set's
        bitmap, so the Hamming distance is a lower bound on the size of the symmetric difference.
        """
        lengths = np.diff(self._bounds)
        all_ids = np.arange(len(self._sizes))
        power = min(int(2 * lengths.mean()).bit_length(), _MAX_BITMAP_POWER)
        bits = (
            self._tokens.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - power)
        ).view(np.int64)
        flips = np.zeros(len(lengths) << power, np.uint8)
        np.add.at(flips, bits + np.repeat(all_ids << power, lengths), np.uint8(1))
        bitmaps = (flips & 1).reshape(len(lengths), -1).astype(np.float32)
        collisions = (lengths - bitmaps.sum(axis=1).astype(np.int64)) // 2
        for start in range(0, len(set_ids), _PREFILTER_BATCH_SIZE):
            batch = set_ids[start : start + _PREFILTER_BATCH_SIZE]
            max_overlap = (
                (bitmaps[batch] @ bitmaps.T).astype(np.int64)
                + collisions[batch, None]
                + collisions
            )
            is_candidate = self._is_enough(max_overlap, batch[:, None], all_ids)
            is_candidate[:, 0] = is_candidate[np.arange(len(batch)), batch] = False
            has_candidates = is_candidate.any(axis=1)
            yield from zip(batch[has_candidates], is_candidate[has_candidates])

    def _prefix(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._prefix_stops[set_id]]

    def _is_enough(
        self, overlap: np.ndarray, set_id: int | np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[set_id] + self._sizes[candidates] - overlap
        return overlap * self._below >= union * self._above

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return a mask of the groups that pass the prefix and positional filters for `group`.

        A group passes if it shares a prefix token and both sets have enough tokens left from that
        position. Token counts never exceed set sizes, so this also applies the length filter.
        """
        prefix = self._prefix(group)
        starts, stops = (
            np.searchsorted(self._index_tokens, prefix, s) for s in ("left", "right")
        )
        postings = concat_ranges(starts, stops)
        suffix_lengths = (
            self._bounds[group + 1] - self._bounds[group] - np.arange(len(prefix))
        )
        max_overlap = np.minimum(
            np.repeat(suffix_lengths, stops - starts), self._index_ahead[postings]
        )
        candidates = self._index_groups[postings]
        mask = np.zeros(len(self._sizes), bool)
        mask[candidates[self._is_enough(max_overlap, group, candidates)]] = True
        return mask

    def _link(self, set_id: int, candidates: np.ndarray, labels: np.ndarray) -> bool:
        """Verify `candidates` in growing batches, merging the `labels` of matches in place.

        Return False if verification stopped early because the set merged into component 0.
        """
        batch_size = _INITIAL_PROBE_SIZE
        while len(candidates := candidates[labels[candidates] != labels[set_id]]):
            if not labels[set_id]:
                return False
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            matches = batch[
                self._is_enough(self._overlaps(set_id, batch), set_id, batch)
            ]
            if len(matches):
                labels_to_merge = distinct(np.append(labels[matches], labels[set_id]))
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]
        return True

    def _overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]
        starts = self._bounds[candidates]
        stops = self._bounds[candidates + 1]
        candidate_tokens = self._tokens[concat_ranges(starts, stops)]
        is_shared = (
            probe_tokens[np.searchsorted(probe_tokens[:-1], candidate_tokens)]
            == candidate_tokens
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(stops - starts)[:-1], dtype=np.int64
        )
