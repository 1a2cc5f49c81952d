"""Vectorized byte-pair encoding (BPE) merges over batches of fragments."""

import heapq

import numpy as np
import pandas as pd

from logweir.llm.arrays import lengths_to_offsets, concat_ranges

# Longer fragments are rare, and are merged one at a time with a heap.
_MAX_MATRIX_WIDTH = 48


class Merges:
    """BPE merge rules as rows of (left ID, right ID, merged ID). Earlier rows take priority."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(_pack_pair_keys(rules[:, 0], rules[:, 1]))
        if not self._pairs.is_unique:
            raise ValueError("a pair is merged twice")
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._merged = rules[:, 2].astype(np.int32)

    def apply(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each fragment's highest-priority pair, leftmost on ties, until no rule applies."""
        ids = ids.astype(np.int32)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        final_lengths = lengths.copy()
        for fragment in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            merged = self._merge_one(ids[starts[fragment] : bounds[fragment + 1]])
            ids[starts[fragment] : starts[fragment] + len(merged)] = merged
            final_lengths[fragment] = len(merged)

        # Batch equal-length fragments as matrix rows. Each merge shortens a row by one token, so it
        # joins the next batch along with the fragments that started at that length.
        max_width = min(lengths.max(initial=0), _MAX_MATRIX_WIDTH)
        fragments = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            new_fragments = np.flatnonzero(lengths == width)
            new_rows = ids[starts[new_fragments, None] + np.arange(width)]
            fragments = np.concatenate([fragments, new_fragments])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows, np.roll(new_rows, -1))]
            )
            ranks[:, -1] = len(self._merged)
            columns = ranks.argmin(axis=1)
            is_final = ranks[np.arange(len(ranks)), columns] >= len(self._merged)
            ids[starts[fragments[is_final], None] + np.arange(width)] = rows[is_final]
            final_lengths[fragments[is_final]] = width
            active = np.flatnonzero(~is_final)
            fragments = fragments[active]
            rows, ranks = self._merge_at(
                rows.take(active, axis=0), ranks.take(active, axis=0), columns[active]
            )
        return ids[concat_ranges(starts, final_lengths)], lengths_to_offsets(
            final_lengths
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        return (
            self._pairs.get_indexer(_pack_pair_keys(left, right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row and rank the two newly adjacent pairs. The last column's rank is undefined."""
        n_rows, width = rows.shape
        positions = np.arange(n_rows) * width + columns
        rows, ranks = rows.ravel(), ranks.ravel()
        rows[positions] = self._merged[ranks[positions]]
        keep_mask = np.ones(len(rows), bool)
        keep_mask[positions + 1] = False
        rows, ranks = rows[keep_mask], ranks[keep_mask]
        positions -= np.arange(n_rows)
        changed = np.concatenate([positions - 1, positions])
        ranks[changed] = self._ranks(rows[changed], rows.take(changed + 1, mode="clip"))
        return rows.reshape(n_rows, width - 1), ranks.reshape(n_rows, width - 1)

    def _merge_one(self, fragment: np.ndarray) -> list[int]:
        ids: list[int | None] = fragment.tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = self._ranks(fragment[:-1], fragment[1:]).tolist()
        heap = [
            (rank, pos, ids[pos], ids[pos + 1])
            for pos, rank in enumerate(ranks)
            if rank < len(self._merged)
        ]
        heapq.heapify(heap)
        ids.append(None)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                left, right = ids[left_pos], ids[right_pos]
                if (
                    left is not None
                    and right is not None
                    and (key := left << 32 | right) in self._rank_of
                ):
                    heapq.heappush(heap, (self._rank_of[key], left_pos, left, right))
        return [token_id for token_id in ids if token_id is not None]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
