"""The byte-level BPE merge loop, vectorized over many pre-tokens.

Pre-tokens of similar length become the rows of one padded matrix. In each step, every row merges
its leftmost lowest-rank pair, the matrix shrinks by one column, and finished rows are removed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from starloom.llm.ragged import Ragged

PAD = -1
NO_MERGE = np.iinfo(np.int32).max

# Matrix merging is quadratic in the width, so pre-tokens longer than the last bucket use a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


class BpeMergeTable:
    """BPE merge rules: the adjacent id pairs that merge, their ranks, and the resulting ids.

    Args:
        byte_ids: The id of each of the 256 bytes.
        ranks: The rank of each mergeable pair of ids. Lower ranks merge first.
        merged_ids: The id produced by each merge, indexed by rank.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ) -> None:
        left, right = np.array(list(ranks), np.int64).reshape(-1, 2).T
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = pd.Index(_pair_keys(left, right))
        # The index lookup returns -1 for an unknown pair, which selects the trailing NO_MERGE.
        self._ranks = np.array([*ranks.values(), NO_MERGE], np.int32)
        self._merged = np.array(merged_ids, np.int32)

    def merge(self, pretokens: Ragged) -> Ragged:
        """Apply merges to each row of bytes until none apply, and return the token ids."""
        ids = pretokens.with_values(self._byte_ids[pretokens.values])
        buckets = np.searchsorted(BUCKET_WIDTHS, ids.lengths)
        parts = []
        for bucket, width in enumerate(BUCKET_WIDTHS):
            parts.append(
                self._merge_matrix(ids.take(np.flatnonzero(buckets == bucket)), width)
            )
        for row in ids.take(np.flatnonzero(buckets == len(BUCKET_WIDTHS))):
            parts.append(self._merge_long(row.tolist()))
        inverse_order = np.empty(len(ids), np.int64)
        inverse_order[np.argsort(buckets, kind="stable")] = np.arange(len(ids))
        return Ragged.concatenate(parts).take(inverse_order)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(
            _pair_keys(left.astype(np.int64), right).ravel()
        )
        return self._ranks[indices].reshape(left.shape)

    def _merge_matrix(self, pretokens: Ragged, width: int) -> Ragged:
        # A column of padding on both sides gives every merged id two neighbours.
        ids = np.full((len(pretokens), width + 2), PAD, np.int32)
        ids[:, 1:-1][np.arange(width) < pretokens.lengths[:, None]] = pretokens.values
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        result, source_rows = np.full_like(ids, PAD), np.arange(len(ids))

        while len(ids):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), pos]
            if (done := min_ranks == NO_MERGE).any():
                result[source_rows[done], : ids.shape[1]] = ids[done]
                ids, ranks, source_rows, pos, min_ranks = (
                    state.compress(~done, axis=0)
                    for state in (ids, ranks, source_rows, pos, min_ranks)
                )
            rows = np.arange(len(ids))
            merged_ids = self._merged[min_ranks]
            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._rank(merged_ids, ids[rows, pos + 1])

        token_mask = result != PAD
        return Ragged.from_lengths(result[token_mask], token_mask.sum(axis=1))

    def _merge_long(self, pretoken: list[int]) -> Ragged:
        """Apply the same merges in the same order as ``_merge_matrix``, in O(n log n) time."""
        ids = [PAD, *pretoken, PAD]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int:
            return self._rank_by_key.get(
                _pair_keys(ids[pos], ids[next_pos[pos]]), NO_MERGE
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(ids) - 1))
        while heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged[rank]), PAD
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        token_ids = np.array([token for token in ids if token != PAD], np.int32)
        return Ragged(token_ids, np.array([0, len(token_ids)]))

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def _pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack each id pair into one key. If either id is padding, it is negative and never matches."""
    return left << 32 | right
