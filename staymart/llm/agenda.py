"""Byte-pair encoding (BPE): merge adjacent symbols in order of their vocabulary scores.

A word's merge candidates are all adjacent pairs that form a vocabulary piece. The best-scoring pair is merged, the
leftmost on a tie, and the two new adjacent pairs are considered in turn, until no candidates remain.
"""

import heapq
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.arrays import lengths_to_offsets

# Words of up to this many symbols are merged in a vectorized batch. Longer words each use a priority queue.
SHORT_WORD_LENGTH = 48

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules: symbol ``pairs``, packed as ``left << 32 | right``, with each pair's merged piece and rank.

    A lower rank is a better score. Equal scores have equal ranks.
    """

    def __init__(self, pairs: np.ndarray, pieces: np.ndarray, ranks: np.ndarray):
        # The last entry is a sentinel for pairs that have no merge rule.
        self._pairs = pa.array(pairs)
        self._pieces = np.append(pieces, -1)
        self._ranks = np.append(ranks, _NO_MERGE_RANK)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        """Return each word's symbols after all merges. ``offsets`` delimits the words in the flat ``symbols`` array."""
        lengths = np.diff(offsets)
        results = self._merge_short_words(
            symbols, offsets, np.flatnonzero(lengths <= SHORT_WORD_LENGTH)
        )
        for word_id in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            merged = self.merge_word(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            results.append((np.array([word_id]), np.array([merged])))
        merged_lengths = np.concatenate(
            [np.full(len(word_ids), merged.shape[1]) for word_ids, merged in results]
        )
        flat_symbols = np.concatenate(
            [merged.ravel() for _, merged in results], dtype=np.int32, casting="unsafe"
        )
        order = np.argsort(np.concatenate([word_ids for word_ids, _ in results]))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(merged_lengths), flat_symbols
        ).take(order)

    def merge_word(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length. Heap entries made stale by an adjacent merge are skipped when popped."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                pair = symbols[left] << 32 | symbols[next_index[left]]
                if pair in self._by_pair:
                    heapq.heappush(heap, (self._by_pair[pair][0], left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if (right := next_index[left]) < end and symbols[left] << 32 | symbols[
                right
            ] == pair:
                symbols[left], symbols[right] = self._by_pair[pair][1], -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.to_numpy().tolist(),
                zip(self._ranks.tolist(), self._pieces.tolist()),
            )
        )

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rule_indices = pc.index_in(
            (left.astype(np.int64) << 32 | right).ravel(), self._pairs
        )
        return rule_indices.fill_null(-1).to_numpy().reshape(left.shape)

    def _merge_short_words(
        self, symbols: np.ndarray, offsets: np.ndarray, short_word_ids: np.ndarray
    ) -> list[tuple]:
        """Return ``(word indices, symbol matrix)`` tuples of fully merged words, grouped by final length.

        All words of the same length merge their best pair in one vectorized step. This shortens them by one
        symbol, so the next step batches them with the words that start at that length.
        """
        lengths = np.diff(offsets)[short_word_ids]
        results = [
            (
                short_word_ids[lengths == 0],
                np.empty((np.sum(lengths == 0), 0), np.int32),
            )
        ]
        max_length = lengths.max(initial=1)
        word_ids, matrix, candidates = (
            short_word_ids[:0],
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length), np.int32),
        )
        for length in range(max_length, 0, -1):
            new_word_ids = short_word_ids[lengths == length]
            word_ids = np.concatenate([word_ids, new_word_ids])
            matrix = np.concatenate(
                [matrix, symbols[offsets[new_word_ids, None] + np.arange(length)]]
            )
            # Each cell holds the rule index of the pair starting there: -1 if it has no rule, -2 if not looked up yet.
            candidates = np.concatenate(
                [candidates, np.full((len(new_word_ids), length), -2, np.int32)]
            )
            candidates[:, -1] = -1
            pending = np.flatnonzero(candidates == -2)
            candidates.flat[pending] = (
                self._entries(matrix.take(pending), matrix.take(pending + 1))
                if len(pending)
                else -1
            )

            best_pos = self._ranks[candidates].argmin(axis=1)
            pieces = self._pieces[candidates[np.arange(len(word_ids)), best_pos]]
            can_merge = pieces >= 0
            results.append((word_ids[~can_merge], matrix[~can_merge]))
            keep_mask = (np.arange(length) != best_pos[:, None] + 1) & can_merge[
                :, None
            ]
            word_ids, best_pos, rows = (
                word_ids[can_merge],
                best_pos[can_merge],
                np.arange(can_merge.sum()),
            )
            matrix, candidates = (
                array[keep_mask].reshape(len(word_ids), length - 1)
                for array in (matrix, candidates)
            )
            matrix[rows, best_pos] = pieces[can_merge]
            candidates[rows, best_pos] = candidates[rows, best_pos - 1] = -2
        return results
