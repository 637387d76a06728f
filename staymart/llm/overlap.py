"""Exact Jaccard verification for the sets in a tile, pruned with a bitmap filter (Sandes et al., 2017).

Each set is hashed into a bitmap. A bit that differs between two bitmaps implies an element in only one of the sets,
so the Hamming distance gives an upper bound on the overlap. Only pairs that pass are intersected as sorted arrays.
"""

import numpy as np

BITS_PER_ELEMENT = 8


class SortedSets:
    """Non-empty, sorted sets of 64-bit hashes, with their sizes and bitmaps."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(elements) for elements in sets])
        num_bits = max(
            64, BITS_PER_ELEMENT << (sum(map(len, sets)) // len(sets)).bit_length()
        )
        self.bitmaps = np.empty((len(sets), num_bits // 64), np.uint64)
        for bitmap, elements in zip(self.bitmaps, sets):
            bits = np.zeros(num_bits, bool)
            bits[elements.view(np.int64) & (num_bits - 1)] = True
            bitmap[:] = np.packbits(bits).view(np.uint64)

    def overlap_bounds(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of the set at ``index`` with each candidate set."""
        size = self.sizes[index]
        candidate_sizes = self.sizes[candidates]
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[index]
        ).sum(axis=1, dtype=np.int64)
        return np.minimum(
            (size + candidate_sizes - hamming_distances) // 2,
            np.minimum(size, candidate_sizes),
        )

    def overlaps(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at ``index`` with each candidate set."""
        elements = self.sets[index]
        probes = np.concatenate(
            [self.sets[candidate] for candidate in candidates.tolist()]
        )
        is_match = (
            elements.take(np.searchsorted(elements, probes), mode="clip") == probes
        )
        return np.add.reduceat(
            is_match,
            np.cumsum(self.sizes[candidates]) - self.sizes[candidates],
            dtype=np.int64,
        )

    def similar(self, index: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with the set at ``index`` is at least ``percent``."""
        for overlap_fn in (self.overlap_bounds, self.overlaps):
            if len(candidates):
                overlap = overlap_fn(index, candidates)
                candidates = candidates[
                    100 * overlap
                    >= percent * (self.sizes[index] + self.sizes[candidates] - overlap)
                ]
        return candidates
