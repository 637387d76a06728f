"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

import numpy as np

# SplitMix64 constants: the odd increment, and the finalizer's shifts and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values in place. It is bijective, so it adds no collisions."""
    for shift, multiplier in _SPLITMIX64_STEPS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def shingle_hashes(
    symbols: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of ``width`` non-zero symbols, and the shingle count per sequence.

    A sequence shorter than ``width`` is zero-padded to one shingle, and an empty sequence has none.
    """
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        symbols = np.insert(symbols, np.repeat(np.cumsum(lengths), padding), 0)
        lengths = lengths + padding
    window_count = max(len(symbols) - width + 1, 0)
    hashes = symbols[:window_count].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[shift : shift + window_count]
    is_valid_start = np.ones(len(symbols), bool)
    is_valid_start[np.cumsum(lengths)[lengths > 0, None] - np.arange(1, width)] = False
    return mix_bits(hashes[is_valid_start[:window_count]]), np.maximum(
        lengths - width + 1, 0
    )


def sorted_sets(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the distinct values of each sequence in ascending order."""
    offsets = lengths_to_offsets(lengths).tolist()
    return [
        sorted_distinct(values[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
