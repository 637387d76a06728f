"""Inner-product threshold join between two blocks of integer vectors, pruned with norm bounds.

Follows L2AP (Anastasiu and Karypis, 2014), processing dimensions one band at a time. An anchor's suffix is left out
of the inverted index if it cannot reach the threshold even against the largest row suffix norm. Rows accumulate
partial scores over the indexed bands. Each candidate pair is then scored on the suffix, and is pruned as soon as
its partial score plus the product of the two suffix norms falls below the threshold.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

BANDS = 8

# Approximate number of partial scores held in memory at once.
_ACCUMULATORS = 1 << 19

# Norms are inflated by this factor, which far exceeds any float64 rounding error.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-9


class Banded(NamedTuple):
    """Vectors split into bands as ``values[band, vector]``. ``left[band, vector]`` is the suffix norm from that band."""

    values: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, dim_order: np.ndarray, dtype: type) -> "Banded":
        band_width = ceil(max(len(dim_order), 1) / BANDS)
        padded = np.zeros((len(vectors), BANDS * band_width), dtype)
        padded[:, : len(dim_order)] = vectors[:, dim_order]
        values = np.ascontiguousarray(
            padded.reshape(len(vectors), BANDS, band_width).swapaxes(0, 1)
        )
        squared_norms = np.append(
            np.einsum("bvd,bvd->bv", values, values),
            np.zeros((1, len(vectors))),
            axis=0,
        )
        return cls(
            values,
            _FLOAT_TOLERANCE_FACTOR
            * np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]),
        )


def count_indexed_bands(
    anchors: Banded, rows: Banded, thresholds: np.ndarray
) -> np.ndarray:
    """Return the number of leading bands to index per anchor, or 0 if the norm bound rules out every row."""
    upper_bounds = anchors.left[:-1] * rows.left[:-1].max(axis=1, initial=0)[:, None]
    return (upper_bounds >= thresholds).sum(axis=0)


def threshold_join(
    anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield anchor indices, row indices and exact scores at or above each anchor's threshold, in batches of anchors."""
    squared_values = [
        np.square(vectors, dtype=np.float64) for vectors in (anchors, rows)
    ]
    # Sort dimensions by descending magnitude to keep suffix norms small.
    dim_order = np.argsort(
        -squared_values[0].sum(axis=0) * squared_values[1].sum(axis=0), kind="stable"
    )
    # float64 multiplication is much faster than int64, and is exact for integers below 2 ** 53.
    dtype = (
        np.float64
        if max(squares.sum(axis=1).max(initial=0) for squares in squared_values)
        < 2.0**52
        else np.int64
    )
    anchors, rows = Banded.of(anchors, dim_order, dtype), Banded.of(
        rows, dim_order, dtype
    )

    band_counts = count_indexed_bands(anchors, rows, thresholds)
    for num_bands in np.unique(band_counts[band_counts > 0]):
        anchor_ids = np.flatnonzero(band_counts == num_bands)
        for batch in np.array_split(
            anchor_ids,
            min(
                len(anchor_ids),
                1 + len(anchor_ids) * rows.left.shape[1] // _ACCUMULATORS,
            ),
        ):
            yield _probe_inverted_index(anchors, rows, thresholds, batch, num_bands)


def _probe_inverted_index(
    anchors: Banded,
    rows: Banded,
    thresholds: np.ndarray,
    anchor_ids: np.ndarray,
    num_bands: int,
) -> tuple:
    """Join all rows to the anchors in ``anchor_ids``, which are indexed on their first ``num_bands`` bands."""
    partial_scores = anchors.values[0, anchor_ids] @ rows.values[0].T
    for band in range(1, num_bands):
        partial_scores += anchors.values[band, anchor_ids] @ rows.values[band].T
    remaining_thresholds = thresholds[anchor_ids, None] - partial_scores
    batch_idx, row_idx = np.nonzero(
        np.multiply.outer(anchors.left[num_bands, anchor_ids], rows.left[num_bands])
        >= remaining_thresholds
    )

    anchor_idx = anchor_ids[batch_idx]
    scores = partial_scores[batch_idx, row_idx]
    for band in range(num_bands, BANDS):
        scores += np.einsum(
            "pd,pd->p", anchors.values[band, anchor_idx], rows.values[band, row_idx]
        )
        is_candidate = (
            anchors.left[band + 1, anchor_idx] * rows.left[band + 1, row_idx]
            >= thresholds[anchor_idx] - scores
        )
        anchor_idx = anchor_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        scores = scores[is_candidate]
    return anchor_idx, row_idx, scores.astype(np.int64)
