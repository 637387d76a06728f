"""Test the epsilon grid order join against a brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm.embedding_dedup import (
    ProjectionGrid,
    dedup_embeddings,
    find_candidate_block_pairs,
    compute_principal_axes,
)
from tests.llm.support import brute_force_links, frame
from tests.support import multiset, collect_dicts, collect_multiset

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    return frame(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def cosine(left, right) -> float:
    return left @ right / np.linalg.norm(left) / np.linalg.norm(right)


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"), [(3, 0.995, 4), (24, 0.93, 150)]
)
def test_links_and_components_match_brute_force(
    spark, dimensions, threshold, block_rows
):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(60, dimensions))
    # A third of the vectors cluster around one centre, and the last 50 are exact duplicates.
    vectors = centres[rng.integers(-30, 60, 450).clip(min=0)] + rng.normal(
        0, 0.25, (450, dimensions)
    )
    vectors[400:] = vectors[rng.integers(0, 10, 50)]
    rows = [
        (vec_id, vector, int(vec_id % 5 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    n_links, component_ids = brute_force_links(
        rows, lambda a, b: a[2] == b[2] and cosine(a[1], b[1]) >= threshold
    )

    result = dedup_embeddings(embeddings(spark, rows), threshold, block_rows=block_rows)
    assert collect_multiset(result, *RESULT_COLUMNS) == multiset(
        *((i, n_links[i], component_ids[i], i == component_ids[i]) for i in range(450))
    )
    assert 20 < len(set(component_ids)) < 400


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0, 0.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    rows += [
        (6, [1e300, 1e298], 1),
        (6, [1e300, 1e298], 1),
        (5, [1e-300, 0.0], 1),
        (None, [2.0, 0.0], 1),
    ]
    vectors = embeddings(spark, rows).selectExpr(
        "*", "'mine' AS node", "'mine' AS original", "'stale' AS kept"
    )
    result = dedup_embeddings(vectors)

    singletons = [(vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4, *range(10, 22))]
    assert collect_multiset(result, *RESULT_COLUMNS) == multiset(
        *singletons, (5, 3, 5, True), *[(6, 3, 5, False)] * 2, (None, 3, 5, False)
    )
    assert set(collect_multiset(result, "node", "original")) == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(dedup_embeddings(embeddings(spark, []), label_column=None)) == []
    )


def test_first_principal_axis_has_highest_variance(spark):
    rows = [([5.0, offset, offset / 100], 3) for offset in (-2.0, -1.0, 1.0, 2.0)]
    axes = compute_principal_axes(
        frame(spark, rows, payload=pa.list_(pa.float64()), length=pa.int32())
    )
    assert abs(axes[1, 0]) > 0.99
    assert axes.T @ axes == pytest.approx(np.eye(3))


def test_distant_blocks_are_never_paired(spark):
    # Blocks lie 0.3 apart on a line, and epsilon is 0.37.
    blocks = spark.range(100).selectExpr(
        "0L AS origin", "id AS block", "array(id * 0.3D) AS along"
    )
    pairs = find_candidate_block_pairs(
        blocks, ProjectionGrid(np.eye(1), 0.93), block_rows=1
    )
    assert collect_multiset(pairs) == multiset(
        *((block, block) for block in range(100)),
        *((block, block + 1) for block in range(99))
    )
