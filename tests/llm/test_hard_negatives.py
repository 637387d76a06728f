"""Test hard negative mining against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymart.llm.hard_negatives import mine_hard_negatives
from staymart.llm.threshold_join import (
    BANDS,
    Banded,
    count_indexed_bands,
    threshold_join,
)
from tests.llm.support import frame
from tests.support import multiset, collect_multiset

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def brute_force_triplets(rows: list[tuple], anchor_interval: int) -> Counter:
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = Counter()
    for anchor, (vector, label) in quantized.items():
        if anchor % anchor_interval == 0:
            scores = {
                vec_id: sum(map(math.prod, zip(vector, quantized[vec_id][0])))
                for vec_id in quantized
                if vec_id != anchor
            }
            ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
            for pos_id in [
                vec_id for vec_id in ranked if quantized[vec_id][1] == label
            ][:5]:
                pos_score = scores[pos_id]
                negatives = [
                    vec_id
                    for vec_id in ranked
                    if quantized[vec_id][1] != label
                    and 80 * pos_score <= 100 * scores[vec_id] <= 100 * pos_score
                ]
                triplets.update(
                    (anchor, pos_id, rank, neg_id, pos_score, scores[neg_id])
                    for rank, neg_id in enumerate(negatives[:5], 1)
                )
    return triplets


@given(st.integers(0, 10_000), st.integers(0, 20), st.sampled_from([2, 200, 2**28]))
def test_threshold_join_returns_all_matches_with_exact_scores(
    seed, dimensions, max_value
):
    rng = np.random.default_rng(seed)
    anchors, rows = (
        rng.integers(-max_value, max_value, (n_rows, dimensions)) for n_rows in (7, 30)
    )
    scores = anchors @ rows.T
    thresholds = scores[np.arange(7), rng.integers(0, 30, 7)]
    matches = [
        match
        for batch in threshold_join(anchors, rows, thresholds)
        for match in zip(*batch)
    ]
    assert sorted(matches) == [
        (*pair, scores[*pair]) for pair in np.argwhere(scores >= thresholds[:, None])
    ]


def test_higher_threshold_indexes_fewer_dimensions():
    vectors = Banded.of(np.ones((4, 64)), np.arange(64), np.float64)
    assert count_indexed_bands(
        vectors, vectors, np.array([0, 20, 60, 65])
    ).tolist() == [BANDS, 6, 1, 0]


@pytest.mark.parametrize("block_components", [60, 1 << 21])
def test_mining_matches_brute_force_with_ties_and_many_duplicates(
    spark, block_components
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (240, 6)) / 16 * rng.choice([0.25, 1, 3], (240, 1))
    vectors[::3], vectors[20] = vectors[0], 0
    rows = [
        (vec_id, vector.tolist(), int(rng.integers(0, 12)))
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings = frame(spark, rows, **COLUMNS)
    triplets = mine_hard_negatives(
        embeddings, F.expr("vec_id % 10 = 0"), block_components=block_components
    )
    assert collect_multiset(triplets) == brute_force_triplets(rows, 10) != Counter()


def test_handles_score_boundaries_invalid_rows_and_column_name_collisions(spark):
    valid = [
        (0, [10.0, 0.0], 1),
        (1, [10.9, 3.0], 1),
        (2, [-0.5], 1),
        (3, [10.0], 2),
        (4, [8.0, 1.0, 1.0], 2),
    ]
    out_of_range = [(5, [11.0], 2), (6, [7.9], 2), (7, [], 2), (8, [-1.0], 2)]
    invalid = [
        (None, [9.0], 2),
        (10, [9.0], None),
        (11, None, 2),
        (12, [9.0, None], 2),
        (13, [9.0, math.nan], 2),
    ]
    invalid += [(14, [9.0, math.inf], 2), (15, [9.0, 1e30], 2)]
    rows = [
        (*row, "clash", -1)
        for row in [*valid, *valid, (4, [9.0], 3), *out_of_range, *invalid]
    ]
    vectors = frame(spark, rows, **COLUMNS, score=pa.string(), id=pa.int32())
    triplets = mine_hard_negatives(vectors, F.col("vec_id") == 0, scale=1)
    assert collect_multiset(triplets) == multiset(
        (0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)
    )


def test_empty_input_returns_no_triplets(spark):
    triplets = mine_hard_negatives(frame(spark, [], **COLUMNS), F.lit(True))
    assert [dtype for _, dtype in triplets.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert triplets.isEmpty()
