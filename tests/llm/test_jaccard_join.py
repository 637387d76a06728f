"""Test the shingle-based Jaccard join against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    jaccard_join,
)
from staymart.llm.overlap import SortedSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_similar,
    brute_force_links,
    apply_random_edits,
    frame,
    random_text,
    shingles,
    words_of,
)
from tests.support import multiset, collect_dicts, collect_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_links_and_components_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    base_texts = [random_text(rng, n_words) for n_words in (12, 30, 60, 90, 200, 700)]
    shared_suffix = random_text(rng, 60)
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 5))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, base_texts[3], rng.randint(0, 3)) for _ in range(110)
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {shared_suffix}" for _ in range(50)
    ]
    texts += [base_texts[4][:length] for length in range(300, 1500, 60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\twords",
        base_texts[0].upper(),
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rng.shuffle(texts)
    shingle_sets = [
        shingles(
            words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), width
        )
        for text in texts
    ]
    n_links, component_ids = brute_force_links(
        shingle_sets, lambda a, b: are_similar(a, b, percent)
    )

    result = jaccard_join(
        frame(spark, list(enumerate(texts))),
        ShingleSimilarity(width, percent),
        block_items=16,
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == multiset(
        *zip(range(len(texts)), map(len, shingle_sets), n_links, component_ids)
    )


def test_comparisons_are_linear_in_cluster_size_without_link_counts(spark):
    rng = random.Random(9)
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingSimilarity(ShingleSimilarity):
        def links(self, texts, lower, upper):
            comparison_count.add(len(lower) * len(upper))
            return super().links(texts, lower, upper)

    template = random_text(rng, 60)
    texts = [f"{template} copy{i}" for i in range(2000)] + [random_text(rng, 60)]
    result = jaccard_join(
        frame(spark, list(enumerate(texts))),
        CountingSimilarity(),
        block_items=16,
        count_links=False,
    )
    assert collect_multiset(result, "component_id") == {(0,): 2000, (2000,): 1}
    assert comparison_count.value < 50 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100_004)]
    lengths = {1: 100_004, 2: 80_004, 3: 64_003}
    result = jaccard_join(
        frame(
            spark,
            [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()],
        )
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == multiset(
        (1, 100_000, 1, 1), (2, 80_000, 1, 1), (3, 63_999, 0, 3)
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (None, "A B"),
        (None, "c"),
        (4, "d"),
        (2, "D"),
        (9, None),
        (9, None),
    ]
    docs = frame(spark, rows).selectExpr(
        "*", "1 AS node", "2 AS size", "'stale' AS component_id"
    )
    expected_links = [
        (4, 1, 2, 4),
        (4, 1, 2, 4),
        (None, 1, 2, 4),
        (None, 1, 0, None),
        (4, 1, 1, 2),
        (2, 1, 1, 2),
    ]
    assert collect_multiset(jaccard_join(docs), *RESULT_COLUMNS) == multiset(
        *expected_links, (9, 0, 0, 9), (9, 0, 0, 9)
    )

    expected_docs = [(4, "a b"), (None, "c"), (2, "D"), (9, None), (9, None)]
    assert collect_multiset(drop_near_duplicates(docs)) == multiset(
        *((*row, 1, 2, "stale") for row in expected_docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(jaccard_join(frame(spark, []))) == []


@given(st.lists(st.sets(st.integers(0, 400), min_size=1), min_size=2, max_size=5))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    tile = SortedSets([np.array(sorted(members), np.uint64) for members in sets])
    bounds = tile.overlap_bounds(0, np.arange(len(sets)))
    assert all(bound >= len(sets[0] & other) for bound, other in zip(bounds, sets))


def test_bitmap_bounds_prune_unrelated_sets_of_equal_size():
    tile = SortedSets(
        list(np.sort(np.random.default_rng(0).integers(0, 2**63, (50, 500), np.uint64)))
    )
    assert tile.overlap_bounds(0, np.arange(1, 50)).max() < 350
