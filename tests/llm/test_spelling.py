"""Tests for spelling variant grouping against a brute-force pairwise comparison, using synthetic words."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm.spelling import (
    _split_into_bounded_groups,
    extract_words,
    group_spellings,
    find_single_edit_pairs,
)
from tests.llm.support import frame
from tests.support import multiset, collect_multiset


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int], ratio: int = 5) -> Counter:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def occurrences(spark, counts: dict):
    return frame(
        spark,
        [(word,) for word, n in counts.items() for _ in range(n)],
        word=pa.string(),
    )


@given(st.sets(st.text("ab\x00é😀", min_size=3, max_size=4), min_size=1, max_size=150))
def test_single_edit_pairs_match_brute_force(spans):
    spans = sorted(spans)
    pair_indices = find_single_edit_pairs(
        pa.array(spans), np.zeros(len(spans), int), np.ones(len(spans), bool), 3
    )
    expected = [
        pair
        for pair in combinations(spans, 2)
        if is_one_edit_apart(*pair) and min(map(len, pair)) == 3
    ]
    assert (
        sorted(
            tuple(sorted([spans[left], spans[right]]))
            for left, right in zip(*pair_indices)
        )
        == expected
    )


@pytest.mark.parametrize("block_words", [6, 512])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, block_words
):
    rng = random.Random(5)
    words = ("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(700))
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16]) for word in words}
    grouped = group_spellings(
        occurrences(spark, counts), 1, 1, ratio=2, block_words=block_words
    )
    assert collect_multiset(grouped) == brute_force_corrections(counts, ratio=2)


def test_group_size_is_bounded_for_words_with_common_prefix(spark):
    words = [
        ("international" + "".join(suffix), 1)
        for suffix in product("abcdefgh", repeat=3)
    ]
    grouped = _split_into_bounded_groups(
        frame(spark, words, word=pa.string(), n=pa.int64()), 64
    )
    assert (
        max(collect_multiset(grouped, "size", "low", "high", "outside").values()) <= 64
    )


def test_corrections_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {
        "marten": 125,
        "martén": 125,
        "martan": 25,
        "maartan": 5,
        "lonely": 5,
        "martin": 4,
        "marte": 999,
    }
    assert collect_multiset(
        group_spellings(occurrences(spark, counts | {None: 9, "": 9}))
    ) == multiset(
        ("marten", None, "marten", 125, 2, None),
        ("martén", None, "martén", 125, 2, None),
        ("martan", "marten", "marten", 25, 3, 125),
        ("maartan", "martan", "marten", 5, 1, 25),
        ("lonely", None, "lonely", 5, 0, None),
    )


def test_long_words_are_compared_without_truncation(spark):
    long_word = "abcde" * 8_000
    grouped = group_spellings(
        occurrences(spark, {long_word: 5, long_word + "z": 1, "zz" + long_word[2:]: 1}),
        min_count=1,
    )
    assert collect_multiset(grouped.selectExpr("n", "n_near", "form_n")) == multiset(
        (5, 1, None), (1, 1, 5), (1, 0, None)
    )


def test_extract_words_reads_full_text_and_ignores_other_columns(spark):
    texts = [
        None,
        "",
        "ÉCOLE-Über2x×y 漢字",
        "ÉCOLE-Über2x×y 漢字",
        "a " * 100_000 + "End",
    ]
    rows = [(None, text, "clash") for text in texts]
    docs = frame(spark, rows, doc_id=pa.int64(), text=pa.string(), word=pa.string())
    assert collect_multiset(extract_words(docs, 2), "word") == Counter(
        {("École",): 2, ("Über",): 2, ("x×y",): 2, ("end",): 1}
    )


def test_empty_input_with_column_name_collisions_returns_no_rows(spark):
    grouped = group_spellings(
        frame(spark, [], word=pa.string(), n=pa.string(), root=pa.int32())
    )
    assert (
        grouped.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and grouped.isEmpty()
    )


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(occurrences(spark, {}), ratio=1)
