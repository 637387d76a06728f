"""Test row numbering, union-find, shared postings and tiling against reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm.arrays import shingle_hashes, sorted_sets
from staymart.llm.candidates import CandidatePairs
from staymart.llm.frames import with_row_position, prefilter_by_key
from staymart.llm.postings import find_shared_postings, build_text_postings
from staymart.llm.text import count_words, split_words, iter_text_slices
from staymart.llm.union_find import find_roots, union_find
from tests.llm.support import brute_force_links, frame, shingles, words_of
from tests.support import collect_dicts, collect_multiset

LONG = pa.int64()


@given(st.lists(st.text(" \t\n\x0b\x1cabé 😀")), st.integers(1, 30))
def test_slicing_preserves_texts_and_words_split_on_ascii_whitespace(texts, slice_size):
    actual, counts = [], []
    for chunk in iter_text_slices(pa.array(texts, pa.string()), slice_size):
        words = split_words(chunk)
        actual += [
            words.vocabulary.take(words.ids[words.owners == row]).to_pylist()
            for row in range(len(chunk))
        ]
        counts += count_words(chunk).tolist()
    assert actual == list(map(words_of, texts))
    assert counts == list(map(len, actual))


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_intersection_sizes(sequences, width):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.uint64
    )
    hashed = list(
        map(
            set,
            sorted_sets(
                *shingle_hashes(symbols, np.array(list(map(len, sequences))), width)
            ),
        )
    )
    unhashed = [shingles(sequence, width) for sequence in sequences]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_find_roots_returns_smallest_node_in_component(edges):
    left, right = np.array(list(edges), np.int64).reshape(-1, 2).T
    _, expected = brute_force_links(
        range(20), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert find_roots(20, left, right).tolist() == expected


def test_union_find_connects_chain_and_star_graphs_across_partitions(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "staymart.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
        (501, None),
    ]
    roots = union_find(
        frame(spark, edges * 2, node=LONG, root=LONG), edges_in_memory=10
    )
    assert collect_multiset(roots, "node", "root") == Counter(
        [(node, 0) for node in chain] + [(n, 300) for n in range(300, 400)]
    )
    assert (
        len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1
    ), "only the result is left of all passes"


def test_row_positions_are_contiguous_across_partitions_and_ties(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [None] * 5 + [7] * 150 + list(range(100))
    rows = collect_dicts(
        with_row_position(
            frame(spark, [(value,) for value in values], value=LONG), ["value"]
        ),
        "position",
    )
    assert [row["position"] for row in rows] == list(range(len(values)))
    assert [row["value"] for row in rows] == [None] * 5 + sorted(values[5:])


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row["id"]
        for row in collect_dicts(
            prefilter_by_key(spark.range(10_000), spark.range(0, 10_000, 20), "id")
        )
    }
    assert retained_ids >= set(range(0, 10_000, 20)) and len(retained_ids) < 1000


def test_find_shared_postings_returns_exactly_the_postings_with_shared_keys(spark):
    rng = random.Random(2)
    keys = {
        item: [rng.randrange(-400, 400) << 54 for _ in range(3)] + [5] * (item % 3 == 0)
        for item in range(150)
    }
    rows = [(item, " ".join(map(str, item_keys))) for item, item_keys in keys.items()]

    def parse_keys(payloads):
        key_lists = [
            list(map(int, payload.split())) for payload in payloads.to_pylist()
        ]
        return np.concatenate(key_lists), np.array(list(map(len, key_lists)))

    postings = {(key, item) for item, item_keys in keys.items() for key in item_keys}
    key_counts = Counter(key for key, _ in postings)
    items_with_duplicates = frame(
        spark, rows + rows[:40], item=LONG, payload=pa.string()
    )
    result = find_shared_postings(
        items_with_duplicates, lambda batch: build_text_postings(batch, parse_keys), 500
    )
    assert collect_multiset(result) == Counter(
        posting for posting in postings if key_counts[posting[0]] > 1
    )


def candidates(spark, keys: list[set[int]], bands: list[int]) -> CandidatePairs:
    """Build candidate pairs over blocks of about four items, using each item's index as its payload."""
    postings = frame(
        spark,
        [(key, item) for item, item_keys in enumerate(keys) for key in item_keys],
        key=LONG,
        item=LONG,
    )
    items = frame(spark, list(enumerate(bands)), item=LONG, band=LONG)
    items = items.selectExpr("*", "item AS node", "1L AS copies", "1 AS size")
    return CandidatePairs(
        postings, items, items.selectExpr("node", "item AS payload"), block_items=4
    )


def make_comparator(is_linked, comparison_count):
    def compare(payloads, lower, upper):
        assert len(payloads) <= 30
        items = payloads.to_pylist()
        pairs = [(i, j) for i in lower for j in upper if i < j]
        comparison_count.add(len(pairs))
        yield np.array(
            [pair for pair in pairs if is_linked(items[pair[0]], items[pair[1]])], int
        ).reshape(-1, 2).T

    return compare


def test_every_candidate_pair_is_compared_once_in_a_bounded_tile(spark):
    rng = random.Random(3)
    keys = [
        {rng.randrange(1, 80) << 8} | ({0} if item < 120 else set())
        for item in range(200)
    ]

    def is_candidate(left, right):
        return bool(keys[left] & keys[right]) and abs(left % 4 - right % 4) <= 1

    compare = make_comparator(is_candidate, spark.sparkContext.accumulator(0))
    links = candidates(spark, keys, [item % 4 for item in range(200)]).count_links(
        compare
    )
    expected, _ = brute_force_links(range(200), is_candidate)
    assert collect_multiset(links.groupBy("node").sum("n_links")) == Counter(
        row for row in enumerate(expected) if row[1]
    )


def test_connect_avoids_all_pairs_in_dense_cluster_and_finds_single_links(spark):
    # The first 600 items form a clique. Two more each link to one of its members, and the last is isolated.
    def is_linked(left, right):
        return max(left, right) < 600 or {left, right} in ({600, 17}, {601, 433})

    comparison_count = spark.sparkContext.accumulator(0)
    edges = candidates(spark, [{0}] * 603, [0] * 603).connect(
        make_comparator(is_linked, comparison_count)
    )
    assert collect_multiset(union_find(edges), "node", "root") == Counter(
        (item, 0) for item in range(602)
    )
    assert comparison_count.value < 15 * 603
