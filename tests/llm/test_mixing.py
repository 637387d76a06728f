"""Test source targets against hand-computed values, and hash thresholds against a sort-based reference."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymart.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    compute_source_targets,
)
from tests.llm.support import frame
from tests.support import multiset, collect_dicts, collect_multiset

LONG, TEXT = pa.int64(), pa.string()


def mixed(spark, rows, weights, **options):
    docs = frame(spark, rows, doc_id=LONG, source=TEXT, words=LONG).selectExpr(
        "*", "'mine' AS draw", "0 AS copies"
    )
    weights = frame(spark, list(weights.items()), source=TEXT, weight=pa.float64())
    return mix_sources(docs, weights, F.col("words"), key_columns=["doc_id"], **options)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = frame(
        spark,
        [(source,) for source in ["b", None, "é", "a10", "a2", "Z", "b"]],
        source=TEXT,
    )
    assert collect_multiset(assign_cyclic_weights(docs, (5, 2, 1))) == multiset(
        *zip(["Z", "a10", "a2", "b", "é", None], (5, 2, 1) * 2)
    )


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1, [30, 450, 520, 0]), (0.01, [6.25, 2.5, 1.25, 0]), (9, [30, 450, 2520, 0])],
)
def test_shortfall_from_capped_sources_is_redistributed(spark, share, targets):
    rows = [("a", 10, 5.0), ("b", 150, 2.0), ("c", 840, 1.0), ("d", 0, 5.0)]
    sources = frame(spark, rows, source=TEXT, source_size=LONG, weight=pa.float64())
    assert [
        row["target"]
        for row in collect_dicts(compute_source_targets(sources, share, 3), "source")
    ] == pytest.approx(targets)


def test_each_source_samples_hash_ordered_prefix_closest_to_target(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(1, 300))
        for doc_id in range(900)
    ]
    result = mixed(spark, rows, {"hot": 1, "b": 3, None: 2}, bucket_bits=4)
    by_source = defaultdict(list)
    for row in collect_dicts(
        result.selectExpr("*", "shiftrightunsigned(xxhash64(0, doc_id), 4) AS hash"),
        "hash",
    ):
        by_source[row["source"]].append(row)

    for sorted_rows in by_source.values():
        sizes = [row["size"] for row in sorted_rows]
        epochs, remainder = divmod(sorted_rows[0]["target"], sum(sizes))
        cutoff = min(
            range(len(sizes) + 1), key=lambda count: abs(sum(sizes[:count]) - remainder)
        )
        assert [row["copies"] for row in sorted_rows] == [epochs + 1] * cutoff + [
            epochs
        ] * (len(sizes) - cutoff)


def test_smaller_budget_samples_subset_of_larger_budget(spark):
    rows = [(doc_id, "ab"[doc_id % 2], 1 + doc_id % 7) for doc_id in range(300)]
    small_sample, large_sample = (
        collect_multiset(
            explode_copies(mixed(spark, rows, {"a": 3, "b": 1}, budget_share=share)),
            "doc_id",
            "copy_no",
        )
        for share in (0.3, 1.2)
    )
    assert small_sample and small_sample.keys() < large_sample.keys()


def test_explode_copies_emits_all_copies_with_first_three_in_distinct_partitions(spark):
    rows = spark.range(0, 9, 1, 2).selectExpr(
        "id", "int(nullif(id, 8)) AS copies", "'stale' AS copy_no"
    )
    exploded = explode_copies(rows).withColumn("part", F.spark_partition_id())
    assert collect_multiset(exploded, "id", "copy_no") == multiset(
        *((row_id, copy_no) for row_id in range(8) for copy_no in range(row_id))
    )
    partition_assignments = [
        (row["id"], row["part"])
        for row in collect_dicts(exploded)
        if row["copy_no"] < 3
    ]
    assert len(partition_assignments) == len(set(partition_assignments))


def test_handles_nulls_duplicates_unweighted_sources_and_column_name_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "unweighted", 10),
        (3, "wordless", 0),
    ]
    result = mixed(spark, rows, {"a": 1, "wordless": 1, "absent": 4})
    assert collect_multiset(result, "doc_id", "size", "target", "copies") == multiset(
        (1, 5, 20, 2), (1, 5, 20, 2), (None, 0, 20, 2), (2, 10, 0, 0), (3, 0, 0, 0)
    )
    assert set(collect_multiset(result, "draw")) == {("mine",)}
    assert collect_dicts(mixed(spark, [], {})) == []
