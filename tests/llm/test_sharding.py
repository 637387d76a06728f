"""Tests for minimax sharding against a dynamic programming reference."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm.sharding import (
    GroupRun,
    RunSummary,
    assign_shards,
    find_minimax_shard_starts,
    write_shards,
)
from tests.llm.support import frame
from tests.support import multiset, collect_dicts, collect_multiset

LONG = pa.int64()


def optimal_max_shard_size(sizes: list[int], shards: int) -> int:
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(shards - 1):
        best = [
            min(max(best[split], end - prefix_sums[split]) for split in range(i + 1))
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize(
    ("groups", "shards", "spread"),
    [(300, 7, 1), (300, 24, 2.5), (25, 24, 0), (3, 5, 1), (40, 1, 1), (120, 9, 4)],
)
def test_shard_boundaries_minimise_max_shard_size(spark, groups, shards, spread):
    rng = random.Random(groups)
    sizes = [1 + int(20 * rng.lognormvariate(0, spread)) for _ in range(groups)]
    starts = find_minimax_shard_starts(
        frame(spark, list(enumerate(sizes)), start=LONG, size=LONG), shards, fan_out=3
    )
    shard_totals = [
        sum(sizes[start:end]) for start, end in zip(starts, [*starts[1:], groups])
    ]
    assert (sum(shard_totals), max(shard_totals)) == (
        sum(sizes),
        optimal_max_shard_size(sizes, shards),
    )
    assert len(shard_totals) == min(groups, shards) and min(shard_totals) > 0


def shard_sizes(sizes: list[int], shards: int) -> list[int]:
    boundaries = RunSummary(
        (GroupRun(start, start, 1, size) for start, size in enumerate(sizes)), shards
    ).cuts
    return [end - start for start, end in pairwise(boundaries)]


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_resolved_summary_splits_optimally_and_uses_all_shards(sizes, shards):
    shard_totals = shard_sizes(sizes, shards)
    assert (
        set(accumulate(shard_totals)) <= set(accumulate(sizes))
        and min(shard_totals) > 0
    )
    assert (len(shard_totals), max(shard_totals)) == (
        min(len(sizes), shards),
        optimal_max_shard_size(sizes, shards),
    )


def test_spare_capacity_is_distributed_across_shards():
    assert sorted(shard_sizes([1] * 21, 5)) == [4, 4, 4, 4, 5]


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(spark, tmp_path):
    rows = [
        (row_id, "huge" if row_id % 3 == 0 else str(row_id), 10)
        for row_id in range(300)
    ]
    assigned = assign_shards(
        frame(spark, rows, id=LONG, text=pa.string(), size=LONG),
        5,
        "size",
        "text",
        "id",
    )
    ids_by_shard = defaultdict(list)
    for row in collect_dicts(assigned, "shard", "slot"):
        assert row["slot"] == len(ids_by_shard[row["shard"]])
        ids_by_shard[row["shard"]].append(row["id"])
    other_ids = [row_id for row_id in range(300) if row_id % 3]
    assert list(ids_by_shard.values()) == [
        list(range(0, 300, 3)),
        *(other_ids[start : start + 50] for start in range(0, 200, 50)),
    ]

    write_shards(assigned, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards" / "shard=2")), "id"
    ) == multiset(*zip(other_ids[50:100]))


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(None, "a", None), (1, None, 2), (1, None, 2), (2, "b", 4), (3, "a", 3)]
    docs = frame(spark, rows, position=LONG, leader=pa.string(), size=LONG).selectExpr(
        "*", "'stale' AS shard"
    )
    assigned = assign_shards(docs, 3, "size", "leader", "position")
    expected = multiset((1, 0, 0), (1, 0, 1), (2, 1, 0), (None, 2, 0), (3, 2, 1))
    assert collect_multiset(assigned, "position", "shard", "slot") == expected
    assert (
        collect_dicts(assign_shards(docs.limit(0), 3, "size", "leader", "position"))
        == []
    )
