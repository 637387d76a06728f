"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

A group of rows is never split. The minimum feasible capacity is found by binary search with a greedy feasibility
check. The search runs on a bounded summary of the group sizes, under the relaxation that a run of several groups
can be split anywhere. Spark refines the runs that contain a cut point until every cut lies on a group boundary,
at which point the relaxed solution is exact.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.frames import (
    checkpoint,
    with_row_position,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.operators.frames import aggregate, extend
from staymart.operators.joins import null_safe_join

# Maximum sub-runs per run in one refinement pass. A pass collects about three times this many rows per shard.
FAN_OUT = 256


class GroupRun(NamedTuple):
    """A run of consecutive groups: start positions of the first and last group, group count and total size."""

    start: int
    last: int
    groups: int
    size: int


class RunSummary:
    """Shard cut points over consecutive runs. Cuts are cumulative sizes and never fall inside a single-group run."""

    def __init__(self, runs: Iterable[GroupRun], num_shards: int):
        self.runs, self.shards = sorted(runs), num_shards
        self.bounds = list(accumulate((run.size for run in self.runs), initial=0))
        total_size = self.bounds[-1]
        self.capacity = bisect_left(
            range(total_size),
            True,
            lo=1,
            key=lambda capacity: self._greedy(capacity)[-1] == total_size,
        )
        self.cuts = self._evened(self._using_spare_shards(self._greedy(self.capacity)))

    def starts(self) -> list[int]:
        return [
            self.runs[bisect_left(self.bounds, cut)].start for cut in self.cuts[:-1]
        ]

    def doubtful(self, fan_out: int) -> list[GroupRun]:
        """Return the runs to refine.

        These contain a cut or may contain an oversized group. Nearby runs are added too, since cuts may move into them.
        """
        required, nearby = [], []
        for run, start, end in zip(self.runs, self.bounds, self.bounds[1:]):
            next_cut_idx = bisect_right(self.cuts, start)
            if run.groups > 1 and (
                self.cuts[next_cut_idx] < end or run.size >= self.capacity
            ):
                required.append(run)
            elif run.groups > 1:
                nearby.append(
                    (
                        min(
                            start - self.cuts[next_cut_idx - 1],
                            self.cuts[next_cut_idx] - end,
                        ),
                        run,
                    )
                )
        nearby = [run for _, run in sorted(nearby)]
        cumulative_rows = list(accumulate(min(run.groups, fan_out) for run in nearby))
        return required and sorted(
            required
            + nearby[: bisect_right(cumulative_rows, 2 * fan_out * self.shards)]
        )

    def _greedy(self, capacity: int) -> list[int]:
        """Return the cuts from greedily filling each shard up to ``capacity``, with at least one group per shard."""
        cuts = [0]
        while cuts[-1] < self.bounds[-1] and len(cuts) <= self.shards:
            candidates = self._places_around(min(cuts[-1] + capacity, self.bounds[-1]))
            cuts.append(next(cut for cut in candidates if cut > cuts[-1]))
        return cuts

    def _using_spare_shards(self, cuts: list[int]) -> list[int]:
        """Split the largest shards in half until no shard is unused or none can be split further."""
        while num_unused := self.shards + 1 - len(cuts):
            largest_first = sorted(
                pairwise(cuts), key=lambda shard: shard[0] - shard[1]
            )
            midpoints = (
                self._nearest((start + end) // 2, start + 1, end - 1)
                for start, end in largest_first
            )
            if not (new_cuts := list(filter(None, midpoints))[:num_unused]):
                break
            cuts = sorted(cuts + new_cuts)
        return cuts

    def _evened(self, cuts: list[int]) -> list[int]:
        """Rebalance shards within the same capacity by moving cuts earlier, as greedy cuts leave all slack in the last."""
        excess = list(
            accumulate(
                (max(end - start - self.capacity, 0) for start, end in pairwise(cuts)),
                initial=0,
            )
        )
        for shard in reversed(range(1, len(cuts) - 1)):
            end = cuts[shard + 1]
            target = end - (end - excess[shard]) // (shard + 1)
            min_cut = max(end - self.capacity, cuts[shard - 1] + 1)
            cuts[shard] = self._nearest(target, min_cut, cuts[shard]) or cuts[shard]
        return cuts

    def _nearest(self, target: int, low: int, high: int) -> int | None:
        candidates = (
            cut
            for cut in self._places_around(min(max(target, low), high))
            if low <= cut <= high
        )
        return min(candidates, key=lambda cut: abs(cut - target), default=None)

    def _places_around(self, cut: int) -> list[int]:
        index = bisect_right(self.bounds, cut) - 1
        return (
            self.bounds[index : index + 2]
            if self.bounds[index] < cut and self.runs[index].groups == 1
            else [cut]
        )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_column: str,
    group_column: str,
    order_column: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a zero-based ``shard`` number and ``slot``, the row's dense zero-based position within its shard.

    Rows with the same group key, including null, share a shard. Groups are sorted by their minimum non-null order
    value, and rows within a group by their own; nulls sort first and ties are broken arbitrarily. A size that is null
    or below 1 counts as 1. A group that exceeds the capacity gets its own shard, so the others stay balanced. Shards
    are empty only if there are too few groups. Other columns are preserved unless they share a name with an added one;
    they go through the sort, so it is cheapest to pass keys and join the texts afterwards. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest(F.col(size_column).cast("bigint"), F.lit(1))
    keyed_df = wrap_original_columns(
        df, size=size, group_key=F.col(group_column), sort_key=F.col(order_column)
    )
    min_sort_keys = aggregate(keyed_df, ["group_key"], leader="min(sort_key)")
    positioned_df = with_row_position(
        null_safe_join(keyed_df, min_sort_keys, ["group_key"], "inner"),
        ["leader", "group_key", "sort_key"],
    )

    groups = aggregate(
        positioned_df, ["group_key"], start="min(position)", size="sum(size)"
    )
    starts = find_minimax_shard_starts(
        checkpoint(groups.drop("group_key")), num_shards, fan_out
    )
    sharded_df = extend(positioned_df, shard=_binary_search_expr(starts, "position"))
    return unwrap_original_columns(
        extend(sharded_df, slot=f"position - {_bigint_array_literal(starts)}[shard]"),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_shard_starts(
    groups: DataFrame, num_shards: int, fan_out: int = FAN_OUT
) -> list[int]:
    """Return the ``start`` of each shard's first group. Groups must have a unique ``start`` and a positive ``size``."""
    initial_run = GroupRun(
        *groups.selectExpr("min(start)", "max(start)", "count(*)", "sum(size)").first()
    )
    if not initial_run.groups:
        return [0]
    summary = RunSummary([initial_run], num_shards)
    while runs_to_refine := summary.doubtful(fan_out):
        summary = RunSummary(
            {*summary.runs} - {*runs_to_refine}
            | _split_runs(groups, runs_to_refine, fan_out),
            num_shards,
        )
    return summary.starts()


def _split_runs(
    groups: DataFrame, runs: Sequence[GroupRun], fan_out: int
) -> set[GroupRun]:
    first_starts = [run.start for run in runs]
    last_starts = [run.last for run in runs]
    with_run = extend(groups, run=_binary_search_expr(first_starts, "start"))
    with_run = extend(
        with_run,
        low=f"{_bigint_array_literal(first_starts)}[run]",
        high=f"{_bigint_array_literal(last_starts)}[run]",
    )
    bucket_expr = f"if(start BETWEEN low AND high, (start - low) * {fan_out:d} DIV (high - low + 1), -1)"
    aggregations = {
        "start": "min(start)",
        "last": "max(start)",
        "groups": "count(*)",
        "size": "sum(size)",
    }
    bucket_rows = aggregate(
        extend(with_run, part=bucket_expr), ["run", "part"], **aggregations
    ).collect()
    return {GroupRun(*stats) for _, bucket, *stats in bucket_rows if bucket >= 0}


def _bigint_array_literal(values: Sequence[int]) -> str:
    return f"from_json('{json.dumps(values)}', 'ARRAY<BIGINT>')"


def _binary_search_expr(sorted_values: Sequence[int], value_expr: str) -> str:
    """Build a SQL binary search for the index of the last element <= ``value_expr``, or 0 if there is none."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(sorted_values).bit_length()))
    )
    step_expr = f"if(get({_bigint_array_literal(sorted_values)}, found + step) <= {value_expr}, found + step, found)"
    return f"aggregate(array({steps}), 0, (found, step) -> {step_expr})"
