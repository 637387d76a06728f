"""Skew-tolerant ``lag`` over ordered groups, in one shuffle and without sending a whole group to one task.

Rows sampled by hash serve as boundaries (cuts) that range-partition the data into slices. Each boundary is the last
row of its slice, so the next slice's first row finds its predecessor among the boundaries and slices are independent.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import ObservedMetrics, aggregate, extend, project
from staymart.sources.scratch import materialize

ROWS_PER_SLICE = 100_000

# Every task holds all boundaries. Past this limit, slices grow instead; the choice of boundaries never affects results.
MAX_CUTS = (1 << 15) - 1


class Cuts(NamedTuple):
    """Slice boundaries: ``size`` sort keys sampled from the data, stored as a sorted array in a one-row ``table``."""

    order: Sequence[str]
    table: DataFrame
    size: int

    @classmethod
    def pick(
        cls,
        rows: DataFrame,
        sort_columns: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> "Cuts":
        """Sample about one key in ``rows_per_slice`` in a single pass. Only the sampled keys are shuffled."""
        hashed = project(
            rows,
            key=f"struct({', '.join(sort_columns)})",
            draw=f"xxhash64({', '.join(sort_columns)})",
        )
        sampled = (
            hashed.where(f"draw % {rows_per_slice:d} = 0")
            .distinct()
            .orderBy("draw")
            .limit(MAX_CUTS)
        )
        metrics = ObservedMetrics(size="max(size(keys))")
        table = materialize(
            metrics(aggregate(sampled, [], keys="sort_array(collect_list(key))"))
        )
        return cls(sort_columns, table, metrics.values["size"])

    def key(self, slice_index: Column) -> Column:
        """Return the upper boundary key of the given slice, or null if it has none."""
        return F.get(self.table.scalar(), slice_index)

    def in_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries that sort before the row, using a shuffle-free binary search."""
        rows = extend(rows, _slice="0")
        sort_key = F.struct(*self.order)
        slice_index = F.col("_slice")
        for bit in reversed(range(self.size.bit_length())):
            candidate = slice_index + (1 << bit)
            rows = rows.withColumn(
                "_slice",
                F.when(self.key(candidate - 1) < sort_key, candidate).otherwise(
                    slice_index
                ),
            )
        return rows


def with_previous(
    events: DataFrame,
    group: str,
    time_column: str,
    tiebreakers: Sequence[str],
    lag_columns: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``previous``, a struct of the ``lag_columns`` of the preceding event in the same group.

    Equivalent to ``lag`` over the group ordered by ``time_column`` and ``tiebreakers``. An event with a null time is
    excluded from the ordering: it neither has nor is a predecessor. The events are read twice, first eagerly to
    sample the boundaries, so materialize them beforehand if they are expensive to compute.
    """
    sort_columns = list(dict.fromkeys([time_column, *tiebreakers, *lag_columns]))
    boundaries = Cuts.pick(
        events, list(dict.fromkeys([group, *sort_columns])), rows_per_slice
    )
    slice_window = (
        f"OVER (PARTITION BY {group}, _slice ORDER BY {', '.join(sort_columns)})"
    )
    lagged = extend(
        boundaries.in_slices(events),
        previous=f"lag(IF({time_column} IS NULL, NULL, struct({', '.join(lag_columns)}))) {slice_window}",
        _is_first=f"lag(TRUE) {slice_window} IS NULL",
    )
    if boundaries.size:
        boundary = boundaries.key(F.col("_slice") - 1)
        follows_boundary = (
            F.col("_is_first")
            & boundary[group].eqNullSafe(F.col(group))
            & boundary[time_column].isNotNull()
        )
        boundary_values = F.struct(
            *(boundary[name].alias(name) for name in lag_columns)
        )
        lagged = lagged.withColumn(
            "previous",
            F.when(follows_boundary, boundary_values).otherwise(F.col("previous")),
        )
    return lagged.drop("_slice", "_is_first")
