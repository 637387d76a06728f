"""Date range operators: count overlaps without a pairwise self-join, and split ranges by month."""

from pyspark.sql import DataFrame

from staymart.functions.times import month_start
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import lookup_join


def with_overlaps(ranges: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Add ``overlap_count`` and ``first_shared_day`` to non-empty ranges with an exclusive ``end``.

    A range's overlap count is the number of ranges that start before it ends, minus those that have
    ended by its start, minus itself. Both counts are running totals over a group's days, so the work
    is linear in the number of ranges and a window holds one row per distinct day.
    """
    endpoints = ranges.selectExpr(
        group, f"stack(2, {start}, 1, 0, {end}, 0, 1) AS (day, starts, ends)"
    )
    daily_counts = aggregate(
        endpoints, [group, "day"], starts="sum(starts)", ends="sum(ends)"
    )
    window = f"OVER (PARTITION BY {group} ORDER BY day)"
    running_totals = project(
        daily_counts, "*", started=f"sum(starts) {window}", ended=f"sum(ends) {window}"
    )

    at_start = project(
        running_totals,
        group,
        f"day AS {start}",
        _already_over="ended",
        _next_shared=f"min(IF(started - ended > 1, day, NULL)) OVER (PARTITION BY {group} ORDER BY day DESC)",
    )
    at_end = project(
        running_totals, group, f"day AS {end}", _started_earlier="started - starts"
    )
    return project(
        lookup_join(
            lookup_join(ranges, at_start, [group, start]), at_end, [group, end]
        ),
        *ranges.columns,
        overlap_count="_started_earlier - _already_over - 1",
        first_shared_day=f"IF(_next_shared < {end}, _next_shared, NULL)",
    )


def split_ranges_by_month(
    ranges: DataFrame, group: str, start: str, end: str, days: DataFrame, day: str
) -> DataFrame:
    """Split ranges with an exclusive ``end`` across the months in which their group has rows in ``days``.

    Each segment has a ``month``, ``first_day`` and ``last_day``. A range that overlaps no such month keeps one row
    with a null month, so the cost does not depend on the length of a range.
    """
    months = project(days, group, month=month_start(day)).distinct()
    segments = lookup_join(
        ranges, months, [group], only=f"month < {end} AND last_day(month) >= {start}"
    )
    return project(
        segments,
        "*",
        first_day=f"greatest({start}, month)",
        last_day=f"least(date_sub({end}, 1), last_day(month))",
    )
