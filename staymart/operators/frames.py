"""Helpers for writing DataFrame transformations with named SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staymart.functions.sql import quote_identifier


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias expressions, except pass-through columns: each alias doubles the constraints Catalyst tracks on them."""
    return [
        (
            expr
            if expr in (name, quote_identifier(name))
            else f"{expr} AS {quote_identifier(name)}"
        )
        for name, expr in expressions.items()
    ]


def project(frame: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per keyword argument, computed from its SQL expression."""
    return frame.selectExpr(*kept, *_alias_expressions(computed))


def extend(frame: DataFrame, /, **computed: str) -> DataFrame:
    """Add columns from SQL expressions. A column that already exists is replaced and keeps its position."""
    return project(
        frame, **{name: quote_identifier(name) for name in frame.columns} | computed
    )


def move_to_front(frame: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the remaining columns."""
    return frame.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def aggregate(frame: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute one column per keyword argument from its SQL aggregate expression."""
    return frame.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def rollup_subtotals(
    frame: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate by every prefix of ``keys``. ``depth`` is the prefix length, and rolled-up keys are null."""
    depth = f"int({len(keys)} - bit_count(grouping_id()))"
    return (
        frame.rollup(*keys)
        .agg(*map(F.expr, _alias_expressions({"depth": depth, **measures})))
        .select("depth", *keys, *measures)
    )


class ObservedMetrics:
    """SQL aggregates collected while a DataFrame is written, which avoids an extra pass over the data.

    Apply it immediately before the write: retried tasks are counted exactly once only in an action's final stage.
    """

    def __init__(self, **measures: str):
        self._measures = measures
        self._observation = Observation()

    def __call__(self, frame: DataFrame) -> DataFrame:
        return (
            frame.observe(
                self._observation, *map(F.expr, _alias_expressions(self._measures))
            )
            if self._measures
            else frame
        )

    @property
    def values(self) -> dict[str, object]:
        """The metric values by name. Blocks until the write completes."""
        return self._observation.get if self._measures else {}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def signed_union(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Union ``added`` (``_sign`` 1) and ``removed`` (``_sign`` -1), so that identical rows cancel out when summed."""
    return union_all(
        [project(added, "*", _sign="1"), project(removed, "*", _sign="-1")]
    )


def constant_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Build a DataFrame from a few configuration rows. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"ARRAY<STRUCT<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    return constant_table(spark, schema).limit(0)
