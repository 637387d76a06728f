"""A SQL query builder that mimics the DataFrame API.

A catalog view needs SQL text, which Spark cannot generate from a DataFrame. Running a staging model on a
``Statement`` produces that SQL, so each model is defined once and its view cannot drift from it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, SparkSession


@dataclass(frozen=True)
class Statement:
    """A SQL query, held in ``text``, that supports the subset of DataFrame methods used by staging models."""

    spark: SparkSession
    text: str
    grouped_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return self.spark.sql(self.text).columns

    def selectExpr(self, *expressions: str) -> "Statement":
        return self._select(", ".join(expressions))

    select = selectExpr

    def where(self, condition: str) -> "Statement":
        return self._select("*", f"WHERE {condition}")

    def drop(self, *columns: str) -> "Statement":
        return self._select(f"* EXCEPT ({', '.join(columns)})")

    def withColumnsRenamed(self, renames: Mapping[str, str]) -> "Statement":
        return self.selectExpr(
            *(
                f"{name} AS {renames[name]}" if name in renames else name
                for name in self.columns
            )
        )

    def join(
        self, other: "Statement", on: str | Column, how: str = "inner"
    ) -> "Statement":
        condition = (
            f"USING ({on})" if isinstance(on, str) else f"ON {_get_expression_sql(on)}"
        )
        return self._select(
            "*", f"{how.replace('_', ' ').upper()} JOIN ({other.text}) {condition}"
        )

    def groupBy(self, *keys: str) -> "Statement":
        return replace(self, grouped_by=keys)

    def agg(self, *aggregates: Column) -> "Statement":
        return self._select(
            ", ".join([*self.grouped_by, *map(_get_expression_sql, aggregates)]),
            "GROUP BY ALL",
        )

    def _select(self, columns: str, clauses: str = "") -> "Statement":
        return Statement(
            self.spark, f"SELECT {columns}\nFROM ({self.text}) {clauses}".rstrip()
        )


def _get_expression_sql(expression: Column) -> str:
    """Return the SQL string of a column created with ``functions.expr``."""
    return repr(expression).removeprefix("Column<'").removesuffix("'>")
