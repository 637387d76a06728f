"""Ranking operators: first row per key, global top N, and exact quantiles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, project


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key, sorted by the SQL ``order_by`` clause. Null keys are treated as equal.

    Spark plans this as a window group limit that also runs before the shuffle, so each map task
    emits only one row even for a heavily skewed key.
    """
    ranked = project(
        df,
        "*",
        _rank=f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})",
    )
    return ranked.where("_rank = 1").drop("_rank")


def top_n_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by the SQL ``order_by`` clause, numbered from 1 in a leading ``rank_no`` column.

    Each task keeps its local top rows and only those are merged, which avoids a global sort.
    """
    top_rows = df.sparkSession.sql(
        f"SELECT * FROM {{frame}} ORDER BY {order_by} LIMIT {n:d}", frame=df
    )
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS rank_no", "*"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **fractions: Decimal
) -> DataFrame:
    """Return, per group and fraction, the smallest value with at least that fraction of non-null rows at or below it.

    Rows are pre-aggregated into a histogram, so a task processes a group's distinct values rather than its rows.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    histogram = aggregate(
        df.where(f"{value} IS NOT NULL"), [*keys, value], frequency="count(*)"
    )
    cumulative = project(
        histogram,
        "*",
        at_or_below=f"sum(frequency) OVER ({partition_by} ORDER BY {value})",
        total=f"sum(frequency) OVER ({partition_by})",
    )
    quantiles = {
        name: f"min({value}) FILTER (WHERE at_or_below >= {fraction} * total)"
        for name, fraction in fractions.items()
    }
    return aggregate(cumulative, keys, **quantiles)
