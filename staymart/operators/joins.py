"""Joins that stay parallel under key skew.

None of them uses a broadcast hint. Spark broadcasts a side only when its size is under the session's
threshold, and otherwise shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import aggregate, union_all
from staymart.sources.scratch import materialize

ROWS_PER_SALT = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, only: str = "TRUE"
) -> DataFrame:
    """Join on the ``key`` columns with null-safe equality, keeping the left side's key columns.

    ``only`` is an additional SQL join condition.
    """
    right_aliases = {column: f"_right_{column}" for column in key}
    condition = " AND ".join(
        [
            *(f"{column} <=> {alias}" for column, alias in right_aliases.items()),
            f"({only})",
        ]
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    only: str = "TRUE",
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed key only if both inputs come directly from a shuffle,
    which a plain join skips for a table that was just deduplicated on the same key. The null-safe
    condition hashes differently, so that shuffle always runs and AQE also gets the lookup table's size.
    """
    non_null_lookup = lookup.where(
        " AND ".join(f"{column} IS NOT NULL" for column in key)
    )
    return null_safe_join(df, non_null_lookup, key, how, only)


def semi_join(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose non-null key occurs in ``lookup``, which may contain duplicate keys."""
    return lookup_join(df, lookup.select(*key).distinct(), key, "left_semi")


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join one parent per key to any number of children, each with a unique ``child_id``.

    Adaptive query execution cannot split the right side of a left join, so this materializes the
    children and counts them per key. If a key has more than ``rows_per_salt`` children, they are
    distributed across salts and only that key's parent is replicated, once per salt.
    """
    children = materialize(children)
    hot_keys = aggregate(
        children, [key], _salts=f"ceil(count(*) / {rows_per_salt:d})"
    ).where("_salts > 1")
    if hot_keys.isEmpty():
        return parents.join(children, key, "left")

    hot_keys = materialize(hot_keys)
    salted_children = children.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_salts)", f"pmod(xxhash64({child_id}), coalesce(_salts, 1)) AS _salt"
    )
    salted_parents = parents.join(hot_keys, key, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    # A hot key always has children, so drop its unmatched salts, which would look like childless parents.
    joined = salted_parents.join(salted_children, [key, "_salt"], "left")
    return joined.where(f"_salts IS NULL OR {child_id} IS NOT NULL").drop(
        "_salt", "_salts"
    )


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the target's rows for every key in the batch, and insert rows with new keys.

    Rows are replaced in full. Columns missing from either side are filled with nulls.
    """
    return union_all(
        [null_safe_join(target, batch.select(*key).distinct(), key, "left_anti"), batch]
    )
