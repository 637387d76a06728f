"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.frames import aggregate, constant_table, extend, project
from staymart.sources.scratch import materialize

PREFILTER_BYTES = 16 << 20

# Enabled once per session unless already set, and never reset because other queries may rely on them.
SESSION_FLAGS = (
    # Clean up upstream shuffle files after a write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # A retried task may batch its rows differently, in which case all downstream tasks must be rerun.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory, read it back, and clean up its upstream shuffle files."""
    enable_session_flags(frame.sparkSession)
    return materialize(frame)


def enable_session_flags(spark: SparkSession) -> None:
    """Enable each of the ``SESSION_FLAGS`` that is not already set in the session."""
    for name in SESSION_FLAGS:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, "true")


def wrap_original_columns(frame: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest the input columns in an ``original`` struct so they cannot collide with the working columns."""
    return frame.select(
        F.struct("*").alias("original"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unwrap_original_columns(frame: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append ``result_columns``, which replace input columns of the same name."""
    names = [
        name
        for name in frame.schema["original"].dataType.names
        if name.lower() not in result_columns
    ]
    return frame.select(
        *(F.col("original")[name].alias(name) for name in names), *result_columns
    )


def prefilter_by_key(rows: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to ``target_keys`` without a shuffle, ahead of an exact join. A few false positives remain."""
    return rows.where(sieve(target_keys, key))


def sieve(target_keys: DataFrame, key: str) -> Column:
    """Build a Bloom-style predicate that matches every key in ``target_keys``, including null. It is never null.

    Keys are hashed into a bitmap of at most ``PREFILTER_BYTES``. The false positive rate rises as the bitmap fills.
    """
    n_words = min(target_keys.count() // 2 + 1, PREFILTER_BYTES // 8)
    slot_expr = f"pmod(xxhash64({key}), {64 * n_words})"
    bit_masks = project(
        target_keys,
        word=f"{slot_expr} DIV 64",
        bit=f"shiftleft(1L, int({slot_expr} % 64))",
    )
    bit_masks = aggregate(bit_masks, ["word"], bits="bit_or(bit)").toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[bit_masks["word"].to_numpy()] = bit_masks["bits"].to_numpy()
    broadcast_bitmap = target_keys.sparkSession.sparkContext.broadcast(bitmap)

    def is_bit_set(slots: pa.Array) -> pa.Array:
        word, bit = np.divmod(slots.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word] >> bit & 1 == 1)

    return F.arrow_udf(is_bit_set, "BOOLEAN")(F.expr(slot_expr))


def with_row_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a contiguous zero-based row index in the given order. Ties are broken arbitrarily.

    Range partitions are sorted in parallel, and a long run of ties is spread over several of them. Only one count
    per partition is collected to the driver.
    """
    with_tiebreaker = checkpoint(extend(rows, position="monotonically_increasing_id()"))
    ranges = with_tiebreaker.repartitionByRange(
        *order_by, "position"
    ).sortWithinPartitions(*order_by, "position")
    ranges = checkpoint(
        extend(
            ranges,
            position="monotonically_increasing_id()",
            range_no="spark_partition_id()",
        )
    )

    range_stats = sorted(
        aggregate(
            ranges, ["range_no"], lowest="min(position)", size="count(*)"
        ).collect()
    )
    starts = accumulate((stats.size for stats in range_stats), initial=0)
    offsets = [
        {"range_no": stats.range_no, "shift": start - stats.lowest}
        for stats, start in zip(range_stats, starts)
    ]
    offsets = constant_table(rows.sparkSession, "range_no INT, shift BIGINT", offsets)
    return extend(
        ranges.join(F.broadcast(offsets), "range_no"), position="position + shift"
    ).drop("range_no", "shift")
