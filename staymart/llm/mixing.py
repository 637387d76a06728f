"""Weighted source mixing with deterministic hash-based sampling.

Each source is repeated for as many full epochs as fit in its target size, and the remainder is sampled by
selecting rows whose hash is below a threshold. The threshold comes from a histogram of sizes by source and hash
bucket, in which only the boundary bucket is refined. No rows are sorted, and samples are nested: a smaller budget
selects a subset of what a larger one selects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.frames import (
    checkpoint,
    with_row_position,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import null_safe_join

BUCKET_BITS = 12
MAX_EPOCHS = 3

_HASH_BITS = 60


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = extend(
        docs.select(F.col(source_column).alias("source")).distinct(),
        unnamed="source IS NULL",
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("position") % len(pattern)).cast("int"),
    )
    return with_row_position(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate each source a ``target`` size by ``weight``, redistributing any excess over a source's capacity.

    The budget is ``budget_share`` of the total ``source_size``. A source's capacity is ``max_epochs`` times its size.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > capacity
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (budget_share * total_size - capped_size)
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn("target", F.least(weight * scale, capacity))
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight`` columns; a missing weight defaults to 0, and null is a valid source.
    Each source's sampled size is within half a row of its target, where rows with equal keys share a hash and count
    as one row. A null or negative size counts as 0. Sampling depends only on the keys and seed, so it is reproducible.
    Other columns pass through, unless their names collide with the added columns.
    Rows are never split, regardless of size, and empty input produces empty output.
    """
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _HASH_BITS
    )
    rows = wrap_original_columns(
        docs,
        source=F.col(source_column),
        draw=sample_hash,
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    row_hashes = checkpoint(rows.drop("original"))

    sources = aggregate(row_hashes, ["source"], source_size="sum(size)")
    sources = null_safe_join(
        sources,
        aggregate(weights, ["source"], weight="sum(weight)"),
        ["source"],
        "left",
    )
    sources = checkpoint(extend(sources, weight="greatest(double(weight), 0)"))
    sources = extend(
        compute_source_targets(sources, budget_share, max_epochs),
        rest="try_mod(target, source_size)",
    )

    thresholds = _compute_sampling_thresholds(
        row_hashes.where("size > 0"),
        sources.where("rest > 0").select("source", "rest"),
        bucket_bits,
    )
    sampling_plan = null_safe_join(sources, thresholds, ["source"], "left")
    sampling_plan = checkpoint(
        extend(
            sampling_plan, epochs="int(round(try_divide(target - rest, source_size)))"
        )
    )
    mixed_docs = null_safe_join(rows, sampling_plan, ["source"], "left")
    mixed_docs = extend(
        mixed_docs, copies="coalesce(epochs, 0) + int(draw < coalesce(threshold, 0))"
    )
    return unwrap_original_columns(
        mixed_docs, "size", "source_size", "target", "copies"
    )


def explode_copies(mixed_docs: DataFrame, passes: int = MAX_EPOCHS) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``.

    Adjacent copies would often be packed into the same sequence, where a model could predict one from the other.
    Distributing them round-robin over several ``passes`` through the input separates them without a shuffle.
    """
    if passes < 1:
        raise ValueError("There must be at least one pass.")

    def explode_pass(pass_index: int) -> DataFrame:
        copy_numbers = F.expr(
            f"explode(sequence({pass_index}, copies - 1, {passes:d}))"
        )
        return mixed_docs.where(f"copies > {pass_index}").withColumn(
            "copy_no", copy_numbers
        )

    return union_all(map(explode_pass, range(passes)))


def _compute_sampling_thresholds(
    row_hashes: DataFrame, budgets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find each source's hash ``threshold`` such that the total size of the rows below it is closest to ``rest``."""
    thresholds, shift = [], _HASH_BITS
    while True:
        shift = max(shift - bucket_bits, 0)
        bucketed = extend(row_hashes, bucket=f"shiftright(draw, {shift:d})")
        histogram = aggregate(
            bucketed,
            ["source", "bucket"],
            held="sum(size)",
            low="min(draw)",
            high="max(draw)",
        )
        histogram = extend(
            histogram,
            below="sum(held) OVER (PARTITION BY source ORDER BY bucket) - held",
        )
        boundary = null_safe_join(
            histogram,
            budgets,
            ["source"],
            "inner",
            "below <= rest AND rest < below + held",
        )
        boundary = checkpoint(
            project(boundary, "source", "held", "low", "high", rest="rest - below")
        )
        thresholds.append(
            project(
                boundary.where("low = high"),
                "source",
                threshold="low + int(2 * rest > held)",
            )
        )

        unresolved = boundary.where("low < high")
        if unresolved.isEmpty():
            return union_all(thresholds)
        budgets = unresolved.select("source", "rest")
        row_hashes = checkpoint(
            null_safe_join(
                row_hashes,
                unresolved,
                ["source"],
                "left_semi",
                "draw BETWEEN low AND high",
            )
        )
