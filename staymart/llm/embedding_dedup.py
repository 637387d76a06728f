"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity c or more lie within epsilon = sqrt(2 - 2c) of each other, and projecting them
onto orthonormal axes cannot increase that distance. Vectors are therefore sorted by their cell in an epsilon grid
on the leading principal axes, and intervals of that sequence are joined recursively. Interval pairs whose bounding
boxes are more than epsilon apart are pruned. Spark joins recurse down to block level, and tasks continue the
recursion within each block pair.

The result is exact. How much is pruned depends on the data: when vectors are spread evenly over many dimensions,
most blocks of a label still have to be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.frames import (
    checkpoint,
    with_row_position,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.llm.tiles import compare_tiles, with_component_stats
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import lookup_join

GRID_AXES = 12
BLOCK_ROWS = 1024

# PCA uses only this many leading dimensions, to bound the covariance matrix. Comparisons still use full vectors.
_AXIS_WIDTH = 1024
_FAN_OUT = 8
_LEAF_ROWS = 128
_ROUNDING_TOLERANCE = 1e-9

_IS_VALID_VECTOR = """
    label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"""
_FINGERPRINT = "struct(xxhash64(label, vector) AS high, xxhash64(size(vector), vector, label) AS low)"


@dataclass(frozen=True)
class ProjectionGrid:
    """Orthonormal ``axes``, one per column, and the minimum ``cosine`` similarity for linking two vectors."""

    axes: np.ndarray
    cosine: float

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.cosine + _ROUNDING_TOLERANCE)

    def coordinates(self, vectors: pa.Array) -> pa.Array:
        coords = _truncate_or_pad(vectors, len(self.axes)) @ self.axes
        return pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * coords.shape[1], coords.ravel()
        )

    def links(
        self, vectors: pa.Array, lower: range, upper: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield similar pairs from two intervals of equal-length vectors, bisecting until pruned or leaf-sized."""
        unit_vectors = _normalize_rows(vectors)
        coords = unit_vectors[:, : len(self.axes)] @ self.axes[: unit_vectors.shape[1]]
        stack = [(lower, upper)]
        while stack:
            left, right = stack.pop()
            lhs = slice(left.start, left.stop)
            rhs = slice(right.start, right.stop)
            gaps = np.maximum(
                coords[lhs].min(0) - coords[rhs].max(0),
                coords[rhs].min(0) - coords[lhs].max(0),
            )
            if np.linalg.norm(gaps.clip(min=0)) > self.epsilon:
                continue
            if max(len(left), len(right)) > _LEAF_ROWS:
                stack += [
                    (a, b)
                    for a in _split_interval(left)
                    for b in _split_interval(right)
                    if a.start <= b.start
                ]
                continue
            is_similar = unit_vectors[lhs] @ unit_vectors[rhs].T >= self.cosine
            left_idx, right_idx = np.nonzero(
                np.triu(is_similar, 1) if left == right else is_similar
            )
            yield left_idx + left.start, right_idx + right.start


def dedup_embeddings(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_links`` (number of directly linked rows), ``component_id`` (smallest reachable id) and ``kept``.

    Two rows are linked if they have the same non-null label, the same vector length and a cosine similarity, in
    double precision, of at least ``cosine``. Without a ``label_column`` all rows are compared. Null, empty or zero
    vectors and those with a null or non-finite element are never linked. Duplicate rows are linked to each other
    and get the same result. ``component_id`` is null only if every id in the component is null. Other columns pass
    through, unless their names collide with the added ones. Empty input gives empty output.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    rows = wrap_original_columns(
        vectors, id=F.col(id_column), vector=F.col(vector_column), label=label
    )
    rows = extend(rows, value=f"if({_IS_VALID_VECTOR}, {_FINGERPRINT}, NULL)")
    distinct_vectors = checkpoint(
        aggregate(
            rows.where("value IS NOT NULL"),
            ["value"],
            label="first(label)",
            payload="first(vector)",
            length="first(size(vector))",
            leader="min(id)",
            copies="count(*)",
        )
    )

    grid = ProjectionGrid(compute_principal_axes(distinct_vectors), cosine)
    indexed = _index_in_grid_order(distinct_vectors, grid, block_rows)
    members = distinct_vectors.join(indexed.select("value", "node", "block"), "value")
    links = compare_tiles(
        members, find_candidate_block_pairs(indexed, grid, block_rows), grid.links
    )
    nodes = with_component_stats(
        members.select("node", "value", "leader", "copies"), links
    )

    annotated = lookup_join(rows, nodes, ["value"])
    annotated = extend(
        annotated, n_links="coalesce(n_links, 0)", component_id="coalesce(leader, id)"
    )
    return unwrap_original_columns(
        extend(annotated, kept="id <=> component_id"), "n_links", "component_id", "kept"
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the leading principal axes of the normalized ``payload`` vectors. Each task sums one moment matrix."""
    [max_length] = vectors.selectExpr("max(length)").first()
    width = min(max_length or 1, _AXIS_WIDTH)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _truncate_or_pad(batch["payload"], width)]
            )
            moments += rows.T @ rows
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "total": moments.flat[cells]})

    partial_sums = vectors.select("payload").mapInArrow(
        sum_moments, "cell BIGINT, total DOUBLE"
    )
    totals = aggregate(partial_sums, ["cell"], total="sum(total)").toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :GRID_AXES].copy()


def find_candidate_block_pairs(
    indexed: DataFrame, grid: ProjectionGrid, block_rows: int
) -> DataFrame:
    """Return the block pairs that may contain a link, pruning top-down from each label's full sequence."""
    axes = range(grid.axes.shape[1])
    bbox_aggs = {
        f"{bound}{axis}": f"{bound}(along[{axis}])"
        for axis in axes
        for bound in ("min", "max")
    }
    blocks = checkpoint(aggregate(indexed, ["origin", "block"], **bbox_aggs))
    sq_distance = " + ".join(
        f"pow(greatest(a.min{axis} - b.max{axis}, b.min{axis} - a.max{axis}, 0), 2)"
        for axis in axes
    )

    [max_offset] = blocks.selectExpr("coalesce(max(block - origin), 0)").first()
    spans = [block_rows]
    while spans[0] <= max_offset:
        spans.insert(0, spans[0] * _FAN_OUT)

    pairs = project(
        blocks.where("block = origin"), lower_block="block", upper_block="block"
    )
    for parent_span, child_span in zip(spans, spans[1:]):
        intervals = extend(
            blocks,
            parent=_interval_start("block", parent_span),
            start=_interval_start("block", child_span),
        )
        intervals = aggregate(
            intervals,
            ["parent", "start"],
            **{name: f"{name[:3]}({name})" for name in bbox_aggs},
        )
        child_pairs = pairs.join(intervals.alias("a"), F.expr("lower_block = a.parent"))
        child_pairs = child_pairs.join(
            intervals.alias("b"), F.expr("upper_block = b.parent")
        )
        within_epsilon = child_pairs.where(
            f"a.start <= b.start AND {sq_distance} <= {grid.epsilon**2}"
        )
        pairs = project(within_epsilon, lower_block="a.start", upper_block="b.start")
    return pairs


def _index_in_grid_order(
    distinct_vectors: DataFrame, grid: ProjectionGrid, block_rows: int
) -> DataFrame:
    """Assign ``node`` indices in grid order. Each label and length forms a contiguous run starting at ``origin``."""

    def project_onto_axes(vectors: pa.Array) -> pa.Array:
        return grid.coordinates(vectors)

    projected = distinct_vectors.select(
        "value",
        "label",
        "length",
        F.arrow_udf(project_onto_axes, "ARRAY<DOUBLE>")("payload"),
    )
    projected = projected.toDF("value", "label", "length", "along")
    projected = extend(
        projected, cell=f"transform(along, x -> floor(x / {grid.epsilon}))"
    )
    ordered = with_row_position(projected, ["label", "length", "cell", "along"])
    ordered = lookup_join(
        ordered,
        aggregate(ordered, ["label", "length"], origin="min(position)"),
        ["label", "length"],
    )
    block_expr = _interval_start("position", block_rows)
    return checkpoint(
        project(ordered, "value", "origin", "along", node="position", block=block_expr)
    )


def _interval_start(position_column: str, span: int) -> str:
    return f"{position_column} - ({position_column} - origin) % {span:d}"


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval[:middle], interval[middle:]]
        if len(interval) > _LEAF_ROWS
        else [interval]
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors. Dividing by the largest absolute element first avoids overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _truncate_or_pad(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors of any length, then truncate or zero-pad them to ``width`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        rows[lengths == length, :length] = _normalize_rows(
            vectors.filter(lengths == length)
        )[:, :width]
    return rows
