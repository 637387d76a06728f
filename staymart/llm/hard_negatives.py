"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives.

Both the positive and the negative search fill *windows*: the top-k rows whose score with an anchor lies between a
floor and a ceiling. A threshold join cheaply finds the rows near the ceiling, and the threshold is then lowered
toward the floor only for windows that are not yet full. Anchor blocks are compared with row blocks in tiles of
bounded size, and a tile returns no more rows per window than the window still needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.arrays import lengths_to_offsets, find_run_boundaries
from staymart.llm.frames import checkpoint
from staymart.llm.threshold_join import threshold_join
from staymart.operators.frames import aggregate, empty_table, extend, project, union_all
from staymart.operators.ranking import first_per_key

# Approximate total number of vector components per block.
BLOCK_COMPONENTS = 1 << 21

# Thresholds to try in order, as a percentage of the range from a window's floor to its ceiling.
THRESHOLD_STEPS = (60, 30, 0)

# The inner product of any two vectors with squared norms below this fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62

_WINDOW_KEY_COLUMNS = ["anchor_id", "window_id"]
_HITS_SCHEMA = "anchor_id BIGINT, window_id BIGINT, id BIGINT, score BIGINT"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    Components are quantized to ``floor(scale * x)`` so that scores (inner products) are exact. An anchor's positives
    are the top-scoring other rows with the same label. For each positive, the negatives are the top-scoring rows with
    a different label that score between ``percent`` and 100 percent of the positive's score, so a positive with a
    score below zero has none. Ties are broken by the smaller id.

    Rows are excluded if they have a null id, label or vector, a null or non-finite component, or values too large for
    scores to fit in 64 bits. Rows are deduplicated by id, keeping the first in label and vector order. Shorter vectors
    are zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.transform(vector_column, lambda x: x.cast("double") * scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    corpus = _Corpus.of(rows, block_components)
    anchors = project(
        corpus.rows.where("is_anchor"), "label", "vector", "square", anchor_id="id"
    )

    max_score = f"bigint(sqrt(square) * {corpus.longest:d} * 1.000001D)"
    positive_windows = project(
        anchors, "anchor_id", window_id="anchor_id", floor="0L", ceiling=max_score
    )
    positive_hits = corpus.fill(positive_windows, anchors, positives, same_label=True)
    min_score = f"bigint((CAST(score AS DECIMAL(19)) * {percent:d} + 99) DIV 100)"
    negative_windows = checkpoint(
        project(
            positive_hits, "anchor_id", window_id="id", floor=min_score, ceiling="score"
        )
    )
    return project(
        corpus.fill(negative_windows, anchors, negatives, same_label=False).join(
            negative_windows, _WINDOW_KEY_COLUMNS
        ),
        "anchor_id",
        positive_id="window_id",
        rank="rank",
        negative_id="id",
        positive_score="ceiling",
        negative_score="score",
    )


@dataclass(frozen=True)
class _Corpus:
    """The valid rows, quantized to integers, and the statistics needed to partition them into blocks."""

    rows: DataFrame
    count: int
    width: int
    longest: int
    block_rows: int

    @classmethod
    def of(cls, rows: DataFrame, block_components: int) -> "_Corpus":
        # A null or non-finite component makes this sum null, infinite or NaN, all of which fail the check.
        norm_in_range = f"aggregate(vector, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < {_MAX_SQUARED_NORM}"
        valid_rows = rows.where(
            f"id IS NOT NULL AND label IS NOT NULL AND {norm_in_range}"
        )
        quantized = extend(valid_rows, vector="transform(vector, x -> floor(x))")
        deduplicated = first_per_key(quantized, ["id"], "label, vector, is_anchor")
        rows = checkpoint(
            extend(
                deduplicated,
                square="aggregate(vector, 0L, (total, x) -> total + x * x)",
            )
        )
        count, width, max_sq_norm = rows.selectExpr(
            "count(*)", "max(size(vector))", "max(square)"
        ).first()
        return cls(
            rows,
            count,
            width or 1,
            isqrt(max_sq_norm or 0) + 1,
            ceil(block_components / (width or 1)),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def fill(
        self, windows: DataFrame, anchors: DataFrame, top_k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``top_k`` highest-scoring rows of each window, with ``id``, ``score`` and ``rank``."""
        pending = extend(windows, held="0", unsearched="ceiling")
        hits = [empty_table(self.spark, f"{_HITS_SCHEMA}, rank INT")]
        for step in THRESHOLD_STEPS:
            pending = pending.where(f"held < {top_k:d} AND unsearched >= floor")
            pending = checkpoint(
                extend(pending, threshold=f"floor + (ceiling - floor) DIV 100 * {step}")
            )
            if not (n_anchors := pending.select("anchor_id").distinct().count()):
                break
            matches = self._join(pending, anchors, n_anchors, top_k, same_label)
            ranked = extend(
                matches,
                rank="row_number() OVER (PARTITION BY anchor_id, window_id ORDER BY score DESC, id)",
            )
            ranked = ranked.where(f"rank <= {top_k:d}").join(
                pending.select(*_WINDOW_KEY_COLUMNS, "held"), _WINDOW_KEY_COLUMNS
            )
            hits.append(
                checkpoint(
                    extend(ranked, rank="held + rank")
                    .where(f"rank <= {top_k:d}")
                    .drop("held")
                )
            )

            progress = pending.join(
                aggregate(hits[-1], _WINDOW_KEY_COLUMNS, reached="max(rank)"),
                _WINDOW_KEY_COLUMNS,
                "left",
            )
            pending = extend(
                progress, held="coalesce(reached, held)", unsearched="threshold - 1"
            ).drop("reached")
        return union_all(hits)

    def _join(
        self,
        windows: DataFrame,
        anchors: DataFrame,
        n_anchors: int,
        top_k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return each tile's top rows per window, with scores between ``threshold`` and ``unsearched`` inclusive."""
        windows_agg = f"collect_list(struct(window_id, threshold, unsearched, {top_k:d} - held AS lacking))"
        queries = aggregate(windows, ["anchor_id"], windows=windows_agg).join(
            anchors.drop("square"), "anchor_id"
        )
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_anchor_blocks = ceil(max(n_anchors, 1) / self.block_rows)
        n_row_blocks = max(ceil(self.count / self.block_rows), n_partitions)

        anchor_keys = {
            "across": f"pmod(hash(anchor_id), {n_anchor_blocks})",
            "down": f"explode(sequence(0, {n_row_blocks - 1}))",
        }
        row_keys = {
            "across": f"explode(sequence(0, {n_anchor_blocks - 1}))",
            "down": f"pmod(hash(id), {n_row_blocks})",
        }
        tiled = union_all(
            [
                extend(queries, **anchor_keys),
                project(self.rows, "id", "label", "vector", **row_keys),
            ]
        )
        width = self.width

        def search(tile: pa.Table) -> pa.Table:
            sides = (tile.filter(tile[name].is_valid()) for name in ("anchor_id", "id"))
            hits = [
                np.empty((4, 0), np.int64),
                *_search_tile(*sides, width, same_label),
            ]
            return pa.table(
                list(np.concatenate(hits, axis=1)),
                [*_WINDOW_KEY_COLUMNS, "id", "score"],
            )

        return tiled.groupBy("across", "down").applyInArrow(search, _HITS_SCHEMA)


def _search_tile(
    anchors: pa.Table, rows: pa.Table, width: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield the hits in a tile as stacked arrays of anchor id, window id, row id and score."""
    if not (len(anchors) and len(rows)):
        return
    anchor_ids = anchors["anchor_id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    label_vocab = pc.unique(anchors["label"])
    anchor_labels, row_labels = (
        pc.index_in(side["label"], label_vocab).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    windows = anchors["windows"].combine_chunks()
    offsets = lengths_to_offsets(pc.list_value_length(windows).to_numpy())
    window_ids, thresholds, ceilings, n_needed = (
        field.to_numpy() for field in windows.flatten().flatten()
    )

    min_thresholds = np.minimum.reduceat(thresholds, offsets[:-1])
    for anchor_idx, row_idx, scores in threshold_join(
        _block_to_matrix(anchors, width), _block_to_matrix(rows, width), min_thresholds
    ):
        eligible = (
            (anchor_labels[anchor_idx] == row_labels[row_idx]) == same_label
        ) & (anchor_ids[anchor_idx] != row_ids[row_idx])
        anchor_idx = anchor_idx[eligible]
        hit_ids = row_ids[row_idx[eligible]]
        negated_scores = -scores[eligible]
        order = np.lexsort((hit_ids, negated_scores, anchor_idx))
        anchor_idx = anchor_idx[order]
        hit_ids = hit_ids[order]
        negated_scores = negated_scores[order]
        selected = []
        for start, end in pairwise(find_run_boundaries(anchor_idx)):
            for window_idx in range(
                *offsets[anchor_idx[start] : anchor_idx[start] + 2]
            ):
                lo, hi = start + negated_scores[start:end].searchsorted(
                    [-ceilings[window_idx], 1 - thresholds[window_idx]]
                )
                selected += (
                    (window_idx, hit_idx)
                    for hit_idx in range(lo, min(hi, lo + n_needed[window_idx]))
                )
        window_idx, hit_idx = np.array(selected, np.int64).reshape(-1, 2).T
        yield np.stack(
            [
                anchor_ids[anchor_idx[hit_idx]],
                window_ids[window_idx],
                hit_ids[hit_idx],
                -negated_scores[hit_idx],
            ]
        )


def _block_to_matrix(block: pa.Table, width: int) -> np.ndarray:
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(block), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
