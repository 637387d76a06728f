"""Tiled pairwise comparison that avoids materializing pairs as rows.

Every item belongs to one *block* of bounded size. A *tile* is a pair of blocks, or a block paired with itself.
Each tile is compared within a single task, which emits one row per matched item rather than one per pair. A
group of any size is therefore split into many small tiles, and no pair is compared twice.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import find_run_boundaries
from staymart.llm.frames import checkpoint
from staymart.llm.memory import releasing_memory
from staymart.llm.union_find import find_roots, with_component_leaders
from staymart.operators.frames import aggregate, extend

# Takes a tile's payloads and the index ranges of its two blocks, and yields arrays of matching indexes i < j.
TileComparator = Callable[
    [pa.Array, range, range], Iterable[tuple[np.ndarray, np.ndarray]]
]


def compare_tiles(
    members: DataFrame, tiles: DataFrame, comparator: TileComparator
) -> DataFrame:
    """Run ``comparator`` on every tile of ``members`` (columns ``block``, ``node``, ``copies`` and ``payload``).

    Members are sorted by node within each block. Returns one row per tile and linked ``node``, with the ``root``
    of its component within that tile and ``n_links``, the total number of rows its neighbours represent.
    """

    @releasing_memory
    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield _compute_tile_links(batch, comparator)

    tile_blocks = extend(
        tiles, block="explode(array_distinct(array(lower_block, upper_block)))"
    )
    tile_members = members.select("block", "node", "copies", "payload").join(
        tile_blocks, "block"
    )
    tile_members = tile_members.repartition(*tiles.columns).sortWithinPartitions(
        *tiles.columns, "block", "node"
    )
    node_type = members.schema["node"].dataType.simpleString()
    return checkpoint(
        tile_members.mapInArrow(
            compute_links, f"node {node_type}, root {node_type}, n_links BIGINT"
        )
    )


def with_component_stats(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's component ``leader`` and ``n_links``, the count of its duplicates plus its neighbours' copies."""
    link_counts = aggregate(links, ["node"], n_links="sum(n_links)")
    with_leaders = with_component_leaders(nodes, links)
    return extend(
        with_leaders.join(link_counts, "node", "left"),
        n_links="coalesce(n_links, 0) + copies - 1",
    )


def _tile_bounds(batch: pa.RecordBatch) -> list[int]:
    return find_run_boundaries(
        batch["lower_block"].to_numpy(), batch["upper_block"].to_numpy()
    ).tolist()


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches, by carrying each batch's last tile over to the next."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_tile_start = _tile_bounds(batch)[-2]
        carryover = [batch.slice(last_tile_start)]
        yield batch.slice(0, last_tile_start)
    yield from carryover


def _compute_tile_links(
    batch: pa.RecordBatch, comparator: TileComparator
) -> pa.RecordBatch:
    payloads = batch["payload"]
    copies = batch["copies"].to_numpy()
    in_lower = batch["block"].to_numpy() == batch["lower_block"].to_numpy()
    is_diagonal = batch["upper_block"].to_numpy() == batch["lower_block"].to_numpy()
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    for start, end in pairwise(_tile_bounds(batch)):
        tile = slice(start, end)
        lower = range(in_lower[start:end].sum())
        upper = lower if is_diagonal[start] else range(len(lower), end - start)
        if matches := list(comparator(payloads[tile], lower, upper)):
            left, right = map(np.concatenate, zip(*matches))
            roots[tile] = start + find_roots(end - start, left, right)
            np.add.at(n_links[tile], left, copies[tile][right])
            np.add.at(n_links[tile], right, copies[tile][left])
    linked = np.flatnonzero(n_links)
    nodes = batch["node"]
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )
