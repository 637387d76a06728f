"""Distributed union-find.

Each task first merges its local edges with an in-memory union-find, before any shuffle. Each iteration then has
two steps. *Find*: a join points every node at its grandparent (pointer jumping). *Union*: edges are repartitioned
by their larger endpoint and merged locally again. Iteration stops when every node points directly at its root.
The edge count never grows, and each iteration's output replaces the previous one in shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymart.llm.frames import enable_session_flags, checkpoint
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import loop_table

EDGES_IN_MEMORY = 500_000


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``n_nodes - 1``, return the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def union_find(edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY) -> DataFrame:
    """Given (``node``, ``root``) edges, map each connected ``node`` to its component's smallest node as ``root``."""

    def merge_local_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_in_memory:
                # Carry over the last node: later batches may hold more of its edges, which must merge with its parent.
                forest = _build_local_forest(pa.concat_batches(buffered))
                is_last_node = pc.equal(forest["node"], batch["node"][-1])
                buffered = [forest.filter(is_last_node)]
                yield forest.filter(pc.invert(is_last_node))
        if buffered:
            yield _build_local_forest(pa.concat_batches(buffered))

    edges = project(
        edges.where("node <> root"),
        larger="greatest(node, root)",
        smaller="least(node, root)",
    )
    edges = edges.toDF("node", "root")
    enable_session_flags(edges.sparkSession)
    with loop_table(edges.sparkSession) as store:
        forest = store(
            edges.coalesce(edges.count() // edges_in_memory + 1).mapInArrow(
                merge_local_edges, edges.schema
            )
        )
        while not _is_flat(forest):
            parents = project(
                aggregate(forest, ["node"], above="min(root)"), "above", root="node"
            )
            compressed = project(
                lookup_join(forest, parents, ["root"]),
                "node",
                root="coalesce(above, root)",
            )
            forest = store(
                compressed.repartition("node")
                .sortWithinPartitions("node")
                .mapInArrow(merge_local_edges, edges.schema)
            )
        return checkpoint(
            union_all([forest, project(forest, "root", node="root").distinct()])
        )


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``leader`` of each ``node`` with the smallest leader in its component."""
    connected_nodes = checkpoint(
        union_find(edges).join(nodes.select("node", "leader"), "node")
    )
    min_leaders = aggregate(connected_nodes, ["root"], smallest="min(leader)")
    connected_nodes = lookup_join(connected_nodes, min_leaders, ["root"]).select(
        "node", "smallest"
    )
    return extend(
        nodes.join(connected_nodes, "node", "left"), leader="coalesce(smallest, leader)"
    ).drop("smallest")


def _build_local_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    roots = find_roots(
        len(nodes),
        *(
            pc.index_in(endpoints, nodes).to_numpy().astype(np.int64)
            for endpoints in edges.columns
        ),
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(roots[children])], edges.schema
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (vertex, is_child)"
    )
    degrees = aggregate(
        endpoints, ["vertex"], is_child="bool_or(is_child)", degree="count(*)"
    )
    return degrees.where("is_child AND degree > 1").isEmpty()
