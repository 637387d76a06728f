"""Connected components of an edge table.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n
iterations. Each step is a ``min`` per node followed by a join, so adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import loop_table, materialize


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    Roots and nodes with no edge to another node are omitted.
    """
    links = project(
        edges, node=f"greatest({source}, {target})", root=f"least({source}, {target})"
    )
    with loop_table(edges.sparkSession) as store:
        links = store(links.where("node <> root").distinct())
        while not _is_star_forest(links):
            links = store(_small_star(_large_star(links)))
        return materialize(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = project(
        aggregate(links, ["node"], smallest="min(root)"), "smallest", root="node"
    )
    return project(
        lookup_join(links, min_neighbours, ["root"]),
        "node",
        root="coalesce(smallest, root)",
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(links, ["node"], smallest="min(root)")
    other_neighbours = lookup_join(links, min_neighbours, ["node"], "inner").where(
        "root <> smallest"
    )
    new_links = [
        project(min_neighbours, "node", root="smallest"),
        project(other_neighbours, node="root", root="smallest"),
    ]
    return union_all(new_links).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node points to exactly one root and no root has an outgoing edge."""
    endpoints = links.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (vertex, points)"
    )
    degrees = aggregate(
        endpoints, ["vertex"], points="bool_or(points)", degree="count(*)"
    )
    return degrees.where("points AND degree > 1").isEmpty()
