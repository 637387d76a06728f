"""Exact k-nearest-neighbour search over geographic points, at a cost independent of point density.

Points are indexed in a multi-resolution 3D grid, which needs no special case at the poles or the date line. The
smallest cell that contains a point and enough other points bounds its search radius. A point in a dense area is
therefore compared with about as few candidates as one in a sparse area.
"""

from math import ceil, log2

from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000

_AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}
_SITE_KEY = ["kind", "latitude", "longitude"]
_GRID_CELL_KEY = ["kind", "side", *(f"cube_{axis}" for axis in _AXES)]

_HAVERSINE = """pow(sin(radians(other_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(other_latitude)) * pow(sin(radians(other_longitude - longitude) / 2), 2)"""
_DISTANCE_METRES = (
    f"bigint(round(2 * {EARTH_RADIUS_METRES} * asin(sqrt(least({_HAVERSINE}, 1)))))"
)


def nearest_neighbours(points: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Return up to ``k`` neighbours of the same ``kind`` per ``id``, as ``neighbour_id``, ``metres`` and ``rank``.

    Points must have a unique ``id`` and no nulls, with ``latitude`` and ``longitude`` in degrees. Distances are
    great-circle distances rounded to whole metres, and ties are broken by the smaller id.
    """
    points = project(
        points, "id", "kind", latitude="double(latitude)", longitude="double(longitude)"
    )
    # Points with identical coordinates share one search, and only the first k + 1 of them can be neighbours.
    ranked = _top_n_per_key(points, _SITE_KEY, "id", k + 1)
    targets = materialize(
        extend(
            ranked,
            **{axis: f"{EARTH_RADIUS_METRES} * {unit}" for axis, unit in _AXES.items()},
        )
    )
    sites = targets.where("rank = 1").drop("id", "rank")

    cell_sizes = f"explode(transform(sequence(0, {ceil(log2(max_metres + 2))}), step -> shiftleft(1, step)))"
    probes = _explode_probe_cells(
        _compute_search_radii(
            _assign_grid_cells(sites, cell_sizes),
            _assign_grid_cells(targets, cell_sizes),
            k + 1,
            max_metres,
        )
    )
    target_cells = project(
        _assign_grid_cells(targets, cell_sizes),
        *_GRID_CELL_KEY,
        neighbour_id="id",
        other_latitude="latitude",
        other_longitude="longitude",
    )
    candidates = project(
        lookup_join(probes, target_cells, _GRID_CELL_KEY, "inner"),
        *_SITE_KEY,
        "neighbour_id",
        "reach",
        metres=_DISTANCE_METRES,
    )
    site_neighbours = _top_n_per_key(
        candidates.where(f"metres <= least(reach, {max_metres:d})"),
        _SITE_KEY,
        "metres, neighbour_id",
        k + 1,
    )

    point_neighbours = lookup_join(
        points,
        site_neighbours.drop("rank", "reach"),
        _SITE_KEY,
        "inner",
        only="id <> neighbour_id",
    )
    return _top_n_per_key(point_neighbours, ["id"], "metres, neighbour_id", k).select(
        "id", "neighbour_id", "metres", "rank"
    )


def _top_n_per_key(df: DataFrame, key: list[str], order_by: str, n: int) -> DataFrame:
    """Keep the first ``n`` rows per key. Spark also applies this window group limit before the shuffle."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return extend(df, rank=rank).where(f"rank <= {n:d}")


def _assign_grid_cells(points: DataFrame, cell_sizes: str) -> DataFrame:
    return extend(
        extend(points, side=cell_sizes),
        **{f"cube_{axis}": f"floor({axis} / side)" for axis in _AXES},
    )


def _compute_search_radii(
    sites: DataFrame, targets: DataFrame, k: int, max_metres: int
) -> DataFrame:
    """Compute a radius per site that covers ``k`` targets, capped at ``max_metres`` and padded for rounding ties."""
    bounding_box = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    dense_cells = aggregate(
        targets, _GRID_CELL_KEY, held="count(*)", **bounding_box
    ).where(f"held >= {k:d}")
    chord_squared = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    arc_length = f"2 * {EARTH_RADIUS_METRES} * asin(least(sqrt({chord_squared}) / {2 * EARTH_RADIUS_METRES}, 1))"
    return aggregate(
        lookup_join(sites, dense_cells, _GRID_CELL_KEY),
        [*_SITE_KEY, *_AXES],
        reach=f"least(min({arc_length}), {max_metres:d}) + 1.01",
    )


def _explode_probe_cells(sites: DataFrame) -> DataFrame:
    """Explode each site into the grid cells that its search radius can intersect, at most three per axis."""
    probes = extend(sites, side="shiftleft(1, int(ceil(log2(reach))))")
    for axis in _AXES:
        cell_indices = f"explode(sequence(floor(({axis} - reach) / side), floor(({axis} + reach) / side)))"
        probes = extend(probes, **{f"cube_{axis}": cell_indices})
    return probes
