"""Distance joins between points and places on a grid.

Catalyst has no spatial index, so neighbours are found with an equi-join on grid cells:
places are keyed by the cell they fall in, every point asks for its own and the eight
neighbouring cells, and the exact distance test runs as the join's residual filter. With a
cell side of at least the radius, this finds exactly the places within the radius. A dense
cell (many points at one spot) is one hot join key; adaptive execution splits such skewed
partitions, and the place side of a cell stays small.

Distances are plain Euclidean distances in degrees, as the project has always used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.points import degree_distance
from ..session import materialize

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cells(df: DataFrame, lon: str, lat: str, size: float) -> DataFrame:
    return df.withColumns({"__cx": F.floor(F.col(lon) / size), "__cy": F.floor(F.col(lat) / size)})


def _neighbour_cells(df: DataFrame, lon: str, lat: str, size: float) -> DataFrame:
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    base = _cells(df, lon, lat, size)
    return base.select("*", F.explode(offs).alias("__o")).select(
        *[c for c in base.columns if c not in ("__cx", "__cy")],
        (F.col("__cx") + F.col("__o.dx")).alias("__cx"), (F.col("__cy") + F.col("__o.dy")).alias("__cy"))


def within_radius(points: DataFrame, places: DataFrame, radius: float, *, point_id: str = "point_id",
                  point_lon: str = "p_lon", point_lat: str = "p_lat", place_id: str = "place_id",
                  place_lon: str = "q_lon", place_lat: str = "q_lat", cell: float | None = None) -> DataFrame:
    """All ``(point, place, distance)`` pairs with distance <= ``radius`` (inclusive)."""
    size = max(cell or radius, radius)
    p = _neighbour_cells(points.select(point_id, point_lon, point_lat), point_lon, point_lat, size)
    q = _cells(places.select(place_id, place_lon, place_lat), place_lon, place_lat, size)
    pairs = p.join(q, ["__cx", "__cy"])
    dist = degree_distance(point_lon, point_lat, place_lon, place_lat)
    return (pairs.withColumn("distance", dist).filter(F.col("distance") <= radius)
            .select(point_id, place_id, "distance"))


def radius_matches(points: DataFrame, places: DataFrame, radius: float, **names) -> DataFrame:
    """Every point with each place within ``radius`` and its match count; a point without a
    match keeps one row with null place and distance and a count of 0."""
    point_id = names.get("point_id", "point_id")
    place_id = names.get("place_id", "place_id")
    hits = points.select(point_id).join(within_radius(points, places, radius, **names), point_id, "left")
    return hits.withColumn("n_match", F.count(place_id).over(Window.partitionBy(point_id)))


def _located(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """The rows with finite coordinates."""
    return df.filter((F.abs(lon) < float("inf")) & (F.abs(lat) < float("inf")))


def nearest(points: DataFrame, places: DataFrame, start_cell: float = 0.01, growth: float = 4.0,
            **names) -> DataFrame:
    """Nearest place of every point (ties: smallest place id), with no distance limit.

    A point is resolved at a grid level when its best 3x3 hit lies within the cell side,
    because no place outside the 3x3 block can then be closer. Unresolved points move on to
    a coarser grid; only they take part in the next round, so the work shrinks quickly.
    The grid grows until every point has its place, however far away. Points and places
    without finite coordinates take no part.
    """
    point_id = names.get("point_id", "point_id")
    place_id = names.get("place_id", "place_id")
    lon, lat = names.get("point_lon", "p_lon"), names.get("point_lat", "p_lat")
    todo = _located(points.select(point_id, lon, lat), lon, lat)
    places = _located(places, names.get("place_lon", "q_lon"), names.get("place_lat", "q_lat"))
    no_places = places.isEmpty()
    done = []
    size = start_cell
    while True:
        hits = within_radius(todo, places, size, **names)
        best = hits.groupBy(point_id).agg(F.min(F.struct("distance", place_id)).alias("b")).select(
            point_id, F.col(f"b.{place_id}").alias(place_id), F.col("b.distance").alias("distance"))
        final = materialize(best)
        done.append(final)
        if no_places:
            break
        todo = materialize(todo.join(final.select(point_id), point_id, "left_anti"))
        if todo.isEmpty():
            break
        size *= growth
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out

