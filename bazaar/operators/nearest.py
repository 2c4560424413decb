"""Nearest places on the globe, found by cells of growing size.

Points are put into cubic cells by their position in space rather than by degrees,
so the 180th meridian and the poles need no care. A point is compared with the places
in its own cell and the 26 around it. Those hold every place within one cell
edge: if enough were found that near, no other can be nearer. The points
still open go on with cells four times as wide, until one cell holds the globe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.geo import EARTH_RADIUS_KM, haversine_km
from bazaar.session import checkpoint_dir


def valid_point(latitude: Column, longitude: Column) -> Column:
    """True for coordinates in range; false for NULL, NaN and anything outside."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _cell(edge_km: float) -> list[Column]:
    lat, lng = F.radians("latitude"), F.radians("longitude")
    position = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM / edge_km)) for axis in position]


def nearest_places(points: DataFrame, places: DataFrame, k: int, point_id: str, place_id: str, cell_km: float = 10.0) -> DataFrame:
    """The ``k`` nearest places of every point: ``point_id, place, place_id, distance_km``.

    Both inputs have their id, ``latitude`` and ``longitude``. Rows with a null id or without a valid point
    take no part. An id with several points counts at its nearest one. ``place``
    counts from 1; equal distances go by ascending ``place_id``. With fewer than ``k``
    places, all are returned.
    """
    checkpoint_dir(points.sparkSession)

    def valid(frame: DataFrame, key: str) -> DataFrame:
        return frame.select(key, "latitude", "longitude").where(F.col(key).isNotNull() & valid_point(F.col("latitude"), F.col("longitude"))).distinct()

    # Of places at one point, only the first ``k`` can be among the nearest of anything.
    at_point = Window.partitionBy("latitude", "longitude").orderBy(place_id)
    places = valid(places, place_id).withColumn("nth", F.row_number().over(at_point)).where(F.col("nth") <= k).drop("nth").checkpoint()
    open_points, found, edge = valid(points, point_id).checkpoint(), None, cell_km
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    while True:
        last = edge >= 2 * EARTH_RADIUS_KM
        names = ("cell_x", "cell_y", "cell_z")
        around = open_points.withColumns(dict(zip(names, _cell(edge))))
        for name in names:
            around = around.withColumn("step", F.explode(steps)).withColumn(name, F.col(name) + F.col("step")).drop("step")
        cells = places.withColumns(dict(zip(names, _cell(edge)))).withColumnsRenamed({"latitude": "place_latitude", "longitude": "place_longitude"})
        distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude"))
        near = around.join(cells, list(names)).groupBy(point_id, place_id).agg(F.min(distance).alias("distance_km"))
        by_distance = Window.partitionBy(point_id).orderBy("distance_km", place_id)
        near = near.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k)
        if last:
            return (near if found is None else found.unionByName(near)).select(point_id, "place", place_id, "distance_km")
        near = near.checkpoint()
        # A hair less than the edge, for rounding.
        settled = near.where((F.col("place") == k) & (F.col("distance_km") <= edge * (1 - 1e-9))).select(point_id)
        near = near.join(settled, point_id, "left_semi")
        found = near if found is None else found.unionByName(near)
        open_points = open_points.join(settled, point_id, "left_anti").checkpoint()
        if open_points.isEmpty():
            return found.select(point_id, "place", place_id, "distance_km")
        edge *= 4
