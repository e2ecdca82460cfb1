"""Stations that are registered under several site ids, found by their position.

Positions are points on a sphere, sorted into cubes so small that all points of a cube are within
the distance. A cube is thus part of one station, and only neighbouring cubes are compared. However
many sites share a place, no list of their pairs is made.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.components import connected_components
from limnos.functions.joins import join_with_hot_keys
from limnos.session import checkpointed

EARTH_RADIUS = 6_371_008.8
STATION_DISTANCE = 250.0

CUBE = ["_cx", "_cy", "_cz"]


def neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Pairs ``(first, other)`` of the smallest site ids of two neighbouring cubes; each pair occurs once."""
    around = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    steps = F.explode(F.array(*[F.struct(*[F.lit(n).alias(f"s{i}") for i, n in enumerate(step)]) for step in around]))
    places = cubes.select("first", *CUBE, steps.alias("_step")).select(
        "first", *[(F.col(c) + F.col(f"_step.s{i}")).alias(c) for i, c in enumerate(CUBE)]
    )
    # There are 62 places for each cube. Spark takes them for as few as the cubes and would broadcast them.
    return places.hint("merge").join(cubes.select(*CUBE, F.col("first").alias("other")), CUBE).select("first", "other")


def station_crosswalk(sites: DataFrame, distance: float = STATION_DISTANCE) -> DataFrame:
    """``station_id`` of each site: the smallest site id that links of up to ``distance`` metres lead to.

    ``sites`` is the site master. Sites without a valid position are stations of their own.
    ``n_site_ids`` counts the sites of the station.
    """
    # The straight line between two points that are the distance apart on the ground.
    reach = 2 * EARTH_RADIUS * math.sin(min(distance / (2 * EARTH_RADIUS), math.pi / 2))
    side = max(reach / math.sqrt(3), 1e-4)
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    valid = F.coalesce(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180), F.lit(False))
    sites = checkpointed(sites.select("site_id", "lat", "lon"))
    placed = sites.filter(valid).select("site_id", *[(c * EARTH_RADIUS).alias(name) for name, c in point.items()])
    placed = checkpointed(placed.select("*", *[F.floor(F.col(p) / side).alias(c) for p, c in zip(point, CUBE)]))

    cubes = checkpointed(
        placed.groupBy(*CUBE).agg(F.min("site_id").alias("first"), F.collect_set(F.struct(*point)).alias("points"))
    )
    compared = neighbouring_cubes(cubes).join(cubes.select("first", "points"), "first").join(
        cubes.select(F.col("first").alias("other"), F.col("points").alias("other_points")), "other"
    )
    near = F.exists(
        "points",
        lambda p: F.exists("other_points", lambda q: sum((p[c] - q[c]) * (p[c] - q[c]) for c in point) <= reach * reach),
    )
    linked = connected_components(compared.filter(near).select("first", "other"))
    stations = cubes.join(linked, cubes["first"] == linked["id"], "left").select(
        *CUBE, F.coalesce("component", "first").alias("station_id")
    )
    members = join_with_hot_keys(placed, stations, CUBE).select("site_id", "station_id")
    members = checkpointed(members.unionByName(sites.filter(~valid).select("site_id", F.col("site_id").alias("station_id"))))
    sizes = members.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_site_ids"))
    return join_with_hot_keys(members, sizes, "station_id").select("site_id", "station_id", "n_site_ids")
