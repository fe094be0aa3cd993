"""The nearest of many places to each of many points on the globe, without comparing all pairs.

Points and places are filed into cubic cells of space, so neither the poles
nor the date line need care. Each round lists for every cell the places near
it, looks every point that is still open up in its own cell, and settles it
once the best place found is nearer than any unlisted one can be; the others go
on with wider cells. Most points are settled in the first round, so later
rounds are small. A point stays one row throughout, however many places are near.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.functions.geo import EARTH_RADIUS_KM, haversine_km
from sillage.session import run_dir
from sillage.sinks.files import parquet_sink

WIDER = 4  # factor between the search distances of two rounds
SLACK = 1 - 1e-9  # for rounding in the coordinates


def _in_space(lon: str, lat: str) -> list[Column]:
    """Coordinates in kilometres from the centre of the globe."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [EARTH_RADIUS_KM * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cell(numbers: list[Column]) -> Column:
    """One number for a cell; each axis has fewer than 2^20 cells on either side of the centre."""
    return reduce(lambda so_far, n: so_far * (1 << 21) + n, [n.cast("long") + (1 << 20) for n in numbers])


def _own_cell(axes: list[Column], km: float) -> Column:
    """The cell, 2 ``km`` wide, that a point lies in."""
    return _cell([F.floor(axis / (2 * km)) for axis in axes])


def _cells_around(axes: list[Column], km: float) -> Column:
    """The eight cells, 2 ``km`` wide, that hold everything within ``km`` of a point."""
    both = []
    for axis in axes:
        own = F.floor(axis / (2 * km))
        both.append((own, F.when(axis - own * (2 * km) < km, own - 1).otherwise(own + 1)))
    return F.array(*[_cell([both[0][i], both[1][j], both[2][k]]) for i in (0, 1) for j in (0, 1) for k in (0, 1)])


def few_within(places: DataFrame, most_km: float = 10.0, few: int = 3) -> float:
    """A distance to search first, at most ``most_km``: cells of its size that hold places hold ``few`` on average."""
    distances = [most_km / 2 ** i for i in range(12)]
    cells = [F.approx_count_distinct(_own_cell(_in_space("place_lon", "place_lat"), km)) for km in distances]
    count, *used = places.agg(F.count("*"), *cells).first()
    return next((km for km, n in zip(distances, used) if count <= few * n), distances[-1])


def nearest_place(points: DataFrame, places: DataFrame, key: list[str], first_km: float = 1.0, match: list[str] | None = None,
                  valid: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds ``km`` and ``place``, distance and id of the nearest place, to each point.

    ``points`` have ``lon``, ``lat`` and the columns ``key`` that tell them apart; ``places`` have
    ``place``, ``place_lon`` and ``place_lat``, none of them null. Only places
    equal in the ``match`` columns (not null) and for which ``valid``, given the
    place's row as a struct, holds count; of equally near ones the smallest id is taken. A column ``km``
    of the points is a distance at which a place is known to be; it shortens
    the search, and ``place`` stays null if none is nearer. Both are null when
    there is no place. ``first_km`` is the distance searched first, best such that
    a few places lie within it.
    """
    spark, match = points.sparkSession, match or []
    known = F.col("km") if "km" in points.columns else F.lit(None).cast("double")
    empty = F.lit(None).cast(places.schema["place"].dataType)
    pending = points.withColumn("km", known).withColumn("place", empty)
    columns = [*key, *(c for c in points.columns if c not in (*key, "km"))]
    far, done = first_km, []
    while True:
        around = places.withColumn("cell", F.explode(_cells_around(_in_space("place_lon", "place_lat"), far)))
        filed = around.groupBy(*match, "cell").agg(F.collect_list(F.struct(*[c for c in places.columns if c not in match])).alias("near"))
        near = F.col("near") if valid is None else F.filter("near", valid)
        found = F.array_min(F.transform(near, lambda p: F.struct(
            haversine_km(F.col("lat"), F.col("lon"), p["place_lat"], p["place_lon"]).alias("km"), p["place"].alias("place"))))
        nearer = F.col("found").isNotNull() & (F.col("km").isNull() | (F.col("found.km") <= F.col("km")))
        own = pending.withColumn("cell", _own_cell(_in_space("lon", "lat"), far))
        looked = own.join(filed, [*match, "cell"], "left").withColumn("found", found).select(
            *columns, F.when(nearer, F.col("found.km")).otherwise(F.col("km")).alias("km"),
            F.when(nearer, F.col("found.place")).otherwise(F.col("place")).alias("place"))
        # A straight line through the globe is shorter than the way over it.
        line = 2 * EARTH_RADIUS_KM * F.sin(F.least(F.col("km") / (2 * EARTH_RADIUS_KM), F.lit(1.5707963267948966)))
        settled = F.coalesce(line <= far * SLACK, F.lit(False)) | F.lit(far > 2 * EARTH_RADIUS_KM)
        looked = spark.read.schema(looked.schema).parquet(parquet_sink(looked, run_dir(spark, "nearest_place")))
        done.append(looked.where(settled))
        pending = looked.where(~settled)
        if pending.isEmpty():
            return reduce(DataFrame.union, done)
        far *= WIDER


def places_by_cell(cells: DataFrame, places: DataFrame, width: float, first_km: float) -> DataFrame:
    """Lists for each cell (its number ``cell`` and its centre ``x``, ``y``, ``z``) all places that are nearest to some point in it.

    Every point of a cell lies within half the cell's diagonal of its centre,
    so only places at most a diagonal farther than the centre's nearest one count.
    """
    spark, diagonal = cells.sparkSession, width * 3 ** 0.5
    x, y, z = _in_space("place_lon", "place_lat")
    located = places.select("place", "place_lon", "place_lat", x.alias("px"), y.alias("py"), z.alias("pz"))
    pending, far, done = cells, first_km, []
    while True:
        filed = located.withColumn("filed", F.explode(_cells_around([F.col("px"), F.col("py"), F.col("pz")], far))).groupBy("filed").agg(
            F.collect_list(F.struct("place", "place_lon", "place_lat", "px", "py", "pz")).alias("near"))
        away = F.transform("near", lambda p: F.sqrt((F.col("x") - p["px"]) ** 2 + (F.col("y") - p["py"]) ** 2 + (F.col("z") - p["pz"]) ** 2))
        own = pending.withColumn("filed", _own_cell([F.col("x"), F.col("y"), F.col("z")], far)).join(filed, "filed", "left")
        reach = own.withColumn("away", away).withColumn("reach", (F.array_min("away") + diagonal) / SLACK)
        whole = F.coalesce(F.col("reach") <= far * SLACK, F.lit(False)) | F.lit(far > 2 * EARTH_RADIUS_KM + 2 * diagonal)
        kept = F.transform(F.filter(F.arrays_zip("near", "away"), lambda p: p["away"] <= F.col("reach")),
                           lambda p: F.struct(*[p["near"][c].alias(c) for c in ("place", "place_lon", "place_lat")]))
        looked = reach.select("cell", "x", "y", "z", whole.alias("whole"), F.when(whole, kept).alias("near"))
        looked = spark.read.schema(looked.schema).parquet(parquet_sink(looked, run_dir(spark, "places_by_cell")))
        done.append(looked.where("whole").select("cell", "near"))
        pending = looked.where("NOT whole").select("cell", "x", "y", "z")
        if pending.isEmpty():
            return reduce(DataFrame.union, done)
        far *= WIDER


def nearest_of_few(points: DataFrame, places: DataFrame, first_km: float) -> DataFrame:
    """Adds ``place``, the id of the nearest place, to each of very many points (``lon``, ``lat``, not null).

    ``places`` are as for :func:`nearest_place`; of equally near ones the smallest id is taken, and ``place`` is null when there is none.
    The search goes through the small cells that hold points, not through the points, which are
    never stored: each is only compared with the few places that its cell lists.
    """
    width = max(first_km / 2, 0.02)  # cells have fewer than 2^20 numbers on either side of the centre
    numbers = [F.floor(axis / width) for axis in _in_space("lon", "lat")]
    centres = [((n + 0.5) * width).alias(c) for n, c in zip(numbers, "xyz")]
    cells = points.select(_cell(numbers).alias("cell"), *centres).distinct()
    listed = places_by_cell(cells, places, width, first_km)
    nearest = F.array_min(F.transform("near", lambda p: F.struct(
        haversine_km(F.col("lat"), F.col("lon"), p["place_lat"], p["place_lon"]).alias("km"), p["place"].alias("place"))))
    return points.withColumn("cell", _cell(numbers)).join(listed, "cell").select(*points.columns, nearest["place"].alias("place"))
