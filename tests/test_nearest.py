"""Nearest places and what is built on them, against comparing all pairs."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F
from sillage.operators import nearest
from sillage.operators.located import revenue_by_town
from sillage.operators.nearest import few_within, nearest_of_few, nearest_place


def km(lon1, lat1, lon2, lat2):
    a = sin(radians(lat2 - lat1) / 2) ** 2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(a)))


def test_nearest_place_equals_all_pairs_at_poles_and_date_line(spark):
    pick = random.Random(1)
    points = [(pick.uniform(-180, 180), pick.uniform(-90, 90)) for _ in range(60)]
    points += [(179.9999, 10.0), (-180.0, 0.0), (0.0, 90.0), (77.0, -90.0), (2.35, 48.85), (2.35, 48.85)]
    places = [(pick.gauss(2, 3), pick.gauss(47, 2)) for _ in range(200)] + [(-179.9999, 10.0), (180.0, 0.0), (120.0, 89.9), (2.35, 48.85)]
    places += places[:5]  # equally near: the smaller number wins
    found = nearest_place(
        spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lon double, lat double"),
        spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "place int, place_lon double, place_lat double"), ["id"]).collect()
    assert len(found) == len(points)
    for row in found:
        ways = [km(row.lon, row.lat, *place) for place in places]
        assert row.km == pytest.approx(min(ways), abs=1e-6) and ways[row.place] == pytest.approx(min(ways), abs=1e-6)
        assert row.place == min(i for i, place in enumerate(places) if place == places[row.place])
    nowhere = nearest_place(spark.createDataFrame([(1, 0.0, 0.0)], "id int, lon double, lat double"),
                            spark.createDataFrame([], "place int, place_lon double, place_lat double"), ["id"]).collect()
    assert [(r.km, r.place) for r in nowhere] == [(None, None)]


def test_denser_places_are_searched_within_shorter_distances(spark):
    places = [spark.range(n).select(F.col("id").alias("place"), (2 + F.rand(1)).alias("place_lon"), (47 + F.rand(2)).alias("place_lat"))
              for n in (20, 2_000, 200_000)]
    distances = [few_within(p) for p in places]
    assert distances[0] == 10 and distances[0] > 3 * distances[1] > 9 * distances[2]
    assert few_within(places[0].limit(0)) == 10


def test_nearest_of_few_equals_all_pairs(spark):
    spots = [(179.999, 10.0), (-179.999, 10.001), (0.0, 90.0), (77.0, -89.99), (2.0, 47.0), (2.01, 47.0), (2.3, 47.2), (-60.0, 5.0)]
    towns = [(5, -179.99, 10.0), (4, 120.0, 89.9), (3, 2.005, 47.0), (2, 2.02, 47.01), (1, 2.005, 47.0), (9, -30.0, -80.0)]
    got = nearest_of_few(spark.createDataFrame(spots, "lon double, lat double"),
                         spark.createDataFrame(towns, "place int, place_lon double, place_lat double"), 1.0).collect()
    assert {(r.lon, r.lat): r.place for r in got} == {s: min(towns, key=lambda t: (km(*s, *t[1:]), t[0]))[0] for s in spots}


def test_sales_are_not_stored_to_find_their_towns(spark, monkeypatch):
    stored, sink = [], nearest.parquet_sink
    monkeypatch.setattr(nearest, "parquet_sink", lambda df, path: stored.append(df.count()) or sink(df, path))
    sales = spark.range(3000).select(F.lit(1).alias("centroid"), (2 + F.col("id") / 1e7).alias("lon"), F.lit(47.0).alias("lat"), F.lit(1.0).alias("prix"))
    towns = spark.createDataFrame([(1, "A", 2.1, 47.0), (2, "B", 3.0, 47.0)], "town_id long, name string, lon double, lat double")
    assert [(r.town, r.sales) for r in revenue_by_town(sales, towns).collect()] == [("A", 3000)]
    assert sum(stored) < 100
