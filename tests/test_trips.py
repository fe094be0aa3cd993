import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st


def _trip(confort="standard", rate=2, client=(2.3522, 48.8566), driver=(3.7038, 40.4168),
          nomclient="CLIENTA", nomdriver="DRIVERB"):
    # Names and phone numbers are made up for the test.
    return {
        "confort": confort, "prix_base_per_km": rate,
        "properties-client": {"logitude": client[0], "latitude": client[1], "nomclient": nomclient,
                              "telephoneClient": "0600000001"},
        "properties-driver": {"logitude": driver[0], "latitude": driver[1], "nomDriver": nomdriver,
                              "telephoneDriver": "0700000002"},
    }


def _messages(spark, values):
    rows = [("trajets", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")


_points = st.tuples(st.floats(-180, 180, allow_nan=False), st.floats(-90, 90, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(pairs=st.lists(st.tuples(_points, _points), min_size=1, max_size=25))
def test_distance_properties(spark, pairs):
    from pyspark.sql import functions as F

    from sillage.functions.geo import trip_distance
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    out = df.select(
        trip_distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("ab"),
        trip_distance(F.col("lat2"), F.col("lon2"), F.col("lat1"), F.col("lon1")).alias("ba"),
        trip_distance(F.col("lat1"), F.col("lon1"), F.col("lat1"), F.col("lon1")).alias("aa"),
    ).collect()
    for r in out:
        assert r.ab == r.ba
        assert r.aa == Decimal("0.000")
        assert Decimal("0") <= r.ab <= Decimal("20015.087")
