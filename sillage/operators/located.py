"""Located sales: parsing, validation, arrival delays and revenue by location.

A located sale carries ``event_id, location ("lon, lat"), prix, typeproduit,
agent_timestamp (sender clock as text), ingested_at``. All row-level steps are
single projections (no shuffle); reports are one hash aggregation each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.functions.geo import in_range, location_parts
from sillage.functions.text import is_null_or_blank
from sillage.functions.time import format_instant, LAYOUTS, parse_iso_zoned, parse_timestamp_any
from sillage.operators.nearest import few_within, nearest_of_few


def with_coordinates(df: DataFrame, location: str = "location") -> DataFrame:
    """Adds lon and lat parsed from the location text (longitude first)."""
    lon, lat = location_parts(F.col(location))
    return df.withColumn("lon", lon).withColumn("lat", lat)


def with_event_time(df: DataFrame, text: str = "agent_timestamp") -> DataFrame:
    """Adds event_time read from the sender timestamp in any accepted layout."""
    return df.withColumn("event_time", parse_timestamp_any(F.col(text)))


def nearest_centre(lon: Column, lat: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """Number (1-based) of the nearest centre by squared Euclidean distance.

    ``centres`` is a short list of (x, y) pairs known when the plan is built.
    The distances form one array and the first smallest wins, so an exact tie
    goes to the lower number and each distance is computed once. Null when
    either coordinate is null.
    """
    distances = F.array(*[F.pow(lon - F.lit(float(x)), 2) + F.pow(lat - F.lit(float(y)), 2) for x, y in centres])
    return F.when(lon.isNotNull() & lat.isNotNull(), F.array_position(distances, F.array_min(distances)))


def revenue_by_centre(scored: DataFrame) -> DataFrame:
    """chiffre_affaire = sum of prix per (centroid, typeproduit), sorted for the report."""
    return (
        scored.groupBy("centroid", "typeproduit")
        .agg(F.sum("prix").alias("chiffre_affaire"))
        .orderBy(F.col("centroid").asc(), F.col("chiffre_affaire").desc())
    )


def map_tiles(sales: DataFrame, deepest: int = 14) -> DataFrame:
    """Sales and revenue per Web Mercator tile, from the whole world (zoom 0) to zoom ``deepest``.

    ``sales`` has ``lon``, ``lat`` (in range) and ``prix``. Sales are added up
    per tile of the deepest zoom first; only those sums are passed on to the
    zooms above, where a tile's number is its child's without the last bit.
    """
    size, lat = 1 << deepest, F.radians(F.greatest(F.lit(-89.0), F.least(F.lit(89.0), F.col("lat"))))  # the map ends at 85.05 degrees

    def number(share: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(size - 1), F.floor(share))).cast("int")
    x = number(size * (F.col("lon") + 180) / 360)
    y = number(size * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    finest = sales.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("sales"), F.sum("prix").alias("revenue"))
    up = F.lit(deepest) - F.col("zoom")
    return finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).groupBy(
        "zoom", F.call_function("shiftright", "x", up).alias("x"), F.call_function("shiftright", "y", up).alias("y")).agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))


def revenue_by_town(scored: DataFrame, towns: DataFrame) -> DataFrame:
    """Sales and revenue of each cluster's towns, a sale counting for the town nearest to it.

    ``scored`` has ``lon``, ``lat``, ``prix`` and ``centroid``. Towns
    without coordinates take no part; of equally near ones the smaller id counts.
    """
    places = towns.where("lon IS NOT NULL AND lat IS NOT NULL").groupBy(
        F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat")).agg(F.min("town_id").alias("place"))
    found = nearest_of_few(scored.select("centroid", "lon", "lat", "prix"), places, few_within(places)).where("place IS NOT NULL")
    totals = found.groupBy("centroid", F.col("place").alias("town_id")).agg(
        F.count("*").alias("sales"), F.sum("prix").alias("chiffre_affaire"))
    order = Window.partitionBy("centroid").orderBy(F.col("chiffre_affaire").desc_nulls_last(), "town_id")
    return totals.join(towns.select("town_id", F.col("name").alias("town")), "town_id").select(
        "centroid", "town_id", "town", "sales", "chiffre_affaire", F.row_number().over(order).alias("rank"))


def validate_located_sales(df: DataFrame) -> DataFrame:
    """Adds status and the first failing check as reason; typed fields for ok rows.

    Checks in order: location parses and is in range; prix present and >= 0;
    typeproduit present and not blank; agent_timestamp an ISO date-time with
    seconds, optional fraction and a Z or numeric offset.
    """
    lon_text, lat_text = location_parts(F.col("location"))
    parsed = J.with_parsed(df, _lon=lon_text, _lat=lat_text, _instant=parse_iso_zoned(F.col("agent_timestamp")))
    lon, lat, instant = F.col("_lon"), F.col("_lat"), F.col("_instant")
    reason = (
        F.when(~in_range(lon, lat), "location")
        .when(F.col("prix").isNull() | (F.col("prix") < 0), "prix")
        .when(is_null_or_blank(F.col("typeproduit")), "typeproduit")
        .when(instant.isNull(), "agent_timestamp")
    )
    ok = reason.isNull()
    return parsed.select(
        *df.columns,
        F.when(ok, "ok").otherwise("quarantine").alias("status"),
        reason.alias("reason"),
        F.when(ok, lon).alias("lon"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, instant).alias("event_time"),
    )


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows with a sender time, rows over an hour late, worst delay."""
    timed = with_event_time(df)
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return timed.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count("event_time").alias("rows"),
        F.count_if(delay > 3600).alias("late_1h"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(F.col("event_time").isNull()).alias("unparsed"),
    )


def arrival_layouts(df: DataFrame) -> DataFrame:
    """The arrival time rendered in each of the writers' text layouts."""
    return df.select("event_id", *[format_instant(F.col("ingested_at"), name).alias(name) for name in LAYOUTS])


def price_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per product type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a product type holding a third of all sales costs no more
    memory than a small one; sketches merge map-side before the shuffle.
    """
    q = F.percentile_approx("prix", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("typeproduit").agg(F.count("prix").alias("n"), q.alias("q")).select(
        "typeproduit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(df: DataFrame, column: str = "location", min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-null rows.

    Counts come from one hash aggregation with map-side combining, so a value
    holding a large share of rows is reduced to one partial count per task
    before the shuffle; the total is a scalar subquery over the same scan.
    """
    rows = df.where(F.col(column).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("sales"))
    return counts.where(F.col("sales") >= total * F.lit(min_share)).select(
        column, "sales", (F.col("sales") / total).alias("share")
    )
