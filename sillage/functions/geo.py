"""Coordinates: location text, great-circle distance and trip fares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillage.functions.text import number, strip_space

# Mean Earth radius in kilometres used for trip distances.
EARTH_RADIUS_KM = 6371.0


def location_parts(text: Column) -> tuple[Column, Column]:
    """Splits "lon, lat" text into (lon, lat) doubles.

    Longitude is the text before the last comma and latitude the text after
    the first comma, each trimmed of white space and read as a number. No
    comma, an empty or non-numeric part, or null gives null for that part.
    No range check.
    """
    has_comma = F.instr(text, ",") > 0
    after_last = F.substring_index(text, ",", -1)
    lon_text = F.substring(text, F.lit(1), F.length(text) - F.length(after_last) - 1)
    lat_text = F.substring(text, F.instr(text, ",") + 1, F.length(text))
    lon = F.when(has_comma, number(strip_space(lon_text)))
    lat = F.when(has_comma, number(strip_space(lat_text)))
    return lon, lat


def in_range(lon: Column, lat: Column) -> Column:
    """True for a point with longitude in [-180, 180] and latitude in [-90, 90]."""
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def decimal_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form ('.0' kept).

    Spark writes very small or large doubles as ``d.dddE±n``; those digits are
    moved around the decimal point as text, so no digit is lost at any
    magnitude.
    """
    text = x.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]*?)0*E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    exponent = F.regexp_extract(text, pattern, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exponent + 1 - F.length(digits), F.lit(0))))
    point = exponent + 1
    large = F.when(F.length(digits) > point,
                   F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, F.length(digits))))\
        .otherwise(F.concat(sign, whole, F.lit(".0")))
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def location_text(lon: Column, lat: Column) -> Column:
    """"lon, lat" in the shortest decimal text of each number."""
    return F.concat(decimal_text(lon), F.lit(", "), decimal_text(lat))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres (double, unrounded).

    The haversine term is clamped to [0, 1] so rounding near antipodes cannot
    produce NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def trip_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine kilometres rounded half-up to 3 places, as DECIMAL(12,3)."""
    return F.round(haversine_km(lat1, lon1, lat2, lon2), 3).cast("decimal(12,3)")


def trip_fare(rate: Column, distance: Column) -> Column:
    """Rate per km times the already rounded distance, half-up to 2 places.

    Rates count to 12 decimal places, those of 10^13 and more to 3; only a
    fare beyond the result type gives null, and fails nothing else.
    """
    km = distance.try_cast("decimal(12,3)")
    return F.coalesce(*[F.round(rate.try_cast(kind) * km, 2).try_cast("decimal(18,2)") for kind in ("decimal(25,12)", "decimal(26,3)")])
