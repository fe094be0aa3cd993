"""JSON records passing through a record flow: decode, select, profile, route.

Each record carries one JSON document as text. Decoding is a single
projection to a variant field map (see :mod:`sillage.functions.json`); no step
here shuffles except the field profile, which aggregates per field name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.functions.text import BLANK_PATTERN
from sillage.functions.time import STAMP_UNDERSCORE, now_text

# Known fields of a flow record and the JSON type each is decoded as.
RECORD_FIELDS = {
    "id_content": "bigint",
    "nom": "string",
    "age": "int",
    "ville": "string",
    "destination": "string",
    "directory": "string",
    "nomclient": "string",
    "prix": "bigint",
}


def _typed(value, kind: str):
    if kind == "string":
        return J.string_value(value)
    if kind == "int":
        big = J.bigint_value(value)
        return F.when(big.between(-(2**31), 2**31 - 1), big.cast("int"))
    return J.bigint_value(value)


def parse_records(df: DataFrame, body: str = "body", keep=("record_id",)) -> DataFrame:
    """Decodes bodies into typed columns for the known fields.

    ``parsed`` tells whether the body is a JSON object; a field is filled only
    when its JSON value has the expected type (integers must fit), else null.
    Bodies that fail to decode keep null typed columns.
    """
    typed = [_typed(J.field(F.col("_fields"), name), kind).alias(name) for name, kind in RECORD_FIELDS.items()]
    return J.with_parsed(df, _fields=J.parse_object(F.col(body))).select(
        *keep, F.col("_fields").isNotNull().alias("parsed"), *typed)


def select_fields(df: DataFrame, body: str = "body", fields: str = "fields") -> DataFrame:
    """Keeps the listed top-level keys of each JSON record, in list order.

    ``fields`` holds comma-separated names (trimmed, exact, first occurrence
    kept). A record succeeds when its body is a JSON object holding every
    listed key (an explicit null counts as present): route 'success' and
    content = an object of exactly those keys in list order. Otherwise route
    'failure', content = the body unchanged and error = why.
    """
    df = J.with_parsed(df, _obj=J.parse_object(F.col(body)))
    obj = F.col("_obj")
    names = F.array_distinct(F.transform(F.split(F.col(fields), ",", -1), lambda n: F.trim(n)))
    missing = F.get(F.filter(names, lambda n: ~J.has_field(obj, n)), 0)
    no_fields = F.col(fields).isNull() | (F.trim(F.col(fields)) == "")
    error = (
        F.when(obj.isNull(), F.lit("body is not a JSON object"))
        .when(no_fields, F.lit("no fields listed"))
        .when(missing.isNotNull(), F.concat(F.lit("missing field: "), missing))
    )
    kept = F.to_json(F.map_from_arrays(names, F.transform(names, lambda n: J.field(obj, n))))
    return df.withColumn("error", error).select(
        "*",
        F.when(F.col("error").isNull(), "success").otherwise("failure").alias("route"),
        F.when(F.col("error").isNull(), kept).otherwise(F.col(body)).alias("content"),
    ).drop("_obj")


def field_profile(df: DataFrame, body: str = "body") -> DataFrame:
    """Per top-level field name: present, absent, null, blank and per-type counts.

    Fields are exploded from each object and aggregated per name (partial
    aggregation first, so a field present in every record costs one partial
    count per task). Each record also contributes one entry with a null field
    name, whose count is the number of records; ``absent`` subtracts from it
    over the small per-field result, so the bodies are parsed once.
    """
    objects = J.with_parsed(df.select(body), m=J.parse_object(F.col(body))).where(F.col("m").isNotNull())
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = objects.select(F.inline(F.concat(marker, F.map_entries("m")))).withColumnRenamed("key", "field")
    kind = J.kind(F.col("value"))
    text = F.when(kind == "string", F.variant_get(F.col("value"), "$", "string"))
    counts = entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(kind == "null").alias("nulls"),
        F.count_if(F.coalesce(text.rlike(BLANK_PATTERN), F.lit(False))).alias("blanks"),
        F.count_if(kind == "string").alias("strings"),
        F.count_if(kind == "number").alias("numbers"),
        F.count_if(kind.isin("boolean", "array", "object", "other")).alias("others"),
    )
    # One row per distinct field name plus the record count: a small result.
    records = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy())
    return counts.withColumn("records", records).where(F.col("field").isNotNull()).select(
        "field", "present", (F.col("records") - F.col("present")).alias("absent"),
        "nulls", "blanks", "strings", "numbers", "others")


def route_orders(df: DataFrame, body: str = "body", now: Column | None = None) -> DataFrame:
    """Routes JSON order records by destination.

    Only JSON objects are routed. destination = 'local' (exact) names the record
    ``local_<processing time as yyyy-MM-dd_HHmmss>.json``; anything else is
    published with nomclient, ville and a timestamp (the body's own when it has
    one, else the processing time). Adds route, file_name, nomclient, ville and
    the outgoing ``message`` JSON for published records. ``now`` replaces the
    processing clock.
    """
    stamp = now_text(STAMP_UNDERSCORE, now)
    destination = J.field(F.col("_obj"), "destination")
    local = F.coalesce(J.string_value(destination) == "local", F.lit(False))
    nomclient = J.scalar_text(J.field(F.col("_obj"), "nomclient"))
    ville = J.scalar_text(J.field(F.col("_obj"), "ville"))
    timestamp = F.when(J.has_field(F.col("_obj"), "timestamp"),
                       J.scalar_text(J.field(F.col("_obj"), "timestamp"))).otherwise(stamp)
    message = F.to_json(F.struct(nomclient.alias("nomclient"), ville.alias("ville"),
                                 timestamp.alias("timestamp")), {"ignoreNullFields": "false"})
    return (
        J.with_parsed(df, _obj=J.parse_object(F.col(body))).where(F.col("_obj").isNotNull())
        .select(
            "*",
            F.when(local, "local").otherwise("publish").alias("route"),
            F.when(local, F.concat(F.lit("local_"), stamp, F.lit(".json"))).alias("file_name"),
            F.when(~local, nomclient).alias("nomclient"),
            F.when(~local, ville).alias("ville"),
            F.when(~local, message).alias("message"),
        )
        .drop("_obj")
    )
