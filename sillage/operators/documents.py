"""Documents delivered from a topic into a search index, kept as tables.

A document message has the Kafka columns and a JSON value
``{"id", "msg", "agent_timestamp", ...}``. The index is a table of typed
fields plus the raw ``source`` text; upserts and deletes are resolved by
aggregation (latest message per identity), never by rewriting rows in
place, so every step is a narrow projection or one hash aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.functions.geo import in_range, location_parts
from sillage.functions.text import keyword
from sillage.functions.time import parse_timestamp_any

POSITION = ["topic", "partition", "offset"]


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One message per topic position; re-deliveries of a position are copies."""
    return messages.dropDuplicates(POSITION)


def message_kind(value: Column, obj: Column | None = None) -> Column:
    """'tombstone' (null value), 'document' (JSON object) or 'bad' (anything else).

    ``obj`` is the value's parsed field map when the caller already has it.
    """
    obj = J.parse_object(value) if obj is None else obj
    return (F.when(value.isNull(), "tombstone")
            .when(obj.isNotNull(), "document")
            .otherwise("bad"))


def with_object(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_obj`` (the value's field map) and ``_kind``, each computed once per message.

    Messages that already carry them are returned as they are.
    """
    if "_kind" in messages.columns:
        return messages
    parsed = J.with_parsed(messages, _obj=J.parse_object(F.col(value)))
    return J.with_parsed(parsed, _kind=message_kind(F.col(value), F.col("_obj")))


def document_fields(obj: Column) -> list[Column]:
    """Top-level id (integer), msg and agent_timestamp (strings) of a parsed JSON object."""
    return [
        J.bigint_value(J.field(obj, "id")).alias("id"),
        J.string_value(J.field(obj, "msg")).alias("msg"),
        J.string_value(J.field(obj, "agent_timestamp")).alias("agent_timestamp"),
    ]


def position_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Document id derived from the message position: topic+partition+offset."""
    return F.concat_ws("+", topic, partition.cast("string"), offset.cast("string"))


def to_documents(messages: DataFrame) -> DataFrame:
    """Index rows for messages whose value is a JSON object, id'd by position."""
    docs = with_object(messages).where(F.col("_kind") == "document")
    return docs.select(
        position_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
        "partition", "offset", *document_fields(F.col("_obj")), F.col("value").alias("source"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that cannot be indexed, with their context and a reason. Tombstones are not errors."""
    bad = with_object(messages).where(F.col("_kind") == "bad")
    parsed = J.parse(F.col("value"))  # only for the few unreadable messages
    reason = F.when(parsed.isNull(), F.lit("value is not valid JSON")).otherwise(
        F.concat(F.lit("value is a JSON "), J.kind(parsed), F.lit(", not an object")))
    return bad.select("topic", "partition", "offset", "key", "value", reason.alias("reason"))


def change_counts(messages: DataFrame) -> DataFrame:
    """Per key: updates, deletes, unreadable messages, latest offset and whether it deletes."""
    kind = F.col("_kind")
    keyed = with_object(messages.where(F.col("key").isNotNull()))
    return keyed.groupBy("key").agg(
        F.count_if(kind == "document").alias("updates"),
        F.count_if(kind == "tombstone").alias("deletes"),
        F.count_if(kind == "bad").alias("bad"),
        F.max("offset").alias("last_offset"),
        F.max_by(F.col("value").isNull(), F.col("offset")).alias("deleted"),
    )


def latest_per_key(changes: DataFrame) -> DataFrame:
    """Current documents of a keyed change log: the highest offset of a key wins.

    ``changes`` holds documents and tombstones (bad messages already
    removed). The latest message per key is found with one aggregation
    (``max_by`` merges map-side, so a key receiving a large share of messages
    is reduced per task before the shuffle); a tombstone removes the key.
    """
    latest = changes.groupBy("key").agg(F.max_by(F.struct("offset", "value"), "offset").alias("m"))
    return current_documents(latest.select("key", "m.offset", "m.value"))


def current_documents(latest: DataFrame) -> DataFrame:
    """Documents of the latest message per key (key, offset, value): tombstoned keys are left out."""
    current = latest.where(F.col("value").isNotNull())
    parsed = J.with_parsed(current, _obj=J.parse_object(F.col("value")))
    return parsed.select("key", "offset", *document_fields(F.col("_obj")), F.col("value").alias("source"))


def document_history(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Every version of each document of a keyed change topic, and the offsets between which it stood.

    Versions are numbered inside chunks of ``chunk`` offsets; counts and first
    changes of the chunks then join them up, so a document that takes most of
    the messages is spread over many tasks. Unreadable messages change nothing.
    """
    document, change = ["topic", "partition", "key"], F.struct("offset", F.col("value").isNull().alias("deletes"))
    changes = with_object(distinct_positions(messages).where(F.col("key").isNotNull())).where(F.col("_kind") != "bad").select(
        *document, "offset", "timestamp", "value", F.floor(F.col("offset") / chunk).alias("chunk"))
    inside = Window.partitionBy(*document, "chunk").orderBy("offset")
    rows = changes.withColumns({"following": F.lead(change).over(inside), "number": F.count("value").over(inside)})
    along = Window.partitionBy(*document).orderBy("chunk")
    chunks = changes.groupBy(*document, "chunk").agg(F.count("value").alias("versions"), F.min(change).alias("first")).select(
        F.struct(*document, "chunk").alias("of"), F.lead("first").over(along).alias("next_chunk"),
        (F.sum("versions").over(along) - F.col("versions")).alias("earlier"))
    same = [F.col(c).eqNullSafe(F.col(f"of.{c}")) for c in (*document, "chunk")]
    ending = F.coalesce("following", "next_chunk")
    return rows.where(F.col("value").isNotNull()).join(chunks, same).select(
        *document, (F.col("earlier") + F.col("number")).alias("version"), F.col("offset").alias("from_offset"),
        ending["offset"].alias("to_offset"), F.col("timestamp").alias("changed_at"),
        F.when(ending["deletes"], "delete").when(~ending["deletes"], "update").alias("ended_by"), F.col("value").alias("source"))


def encode(messages: DataFrame) -> DataFrame:
    """Decoded id, msg and agent_timestamp written back as JSON text, nulls included."""
    docs = with_object(messages).where(F.col("_kind") == "document")
    fields = F.struct(*document_fields(F.col("_obj")))
    return docs.select("partition", "offset", F.to_json(fields, {"ignoreNullFields": "false"}).alias("json"))


# ------------------------------------------------------------ index templates

@dataclass(frozen=True)
class Template:
    """An index template: index-name patterns and the type of each known field.

    Types: ``long`` (whole number; fractions are cut, numeric text accepted),
    ``text`` (with a keyword copy of at most 256 characters), ``date`` (any
    accepted timestamp layout, or epoch milliseconds) and ``geo_point``
    ("lon, lat" in range). ``aliases`` gives other names that producers write
    a field under; the field's own name comes first.
    """

    name: str
    patterns: tuple[str, ...]
    fields: dict[str, str] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)


# Templates the project installs. The longest matching pattern wins.
TEMPLATES = (
    Template("default", ("*",), {}),
    Template("docs", ("docs*",), {"id": "long", "msg": "text", "agent_timestamp": "date"}),
    Template("sales", ("ventes*",), {"location": "geo_point", "prix": "long", "typeproduit": "text",
                                     "agent_timestamp": "date"},
             {"prix": "price", "typeproduit": "typeProduit"}),
    Template("trips", ("trajets*",), {"locationClient": "geo_point", "prix_travel": "long",
                                      "confort": "text", "agent_timestamp": "date"}),
)


def template_for(index: str, templates=TEMPLATES) -> Template:
    """The template whose matching pattern is longest."""
    best, best_len = None, -1
    for template in templates:
        for pattern in template.patterns:
            if fnmatchcase(index, pattern) and len(pattern) > best_len:
                best, best_len = template, len(pattern)
    if best is None:
        raise ValueError(f"no template matches index {index!r}")
    return best


def _typed_field(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, missing) for a variant field value; a given value that does not fit has no typed value."""
    missing = value.isNull() | J.is_json_null(value)
    if kind == "long":
        number = F.when(J.is_number(value), F.try_variant_get(value, "$", "decimal(38,18)")).when(
            J.is_string(value), F.variant_get(value, "$", "string").try_cast("decimal(38,18)"))
        typed = number.try_cast("bigint")
    elif kind == "text":
        typed = F.when(J.kind(value).isin("string", "number", "boolean"), J.scalar_text(value))
    elif kind == "date":
        text = F.when(J.is_string(value), F.variant_get(value, "$", "string")).otherwise(J.bigint_value(value).cast("string"))
        typed = J.computed_once(text, parse_timestamp_any)
    elif kind == "geo_point":
        point = J.computed_once(J.string_value(value), lambda text: F.struct(*[
            part.alias(name) for name, part in zip(("lon", "lat"), location_parts(text))]))
        typed = J.computed_once(point, lambda p: F.when(in_range(p["lon"], p["lat"]), p))
    else:
        raise ValueError(f"unsupported field type {kind!r}")
    return F.when(~missing, typed), missing


def apply_index_template(messages: DataFrame, index: str, templates=TEMPLATES) -> DataFrame:
    """Types JSON object documents with the index's template; unfit documents go to failure.

    A present, non-null value that fits none of its field's type fails the
    whole document: route 'failure', typed columns null, with the first
    failing field as reason. ``source`` keeps the value text.
    """
    template = template_for(index, templates)
    docs = J.with_parsed(messages, _obj=J.parse_object(F.col("value"))).where(F.col("_obj").isNotNull())
    values, found, typed, checks = {}, {}, [], []
    for name, kind in template.fields.items():
        value = J.field(F.col("_obj"), name)
        if name in template.aliases:
            value = F.when(J.has_field(F.col("_obj"), name), value).otherwise(J.field(F.col("_obj"), template.aliases[name]))
        values[f"_value_{name}"] = value
        found[f"_typed_{name}"], found[f"_missing_{name}"] = _typed_field(F.col(f"_value_{name}"), kind)
        column = F.col(f"_typed_{name}")
        typed.append((name, column))
        checks.append((name, F.col(f"_missing_{name}") | column.isNotNull()))
        if kind == "text":
            typed.append((f"{name}_keyword", keyword(column)))
    reason = None
    for name, fits in checks:
        message = F.lit(f"{name} does not fit its type")
        reason = F.when(~fits, message) if reason is None else reason.when(~fits, message)
    reason = reason if reason is not None else F.lit(None).cast("string")
    ok = reason.isNull()
    read = J.with_parsed(J.with_parsed(docs, **values), **found) if found else docs
    return read.select(
        "partition", "offset",
        F.when(ok, "success").otherwise("failure").alias("route"),
        reason.alias("reason"),
        *[F.when(ok, column).alias(name) for name, column in typed],
        F.col("value").alias("source"),
    )


def search(documents: DataFrame, field_name: str, term: str) -> DataFrame:
    """Documents whose text field holds ``term`` as a word (case-insensitive, accents kept).

    Words are maximal runs of Unicode letters and digits, lower-cased. An
    empty term matches every document. No scoring.
    """
    if term == "":
        return documents
    words = F.split(F.lower(F.col(field_name)), r"[^\p{L}\p{Nd}]+")
    return documents.where(F.coalesce(F.array_contains(words, F.lower(F.lit(term))), F.lit(False)))
