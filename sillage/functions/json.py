"""Schemaless JSON access on top of Spark's VARIANT type.

Records in flows and topics carry one JSON document whose keys and value types
vary from record to record. Parsing once into a variant keeps the JSON types,
so a job can tell an absent key from an explicit null, a string from a number,
and still stay in native expressions (no Python per record).

Repeated keys inside one object keep their last value; the session flag that
enables this is set by :func:`sillage.session.prepare`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"
_INTEGER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse(text: Column) -> Column:
    """Parses JSON text into a variant; malformed text, or text after the value, gives null.

    The parser alone stops after the first value, so the text is read as the
    first of two list items. The second is the text's own hash, which no text
    that closes the list early can bring along.
    """
    mark = F.xxhash64(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))).try_cast("array<variant>")
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1)).try_cast("bigint") == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def as_object(value: Column) -> Column:
    """The top-level fields of a JSON object as map<string, variant>.

    Null when the value is not an object (arrays, scalars, malformed text).
    """
    return value.try_cast(OBJECT_MAP)


def parse_object(text: Column) -> Column:
    """JSON text to its top-level field map; null unless it is a JSON object."""
    return as_object(parse(text))


def field(fields: Column, name) -> Column:
    """Value of a top-level field (variant); SQL null when the key is absent."""
    key = name if isinstance(name, Column) else F.lit(name)
    return F.element_at(fields, key)


def has_field(fields: Column, name) -> Column:
    """True when the top-level key is present (even with a JSON null); never null."""
    key = name if isinstance(name, Column) else F.lit(name)
    return F.coalesce(F.map_contains_key(fields, key), F.lit(False))


def schema(value: Column) -> Column:
    """The JSON type of a variant value as Spark names it (STRING, BIGINT, OBJECT<...>, ...)."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True for an explicit JSON null; false for absent (SQL null) values."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_string(value: Column) -> Column:
    """True for a JSON string; never null."""
    return F.coalesce(schema(value) == "STRING", F.lit(False))


def is_integer(value: Column) -> Column:
    """True for a JSON integer (no fraction or exponent); never null."""
    return F.coalesce(schema(value).rlike(_INTEGER_SCHEMA), F.lit(False))


def is_number(value: Column) -> Column:
    """True for any JSON number; never null."""
    return F.coalesce(schema(value).rlike(_NUMBER_SCHEMA), F.lit(False))


def kind(value: Column) -> Column:
    """JSON kind of a variant value.

    One of null, string, number, boolean, array, object; SQL null when the
    value itself is absent.
    """
    s = schema(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s.rlike(_NUMBER_SCHEMA), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("other")
    )


def string_value(value: Column) -> Column:
    """The text of a JSON string value, else null."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def bigint_value(value: Column) -> Column:
    """A JSON integer that fits BIGINT, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def double_value(value: Column) -> Column:
    """A JSON number as DOUBLE, else null (numeric text is not a number)."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def scalar_text(value: Column) -> Column:
    """A JSON value as text: strings unquoted, other values as JSON; null for null."""
    return (
        F.when(value.isNull() | is_json_null(value), F.lit(None).cast("string"))
        .when(is_string(value), F.variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def with_parsed(df, **columns: Column):
    """Adds columns computed exactly once per row, even when later steps filter on them.

    Catalyst pushes a filter below the projection that computes its column and
    substitutes the expression, so a parsed document used by a filter and by
    the output would be parsed twice. Producing the columns from a
    one-element ``inline`` keeps them as generator output, which filters
    cannot be pushed beneath.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it.

    Generator output (see :func:`with_parsed`) is computed term by term, so a
    dear term that stands in ten places would otherwise be computed ten times.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
