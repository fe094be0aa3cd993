"""Jobs over JSON flow records (``flow_records``): selection, rules, profiles, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.operators import records as rec
from sillage.operators import rules as R
from sillage.session import run_dir
from sillage.sinks.files import file_per_row, write_by_outcome
from sillage.sinks.topics import as_messages, publish
from sillage.sources.files import external_json_table
from sillage.sources.tables import read_table

# Parameters of the rule jobs as the flows configure them.
BLANK_FIELD = "nom"
PREFIX_FIELD = "ville"
PREFIXES = ("Sa", "Ka")
DIRECT_RULE = "START_WITH@nom,nomclient*KA|LO#ville*Sa"
RULE_LIST = '["COMPUTE_SEPARATELY_CHECKNULL@nom#ville", "COMPUTE_SEPARATELY_START_WITH@directory*/tmp"]'


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_records")


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = J.with_parsed(_records(spark, tables_dir), _fields=J.parse_object(F.col("body")))
    return df.where(F.col("_fields").isNotNull())


def json_field_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the listed fields of each record in list order; failures keep the body unchanged."""
    selected = rec.select_fields(_records(spark, tables_dir)).select("record_id", "route", "content", "error")
    written = write_by_outcome(selected, run_dir(spark, "json_field_extraction"), "route")
    return written.select("record_id", "route", "content", "error")


def flow_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodes record bodies into typed columns for the known fields."""
    return rec.parse_records(_records(spark, tables_dir))


def flow_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field: presence, nulls, blanks and JSON types across record bodies."""
    return rec.field_profile(_records(spark, tables_dir))


def flag_blank(spark: SparkSession, tables_dir: str, field: str = BLANK_FIELD) -> DataFrame:
    """Flags records whose field is present but null or blank."""
    df = _objects(spark, tables_dir)
    return df.select("record_id", R.flag_blank(F.col("_fields"), field).alias("flag"))


def flag_any_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags records with any null or blank top-level field other than the content id."""
    df = _objects(spark, tables_dir)
    return df.select("record_id", R.flag_any_blank(F.col("_fields")).alias("flag"))


def flag_prefix(spark: SparkSession, tables_dir: str, field: str = PREFIX_FIELD,
                prefixes=PREFIXES) -> DataFrame:
    """Flags records whose text field starts with one of the prefixes."""
    df = _objects(spark, tables_dir)
    return df.select("record_id", R.flag_prefix(F.col("_fields"), field, prefixes).alias("flag"))


def flag_rule(spark: SparkSession, tables_dir: str, rule: str = DIRECT_RULE) -> DataFrame:
    """Applies one rule to several fields with their own arguments; invalid rules fail first."""
    flag = R.flag_rule(F.col("_fields"), rule)  # parsed before any data is read
    return _objects(spark, tables_dir).select("record_id", flag.alias("flag"))


def flag_ruleset(spark: SparkSession, tables_dir: str, rules: str = RULE_LIST) -> DataFrame:
    """Evaluates one fixed rule list on every record: 1 when a rule fires, else 0."""
    result = R.flag_ruleset(F.col("_fields"), rules)  # parsed before any data is read
    return _objects(spark, tables_dir).select("record_id", result.alias("result"))


def _evaluated(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = J.with_parsed(_records(spark, tables_dir), _fields=J.parse_object(F.col("body")))
    result, failed = R.evaluate_rule_lists(F.col("_fields"), F.col("patternprocess"))
    return df.select("record_id", "body", "patternprocess", result.alias("result"), failed.alias("failed"))


def flow_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluates each record's own rule list; failed records go, body unchanged, to a failure output."""
    evaluated = _evaluated(spark, tables_dir).withColumn(
        "route", F.when(F.col("failed"), "failure").otherwise("success"))
    written = write_by_outcome(evaluated, run_dir(spark, "flow_rule_evaluation"), "route")
    return written.select("record_id", "result", "failed")


def rule_fire_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct rule list: records carrying it, records it fired on, records that failed."""
    return _evaluated(spark, tables_dir).groupBy("patternprocess").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("result") == 1).alias("fired"),
        F.count_if(F.col("failed")).alias("failed"),
    )


def order_routing(spark: SparkSession, tables_dir: str, topic: str = "commandes") -> DataFrame:
    """Routes order records: local ones are written as files named by time, others are published.

    Local records are written as one JSON file each, in a folder per file name; the
    others are published as JSON messages carrying client name, city and a
    timestamp. Both outputs come from one routed, written table, so routing
    runs once.
    """
    base = run_dir(spark, "order_routing")
    routed = rec.route_orders(_records(spark, tables_dir))
    written = write_by_outcome(routed, f"{base}/routed", "route")
    local = written.where(F.col("route") == "local")
    file_per_row(local, f"{base}/local", "file_name", "body")
    outgoing = written.where(F.col("route") == "publish")
    publish(as_messages(outgoing, topic, F.col("message")), {"path": f"{base}/topics"})
    return written.select("record_id", "route", "file_name", "nomclient", "ville")


def located_sales_external_table(spark: SparkSession, folder: str,
                                 name: str = "ventes_geo_json") -> DataFrame:
    """Creates or replaces a table over NDJSON located-sale files in ``folder`` and scans it."""
    ddl = ("event_id BIGINT, location STRING, prix DOUBLE, typeproduit STRING, "
           "agent_timestamp STRING, ingested_at STRING")
    return external_json_table(spark, name, folder, ddl)
