"""Stream jobs over the tables, each stating its result once the stream has caught up.

A job here reads its table as a file stream, runs until everything available
has been processed (a production deployment would use a processing-time
trigger instead), and returns the table its sink holds. Checkpoints and
outputs live in the job's ``folder``: a later run with the same one goes on
where the last stopped. Without it, a run starts anew in a fresh folder under
the cluster's shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.operators import documents as D
from sillage.operators.clustering import centres_report, training_points
from sillage.plans.located import saved_model
from sillage.session import model_registry, run_dir
from sillage.sinks.topics import as_messages, json_value, publish
from sillage.sources.tables import read_table, stream_table
from sillage.sources.topics import read_topic
from sillage.streaming import jobs

LOCATED_COLUMNS = ["event_id", "location", "prix", "typeproduit", "agent_timestamp", "ingested_at"]

# The located sales exactly as stored: what relays, inserts, loads and exports must hold.
LOCATED_SALES_COPY_SQL = "SELECT event_id, location, prix, typeproduit, agent_timestamp, ingested_at FROM ventes_geo"

TOPIC_SOURCE_SCAN_SQL = 'SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM trip_messages'

LOCATED_SALES_DEDUP_STREAM_SQL = f"SELECT DISTINCT * FROM ({LOCATED_SALES_COPY_SQL}) s"

RUNNING_REVENUE_BY_TYPE_STREAM_SQL = (
    "SELECT typeproduit, COUNT(*) AS sales, SUM(prix) AS revenue FROM ventes_geo GROUP BY typeproduit")


def topic_source_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Reads the trip topic from the earliest position; every record once, with its envelope."""
    base = folder or run_dir(spark, "topic_source_scan")
    source = stream_table(spark, tables_dir, "trip_messages")
    out = jobs.read_positions(source, f"{base}/records", f"{base}/checkpoint")
    return out.select("topic", "partition", "offset", "timestamp", "key", "value")


def trip_enrichment_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams trip messages: prices first trips, flattens all trips, indexes them; bad messages fail."""
    base = folder or run_dir(spark, "trip_enrichment_stream")
    source = stream_table(spark, tables_dir, "trip_messages")
    index = jobs.enrich_trips(source, f"{base}/index", f"{base}/failures", f"{base}/checkpoint")
    return index.select("partition", "offset", "trip_index", "nomclient", "telephoneClient", "locationClient",
                        "distance", "confort", "prix_travel", "nomDriver", "locationDriver",
                        "telephoneDriver", "agent_timestamp")


def stream_relay(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Relays located sales from the stream to a folder, bounded per batch, resumable."""
    base = folder or run_dir(spark, "stream_relay")
    source = stream_table(spark, tables_dir, "ventes_geo")
    return jobs.relay(source, f"{base}/out", f"{base}/checkpoint").select(*LOCATED_COLUMNS)


def located_sales_dedup_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Drops re-delivered located sales so each event id is emitted once."""
    base = folder or run_dir(spark, "located_sales_dedup_stream")
    source = stream_table(spark, tables_dir, "ventes_geo")
    out = jobs.dedup_by_key(source, "event_id", f"{base}/out", f"{base}/checkpoint")
    return out.select(*LOCATED_COLUMNS)


def located_sales_stream_insert(spark: SparkSession, tables_dir: str,
                                table: str | None = None, folder: str | None = None) -> DataFrame:
    """Appends located sales to a named table as they arrive, reporting refused rows.

    A later run with the same ``table`` and job ``folder`` goes on where the
    last one stopped. Without them the run gets a new folder and a table name
    of its own, so it never touches an existing table.
    """
    base = folder or run_dir(spark, "located_sales_stream_insert")
    table = table or f"located_sales_{base.rsplit('/', 1)[-1]}"
    source = stream_table(spark, tables_dir, "ventes_geo")
    out = jobs.insert_into_table(source, table, f"{base}/table", f"{base}/refused", f"{base}/checkpoint")
    return out.select(*LOCATED_COLUMNS)


def running_revenue_by_type_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running sales counts and revenue per product type over the located-sales stream."""
    base = folder or run_dir(spark, "running_revenue_by_type_stream")
    source = stream_table(spark, tables_dir, "ventes_geo")
    return jobs.running_revenue_by_type(source, f"{base}/totals", f"{base}/checkpoint").select(
        "typeproduit", "sales", "revenue")


def cluster_revenue_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Scores located sales as they arrive with the saved cluster model; running revenue per cluster."""
    base = folder or run_dir(spark, "cluster_revenue_stream")
    source = stream_table(spark, tables_dir, "ventes_geo")
    out = jobs.cluster_revenue(source, saved_model(spark, tables_dir), f"{base}/totals", f"{base}/checkpoint")
    return out.select("centroid", "typeproduit", "chiffre_affaire")


def location_centres_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Lets the saved location model's centres follow the recent rides day by day; older rides count ever less."""
    base = folder or run_dir(spark, "location_centres_stream")
    model = saved_model(spark, tables_dir)
    sizes = centres_report(training_points(read_table(spark, tables_dir, "rides")), model).orderBy("centroid").collect()
    return jobs.follow_centres(stream_table(spark, tables_dir, "rides_recent"), model, [r["size"] for r in sizes],
                               model_registry(spark, tables_dir), "followed_location_clusters", f"{base}/days", f"{base}/checkpoint")


def windowed_revenue_by_type(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly revenue per product type on sender time, tolerating rows up to seven hours late.

    Once the stream has caught up with the whole table, the windows still
    waiting for the watermark are closed from the same rows.
    """
    base = folder or run_dir(spark, "windowed_revenue_by_type")
    source = stream_table(spark, tables_dir, "ventes_geo")
    emitted = jobs.windowed_revenue(source, f"{base}/windows", f"{base}/checkpoint")
    final = jobs.close_open_windows(emitted, read_table(spark, tables_dir, "ventes_geo"))
    return final.select("window_start", "window_end", "typeproduit", "sales", "revenue")


def document_index_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Delivers documents from their topic into the index by position id, dead-lettering bad messages."""
    base = folder or run_dir(spark, "document_index_stream")
    source = stream_table(spark, tables_dir, "connector_messages")
    index = jobs.index_documents(source, f"{base}/index", f"{base}/dead_letters", f"{base}/checkpoint")
    return index.select("doc_id", "partition", "offset", "id", "msg", "agent_timestamp", "source")


def located_sales_index_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Indexes the sale messages of table ``sale_messages``, whose producers name their fields differently."""
    base = folder or run_dir(spark, "located_sales_index_stream")
    source = stream_table(spark, tables_dir, "sale_messages")
    index = jobs.index_sales(source, f"{base}/index", f"{base}/failures", f"{base}/checkpoint")
    return index.select("event_id", "route", "location", "prix", "typeproduit", "typeproduit_keyword", "agent_timestamp")


def dead_letter_routing(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The dead-letter output of the topic-to-index delivery: unreadable messages with a reason."""
    base = folder or run_dir(spark, "dead_letter_routing")
    source = stream_table(spark, tables_dir, "connector_messages")
    jobs.index_documents(source, f"{base}/index", f"{base}/dead_letters", f"{base}/checkpoint")
    dead = jobs.dead_letter_table(spark, f"{base}/dead_letters")
    return dead.select("topic", "partition", "offset", "key", "value", "reason")


def keyed_document_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Current documents of the keyed change topic: latest message per key, tombstones delete."""
    base = folder or run_dir(spark, "keyed_document_upsert")
    source = stream_table(spark, tables_dir, "connector_messages")
    current = jobs.keyed_upsert(source, f"{base}/changes", f"{base}/dead_letters", f"{base}/checkpoint")
    return current.select("key", "offset", "id", "msg", "agent_timestamp", "source")


def located_sales_topic_publish(spark: SparkSession, tables_dir: str, topic: str = "ventes") -> DataFrame:
    """Publishes each located sale as a keyless JSON message; returns the messages read back, decoded."""
    base = run_dir(spark, "located_sales_topic_publish")
    options = {"path": f"{base}/topics"}
    sales = read_table(spark, tables_dir, "ventes_geo")
    value = json_value("location", "prix", "typeproduit", "agent_timestamp")
    publish(as_messages(sales, topic, value), options)
    messages = read_topic(spark, topic, options)
    decoded = F.from_json("value", "location STRING, prix DOUBLE, typeproduit STRING, agent_timestamp STRING")
    return messages.select("key", decoded.alias("m")).select("key", "m.*")


def index_append(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Appends each JSON-object message as a new document with a new unique id; returns the index."""
    base = folder or run_dir(spark, "index_append")
    messages = read_table(spark, tables_dir, "connector_messages")
    docs = D.with_object(messages).where(F.col("_kind") == "document").select(
        F.expr("uuid()").alias("doc_id"), *D.document_fields(F.col("_obj")), F.col("value").alias("source"))
    docs.write.mode("append").parquet(f"{base}/index")
    return spark.read.parquet(f"{base}/index")
