"""Batch jobs over document messages (``connector_messages``) and the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.operators import documents as D
from sillage.session import run_dir
from sillage.sinks.files import write_by_outcome
from sillage.sources.tables import read_table

# Index the document topic is delivered to, and the search used to check it.
DOCUMENT_INDEX = "docs"
SEARCH_FIELD = "msg"
SEARCH_TERM = "Été"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.distinct_positions(read_table(spark, tables_dir, "connector_messages"))


def document_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document key: updates, deletes, unreadable messages, latest offset and deletion state."""
    return D.change_counts(_messages(spark, tables_dir))


DOCUMENT_CHANGE_COUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, "offset", value,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN 'document'
              ELSE 'bad' END AS kind
  FROM connector_messages WHERE key IS NOT NULL
)
SELECT key, COUNT(*) FILTER (WHERE kind = 'document') AS updates,
       COUNT(*) FILTER (WHERE kind = 'tombstone') AS deletes,
       COUNT(*) FILTER (WHERE kind = 'bad') AS bad,
       MAX("offset") AS last_offset, arg_max(value IS NULL, "offset") AS deleted
FROM m GROUP BY key
"""


def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each document, to look up any earlier state of the index; unreadable messages are written apart."""
    messages = read_table(spark, tables_dir, "connector_messages")
    D.dead_letters(D.distinct_positions(messages)).write.parquet(f"{run_dir(spark, 'document_history')}/dead_letters")
    return D.document_history(messages)


DOCUMENT_HISTORY_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM connector_messages
  WHERE key IS NOT NULL AND (value IS NULL OR CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END)
), n AS (
  SELECT *, COUNT(value) OVER w AS version, lead("offset") OVER w AS to_offset, lead(value IS NULL) OVER w AS deleted
  FROM m WINDOW w AS (PARTITION BY topic, "partition", key ORDER BY "offset")
)
SELECT topic, "partition", key, version, "offset" AS from_offset, to_offset, "timestamp" AS changed_at,
       CASE WHEN deleted THEN 'delete' WHEN NOT deleted THEN 'update' END AS ended_by, value AS source
FROM n WHERE value IS NOT NULL
"""


def connector_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded document messages written back as JSON text with every field, nulls included."""
    return D.encode(_messages(spark, tables_dir))


def apply_index_template(spark: SparkSession, tables_dir: str, index: str = DOCUMENT_INDEX) -> DataFrame:
    """Types documents with the template of their index; unfit documents go to a failure output."""
    typed = D.apply_index_template(_messages(spark, tables_dir), index)
    written = write_by_outcome(typed, run_dir(spark, "apply_index_template"), "route")
    return written.select(
        "partition", "offset", "route", "id", "msg", "msg_keyword", "agent_timestamp", "source")


def current_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document index the topic delivery converges to: one document per readable position."""
    return D.to_documents(_messages(spark, tables_dir))


def field_search(spark: SparkSession, tables_dir: str, field: str = SEARCH_FIELD,
                 term: str = SEARCH_TERM) -> DataFrame:
    """Indexed documents whose text field holds the term as a word."""
    return D.search(current_index(spark, tables_dir), field, term).select("doc_id", F.col(field).alias("msg"))
