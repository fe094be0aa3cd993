"""Message topics as sources (Kafka, or a topic folder written by :mod:`sillage.sinks.topics`).

Records carry the Kafka source columns: ``topic, partition, offset,
timestamp, key, value``, with key and value as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.session import prepare


def _kafka_text(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, topic: str, options: dict[str, str]) -> DataFrame:
    """Every record of a topic from the earliest position, as a batch."""
    prepare(spark)
    if "kafka.bootstrap.servers" in options:
        raw = (spark.read.format("kafka").options(**options).option("subscribe", topic)
               .option("startingOffsets", "earliest").load())
        return _kafka_text(raw)
    return spark.read.parquet(options["path"]).where(F.col("topic") == topic)


def stream_topic(spark: SparkSession, topic: str, options: dict[str, str],
                 max_records_per_batch: int | None = None) -> DataFrame:
    """Subscribes to a topic from the earliest position as a stream.

    With Kafka, ``max_records_per_batch`` caps the offsets taken per
    micro-batch; read positions are kept in the query's checkpoint, so a
    restart neither skips nor repeats records.
    """
    prepare(spark)
    if "kafka.bootstrap.servers" in options:
        reader = (spark.readStream.format("kafka").options(**options).option("subscribe", topic)
                  .option("startingOffsets", "earliest").option("failOnDataLoss", "true"))
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_records_per_batch)
        return _kafka_text(reader.load())
    schema = spark.read.parquet(options["path"]).schema
    return spark.readStream.schema(schema).parquet(options["path"]).where(F.col("topic") == topic)
