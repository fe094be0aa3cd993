"""Message topics as sinks.

With ``kafka.bootstrap.servers`` in the options, messages go to Kafka through
Spark's Kafka sink (batch or stream). Without a broker, a topic is a folder of
Parquet files holding the same message columns (``topic, key, value,
timestamp``), so jobs and tests run anywhere and a reader sees the same
layout either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("topic", "key", "value", "timestamp")


def as_messages(df: DataFrame, topic: str, value: Column, key: Column | None = None) -> DataFrame:
    """Rows as messages: UTF-8 text value, optional key (null for keyless producers)."""
    return df.select(
        F.lit(topic).alias("topic"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        value.cast("string").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def json_value(*columns: str) -> Column:
    """The listed columns as one JSON object, nulls written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def publish(messages: DataFrame, options: dict[str, str]) -> None:
    """Writes a batch of messages to their topic (Kafka or a topic folder)."""
    if "kafka.bootstrap.servers" in options:
        messages.select("topic", "key", "value").write.format("kafka").options(**options).save()
    else:
        messages.write.mode("append").partitionBy("topic").parquet(options["path"])


def publish_stream(messages: DataFrame, options: dict[str, str], checkpoint: str):
    """Starts a streaming query writing messages to their topic; returns its writer."""
    if "kafka.bootstrap.servers" in options:
        return (messages.select("topic", "key", "value").writeStream.format("kafka")
                .options(**options).option("checkpointLocation", checkpoint))
    return (messages.writeStream.format("parquet").partitionBy("topic")
            .option("path", options["path"]).option("checkpointLocation", checkpoint))
