"""Named tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillage.session import prepare


# What one micro-batch of a stream takes: enough to keep a large cluster busy, little enough to cache.
BATCH_BYTES = 64 << 30


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``tables_dir`` (one Parquet file or folder per table)."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Reads table ``name`` as a file stream, with its stored schema.

    A table stored as a folder is streamed from that folder; a table stored as
    one file is streamed from its parent folder filtered on the table's name.
    New files are picked up by later micro-batches. A micro-batch takes files
    of up to ``batch_bytes`` in all, and one at least.
    """
    prepare(spark)
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxBytesPerTrigger", batch_bytes)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        # The table is a single file: watch its folder for that name (and later siblings).
        return reader.option("pathGlobFilter", f"{name}.parquet*").parquet(tables_dir)
    return reader.parquet(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Reads a named catalog table (or view); usable as a subquery in later steps."""
    prepare(spark)
    return spark.table(name)
