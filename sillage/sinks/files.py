"""File sinks: staged Parquet, CSV exports and NDJSON exports."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from sillage.sources.files import CSV_OPTIONS, TIMESTAMP_WRITE_FORMAT


def parquet_sink(df: DataFrame, path: str) -> str:
    """Overwrites the Parquet table at ``path``; returns the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def csv_sink(df: DataFrame, path: str) -> str:
    """Overwrites ``path`` with UTF-8 CSV files that carry a header line.

    Values are quoted as needed (quotes doubled) and white space is kept, so
    the files read back unchanged with :func:`sillage.sources.files.csv_scan`.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def ndjson_sink(df: DataFrame, path: str, gzip: bool = False, mode: str = "overwrite") -> str:
    """Writes newline-delimited JSON, one object per row; nulls are left out.

    Timestamps are written with all their microseconds.
    """
    writer = df.write.mode(mode).option("timestampFormat", TIMESTAMP_WRITE_FORMAT)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.json(path)
    return path


def stamped_folder(prefix: str) -> str:
    """``prefix``/<run time as yyyyMMdd_HHmmss in UTC>."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{prefix.rstrip('/')}/{stamp}"


def bucket_export(df: DataFrame, prefix: str) -> str:
    """Exports rows as gzip NDJSON under a folder named by the run time.

    A folder of the same name is replaced. The folder, not a single object,
    carries the stamp, so every task writes its own part file in parallel.
    Returns the folder written.
    """
    folder = stamped_folder(prefix)
    ndjson_sink(df, folder, gzip=True)
    return folder


def write_by_outcome(df: DataFrame, folder: str, outcome: str) -> DataFrame:
    """Writes rows once into one sub-table per outcome value and returns a reader over them.

    ``folder/<outcome>=<value>`` holds each outcome's rows (for example the
    clean and the quarantined rows, or successes and failures), so one pass
    over the input feeds every output, and later steps read the written rows
    instead of recomputing them.
    """
    df.write.mode("overwrite").partitionBy(outcome).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def file_per_row(df: DataFrame, folder: str, name: str, text: str) -> str:
    """Writes each row's ``text`` as a file of its own in ``folder/<name>=<its value>``; returns the folder.

    Each task makes its files in a hidden folder of its own and moves every
    one to its place at once: a folder in which many tasks make files lets them
    wait for one another, far longer than for a move. A file is named by its
    row's place in ``df``, so a task that is run again replaces its own files;
    ``df`` must give its rows in the same order then, as stored tables do.
    """
    def write(rows: Iterator[Row]) -> None:
        system, base = FileSystem.from_uri(folder if "://" in folder or ":" not in folder else folder.replace(":", "://", 1))
        task, made = TaskContext.get().partitionId(), set()
        own = f"{base}/_making/{TaskContext.get().taskAttemptId()}"
        system.create_dir(own)
        for number, row in enumerate(rows):
            path = f"{base}/{name}={row[name]}"
            if path not in made:
                system.create_dir(path)
                made.add(path)
            with system.open_output_stream(f"{own}/{number}") as out:
                out.write(f"{row[text]}\n".encode())
            system.move(f"{own}/{number}", f"{path}/{task:05d}-{number}.txt")
    df.select(name, text).foreachPartition(write)
    return folder
