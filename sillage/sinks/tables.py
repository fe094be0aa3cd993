"""Named tables as sinks: every load enters its table once, also after a failure.

A load is first written beside the table's files, in a folder Spark's readers
skip. A record then names its files, and only after that do they move into
the table. A load that is run again finds its record and at most finishes the
moves, so the table needs no column that tells loads apart. A load without a
record left nothing in the table and starts anew.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableLoads:
    """The loads of a named table of files, created from ``ddl`` at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, table: str, ddl: str, location: str):
        self.spark, self.table = spark, table
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        self.location, self.format = described["Location"].rstrip("/"), described["Provider"].lower()
        self.parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        self.files = self._path(self.location).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _path(self, text: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(text)

    def _record(self, load: str) -> str:
        return f"{self.location}/_loads/{load}.json"

    def named(self, load: str) -> dict | None:
        """The record of a load: the ``folder`` it was written to and its ``files``; None if it has none."""
        path = self._path(self._record(load))
        if not self.files.exists(path):
            return None
        stream = self.files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def append(self, rows: DataFrame, load: str) -> list[str]:
        """Appends ``rows`` as the load of that name, unless the table has it already; returns its files.

        Columns are matched by name and cast to the table's types. Returns when
        the rows are in the table and raises if writing them failed.
        """
        record = self.named(load)
        if record is None:
            staged = f"{self.location}/_loads/{load}-{uuid.uuid4().hex}"
            target = self.spark.table(self.table).schema
            writer = rows.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target]).write
            writer.format(self.format).partitionBy(*self.parts).save(staged)
            names, listed = [], self.files.listFiles(self._path(staged), True)
            root = self.files.makeQualified(self._path(staged)).toString()
            while listed.hasNext():
                name = listed.next().getPath().toString()[len(root) + 1:]
                if not name.rsplit("/", 1)[-1].startswith(("_", ".")):
                    names.append(name)
            record = {"folder": staged, "files": names}
            # Written under another name first: a record is there as a whole or not at all.
            draft = self._path(f"{staged}/_record")
            stream = self.files.create(draft, False)
            stream.write(bytearray(json.dumps(record).encode()))
            stream.close()
            if not self.files.rename(draft, self._path(self._record(load))):
                raise OSError(f"could not record load {load} of {self.table}")
        for name in record["files"]:
            source, place = self._path(f"{record['folder']}/{name}"), self._path(f"{self.location}/{name}")
            if self.files.exists(source):
                self.files.mkdirs(place.getParent())
                if not self.files.rename(source, place):
                    raise OSError(f"could not move {name} into {self.table}")
        if self.parts:
            self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.table)
        return record["files"]

    def read(self, load: str) -> DataFrame:
        """The rows that a load brought into the table."""
        schema, found = self.spark.table(self.table).schema, (self.named(load) or {}).get("files")
        if not found:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).format(self.format).option("basePath", self.location)
        return reader.load([f"{self.location}/{name}" for name in found])
