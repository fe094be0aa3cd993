"""Running streaming queries and keeping their outputs idempotent.

Every job here is an ordinary Structured Streaming query with a checkpoint
folder, so a stopped or failed query resumes from its last committed
position. Outputs written from ``foreachBatch`` go through
:class:`ChangeLog`, which writes each micro-batch to a folder named by its
batch id and replaces that folder on a retry: a batch that is re-run after a
failure leaves exactly the state of one successful run.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, attempts: int = 3) -> StreamingQuery:
    """Runs a query over everything available now, in as many batches as its limits allow.

    A failed run is started again from the checkpoint, up to ``attempts``
    runs in all: the batch that failed is redone, never skipped, because its
    offsets were not committed. Returns the stopped query; raises when the
    last attempt failed.
    """
    for attempt in range(1, attempts + 1):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if attempt == attempts:
                raise
            continue
        return query
    raise RuntimeError("streaming query did not run")


class ChangeLog:
    """A table of micro-batch outputs, one folder per batch id (``batch_id=<n>``)."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Writes one batch, replacing what an earlier attempt of the same batch wrote."""
        df.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def last_batch(self, spark: SparkSession) -> int:
        """The highest batch id written so far (-1 when none), from the folder listing."""
        return _highest(spark, self.folder, "batch_id")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All batches written so far, with their ``batch_id``.

        ``schema`` (without batch_id) gives an empty table when no batch has
        been written yet.
        """
        try:
            return spark.read.parquet(self.folder)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))

    def latest(self, spark: SparkSession, schema=None) -> DataFrame:
        """The rows of the most recent batch (for outputs that rewrite a whole result per batch)."""
        log = self.read(spark, schema)
        last = self.last_batch(spark)
        return log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def each_batch(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wraps a foreachBatch handler so a batch used by several outputs is computed once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _highest(spark: SparkSession, folder: str, name: str) -> int:
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        return -1
    found = [int(m.group(1)) for f in files if (m := re.search(rf"/{name}=(\d+)/", f))]
    return max(found, default=-1)


class Snapshots:
    """The latest row per key of a change log, in buckets by a hash of the key.

    A compaction writes new files for the buckets that its batches touch and
    leaves all others alone. A list per compaction (``lists/through=<last
    batch>``) names the compaction that wrote each bucket last; a compaction
    counts once its list is written. When buckets outgrow ``bucket_rows``
    their number is doubled as often as needed, and all are written anew.
    """

    def __init__(self, folder: str, bucket_rows: int = 1_000_000):
        self.folder, self.bucket_rows = folder.rstrip("/"), bucket_rows

    def list(self, spark: SparkSession) -> tuple[dict[int, tuple[int, int]], int, int]:
        """Per bucket the compaction that wrote it and its rows; the number of buckets; the last batch (-1: none)."""
        through = _highest(spark, f"{self.folder}/lists", "through")
        if through < 0:
            return {}, 0, -1
        found = spark.read.parquet(f"{self.folder}/lists/through={through}").collect()
        return {r.bucket: (r.written, r.rows) for r in found if r.rows}, found[0].buckets, through

    def read(self, spark: SparkSession, written: dict[int, tuple[int, int]]) -> DataFrame | None:
        """The rows of the given buckets (None: there are none)."""
        paths = [f"{self.folder}/rows/through={through}/bucket={bucket}" for bucket, (through, _) in written.items()]
        return spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, kept: dict[int, tuple[int, int]], buckets: int, through: int) -> dict[int, tuple[int, int]]:
        """Writes buckets (column ``bucket``) beside those ``kept`` and lists them all."""
        spark, path = rows.sparkSession, f"{self.folder}/rows/through={through}"
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        new = {} if _is_empty(spark, path) else {
            r.bucket: (through, r["count"]) for r in spark.read.parquet(path).groupBy("bucket").count().collect()}
        listed = {**kept, **new}
        table = [(bucket, buckets, *of) for bucket, of in listed.items()] or [(0, buckets, through, 0)]
        spark.createDataFrame(table, "bucket int, buckets int, written int, rows long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/lists/through={through}")
        return listed


def _is_empty(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return True


def compact(spark: SparkSession, log: ChangeLog, snapshots: Snapshots, key: list[str], order: str,
            schema=None) -> DataFrame:
    """The latest row per key over a change log, maintained incrementally.

    Only the batches written since the last compaction are read, and of the
    earlier rows only the buckets that these batches touch; ``max_by`` keeps
    the row with the highest ``order`` per key and merges map-side.
    """
    written, buckets, through = snapshots.list(spark)
    last = log.last_batch(spark)
    if last > through:
        newer = log.read(spark, schema).where(F.col("batch_id") > through)
        rows = newer.count() + sum(n for _, n in written.values())
        wanted = max(buckets, 1)
        while rows > wanted * snapshots.bucket_rows:
            wanted *= 2
        bucket = F.pmod(F.xxhash64(*key), F.lit(wanted)).cast("int")
        touched = written if wanted != buckets else {
            r.bucket: written[r.bucket] for r in newer.select(bucket.alias("bucket")).distinct().collect() if r.bucket in written}
        earlier = snapshots.read(spark, touched)
        rows = newer if earlier is None else earlier.unionByName(newer)
        values = [c for c in rows.columns if c not in key]
        current = rows.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_row")).select(*key, "_row.*")
        kept = {b: of for b, of in written.items() if b not in touched}
        written = snapshots.write(current.withColumn("bucket", bucket), kept, wanted, last)
    found = snapshots.read(spark, written)
    return log.read(spark, schema).limit(0) if found is None else found
