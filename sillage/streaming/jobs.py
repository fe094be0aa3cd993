"""Streaming jobs: relays, deduplication, running totals, windows, indexing and upserts.

Each job reads its table as a stream (new files in the table's folder are
picked up by later micro-batches), keeps its progress in a checkpoint under
the run folder, and writes through an exactly-once file sink or an
idempotent :class:`~sillage.streaming.runner.ChangeLog`. The ``*_table``
readers state the job's current result from what it wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.geo import in_range
from sillage.functions.time import parse_timestamp_any
from sillage.operators import documents as D
from sillage.operators import telemetry as tm
from sillage.operators import trips as T
from sillage.operators.clustering import Clusters, Followed, follow, save_model, with_centres
from sillage.operators.located import with_coordinates
from sillage.sinks.tables import TableLoads
from sillage.streaming.runner import ChangeLog, Snapshots, compact, each_batch, run_until_caught_up


# ------------------------------------------------------------------ relays


def relay(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Copies every row of a stream, unchanged, into a Parquet folder.

    The file sink commits each batch atomically with the checkpoint, so after
    any number of stops and restarts the folder holds each input row exactly
    once. Intake per batch is bounded by the source's own limit
    (``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``); a failed write is
    retried by Spark's task retries and, if the query stops, redone from the
    checkpoint.
    """
    run_until_caught_up(source.writeStream.format("parquet").option("path", out), checkpoint)
    return source.sparkSession.read.parquet(out)


def dedup_by_key(source: DataFrame, key: str, out: str, checkpoint: str) -> DataFrame:
    """Emits each key once, however late a row arrives.

    All seen keys are kept in checkpointed state, in RocksDB, which holds them
    on disk beside a bounded memory cache.
    """
    conf, setting = source.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_until_caught_up(source.dropDuplicates([key]).writeStream.format("parquet").option("path", out).outputMode("append"),
                            checkpoint)
    finally:
        conf.set(setting, before)
    return source.sparkSession.read.parquet(out)


def insert_into_table(source: DataFrame, table: str, folder: str, errors: str, checkpoint: str,
                      required=("event_id", "ingested_at")) -> DataFrame:
    """Appends each micro-batch to a named table, reporting rows it refuses.

    The table may exist already and needs the stream's columns only; else it
    is created in ``folder``. Each batch is a named load, so one retried after
    a failure is not inserted twice. Rows missing a required column are
    written with their error to ``errors`` instead of being dropped silently.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    loads, refused_log = TableLoads(source.sparkSession, table, columns, folder), ChangeLog(errors)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    missing = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"{name} is null")) for name in required])

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("error", missing)
        loads.append(marked.where(F.col("error").isNull()).drop("error"), f"{stream}-{batch_id}")
        refused_log.write(marked.where(F.col("error").isNotNull()), batch_id)

    run_until_caught_up(source.writeStream.foreachBatch(each_batch(handle)), checkpoint)
    return source.sparkSession.table(table)


# ---------------------------------------------------------- running totals


def complete_totals(aggregated: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keeps a running aggregate in checkpointed state and writes the whole result per batch."""
    log = ChangeLog(out)
    run_until_caught_up(
        aggregated.writeStream.outputMode("complete").foreachBatch(lambda df, bid: log.write(df, bid)),
        checkpoint)
    return log.latest(aggregated.sparkSession, aggregated.schema)


def running_revenue_by_type(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running sales count and revenue per product type."""
    totals = source.groupBy("typeproduit").agg(F.count(F.lit(1)).alias("sales"), F.sum("prix").alias("revenue"))
    return complete_totals(totals, out, checkpoint)


def cluster_revenue(source: DataFrame, model: PipelineModel, out: str, checkpoint: str) -> DataFrame:
    """Scores located sales with a cluster model and keeps revenue per (cluster, type)."""
    clusters = Clusters.of(model)
    located = with_coordinates(source).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    scored = located.withColumn("centroid", clusters.assign(F.col("lon"), F.col("lat")))
    totals = scored.groupBy("centroid", "typeproduit").agg(F.sum("prix").alias("chiffre_affaire"))
    return complete_totals(totals, out, checkpoint)


FOLLOWED = ("day date, centroid int, old_lon double, old_lat double, old_weight double, rides bigint, sum_lon double, sum_lat double, "
            "decay double")


def follow_centres(source: DataFrame, model: PipelineModel, weights: Sequence[float], registry: str, name: str, out: str,
                   checkpoint: str, decay: float = 0.5) -> DataFrame:
    """Lets a location model's centres follow new points (``pickup_ts``, ``lon``, ``lat``) day by day.

    Each batch writes the days it changed and then replaces the followed model,
    kept as ``name``; the model it started from stays as it is. A batch that
    is run again starts from the batches before it, so no point counts twice.
    """
    spark, log = source.sparkSession, ChangeLog(out)
    points = source.where(in_range(F.col("lon"), F.col("lat"))).select(F.to_date("pickup_ts").alias("day"), "lon", "lat")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = log.read(spark, FOLLOWED).where(F.col("batch_id") < batch_id)
        last = earlier.where(F.struct("day", "batch_id") == earlier.select(F.max(F.struct("day", "batch_id"))).scalar())
        before = [Followed(*row) for row in last.drop("batch_id").orderBy("centroid").collect()]
        changed = follow(batch, model, weights, before, decay)
        log.write(spark.createDataFrame(changed, FOLLOWED), batch_id)
        if changed:
            save_model(with_centres(model, spark, [row.centre for row in changed[-len(weights):]]), registry, name)

    run_until_caught_up(points.writeStream.foreachBatch(each_batch(handle)), checkpoint)
    days = log.read(spark, FOLLOWED).groupBy("day", "centroid").agg(F.max_by(F.struct("*"), "batch_id").alias("r")).select("r.*")
    kept = F.col("decay") * F.col("old_weight")
    weight = kept + F.col("rides")

    def centre(old, total):
        return F.when(F.col("rides") == 0, F.col(old)).otherwise((kept * F.col(old) + F.col(total)) / weight)
    return days.select("day", "centroid", "old_lon", "old_lat", "old_weight", "rides", centre("old_lon", "sum_lon").alias("lon"),
                       centre("old_lat", "sum_lat").alias("lat"), weight.alias("weight"))


def windowed_revenue(source: DataFrame, out: str, checkpoint: str, lateness: str = "7 hours",
                     width: str = "1 hour") -> DataFrame:
    """Revenue per product type and fixed event-time window, tolerating late rows.

    Windows stay open in state until the watermark (latest event time minus
    ``lateness``) passes their end; each window is then written once, in
    append mode. Returns the windows written so far.
    """
    timed = source.withColumn("event_time", parse_timestamp_any(F.col("agent_timestamp"))).where(
        F.col("event_time").isNotNull())
    windows = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", width), "typeproduit")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("prix").alias("revenue"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "typeproduit", "sales", "revenue")
    )
    run_until_caught_up(windows.writeStream.format("parquet").option("path", out).outputMode("append"),
                        checkpoint)
    return source.sparkSession.read.parquet(out)


def close_open_windows(emitted: DataFrame, rows: DataFrame, width: str = "1 hour") -> DataFrame:
    """Final windows at the end of input: those written plus those still open.

    A stream never ends, so its last windows wait for later data. When the
    input is known to be complete, the windows not yet written are computed
    from the rows as a batch and added to those the stream wrote. Every window
    ending at or before the latest written end was written when the watermark
    passed it, so only rows at or after that end are aggregated here.
    """
    last_end = emitted.select(F.max("window_end")).scalar()
    timed = rows.withColumn("event_time", parse_timestamp_any(F.col("agent_timestamp"))).where(
        F.col("event_time").isNotNull() & (last_end.isNull() | (F.col("event_time") >= last_end)))
    batch = (timed.groupBy(F.window("event_time", width), "typeproduit")
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("prix").alias("revenue"))
             .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "typeproduit", "sales", "revenue"))
    return emitted.select(*batch.columns).unionByName(batch)


# -------------------------------------------------------------- topic jobs


def read_positions(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Reads a topic from its earliest position; each position appears once in the result."""
    log = ChangeLog(out)
    run_until_caught_up(
        source.writeStream.foreachBatch(lambda df, bid: log.write(D.distinct_positions(df), bid)), checkpoint)
    return D.distinct_positions(log.read(source.sparkSession, source.schema).drop("batch_id"))


def enrich_trips(source: DataFrame, index: str, failures: str, checkpoint: str) -> DataFrame:
    """Prices, flattens and stamps trip messages as they arrive, indexing the trip documents.

    Per micro-batch: repeated positions are dropped, messages whose first trip
    cannot be priced go unchanged to ``failures``, and the flattened trips are
    appended to the trip index with the template's typed fields (whole-number
    fare, geo points) and the untyped document as ``source``.
    """
    index_log, failure_log = ChangeLog(index), ChangeLog(failures)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Deduplicated, parsed and judged once, then read by both outputs, which need the trips but not the whole message.
        decoded = T.with_priceable(D.distinct_positions(batch)).drop("_parsed").persist()
        try:
            ok, failed = T.enrichable(decoded)
            failure_log.write(failed, batch_id)
            index_log.write(T.index_trips(T.enrich(ok)).drop("reason"), batch_id)
        finally:
            decoded.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(handle), checkpoint)
    return index_table(source.sparkSession, index, ["partition", "offset", "trip_index"])


def index_table(spark: SparkSession, index: str, key) -> DataFrame:
    """Current documents of an index change log: the latest batch's row per key.

    Compacted incrementally into ``<index>_current`` snapshots: each
    compaction reads the previous snapshot and only the batches written since.
    """
    return compact(spark, ChangeLog(index), Snapshots(index + "_current"), list(key), "batch_id").drop("batch_id")


def index_documents(source: DataFrame, index: str, dead: str, checkpoint: str) -> DataFrame:
    """Delivers topic documents into an index by position id; unreadable messages are dead-lettered.

    Message keys are ignored: a document's id is its position, so a replayed
    message overwrites its own document; a tombstone would delete an id that
    never exists, so it changes nothing. The job keeps running past bad
    messages.
    """
    index_log, dead_log = ChangeLog(index), ChangeLog(dead)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Deduplicated and parsed once, then read by both outputs.
        messages = D.with_object(D.distinct_positions(batch)).persist()
        try:
            index_log.write(D.to_documents(messages), batch_id)
            dead_log.write(D.dead_letters(messages), batch_id)
        finally:
            messages.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(handle), checkpoint)
    return index_table(source.sparkSession, index, ["doc_id"])


def index_sales(source: DataFrame, index: str, failures: str, checkpoint: str, name: str = "ventes") -> DataFrame:
    """Indexes sale messages by event id with the template of index ``name``; a later message replaces a document.

    Messages that do not fit are kept in the index without typed fields, and
    go with their reason to ``failures``.
    """
    index_log, failure_log = ChangeLog(index), ChangeLog(failures)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = D.apply_index_template(D.distinct_positions(batch), name)
        typed = typed.withColumn("event_id", F.get_json_object("source", "$.event_id").try_cast("bigint")).persist()
        try:
            failed = typed.where(F.col("route") == "failure")
            failure_log.write(failed.select("partition", "offset", "event_id", "reason", "source"), batch_id)
            index_log.write(typed.drop("reason"), batch_id)
        finally:
            typed.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(handle), checkpoint)
    return compact(source.sparkSession, index_log, Snapshots(index + "_current"), ["event_id"], "offset")


def dead_letter_table(spark: SparkSession, dead: str) -> DataFrame:
    """Dead letters written by :func:`index_documents` or :func:`keyed_upsert`, one per position."""
    return D.distinct_positions(ChangeLog(dead).read(spark).drop("batch_id"))


def keyed_upsert(source: DataFrame, changes: str, dead: str, checkpoint: str) -> DataFrame:
    """Keeps a current document table from a keyed change topic.

    Each batch appends its keyed documents and tombstones to a change log
    (idempotent per batch) and dead-letters unreadable values; the current
    table is the compaction of the log: latest message per key, tombstones
    removing their key. Tombstones stay in the compacted snapshot, so a
    replayed older message cannot bring a deleted key back.
    """
    change_log, dead_log = ChangeLog(changes), ChangeLog(dead)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Deduplicated and parsed once, then read by both outputs.
        keyed = D.with_object(D.distinct_positions(batch.where(F.col("key").isNotNull()))).persist()
        try:
            readable = keyed.where(F.col("_kind") != "bad")
            change_log.write(readable.select("key", "topic", "partition", "offset", "value"), batch_id)
            dead_log.write(D.dead_letters(keyed), batch_id)
        finally:
            keyed.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(handle), checkpoint)
    return compact_changes(source.sparkSession, changes)


def compact_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The current table of a keyed change log: latest message per key by offset, tombstones removed."""
    latest = compact(spark, ChangeLog(changes), Snapshots(changes + "_current"), ["key"], "offset")
    return D.current_documents(latest)


# ------------------------------------------------------------------ lag alerts


def watch_lag(polls: DataFrame, out: str, checkpoint: str, threshold: int = 1000, delay_seconds: int = 60,
              labels: Mapping[str, str] | None = None) -> DataFrame:
    """Alerts for consumer groups whose lag stays above ``threshold`` for ``delay_seconds``.

    The polls must arrive in the order of their time. The newest poll of any
    group tells the time, so an alert is due even if the group's own polls
    have stopped. Each batch hands two things on to the next: the breaches
    still open, as one lag row each, and the rows of the newest poll, of which
    more may follow. A batch that is run again replaces what it wrote.

    ``alerts`` under ``out`` gets the alerts that are due in each batch, with
    ``is_new`` where they were not before. Returns each alert's latest state.
    """
    spark = polls.sparkSession
    alerts, breaches, newest = (ChangeLog(f"{out}/{name}") for name in ("alerts", "open_breaches", "newest_poll"))
    raised = F.col("started_at") + F.make_dt_interval(secs=F.lit(delay_seconds))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def handed_on(log: ChangeLog, schema) -> DataFrame:
            return (spark.read.schema(schema).parquet(f"{log.folder}/batch_id={batch_id - 1}") if batch_id
                    else spark.createDataFrame([], schema))

        def clock(rows: DataFrame):
            return F.timestamp_micros(F.lit(tm.with_poll(rows).agg(F.unix_micros(F.max("poll_ts"))).first()[0]).cast("long"))
        earlier = handed_on(newest, batch.schema)
        rows = earlier.unionByName(batch)
        before, now = clock(earlier), clock(rows)
        newest.write(tm.with_poll(rows).where(F.col("poll_ts") == now).drop("poll_ts"), batch_id)
        lag = tm.consumer_lag(rows).select("poll_ts", "group_id", "topic", "partition", "lag").unionByName(
            handed_on(breaches, "poll_ts timestamp, group_id string, topic string, partition int, lag long"))
        found = tm.lag_breaches(lag, threshold).persist()
        lasting = found.where((F.col("started_at") < now) & (F.col("ended_at").isNull() | (F.col("ended_at") == now)))
        breaches.write(lasting.select(F.col("started_at").alias("poll_ts"), "group_id", "topic", "partition",
                                      F.col("max_lag").alias("lag")), batch_id)
        due = found.withColumn("raised_at", raised).where(
            (F.col("raised_at") <= now) & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("raised_at"))))
        alerts.write(due.withColumns({name: F.lit(value) for name, value in (labels or {}).items()}).withColumn(
            "is_new", before.isNull() | (F.col("raised_at") > before)), batch_id)
        found.unpersist()

    run_until_caught_up(polls.writeStream.foreachBatch(each_batch(handle)), checkpoint)
    key = ["group_id", "topic", "partition", "started_at"]
    log = alerts.read(spark)
    rest = [c for c in log.columns if c not in (*key, "batch_id", "is_new")]
    return log.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("latest")).select(*key, "latest.*")
