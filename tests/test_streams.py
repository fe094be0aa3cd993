from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sillage.operators import documents as D
from sillage.streaming import jobs


@pytest.fixture(scope="module")
def located(spark, tables):
    return spark.read.parquet(f"{tables}/ventes_geo.parquet")


def _split_into_files(df, folder, parts=3):
    """Writes the rows as several appended file batches (in event order for located sales)."""
    if "event_id" in df.columns:
        df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "event_id")))
    else:
        df = df.withColumn("_part", (F.col("offset") % parts).cast("int") + 1)
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema, max_files=None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_relay_resumes_without_loss_or_repeats(spark, located, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    sample = located.limit(3000)
    first, rest = sample.where("event_id % 2 = 0"), sample.where("event_id % 2 = 1")
    _split_into_files(first, src, 2)
    jobs.relay(_stream(spark, src, located.schema, 1), out, ckpt)
    jobs.relay(_stream(spark, src, located.schema, 1), out, ckpt)  # restart: nothing new
    _split_into_files(rest, src, 2)
    result = jobs.relay(_stream(spark, src, located.schema, 1), out, ckpt)
    assert _multiset(result.select(*located.columns)) == _multiset(sample)


def test_dedup_stream_emits_each_event_once(spark, located, tmp_path):
    src = str(tmp_path / "src")
    _split_into_files(located, src, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = jobs.dedup_by_key(_stream(spark, src, located.schema, 1), "event_id",
                               out, ckpt)
    again = jobs.dedup_by_key(_stream(spark, src, located.schema, 1), "event_id",
                              out, ckpt)
    assert result.count() == again.count() == located.select("event_id").distinct().count()
    assert result.groupBy("event_id").count().where("count > 1").count() == 0


def test_running_totals_equal_batch(spark, located, tmp_path):
    src = str(tmp_path / "src")
    _split_into_files(located, src, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = jobs.running_revenue_by_type(_stream(spark, src, located.schema, 1), out, ckpt)
    got = jobs.running_revenue_by_type(_stream(spark, src, located.schema, 1), out, ckpt)  # restart
    batch = located.groupBy("typeproduit").agg(F.count(F.lit(1)).alias("sales"), F.sum("prix").alias("revenue"))
    want = {r.typeproduit: (r.sales, r.revenue) for r in batch.collect()}
    have = {r.typeproduit: (r.sales, r.revenue) for r in got.collect()}
    assert have.keys() == want.keys()
    for key, (sales, revenue) in want.items():
        assert have[key][0] == sales
        assert have[key][1] == pytest.approx(revenue)


@pytest.fixture(scope="module")
def connector(spark, tables):
    return spark.read.parquet(f"{tables}/connector_messages.parquet")


def test_index_dead_letters_and_tombstones_cover_positions(spark, connector, tmp_path):
    src = str(tmp_path / "src")
    _split_into_files(connector, src, 3)
    index = jobs.index_documents(_stream(spark, src, connector.schema, 1), str(tmp_path / "i"),
                                 str(tmp_path / "d"), str(tmp_path / "ckpt"))
    jobs.index_documents(_stream(spark, src, connector.schema, 1), str(tmp_path / "i"), str(tmp_path / "d"),
                         str(tmp_path / "ckpt"))  # restart changes nothing
    index = jobs.index_table(spark, str(tmp_path / "i"), ["doc_id"])
    dead = jobs.dead_letter_table(spark, str(tmp_path / "d"))
    positions = D.distinct_positions(connector)
    tombstones = positions.where("value is null").count()
    assert index.count() + dead.count() + tombstones == positions.count()
    assert index.select("doc_id").distinct().count() == index.count()


def test_keyed_upsert_equals_batch_latest(spark, connector, tmp_path):
    src = str(tmp_path / "src")
    _split_into_files(connector, src, 3)
    current = jobs.keyed_upsert(_stream(spark, src, connector.schema, 1), str(tmp_path / "c"),
                                str(tmp_path / "d"), str(tmp_path / "ckpt"))
    keyed = D.distinct_positions(connector.where("key is not null"))
    batch = D.latest_per_key(keyed.where(D.message_kind(F.col("value")) != "bad"))
    assert _multiset(current) == _multiset(batch.select(*current.columns))


def test_table_stored_as_folder_streams(spark, located, tmp_path):
    from sillage.plans import streams
    folder = tmp_path / "tables"
    located.repartition(3).write.parquet(str(folder / "ventes_geo.parquet"))
    got = {r.typeproduit: r.sales for r in streams.running_revenue_by_type_stream(spark, str(folder)).collect()}
    want = {r.typeproduit: r["count"] for r in located.groupBy("typeproduit").count().collect()}
    assert got == want


def test_incremental_compaction_keeps_tombstones(spark, tmp_path):
    from sillage.streaming.runner import ChangeLog, Snapshots, compact
    schema = "key string, offset bigint, value string"
    log, snaps = ChangeLog(str(tmp_path / "log")), Snapshots(str(tmp_path / "snap"))
    log.write(spark.createDataFrame([("a", 1, '{"id": 1}'), ("b", 2, '{"id": 2}')], schema), 0)
    first = compact(spark, log, snaps, ["key"], "offset")
    assert sorted((r.key, r.offset) for r in first.collect()) == [("a", 1), ("b", 2)]
    # key a is deleted, then its old message is replayed; key c arrives
    log.write(spark.createDataFrame([("a", 5, None), ("c", 3, '{"id": 3}')], schema), 1)
    log.write(spark.createDataFrame([("a", 1, '{"id": 1}')], schema), 2)
    second = compact(spark, log, snaps, ["key"], "offset")
    assert sorted((r.key, r.offset, r.value) for r in second.collect()) == [
        ("a", 5, None), ("b", 2, '{"id": 2}'), ("c", 3, '{"id": 3}')]
    assert compact(spark, log, snaps, ["key"], "offset").count() == 3  # nothing new: same snapshot


def test_table_insert_resumes_without_repeats(spark, located, tmp_path):
    src = str(tmp_path / "src")
    sample = located.limit(2000)
    first, rest = sample.where("event_id % 3 <> 0"), sample.where("event_id % 3 = 0")
    _split_into_files(first, src, 2)
    args = ("located_insert_test", str(tmp_path / "table"), str(tmp_path / "refused"), str(tmp_path / "ckpt"))
    spark.sql("DROP TABLE IF EXISTS located_insert_test")
    jobs.insert_into_table(_stream(spark, src, located.schema, 1), *args)
    _split_into_files(rest, src, 1)
    table = jobs.insert_into_table(_stream(spark, src, located.schema, 1), *args)
    assert _multiset(table.select(*located.columns)) == _multiset(sample)


def test_topic_read_resumes_without_repeats(spark, tables, tmp_path):
    messages = spark.read.parquet(f"{tables}/trip_messages.parquet")
    src = str(tmp_path / "src")
    _split_into_files(messages.where("offset % 2 = 0"), src, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.read_positions(_stream(spark, src, messages.schema, 1), out, ckpt)
    _split_into_files(messages.where("offset % 2 = 1"), src, 2)
    result = jobs.read_positions(_stream(spark, src, messages.schema, 1), out, ckpt)
    want = messages.dropDuplicates(["topic", "partition", "offset"])
    assert _multiset(result.select(*messages.columns)) == _multiset(want)


def test_failed_batch_is_retried_not_skipped(spark, located, tmp_path):
    from sillage.streaming.runner import ChangeLog, run_until_caught_up
    src = str(tmp_path / "src")
    _split_into_files(located.limit(500), src, 1)
    log, marker = ChangeLog(str(tmp_path / "out")), tmp_path / "failed-once"

    def flaky(batch, batch_id):
        if not marker.exists():
            marker.write_text("x")
            raise RuntimeError("write failed on purpose for the test")
        log.write(batch, batch_id)

    run_until_caught_up(_stream(spark, src, located.schema).writeStream.foreachBatch(flaky), str(tmp_path / "ck"))
    assert log.read(spark).count() == 500
