"""Sources and sinks: topics, named tables, whole documents, declared-table appends, stamped exports."""

import gzip
import json
import re

import pytest
from pyspark.sql import functions as F

from sillage.sinks.files import write_by_outcome
from sillage.sinks.tables import TableLoads
from sillage.sinks.topics import as_messages, json_value, publish, publish_stream
from sillage.sources.tables import table_scan
from sillage.sources.topics import read_topic, stream_topic
from sillage.streaming.runner import run_until_caught_up


def _sales(spark):
    rows = [(1, "2.3, 48.8", 10.5, "audio", None), (2, None, None, "é", "2024-03-01T10:00:00Z")]
    return spark.createDataFrame(rows, "event_id bigint, location string, prix double, typeproduit string, "
                                       "agent_timestamp string")


def test_topic_publish_batch_and_stream(spark, tmp_path):
    options = {"path": str(tmp_path / "topics")}
    sales = _sales(spark)
    value = json_value("location", "prix", "typeproduit", "agent_timestamp")
    publish(as_messages(sales, "ventes", value), options)
    batch = read_topic(spark, "ventes", options).collect()
    assert len(batch) == 2 and all(r.key is None for r in batch)
    assert {json.loads(r.value)["prix"] for r in batch} == {10.5, None}

    source = stream_topic(spark, "ventes", options)
    out = {"path": str(tmp_path / "copy")}
    copied = as_messages(source, "copie", F.col("value"))
    run_until_caught_up(publish_stream(copied, out, str(tmp_path / "ck")), str(tmp_path / "ck"))
    assert sorted(r.value for r in read_topic(spark, "copie", out).collect()) == sorted(r.value for r in batch)


SALES_DDL = "event_id BIGINT, location STRING, prix DOUBLE, typeproduit STRING, agent_timestamp STRING"


@pytest.mark.parametrize("partitioned", ["", "PARTITIONED BY (typeproduit)"])
def test_loads_enter_an_existing_table_once(spark, tmp_path, partitioned):
    spark.sql("DROP TABLE IF EXISTS loaded_sales_test")
    spark.sql(f"CREATE TABLE loaded_sales_test ({SALES_DDL}) USING parquet {partitioned} LOCATION '{tmp_path / 't'}'")
    _sales(spark).select(*spark.table("loaded_sales_test").columns).write.insertInto("loaded_sales_test")
    loads = TableLoads(spark, "loaded_sales_test", SALES_DDL, str(tmp_path / "other"))
    loads.append(_sales(spark), "a")
    loads.append(_sales(spark), "a")
    loads.append(_sales(spark).limit(1), "b")
    loads.append(_sales(spark).limit(0), "c")
    assert table_scan(spark, "loaded_sales_test").count() == 5
    assert [loads.read(name).count() for name in "abcd"] == [2, 1, 0, 0]
    assert sorted(r.event_id for r in loads.read("a").collect()) == sorted(r.event_id for r in _sales(spark).collect())


def test_a_load_that_stopped_halfway_is_finished(spark, tmp_path, monkeypatch):
    spark.sql("DROP TABLE IF EXISTS halted_sales_test")
    loads = TableLoads(spark, "halted_sales_test", SALES_DDL, str(tmp_path / "t"))
    path, moved = loads._path, []

    def stops(text):
        if "/_loads/" not in text and text.endswith(".parquet"):
            moved.append(text)
            if len(moved) == 2:
                raise ConnectionError("the job dies while its files enter the table")
        return path(text)
    monkeypatch.setattr(loads, "_path", stops)
    with pytest.raises(ConnectionError):
        loads.append(_sales(spark).repartition(2), "a")
    monkeypatch.undo()
    loads.append(_sales(spark).repartition(2), "a")
    assert table_scan(spark, "halted_sales_test").count() == 2


def test_write_by_outcome_splits_once(spark, tmp_path):
    df = spark.range(10).withColumn("route", F.when(F.col("id") % 3 == 0, "failure").otherwise("success"))
    written = write_by_outcome(df, str(tmp_path / "out"), "route")
    assert {r.route: r["count"] for r in written.groupBy("route").count().collect()} == {"failure": 4, "success": 6}
    assert spark.read.parquet(str(tmp_path / "out" / "route=failure")).count() == 4
