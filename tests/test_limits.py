"""Values at and beyond the limits of the readers: nothing is lost, and no single value stops a job."""

import pytest
from pyspark.sql import functions as F

from sillage.functions import geo
from sillage.functions import json as J
from sillage.functions.text import decimal_comma_number
from sillage.plans import records
from sillage.plans import sales as sales_plans
from sillage.sinks.files import csv_sink, file_per_row
from sillage.streaming import jobs


def _each(spark, values, column, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", column(F.col("v")).alias("out")).orderBy("i").collect()]


def test_text_after_a_json_value_is_refused(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},2]', '{"a":1},"end"]', "", None]
    got = _each(spark, texts, lambda v: J.parse_object(v).isNotNull())
    assert got == [True, True] + [False] * 7


def test_only_plain_numbers_are_read(spark):
    texts = ["200,5", "-1.5e3", "2.5d", "NaN", "Infinity", "1f", "", None]
    assert _each(spark, texts, decimal_comma_number) == [200.5, -1500.0] + [None] * 6
    assert _each(spark, ["2.5d, 1", "2.5, 1"], lambda v: geo.location_parts(v)[0]) == [None, 2.5]


def test_small_and_huge_fares(spark):
    got = _each(spark, [0.0000054, 2.0, 1e13, 1e300], lambda v: geo.trip_fare(v, F.lit("944.494").cast("decimal(12,3)")), "double")
    assert [float(x) if x is not None else None for x in got] == [0.01, 1888.99, 9444940000000000.0, None]


def test_text_comes_back_from_csv_as_it_was(spark, tmp_path):
    rows = [(1, "2024-03-01", "two\nlines, \"quoted\"", 1.5, 1, "007"), (2, None, "", None, None, " 1e3 ")]
    sales = spark.createDataFrame(rows, "line_id long, date string, produit string, prix double, quantite int, vendeur string")
    sales.write.parquet(str(tmp_path / "ventes.parquet"))
    assert sorted(map(tuple, sales_plans.csv_export(spark, str(tmp_path)).collect())) == rows
    csv_sink(sales.where("line_id = 2").union(sales.where("line_id = 1").withColumn("produit", F.lit("0"))), str(tmp_path / "csv"))
    assert sorted(r.vendeur for r in sales_plans.bind_sale_schema(spark, str(tmp_path / "csv")).collect()) == [" 1e3 ", "007"]


def test_each_local_order_is_a_file_of_its_own(spark, tmp_path, monkeypatch):
    bodies = ['{"destination": "local", "nom": "%s"}' % n for n in "abc"] + ['{"destination": "x"}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "record_id long, body string")
    rows = rows.withColumn("received_at", F.lit("2024-03-01").cast("timestamp")).withColumn("patternprocess", F.lit("")).withColumn(
        "fields", F.lit("nom"))
    rows.coalesce(1).write.parquet(str(tmp_path / "flow_records.parquet"))
    monkeypatch.setattr(records, "run_dir", lambda _, job: str(tmp_path / "work"))
    records.order_routing(spark, str(tmp_path))
    files = list((tmp_path / "work").glob("**/local/file_name=*/*.txt"))
    assert sorted(f.read_text() for f in files) == [b + "\n" for b in bodies[:3]]


def test_a_file_per_row_is_written_in_place(spark, tmp_path):
    rows = spark.createDataFrame([(f"f{i % 2}", str(i)) for i in range(5)], "name string, body string").coalesce(1)
    for _ in range(2):  # a task that runs again replaces its files
        file_per_row(rows, str(tmp_path / "out"), "name", "body")
    files = [f for f in (tmp_path / "out").rglob("*") if f.is_file()]
    assert sorted((f.parent.name, f.read_text()) for f in files) == sorted((f"name=f{i % 2}", f"{i}\n") for i in range(5))


def test_each_task_makes_its_files_in_a_folder_of_its_own(spark, tmp_path):
    file_per_row(spark.range(8, numPartitions=4).selectExpr("'f' AS name", "CAST(id AS STRING) AS body"), str(tmp_path), "name", "body")
    assert len(list((tmp_path / "name=f").iterdir())) >= 8
    own = list((tmp_path / "_making").iterdir())
    assert len(own) == 4 and not [f for folder in own for f in folder.iterdir() if f.suffix != ".crc"]


def test_an_event_delivered_late_for_the_first_time_is_kept(spark, tmp_path):
    source, schema = str(tmp_path / "in"), "event_id long, ingested_at timestamp"
    for batch in ([(1, "2024-03-01 20:00:00")], [(2, "2024-03-01 03:00:00"), (1, "2024-03-01 20:00:00")]):
        rows = spark.createDataFrame(batch, "event_id long, at string").select("event_id", F.to_timestamp("at").alias("ingested_at"))
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        out = jobs.dedup_by_key(stream, "event_id", str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(r.event_id for r in out.collect()) == [1, 2]
