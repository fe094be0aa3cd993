"""Reports that refresh, compare or plan: against SQL, brute force and their own laws."""
from random import Random

import pytest
from pyspark.sql import functions as F
from sillage.operators import documents as D
from sillage.operators.mart import refresh_revenue
from sillage.operators.telemetry import offset_gaps
from sillage.plans import documents, located, streams, telemetry
from sql_check import assert_same_rows, duck


@pytest.mark.parametrize("job, sql, table", [
    (telemetry.log_error_bursts, telemetry.LOG_ERROR_BURSTS_SQL, ["incident_logs"]),
    (telemetry.topic_offset_gaps, telemetry.TOPIC_OFFSET_GAPS_SQL, ["trip_messages", "connector_messages"]),
    (located.revenue_mart_refresh, located.REVENUE_MART_SQL, ["ventes_geo"]),
    (located.sales_map_tiles, located.SALES_MAP_TILES_SQL, ["ventes_geo"]),
    (documents.document_history, documents.DOCUMENT_HISTORY_SQL, ["connector_messages"]),
])
def test_reports_match_sql(spark, tables, job, sql, table):
    assert_same_rows(job(spark, tables), duck(sql, tables, table))


def test_gaps_do_not_depend_on_chunks(spark):
    rows = [("t", 0, o, None) for o in (3, 4, 9, 9, 10, 5_000_000_000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for chunk in (1, 4, 1 << 20):
        assert sorted((r.first_missing, r.last_missing) for r in offset_gaps(df, chunk).collect()) == [(5, 8), (11, 4_999_999_999)]


def test_sales_after_a_run_in_the_middle_of_a_week_count(spark, tmp_path):
    def sales(*rows):
        return spark.createDataFrame([(i, "tv", 10.0, "2024-03-04T08:00:00Z", at) for i, at in rows],
                                     "event_id long, typeproduit string, prix double, agent_timestamp string, at string").select(
            "*", F.to_timestamp("at").alias("ingested_at"))
    monday, wednesday = (1, "2024-03-04 09:00:00"), (2, "2024-03-06 09:00:00")
    assert [r.sales for r in refresh_revenue(sales(monday), str(tmp_path)).collect()] == [1]
    everything = sales(monday, (3, "2024-03-04 09:00:00"), wednesday, (1, "2024-03-06 10:00:00"))
    for _ in range(2):
        assert [(r.sales, r.revenue, r.updates) for r in refresh_revenue(everything, str(tmp_path)).collect()] == [(3, 30.0, 2)]


def test_refresh_goes_on_where_it_stopped(spark, tables, tmp_path):
    sales = spark.read.parquet(f"{tables}/ventes_geo.parquet")
    early = sales.where("ingested_at < '2024-03-11'")
    refresh_revenue(early, str(tmp_path))
    grown = sorted(map(str, refresh_revenue(sales, str(tmp_path)).select("sale_day", "typeproduit", "sales", "updates").collect()))
    again = refresh_revenue(sales, str(tmp_path))
    assert sorted(map(str, again.select("sale_day", "typeproduit", "sales", "updates").collect())) == grown
    assert again.agg(F.sum("sales")).first()[0] == sales.select("event_id").distinct().count()


def _squares(groups, led):
    load = {}
    for own in led:
        for b, n in own.items():
            load[b] = load.get(b, 0) + n
    return sum(n * n for n in load.values()), load


def test_stream_job_resumes_in_its_folder(spark, tables, tmp_path):
    first = streams.stream_relay(spark, tables, str(tmp_path)).count()
    assert streams.stream_relay(spark, tables, str(tmp_path)).count() == first


def test_sale_template_reads_both_producers(spark):
    # Messages made up for the test.
    values = ['{"location": "2.5, 47", "prix": 1.9999999999, "typeproduit": "jeux"}', '{"location": null, "price": 3, "typeProduit": "jeux"}',
              '{"location": "200, 47", "price": 3}', '{"agent_timestamp": 1700000000000000000}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    got = [(r.route, r.location and tuple(r.location), r.prix, r.typeproduit) for r in D.apply_index_template(df, "ventes").orderBy("offset").collect()]
    assert got == [("success", (2.5, 47.0), 1, "jeux"), ("success", None, 3, "jeux"), ("failure", None, None, None), ("failure", None, None, None)]


def test_document_history_does_not_depend_on_chunks(spark, odd_tables):
    messages = spark.read.parquet(f"{odd_tables}/connector_messages.parquet")
    want = duck(documents.DOCUMENT_HISTORY_SQL, odd_tables, ["connector_messages"])
    for chunk in (1, 7, 1 << 20):
        assert_same_rows(D.document_history(messages, chunk), want)


def test_positions_beyond_the_map_belong_to_its_outermost_tiles(spark):
    sales = spark.createDataFrame([(180.0, -90.0, 1.0), (-180.0, 90.0, None), (0.0, 0.0, 2.0)], "lon double, lat double, prix double")
    found = {(r.zoom, r.x, r.y): (r.sales, r.revenue) for r in located.loc.map_tiles(sales, 1).collect()}
    assert found == {(0, 0, 0): (3, 3.0), (1, 1, 1): (2, 3.0), (1, 0, 0): (1, None)}
