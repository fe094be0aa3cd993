"""Jobs whose result is their input (or a plain aggregate of it), against the same statement in SQL."""

import pytest

from sql_check import assert_same_rows, duck
from sillage.plans import located, sales, streams

CASES = [
    (sales.csv_export, sales.CSV_EXPORT_SQL, ["ventes"]),
    (sales.staged_parquet_roundtrip, sales.STAGED_PARQUET_ROUNDTRIP_SQL, ["personnes"]),
    (streams.stream_relay, streams.LOCATED_SALES_COPY_SQL, ["ventes_geo"]),
    (streams.located_sales_stream_insert, streams.LOCATED_SALES_COPY_SQL, ["ventes_geo"]),
    (located.located_sales_batch_load, streams.LOCATED_SALES_COPY_SQL, ["ventes_geo"]),
    (located.located_sales_bucket_export, streams.LOCATED_SALES_COPY_SQL, ["ventes_geo"]),
    (streams.located_sales_dedup_stream, streams.LOCATED_SALES_DEDUP_STREAM_SQL, ["ventes_geo"]),
    (streams.topic_source_scan, streams.TOPIC_SOURCE_SCAN_SQL, ["trip_messages"]),
    (streams.running_revenue_by_type_stream, streams.RUNNING_REVENUE_BY_TYPE_STREAM_SQL, ["ventes_geo"]),
]


@pytest.mark.parametrize("job,sql,names", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_matches_sql(spark, tables, job, sql, names):
    assert_same_rows(job(spark, tables), duck(sql, tables, names))
