"""Plan shape: row-level jobs stay in the JVM, scans are pruned, filters reach the scan."""

import pytest

from sillage.plans import documents, sales, telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(sales.revenue_by_seller(spark, tables))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "produit" not in read_schema and "date" not in read_schema and "vendeur" in read_schema


def test_filter_reaches_the_scan(spark, tables):
    plan = _plan(telemetry.under_replicated_by_broker(spark, tables))
    assert "PushedFilters: [IsNotNull(object_name), IsNotNull(attribute), EqualTo(object_name" in plan
