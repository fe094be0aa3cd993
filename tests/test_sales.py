import pytest
from pyspark.sql import functions as F

from sql_check import assert_same_rows, duck
from sillage.operators import sales as ops
from sillage.plans import sales as plans

SQL_CHECKED = [
    ("revenue_by_product", plans.REVENUE_BY_PRODUCT_SQL),
    ("revenue_by_seller", plans.REVENUE_BY_SELLER_SQL),
    ("units_by_product", plans.UNITS_BY_PRODUCT_SQL),
    ("top_products_by_units", plans.TOP_PRODUCTS_BY_UNITS_SQL),
    ("first_sale_lines", plans.FIRST_SALE_LINES_SQL),
    ("sale_line_amount", plans.SALE_LINE_AMOUNT_SQL),
    ("sale_line_dedup", plans.SALE_LINE_DEDUP_SQL),
    ("sale_line_validation", plans.SALE_LINE_VALIDATION_SQL),
    ("daily_revenue_by_seller", plans.DAILY_REVENUE_BY_SELLER_SQL),
    ("seller_return_rate", plans.SELLER_RETURN_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED)
def test_matches_sql(spark, tables, name, sql):
    assert_same_rows(getattr(plans, name)(spark, tables), duck(sql, tables, ["ventes"]))


@pytest.mark.parametrize("name,sql", SQL_CHECKED)
def test_matches_sql_on_odd_rows(spark, odd_tables, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd_tables), duck(sql, odd_tables, ["ventes"]))


def _six_sales(spark):
    rows = [
        ("2022-01-01", "Ordinateur", 1000.0, 5, "Alice"),
        ("2022-01-01", "Imprimante", 200.0, 2, "Bob"),
        ("2022-01-02", "Ordinateur", 1000.0, 3, "Alice"),
        ("2022-01-02", "Écran", 300.0, 5, "Charlie"),
        ("2022-01-03", "Imprimante", 200.0, 1, "Bob"),
        ("2022-01-03", "Écran", 300.0, 2, "David"),
    ]
    return spark.createDataFrame(rows, "date string, produit string, prix double, quantite int, vendeur string")


def test_six_line_reports(spark):
    df = _six_sales(spark)
    assert {r.produit: r.revenue for r in ops.revenue_by_product(df).collect()} == {
        "Ordinateur": 8000.0, "Écran": 2100.0, "Imprimante": 600.0}
    assert {r.vendeur: r.revenue for r in ops.revenue_by_seller(df).collect()} == {
        "Alice": 8000.0, "Charlie": 1500.0, "Bob": 600.0, "David": 600.0}
    assert [tuple(r) for r in ops.top_products_by_units(df, 1).collect()] == [(1, "Ordinateur", 8)]


def test_sales_reports_equal_separate_reports(spark, tables):
    df = spark.read.parquet(f"{tables}/ventes.parquet")
    combined = {(r.report, r.label): r.value for r in ops.sales_reports(df).collect()}
    expected = {}
    for r in ops.revenue_by_product(df).collect():
        expected[("revenue_by_product", r.produit)] = r.revenue
    for r in ops.units_by_product(df).collect():
        expected[("units_by_product", r.produit)] = None if r.units is None else float(r.units)
    for r in ops.revenue_by_seller(df).collect():
        expected[("revenue_by_seller", r.vendeur)] = r.revenue
    assert combined.keys() == expected.keys()
    for key, value in expected.items():
        assert combined[key] == pytest.approx(value) if value is not None else combined[key] is None


def test_labels_are_exact_text(spark):
    df = spark.createDataFrame(
        [("Écran", 1.0, 1), ("Écran ", 1.0, 1), ("écran", 1.0, 1), (None, 2.0, 3), (None, None, 3)],
        "produit string, prix double, quantite int")
    got = {r.produit: r.revenue for r in ops.revenue_by_product(df).collect()}
    assert got == {"Écran": 1.0, "Écran ": 1.0, "écran": 1.0, None: 6.0}


def test_validation_rules_in_order(spark):
    rows = [
        (1, "2024-03-01", "p", 1.0, 2, "s"),
        (2, "2024-03-01", " \t", 1.0, 2, "s"),
        (3, "2024-03-01", "p", 1.0, 2, " "),
        (4, "2024-03-01", "p", -1.0, 2, "s"),
        (5, "2024-03-01", "p", 1.0, 0, "s"),
        (6, "2024-02-30", "p", 1.0, 2, "s"),
        (7, "05/03/2024", "p", 1.0, -2, "s"),
        (8, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, date string, produit string, prix double, "
                                     "quantite int, vendeur string")
    got = {r.line_id: (r.status, r.reason, r.sale_date) for r in ops.validate_lines(df).collect()}
    import datetime as dt
    assert got[1] == ("ok", None, dt.date(2024, 3, 1))
    assert got[2][1] == "produit"
    assert got[3][1] == "vendeur"
    assert got[4][1] == "prix"
    assert got[5][1] == "quantite"
    assert got[6][1] == "date"
    assert got[7] == ("ok", None, dt.date(2024, 3, 5))
    assert got[8][1] == "produit"


def test_people_etl_keeps_older_than_25(spark, tmp_path):
    people = spark.createDataFrame([(1, "A", 25, "x"), (2, "B", 26, None), (3, "C", None, "y"), (2, "B", 26, None)],
                                   "person_id bigint, nom string, age int, ville string")
    folder = str(tmp_path / "people")
    people.write.options(header="true").csv(folder)
    out = plans.people_staged_etl_from_csv(spark, folder)
    assert sorted(map(tuple, out.collect())) == [(2, "B", 26, None), (2, "B", 26, None)]


def test_dedup_keeps_one_row_per_line(spark, tables):
    df = spark.read.parquet(f"{tables}/ventes.parquet")
    out = ops.dedup_lines(df)
    assert out.count() == df.select("line_id").distinct().count()
    assert out.groupBy("line_id").count().where(F.col("count") > 1).count() == 0
