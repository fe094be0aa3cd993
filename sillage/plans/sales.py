"""Sale-line jobs over the ``ventes`` table (and the CSV files it comes from).

Each job takes the folder holding the tables; jobs that write take their
output folders from :func:`sillage.session.run_dir`. The ``*_SQL`` constants
state the same results in plain SQL over the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from sillage.operators import sales as ops
from sillage.session import prepare, run_dir
from sillage.sinks.files import csv_sink, parquet_sink, write_by_outcome
from sillage.sources.files import CSV_READ_OPTIONS, bind_schema, csv_scan, parquet_scan
from sillage.sources.tables import read_table

# Declared sale-line schema of the CSV files.
SALE_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("date", StringType()),
    StructField("produit", StringType()),
    StructField("prix", DoubleType()),
    StructField("quantite", IntegerType()),
    StructField("vendeur", StringType()),
])

# Declared schema of a sale as the reports bind it (no line id).
SALE_SCHEMA = StructType(SALE_LINE_SCHEMA.fields[1:])

# Blank text in SQL: Unicode white space and U+001C..U+001F only.
SQL_BLANK = r"'^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'"


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue (price x quantity) per product, exact product text."""
    return ops.revenue_by_product(read_table(spark, tables_dir, "ventes"))


REVENUE_BY_PRODUCT_SQL = "SELECT produit, SUM(prix * quantite) AS revenue FROM ventes GROUP BY produit"


def revenue_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue (price x quantity) per seller, exact seller text."""
    return ops.revenue_by_seller(read_table(spark, tables_dir, "ventes"))


REVENUE_BY_SELLER_SQL = "SELECT vendeur, SUM(prix * quantite) AS revenue FROM ventes GROUP BY vendeur"


def units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product."""
    return ops.units_by_product(read_table(spark, tables_dir, "ventes"))


UNITS_BY_PRODUCT_SQL = (
    "SELECT produit, CAST(SUM(quantite) AS BIGINT) AS units FROM ventes GROUP BY produit"
)


def top_products_by_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by units, best first."""
    return ops.top_products_by_units(read_table(spark, tables_dir, "ventes"), k)


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, produit) AS INTEGER) AS rank, produit, units
FROM (SELECT produit, CAST(SUM(quantite) AS BIGINT) AS units FROM ventes
      WHERE produit IS NOT NULL GROUP BY produit HAVING SUM(quantite) IS NOT NULL) t
QUALIFY rank <= 10
"""


def first_sale_lines(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Preview: the first n sale lines by line id, numbered from 1."""
    return ops.first_lines(read_table(spark, tables_dir, "ventes"), n)


FIRST_SALE_LINES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_id) AS INTEGER) AS row_num,
       line_id, date, produit, prix, quantite, vendeur
FROM ventes QUALIFY row_num <= 5
"""


def sale_line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line with its amount, price x quantity."""
    df = read_table(spark, tables_dir, "ventes")
    return ops.line_amount(df).select("line_id", "produit", "vendeur", "prix", "quantite", "montant")


SALE_LINE_AMOUNT_SQL = """
SELECT line_id, produit, vendeur, prix, quantite, CAST(prix * quantite AS DOUBLE) AS montant FROM ventes
"""


def sale_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source line: re-delivered copies removed."""
    return ops.dedup_lines(read_table(spark, tables_dir, "ventes"))


SALE_LINE_DEDUP_SQL = "SELECT DISTINCT line_id, date, produit, prix, quantite, vendeur FROM ventes"


def sale_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates sale lines, typing dates; failing lines go to quarantine with the first rule broken.

    The validated lines are written once, split by status: ``status=ok`` is the
    clean table, ``status=quarantine`` keeps the failing lines with their reason.
    """
    validated = ops.validate_lines(read_table(spark, tables_dir, "ventes"))
    written = write_by_outcome(validated, run_dir(spark, "sale_line_validation"), "status")
    return written.select("line_id", "status", "reason", "sale_date")


SALE_LINE_VALIDATION_SQL = f"""
SELECT line_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantine' END AS status, reason,
       CASE WHEN reason IS NULL THEN d END AS sale_date
FROM (
  SELECT line_id, d,
    CASE WHEN produit IS NULL OR regexp_matches(produit, {SQL_BLANK}) THEN 'produit'
         WHEN vendeur IS NULL OR regexp_matches(vendeur, {SQL_BLANK}) THEN 'vendeur'
         WHEN prix IS NULL OR prix < 0 THEN 'prix'
         WHEN quantite IS NULL OR quantite = 0 THEN 'quantite'
         WHEN d IS NULL THEN 'date' END AS reason
  FROM (SELECT *, CASE
          WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
          WHEN regexp_full_match(date, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
        END AS d FROM ventes) v
) t
"""


def daily_revenue_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per sale day and seller, over deduplicated lines that pass validation."""
    lines = ops.dedup_lines(read_table(spark, tables_dir, "ventes"))
    return ops.daily_revenue_by_seller(ops.validate_lines(lines))


DAILY_REVENUE_BY_SELLER_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM ventes),
typed AS (
  SELECT *, CASE
      WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(date, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
    END AS sale_date
  FROM lines
)
SELECT sale_date, vendeur, COUNT(*) AS lines, SUM(prix * quantite) AS revenue
FROM typed
WHERE produit IS NOT NULL AND NOT regexp_matches(produit, {SQL_BLANK})
  AND vendeur IS NOT NULL AND NOT regexp_matches(vendeur, {SQL_BLANK})
  AND prix >= 0 AND quantite <> 0 AND sale_date IS NOT NULL
GROUP BY sale_date, vendeur
"""


CSV_EXPORT_SQL = "SELECT line_id, date, produit, prix, quantite, vendeur FROM ventes"


def seller_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per seller over deduplicated sale lines, with the return rate."""
    return ops.return_rates(ops.dedup_lines(read_table(spark, tables_dir, "ventes")))


SELLER_RETURN_RATE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM ventes),
per AS (
  SELECT vendeur, COUNT(*) AS lines,
         CAST(coalesce(SUM(quantite) FILTER (WHERE quantite > 0), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(-SUM(quantite) FILTER (WHERE quantite < 0), 0) AS BIGINT) AS units_returned,
         COUNT(*) FILTER (WHERE quantite < 0) AS return_lines
  FROM lines GROUP BY vendeur
)
SELECT *, CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate FROM per
"""


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the sale lines as CSV with a header, overwriting the target; returns the read-back rows."""
    folder = run_dir(spark, "csv_export")
    df = read_table(spark, tables_dir, "ventes")
    csv_sink(df, folder)
    return csv_scan(spark, folder, schema=df.schema, line_breaks=True)


def sales_reports_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Three sale reports (revenue and units per product, revenue per seller) from one CSV read.

    The files are read with their header as text and bound to the declared
    sale-line types; a missing declared column fails before any data is read.
    """
    prepare(spark)
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    lines = bind_schema(raw, SALE_LINE_SCHEMA)
    return ops.sales_reports(lines)


def bind_sale_schema(spark: SparkSession, path: str) -> DataFrame:
    """Reads sale CSV files as text, so that no value changes on the way, and binds them to the declared sale schema."""
    prepare(spark)
    return bind_schema(spark.read.options(**CSV_READ_OPTIONS).csv(path), SALE_SCHEMA)


def scan_sale_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads sale CSV files with a header and inferred types (line ids as BIGINT)."""
    return csv_scan(spark, path, long_columns=("line_id",))


PEOPLE_SCHEMA = StructType([
    StructField("person_id", LongType()),
    StructField("nom", StringType()),
    StructField("age", IntegerType()),
    StructField("ville", StringType()),
])


def staged_etl(spark: SparkSession, csv_path: str, schema: StructType, condition, folder: str) -> DataFrame:
    """CSV to a staged Parquet table, filtered into a second staged table, exported as CSV.

    Each step reads the previous step's written table, as separately
    scheduled steps would; every write overwrites, so a rerun leaves the same
    output. Returns the exported CSV read back with ``schema``.
    """
    prepare(spark)
    staged = parquet_sink(csv_scan(spark, csv_path, schema=schema), f"{folder}/staged")
    filtered = parquet_sink(parquet_scan(spark, staged).where(condition), f"{folder}/filtered")
    exported = csv_sink(parquet_scan(spark, filtered), f"{folder}/export")
    return csv_scan(spark, exported, schema=schema)


def people_staged_etl_from_csv(spark: SparkSession, path: str, min_age: int = 25) -> DataFrame:
    """Stages people CSV, keeps people older than ``min_age`` (null ages drop out), exports CSV."""
    return staged_etl(spark, path, PEOPLE_SCHEMA, F.col("age") > min_age, run_dir(spark, "people_staged_etl"))


STAGED_PARQUET_ROUNDTRIP_SQL = "SELECT person_id, nom, age, ville FROM personnes"


def staged_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrites a staged Parquet table with the people rows and reads it back in a later step."""
    folder = run_dir(spark, "staged_parquet_roundtrip")
    people = read_table(spark, tables_dir, "personnes")
    parquet_sink(people, folder)
    return parquet_scan(spark, folder)
