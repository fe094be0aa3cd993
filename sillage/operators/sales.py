"""Sale-line reports, cleaning and validation.

Sale lines carry ``line_id, date, produit, prix, quantite, vendeur``. Labels
(product, seller) are grouped as exact text: case, accents and trailing
spaces make different labels, and a null label is its own group. Every report
is one hash aggregation with map-side partial aggregation, so a seller or
product holding a large share of the lines is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.functions.text import is_null_or_blank

def line_amount(df: DataFrame, price: str = "prix", qty: str = "quantite",
                name: str = "montant") -> DataFrame:
    """Adds price x quantity as DOUBLE; null when either is null."""
    return df.withColumn(name, (F.col(price) * F.col(qty)).cast("double"))


def _amount(price: str = "prix", qty: str = "quantite") -> Column:
    return (F.col(price) * F.col(qty)).cast("double")


def revenue_by(df: DataFrame, label: str) -> DataFrame:
    """Sum of price x quantity per label; null when no line has both."""
    return df.groupBy(label).agg(F.sum(_amount()).alias("revenue"))


def revenue_by_product(df: DataFrame) -> DataFrame:
    """Revenue per product (exact text; null products form their own group)."""
    return revenue_by(df, "produit")


def revenue_by_seller(df: DataFrame) -> DataFrame:
    """Revenue per seller (exact text; null sellers form their own group)."""
    return revenue_by(df, "vendeur")


def units_by_product(df: DataFrame) -> DataFrame:
    """Sum of units per product as BIGINT; null when every quantity is null."""
    return df.groupBy("produit").agg(F.sum("quantite").cast("bigint").alias("units"))


def top_products_by_units(df: DataFrame, k: int = 1) -> DataFrame:
    """The k best products by units, ties broken by name (code point order)."""
    units = units_by_product(df.where(F.col("produit").isNotNull())).where(F.col("units").isNotNull())
    top = units.orderBy(F.col("units").desc(), F.col("produit").asc()).limit(k)
    # The window only numbers the k rows that survive the limit.
    order = Window.orderBy(F.col("units").desc(), F.col("produit").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "produit", "units")


def first_lines(df: DataFrame, n: int = 5, key: str = "line_id") -> DataFrame:
    """The first n rows by ``key`` with their 1-based position as row_num."""
    top = df.orderBy(F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("row_num"), *df.columns)


def sales_reports(df: DataFrame) -> DataFrame:
    """Revenue per product, units per product and revenue per seller from one scan.

    One aggregation over grouping sets (product) and (seller): Spark expands
    each line into its two groups before the partial aggregation, so the lines
    are read and shuffled once for all three reports.
    """
    grouped = (
        df.groupingSets([["produit"], ["vendeur"]], "produit", "vendeur")
        .agg(F.sum(_amount()).alias("revenue"), F.sum("quantite").cast("double").alias("units"),
             F.grouping_id().alias("gid"))
    )
    by_product = F.col("gid") == 1  # vendeur aggregated away
    rows = F.when(
        by_product,
        F.array(
            F.struct(F.lit("revenue_by_product").alias("report"), F.col("produit").alias("label"),
                     F.col("revenue").alias("value")),
            F.struct(F.lit("units_by_product").alias("report"), F.col("produit").alias("label"),
                     F.col("units").alias("value")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit("revenue_by_seller").alias("report"), F.col("vendeur").alias("label"),
                         F.col("revenue").alias("value")))
    )
    return grouped.select(F.inline(rows))


def dedup_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per source line: rows sharing ``key`` are copies of one line."""
    return df.dropDuplicates([key])


_DATE_ISO = r"^\d{4}-\d{2}-\d{2}$"
_DATE_FR = r"^\d{2}/\d{2}/\d{4}$"


def sale_date(text: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd or dd/MM/yyyy, else null."""
    return (
        F.when(text.rlike(_DATE_ISO), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(_DATE_FR), F.try_to_date(text, "dd/MM/yyyy"))
    )


def validate_lines(df: DataFrame) -> DataFrame:
    """Adds status, reason (first rule broken) and sale_date to each line.

    Rules in order: produit and vendeur present and not blank; prix present and
    not negative; quantite present and not 0 (negative quantities are returns);
    date a valid calendar date.
    """
    parsed = sale_date(F.col("date"))
    reason = (
        F.when(is_null_or_blank(F.col("produit")), "produit")
        .when(is_null_or_blank(F.col("vendeur")), "vendeur")
        .when(F.col("prix").isNull() | (F.col("prix") < 0), "prix")
        .when(F.col("quantite").isNull() | (F.col("quantite") == 0), "quantite")
        .when(parsed.isNull(), "date")
    )
    out = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.withColumn("status", F.when(ok, "ok").otherwise("quarantine")).withColumn(
        "sale_date", F.when(ok, parsed)
    )


def daily_revenue_by_seller(validated: DataFrame) -> DataFrame:
    """Lines and revenue per sale day and seller over validated (status ok) lines."""
    ok = validated.where(F.col("status") == "ok")
    return ok.groupBy("sale_date", "vendeur").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_amount()).alias("revenue")
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Units sold and returned per seller; returns are lines with a negative quantity.

    return_rate = units returned / units sold, null when nothing was sold.
    """
    q = F.col("quantite")
    per = lines.groupBy("vendeur").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
        F.count_if(q < 0).alias("return_lines"),
    )
    rate = F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
    return per.withColumn("return_rate", rate.cast("double"))
