"""Places of rows in long ordered groups, found without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.llm.storage import saved


def group_key(value: Column) -> Column:
    """A value as text that is never null and sorts as the value's text does, null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: list[str], size: str | None = None) -> DataFrame:
    """Adds ``before``, the number of rows that precede a row in its group, and ``total``, that of the whole group.

    With ``size``, rows count by that column. ``group`` holds no nulls. Rows
    are sorted into many files, so one group may hold any share of them; the
    places of a file go on from those of the files before it.
    """
    found = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("at", F.monotonically_increasing_id()), "sorted").withColumn("part", F.shiftright("at", 33))
    own = F.sum(size) if size else F.count("*")
    files, whole = found.groupBy(group, "part").agg(own.alias("n"), F.min("at").alias("first")), Window.partitionBy(group)
    files = files.select(group, "part", "first", F.sum("n").over(whole).alias("total"),
                         (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("earlier"))
    if size:
        within = F.sum(size).over(Window.partitionBy(group, "part").orderBy("at")) - F.col(size)
        found = found.withColumn("within", within).join(files.drop("first"), [group, "part"])
    else:
        found = found.join(files, [group, "part"]).withColumn("within", F.col("at") - F.col("first")).drop("first")
    return found.withColumn("before", F.col("earlier") + F.col("within")).drop("at", "part", "earlier", "within")
