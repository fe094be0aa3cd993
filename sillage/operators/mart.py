"""A table of revenue per sale day and product type, kept up to date by a named weekly job.

The job's folder holds, per run, the sales that the run added and the whole
table as it stood after it. A run counts once its table is written, so one
that is repeated after a failure replaces its own output and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.operators.located import with_event_time
from sillage.streaming.runner import ChangeLog

TABLE = "sale_day date, typeproduit string, sales bigint, revenue double, updates bigint"

# Weeks are numbered from Monday, 29 December 1969.
WEEK = "cast(floor((unix_date(to_date(ingested_at)) + 3) / 7) as int)"


def refresh_revenue(sales: DataFrame, folder: str) -> DataFrame:
    """Runs the job kept in ``folder`` for every week with sales that arrived since its last run; returns the table.

    A run takes the sales of its week that were not counted before, and adds
    them to the day they were made on, however long ago. The job goes on from
    the arrival time it last counted, in whatever part of a week that was.
    """
    spark = sales.sparkSession
    counted, table = ChangeLog(f"{folder}/sales"), ChangeLog(f"{folder}/revenue")
    done, arrived = table.last_batch(spark), sales
    if done >= 0:
        last = spark.read.parquet(f"{counted.folder}/batch_id={done}").agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        arrived = sales.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(last)))
    for week in sorted(r.week for r in arrived.select(F.expr(WEEK).alias("week")).distinct().collect()):
        start, end = (F.timestamp_seconds(F.lit((7 * w - 3) * 86_400)) for w in (week, week + 1))
        new = arrived.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)).dropDuplicates(["event_id"])
        if done >= 0:
            known = counted.read(spark).where(F.col("batch_id") <= done).select("event_id")
            new = new.join(known, "event_id", "left_anti")
        counted.write(with_event_time(new).select("event_id", F.to_date("event_time").alias("sale_day"), "typeproduit", "prix",
                                                  "ingested_at"), done + 1)
        taken = spark.read.parquet(f"{counted.folder}/batch_id={done + 1}")
        if taken.isEmpty():
            continue
        added = taken.groupBy("sale_day", "typeproduit").agg(
            F.count("*").alias("sales"), F.sum("prix").alias("revenue"), F.lit(1).cast("long").alias("updates"))
        if done >= 0:
            added = added.unionByName(spark.read.schema(TABLE).parquet(f"{table.folder}/batch_id={done}"))
        done += 1
        table.write(added.groupBy("sale_day", "typeproduit").agg(
            F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"), F.sum("updates").alias("updates")), done)
    if done < 0:
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).parquet(f"{table.folder}/batch_id={done}")
