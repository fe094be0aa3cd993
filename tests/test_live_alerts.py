"""Lag alerts while polls stream in, against their statement in SQL, whole and in many small batches."""

import pytest
from pyspark.sql import functions as F
from sql_check import assert_same_rows, duck

from sillage.plans import telemetry as plans
from sillage.sources.tables import stream_table
from sillage.streaming.jobs import watch_lag


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_their_statement(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = plans.live_lag_alerts(spark, folder)
    want = duck(plans.LIVE_LAG_ALERTS_SQL, folder, ["offset_polls"])[got.columns]
    assert scale == "odd" or len(want)
    assert_same_rows(got, want)


def test_batches_that_split_polls_raise_each_alert_once(spark, tmp_path):
    # 40 polls of invented offsets: g1 lags from poll 5 to 20, g2 from poll 30 on and is never polled again.
    rows = []
    for poll in range(40):
        rows.append((poll * 10.0, None, "end", 5000))
        rows.append((poll * 10 + 0.5, "g1", "committed", 100 if 5 <= poll < 20 else 4900))
        if poll <= 30:
            rows.append((poll * 10 + 0.7, "g2", "committed", 10 if poll == 30 else 5000))
    polls = spark.createDataFrame(rows, "at double, group_id string, kind string, offset long").select(
        F.timestamp_micros((F.col("at") * 1e6).cast("long")).alias("ts"), "group_id", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "kind", "offset", "at")
    table, state = f"{tmp_path}/offset_polls.parquet", f"{tmp_path}/state"
    found = None
    for start in range(0, 400, 95):  # borders fall inside polls as well as between them
        part = polls.where((F.col("at") >= start + 0.6) & (F.col("at") < start + 95.6) | (F.col("at") == 0) & F.lit(start == 0))
        part.drop("at").coalesce(1).write.mode("append").parquet(table)
        found = watch_lag(stream_table(spark, str(tmp_path), "offset_polls"), state, f"{tmp_path}/checkpoint")
    seconds = [F.unix_seconds(c).alias(c) for c in ("started_at", "raised_at", "ended_at")]
    assert sorted(map(tuple, found.select("group_id", *seconds, "max_lag").collect())) == [
        ("g1", 50, 110, 200, 4900), ("g2", 300, 360, None, 4990)]
    sent = spark.read.parquet(f"{state}/alerts").where("is_new").groupBy("group_id").count()
    assert sorted(map(tuple, sent.collect())) == [("g1", 1), ("g2", 1)]
