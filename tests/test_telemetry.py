import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_check import assert_same_rows, duck
from sillage.operators import telemetry as tm
from sillage.plans import telemetry as plans

SQL_CHECKED = [
    ("topic_message_rates", plans.TOPIC_MESSAGE_RATES_SQL, ["metric_samples"]),
    ("under_replicated_by_broker", plans.UNDER_REPLICATED_BY_BROKER_SQL, ["metric_samples"]),
    ("consumer_lag", plans.CONSUMER_LAG_SQL, ["offset_polls"]),
    ("lag_alerts", plans.LAG_ALERTS_SQL, ["offset_polls"]),
    ("stalled_consumer_episodes", plans.STALLED_CONSUMER_EPISODES_SQL, ["offset_polls"]),
    ("replica_membership", plans.REPLICA_MEMBERSHIP_SQL, ["partition_assignments"]),
    ("broker_log_search", plans.BROKER_LOG_SEARCH_SQL, ["broker_logs"]),
    ("leader_skew", plans.LEADER_SKEW_SQL, ["partition_assignments"]),
    ("top_error_loggers", plans.TOP_ERROR_LOGGERS_SQL, ["broker_logs"]),
]


@pytest.mark.parametrize("name,sql,names", SQL_CHECKED)
def test_matches_sql(spark, tables, name, sql, names):
    assert_same_rows(getattr(plans, name)(spark, tables), duck(sql, tables, names))


@pytest.mark.parametrize("name,sql,names", SQL_CHECKED)
def test_matches_sql_on_odd_rows(spark, odd_tables, name, sql, names):
    assert_same_rows(getattr(plans, name)(spark, odd_tables), duck(sql, odd_tables, names))


def test_object_patterns(spark):
    names = ["kafka.server:type=app-info,id=1", "kafka.server:type=Foo", "kafka.server:type=Foo,name=Bar",
             "kafka.admin.client:type=x,client-id=y", "kafka.network:type=kafka-metrics-count,a=b"]
    df = spark.createDataFrame([(n,) for n in names], "object_name string")
    got = [r.hit for r in df.select(tm.object_pattern("kafka.server:type=*", F.col("object_name")).alias("hit"))
           .collect()]
    assert got == [False, True, False, False, False]
    got = [r.hit for r in df.select(tm.object_pattern("kafka.*:type=kafka-metrics-count,*",
                                                      F.col("object_name")).alias("hit")).collect()]
    assert got == [False, False, False, False, True]


def test_relabel_first_rule_wins(spark):
    rows = [("kafka.log:type=Log,name=Size,topic=t1,partition=0", "Value"),
            ("kafka.network:type=RequestMetrics,name=TotalTimeMs,request=Produce", "99thPercentile"),
            ("kafka.server:type=ReplicaManager,name=UnderReplicatedPartitions", "Value"),
            ("kafka.unknown:weird=1", "Value")]
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1), 1, n, a, 1.0) for n, a in rows],
                               "ts timestamp, broker_id int, object_name string, attribute string, value double")
    got = tm.relabel_metrics(df).collect()
    assert (got[0].metric, got[0].type, got[0].labels) == ("kafka_log_log_size", "GAUGE",
                                                           {"topic": "t1", "partition": "0"})
    assert (got[1].metric, got[1].labels) == ("kafka_network_requestmetrics_totaltimems",
                                              {"request": "Produce", "quantile": "0.99"})
    assert got[2].metric == "kafka_server_replicamanager_underreplicatedpartitions"
    assert got[3].metric is None


def test_relabel_keeps_every_label(spark):
    name = "kafka.network:type=RequestMetrics,name=RequestsPerSec,request=Fetch,version=13,listener=A-1"
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1), 1, name, "Count", 1.0)],
                               "ts timestamp, broker_id int, object_name string, attribute string, value double")
    got = tm.relabel_metrics(df).first()
    assert (got.metric, got.type) == ("kafka_network_requestmetrics_requestspersec_total", "COUNTER")
    assert got.labels == {"request": "Fetch", "version": "13", "listener": "A-1"}


def test_filter_keeps_listed_types_only(spark):
    names = ["kafka.log:type=Log,name=Size,topic=t", "kafka.server:type=app-info,id=1", "kafka.log:type=Cleaner,name=x",
             "kafka.log:type=Log,name=Size,group=test-1", "odd"]
    df = spark.createDataFrame([(n,) for n in names], "object_name string")
    assert [r.object_name for r in tm.filter_metrics(df).collect()] == names[:1]


def _polls(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, group_id string, topic string, partition int, kind string, "
                                       "offset bigint")


def _t(seconds):
    return dt.datetime(2024, 3, 1) + dt.timedelta(seconds=seconds)


def test_lag_seconds_interpolates_history(spark):
    rows = [(_t(10 * i + 0.3), None, "t", 0, "end", 100 * i) for i in range(6)]
    rows += [(_t(50.5), "g", "t", 0, "committed", 250), (_t(50.6), "g2", "t", 0, "committed", 500),
             (_t(20.1), "g3", "t", 0, "committed", 150), (_t(30.2), "test-x", "t", 0, "committed", 0)]
    got = {r.group_id: r.lag_seconds for r in tm.consumer_lag_seconds(_polls(spark, rows)).collect()}
    assert got == {"g": pytest.approx(25.0), "g2": 0.0, "g3": pytest.approx(5.0)}


def test_lag_seconds_null_beyond_history(spark):
    rows = [(_t(10 * i), None, "t", 0, "end", 100 + 10 * i) for i in range(5)]
    rows += [(_t(40), "g", "t", 0, "committed", 50), (_t(40), "h", "t", 0, "committed", 100)]
    got = {r.group_id: r.lag_seconds for r in tm.consumer_lag_seconds(_polls(spark, rows), history=3).collect()}
    assert got == {"g": None, "h": None}
    got = {r.group_id: r.lag_seconds for r in tm.consumer_lag_seconds(_polls(spark, rows)).collect()}
    assert got == {"g": None, "h": pytest.approx(40.0)}


def test_lag_episodes_ignore_missing_polls(spark):
    lags = [2000] * 3 + [10] + [2000] * 7
    rows = []
    for i, lag in enumerate(lags):
        if i == 6:
            continue  # a missing poll does not break a run
        rows += [(_t(10 * i), None, "t", 0, "end", 10_000), (_t(10 * i), "g", "t", 0, "committed", 10_000 - lag)]
    got = tm.lag_episodes(tm.consumer_lag(_polls(spark, rows))).collect()
    assert [(r.start_poll, r.end_poll, r.polls, r.max_lag) for r in got] == [(_t(40), _t(100), 6, 2000)]


def test_leader_skew_brute_force(spark):
    rows = [("a", 0, 1, [1, 2]), ("a", 1, 2, [1, 2]), ("a", 1, 2, [1, 2]), ("b", 0, None, [3, 1]),
            ("b", 1, 3, [3, 3]), ("c", 0, 4, [])]
    df = spark.createDataFrame(rows, "topic string, partition int, leader int, replicas array<int>")
    got = {r.broker: tuple(r)[1:] for r in tm.leader_skew(df).collect()}
    mean = (1 + 1 + 0 + 1 + 1) / 4
    assert got == {1: (1, 2, 3, 0, 1 / mean), 2: (1, 0, 2, 1, 1 / mean), 3: (1, 2, 2, 0, 1 / mean),
                   4: (1, 0, 0, 1, 1 / mean)}


def test_level_counts_carry_across_chunks(spark, tables):
    lines = spark.read.parquet(f"{tables}/broker_logs.parquet")
    small = {tuple(r[:3]): (r.lines, r.continuation) for r in tm.level_counts_by_hour(lines, chunk=7).collect()}
    big = {tuple(r[:3]): (r.lines, r.continuation) for r in tm.level_counts_by_hour(lines).collect()}
    assert small == big
    pdf = tm.split_log_lines(lines.dropDuplicates(["file", "line_no"])).toPandas().sort_values(["file", "line_no"])
    expected = {}
    for _, group in pdf.groupby("file"):
        owner = None
        for row in group.itertuples():
            if row.level is not None and row.ts is not None and row.ts == row.ts:
                owner = (row.file, row.ts.floor("h").to_pydatetime(), row.level)
                lines_, cont = expected.get(owner, (0, 0))
                expected[owner] = (lines_ + 1, cont)
            elif owner is not None:
                lines_, cont = expected[owner]
                expected[owner] = (lines_, cont + 1)
    assert big == expected


def test_top_loggers_order(spark, tables):
    rows = plans.top_error_loggers(spark, tables).collect()
    totals = [(-r.total, r.logger) for r in rows]
    assert totals == sorted(totals) and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.total == r.errors + r.warnings for r in rows)


@pytest.mark.parametrize("chunk", [60, 600, 86_400])
def test_runs_do_not_depend_on_chunks(spark, tables, chunk):
    lag = tm.consumer_lag(spark.read.parquet(f"{tables}/offset_polls.parquet"))
    whole = tm.lag_episodes(lag, chunk_seconds=10**9)
    assert sorted(map(tuple, tm.lag_episodes(lag, chunk_seconds=chunk).collect())) == sorted(
        map(tuple, whole.collect()))
    stalls = tm.stalled_episodes(lag, min_polls=3, chunk_seconds=chunk)
    assert sorted(map(tuple, stalls.collect())) == sorted(
        map(tuple, tm.stalled_episodes(lag, min_polls=3, chunk_seconds=10**9).collect()))


@pytest.mark.parametrize("chunk", [30, 600])
def test_lag_seconds_do_not_depend_on_chunks(spark, tables, chunk):
    polls = spark.read.parquet(f"{tables}/offset_polls.parquet")
    whole = tm.consumer_lag_seconds(polls, chunk_seconds=10**9)
    split = tm.consumer_lag_seconds(polls, chunk_seconds=chunk)
    key = ["poll_ts", "group_id", "topic", "partition"]
    a = sorted((tuple(r[:4]), r.lag_seconds) for r in whole.collect())
    b = sorted((tuple(r[:4]), r.lag_seconds) for r in split.collect())
    assert len(a) == len(b) and all(x[0] == y[0] and (x[1] == y[1] or abs(x[1] - y[1]) < 1e-6)
                                    for x, y in zip(a, b)), key


def test_group_health_aggregates_both_lags(spark, tables):
    health = {(r.group_id, r.topic, r.hour): r for r in plans.consumer_group_health(spark, tables).collect()}
    lags = plans.consumer_lag(spark, tables).collect()
    seconds = {(r.poll_ts, r.group_id, r.topic, r.partition): r.lag_seconds
               for r in plans.consumer_lag_seconds(spark, tables).collect()}
    expected = {}
    for r in lags:
        key = (r.group_id, r.topic, r.poll_ts.replace(minute=0, second=0, microsecond=0))
        polls, worst, total, worst_s = expected.get(key, (0, None, 0, None))
        s = seconds[(r.poll_ts, r.group_id, r.topic, r.partition)]
        expected[key] = (polls + 1, r.lag if worst is None else max(worst, r.lag), total + r.lag,
                         s if worst_s is None else (worst_s if s is None else max(worst_s, s)))
    assert health.keys() == expected.keys()
    for key, (polls, worst, total, worst_s) in expected.items():
        h = health[key]
        assert (h.polls, h.max_lag) == (polls, worst)
        assert h.avg_lag == pytest.approx(total / polls)
        assert (h.max_lag_seconds is None and worst_s is None) or h.max_lag_seconds == pytest.approx(worst_s)
