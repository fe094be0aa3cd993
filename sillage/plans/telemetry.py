"""Broker telemetry jobs over metric samples, offset polls, partition layout and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.operators import telemetry as tm
from sillage.operators.layout import rebalance_leaders
from sillage.operators.templates import message_templates
from sillage.session import run_dir
from sillage.sources.tables import read_table, stream_table
from sillage.streaming.jobs import watch_lag

# Parameters the monitoring jobs run with.
LAG_THRESHOLD = 1000
LAG_MIN_POLLS = 6
ALERT_DELAY_SECONDS = 60
ALERT_LABELS = {"location": "ny", "zone": "us-east"}
STALL_MIN_POLLS = 30
LAG_HISTORY = 120
MEMBER_BROKER = 1
LOG_PATTERN = "error|refused"


def metric_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker metric samples left after the deny list, the allow list and the test/dev group filter."""
    return tm.filter_metrics(read_table(spark, tables_dir, "metric_samples"))


def broker_metric_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered samples renamed by the ordered rules into lower-case metric names, types and labels."""
    return tm.relabel_metrics(metric_filter(spark, tables_dir))


def topic_message_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly incoming message rate per topic."""
    return tm.topic_message_rates(read_table(spark, tables_dir, "metric_samples"))


TOPIC_MESSAGE_RATES_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE object_name LIKE 'kafka.server:%' AND attribute = 'OneMinuteRate' AND value IS NOT NULL AND NOT isnan(value)
), p AS (
  SELECT *, map_from_entries(list_transform(string_split(split_part(object_name, ':', 2), ','),
            lambda x: {'key': split_part(x, '=', 1), 'value': regexp_extract(x, '^[^=]*=(.*)$', 1)})) AS props
  FROM s
)
SELECT date_trunc('hour', ts) AS hour, props['topic'] AS topic, COUNT(*) AS samples,
       COUNT(DISTINCT broker_id) AS brokers, AVG(value) AS avg_rate, MAX(value) AS max_rate
FROM p
WHERE props['type'] = 'BrokerTopicMetrics' AND props['name'] = 'MessagesInPerSec' AND props['topic'] IS NOT NULL
GROUP BY 1, 2
"""


def under_replicated_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a broker reported under-replicated partitions, with the worst value."""
    return tm.under_replicated_hours(read_table(spark, tables_dir, "metric_samples"))


UNDER_REPLICATED_BY_BROKER_SQL = f"""
SELECT broker_id, date_trunc('hour', ts) AS hour, COUNT(*) AS samples,
       COUNT(*) FILTER (WHERE value > 0) AS positive, MAX(value) AS max_value
FROM metric_samples
WHERE object_name = '{tm.UNDER_REPLICATED}' AND attribute = 'Value' AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE value > 0) > 0
"""


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_polls")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset lag per consumer group, topic partition and poll."""
    return tm.consumer_lag(_polls(spark, tables_dir)).select("poll_ts", "group_id", "topic", "partition", "lag")


_LAG_SQL = """
WITH p AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 10000000) * 10000000 AS BIGINT)) AS poll_ts FROM offset_polls
), e AS (
  SELECT poll_ts, topic, "partition", MAX("offset") AS end_offset FROM p WHERE kind = 'end' GROUP BY ALL
), c AS (
  SELECT poll_ts, group_id, topic, "partition", "offset" AS committed FROM p
  WHERE kind = 'committed' AND NOT coalesce(regexp_matches(group_id, '^(test|dev).+'), false)
)
SELECT c.poll_ts, c.group_id, c.topic, c."partition", c.committed, e.end_offset,
       greatest(e.end_offset - c.committed, 0) AS lag
FROM c JOIN e USING (poll_ts, topic, "partition")
"""

CONSUMER_LAG_SQL = f'SELECT poll_ts, group_id, topic, "partition", lag FROM ({_LAG_SQL}) l'


def consumer_lag_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time lag per consumer group, topic partition and poll, from the recent end-offset history."""
    lags = tm.consumer_lag_seconds(_polls(spark, tables_dir), LAG_HISTORY)
    return lags.select("poll_ts", "group_id", "topic", "partition", "lag_seconds")


def consumer_group_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly health of each consumer group on each topic: polls, offset lag and time lag.

    One pass gives both lags per poll (the time lag reads the end-offset
    history), then one aggregation per group, topic and hour.
    """
    return tm.group_health(tm.consumer_lag_seconds(_polls(spark, tables_dir), LAG_HISTORY))


def lag_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of lag above the threshold for at least six consecutive polls."""
    episodes = tm.lag_episodes(tm.consumer_lag(_polls(spark, tables_dir)), LAG_THRESHOLD, LAG_MIN_POLLS)
    return episodes.select("group_id", "topic", "partition", "start_poll", "end_poll", "polls", "max_lag")


LAG_ALERTS_SQL = f"""
WITH l AS ({_LAG_SQL}),
m AS (SELECT *, SUM(CASE WHEN lag > {LAG_THRESHOLD} THEN 0 ELSE 1 END)
        OVER (PARTITION BY group_id, topic, "partition" ORDER BY poll_ts ROWS UNBOUNDED PRECEDING) AS island
      FROM l)
SELECT group_id, topic, "partition", MIN(poll_ts) AS start_poll, MAX(poll_ts) AS end_poll,
       COUNT(*) AS polls, MAX(lag) AS max_lag
FROM m WHERE lag > {LAG_THRESHOLD}
GROUP BY group_id, topic, "partition", island HAVING COUNT(*) >= {LAG_MIN_POLLS}
"""


def live_lag_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts for consumer groups that have lagged for a minute, raised while the polls stream in."""
    base = folder or run_dir(spark, "live_lag_alerts")
    alerts = watch_lag(stream_table(spark, tables_dir, "offset_polls"), f"{base}/lag", f"{base}/checkpoint",
                       LAG_THRESHOLD, ALERT_DELAY_SECONDS, ALERT_LABELS)
    return alerts.select("group_id", "topic", "partition", "started_at", "raised_at", "ended_at", "max_lag", *ALERT_LABELS)


LIVE_LAG_ALERTS_SQL = f"""
WITH l AS (SELECT group_id, topic, "partition", poll_ts, MAX(lag) AS lag FROM ({_LAG_SQL}) GROUP BY ALL),
m AS (SELECT *, COUNT(*) FILTER (WHERE lag <= {LAG_THRESHOLD})
        OVER (PARTITION BY group_id, topic, "partition" ORDER BY poll_ts ROWS UNBOUNDED PRECEDING) AS island
      FROM l),
b AS (SELECT group_id, topic, "partition", island, MIN(poll_ts) AS started_at, MAX(lag) AS max_lag
      FROM m WHERE lag > {LAG_THRESHOLD} GROUP BY ALL),
e AS (SELECT b.*, started_at + INTERVAL {ALERT_DELAY_SECONDS} SECOND AS raised_at,
             (SELECT MIN(poll_ts) FROM m WHERE m.group_id IS NOT DISTINCT FROM b.group_id AND m.topic = b.topic
                AND m."partition" = b."partition" AND m.lag <= {LAG_THRESHOLD} AND m.poll_ts > b.started_at) AS ended_at
      FROM b)
SELECT group_id, topic, "partition", started_at, raised_at, ended_at, max_lag, 'ny' AS location, 'us-east' AS zone
FROM e WHERE (ended_at IS NULL OR ended_at >= raised_at)
  AND raised_at <= (SELECT make_timestamp(CAST(floor(epoch_us(MAX(ts)) / 10000000) * 10000000 AS BIGINT)) FROM offset_polls)
"""


def stalled_consumer_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of an unchanged committed offset for at least 30 polls while lag remained."""
    episodes = tm.stalled_episodes(tm.consumer_lag(_polls(spark, tables_dir)), STALL_MIN_POLLS)
    return episodes.select("group_id", "topic", "partition", "start_poll", "end_poll", "polls", "committed",
                           "lag_at_end")


STALLED_CONSUMER_EPISODES_SQL = f"""
WITH l AS ({_LAG_SQL}),
c AS (SELECT *, CASE WHEN committed = lag(committed) OVER w THEN 0 ELSE 1 END AS changed
      FROM l WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY poll_ts)),
m AS (SELECT *, SUM(changed) OVER (PARTITION BY group_id, topic, "partition" ORDER BY poll_ts
                                   ROWS UNBOUNDED PRECEDING) AS island FROM c)
SELECT group_id, topic, "partition", MIN(poll_ts) AS start_poll, MAX(poll_ts) AS end_poll, COUNT(*) AS polls,
       MIN(committed) AS committed, arg_max(lag, poll_ts) AS lag_at_end
FROM m GROUP BY group_id, topic, "partition", island
HAVING COUNT(*) >= {STALL_MIN_POLLS} AND arg_max(lag, poll_ts) > 0
"""


def leader_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders, preferred leaders and replicas per broker, with leader load against the mean."""
    return tm.leader_skew(read_table(spark, tables_dir, "partition_assignments"))


LEADER_SKEW_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition") * FROM partition_assignments),
events AS (
  SELECT leader AS broker, 1 AS leader_n, 0 AS preferred_n, 0 AS replica_n,
         CASE WHEN leader IS NOT DISTINCT FROM replicas[1] THEN 0 ELSE 1 END AS not_preferred_n
  FROM p WHERE leader IS NOT NULL
  UNION ALL
  SELECT b AS broker, 0, CASE WHEN b IS NOT DISTINCT FROM replicas[1] THEN 1 ELSE 0 END, 1, 0
  FROM (SELECT replicas, unnest(list_distinct(replicas)) AS b FROM p) r WHERE b IS NOT NULL
),
per AS (
  SELECT broker, SUM(leader_n)::BIGINT AS leader_count, SUM(preferred_n)::BIGINT AS preferred_count,
         SUM(replica_n)::BIGINT AS replica_count, SUM(not_preferred_n)::BIGINT AS not_preferred
  FROM events GROUP BY broker
)
SELECT broker, leader_count, preferred_count, replica_count, not_preferred,
       CASE WHEN AVG(leader_count) OVER () <> 0 THEN leader_count / AVG(leader_count) OVER () END AS leader_skew
FROM per
"""


def replica_membership(spark: SparkSession, tables_dir: str, broker: int = MEMBER_BROKER) -> DataFrame:
    """Whether the broker holds a replica of each topic partition, and where in the list."""
    return tm.replica_membership(read_table(spark, tables_dir, "partition_assignments"), broker)


REPLICA_MEMBERSHIP_SQL = f"""
SELECT topic, "partition", coalesce(list_position(replicas, {MEMBER_BROKER}) IS NOT NULL, false) AS member,
       CAST(list_position(replicas, {MEMBER_BROKER}) AS INTEGER) AS position
FROM partition_assignments
"""


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "broker_logs")


def broker_log_search(spark: SparkSession, tables_dir: str, pattern: str = LOG_PATTERN) -> DataFrame:
    """Log lines matching the pattern case-insensitively, split into time, level, message, logger."""
    return tm.search_logs(_logs(spark, tables_dir), pattern)


_HEADER_SQL = r"'^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] (\S+) (.*) \(([^()]*)\)$'"

BROKER_LOG_SEARCH_SQL = f"""
SELECT file, line_no,
       CASE WHEN h THEN try_strptime(regexp_extract(line, {_HEADER_SQL}, 1), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
       CASE WHEN h THEN regexp_extract(line, {_HEADER_SQL}, 2) END AS level,
       CASE WHEN h THEN regexp_extract(line, {_HEADER_SQL}, 3) ELSE line END AS message,
       CASE WHEN h THEN regexp_extract(line, {_HEADER_SQL}, 4) END AS logger
FROM (SELECT *, regexp_matches(line, {_HEADER_SQL}) AS h FROM broker_logs
      WHERE regexp_matches(line, '{LOG_PATTERN}', 'i')) t
"""


def log_level_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines per file, hour and level, with the continuation lines under them."""
    return tm.level_counts_by_hour(_logs(spark, tables_dir))


TOP_ERROR_LOGGERS_SQL = f"""
WITH h AS (
  SELECT file, regexp_extract(line, {_HEADER_SQL}, 2) AS level, regexp_extract(line, {_HEADER_SQL}, 4) AS logger
  FROM broker_logs WHERE regexp_matches(line, {_HEADER_SQL})
), per AS (
  SELECT logger, COUNT(*) FILTER (WHERE level = 'ERROR') AS errors, COUNT(*) FILTER (WHERE level = 'WARN') AS warnings,
         COUNT(*) AS total, COUNT(DISTINCT file) AS files
  FROM h WHERE level IN ('WARN', 'ERROR') GROUP BY logger
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, logger) AS INTEGER) AS rank, logger, errors, warnings, total, files
FROM per QUALIFY rank <= 10
"""


def top_error_loggers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten loggers with the most warnings and errors."""
    return tm.top_loggers(_logs(spark, tables_dir), k)


def log_error_bursts(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Broker incidents: neighbouring minutes of a log file with more ERROR lines than the threshold."""
    return tm.error_bursts(read_table(spark, tables_dir, "incident_logs"), threshold)


LOG_ERROR_BURSTS_SQL = f"""
WITH e AS (
  SELECT file, date_trunc('minute', try_strptime(regexp_extract(line, {_HEADER_SQL}, 1), '%Y-%m-%d %H:%M:%S,%g')) AS minute,
         regexp_extract(line, {_HEADER_SQL}, 4) AS logger
  FROM incident_logs WHERE regexp_matches(line, {_HEADER_SQL}) AND regexp_extract(line, {_HEADER_SQL}, 2) = 'ERROR'
), hot AS (
  SELECT file, minute, COUNT(*) AS n,
         minute - to_minutes(ROW_NUMBER() OVER (PARTITION BY file ORDER BY minute)) AS burst
  FROM e WHERE minute IS NOT NULL GROUP BY file, minute HAVING COUNT(*) > 5
), top AS (
  SELECT file, burst, logger FROM e JOIN hot USING (file, minute) GROUP BY file, burst, logger
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file, burst ORDER BY COUNT(*) DESC, logger) = 1
)
SELECT file, MIN(minute) AS start_minute, MAX(minute) AS end_minute, COUNT(*) AS minutes,
       CAST(SUM(n) AS BIGINT) AS errors, MAX(n) AS peak, any_value(logger) AS top_logger
FROM hot JOIN top USING (file, burst) GROUP BY file, burst
"""


def log_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message templates behind all log lines, so that new or rare kinds of message stand out."""
    lines = _logs(spark, tables_dir).select("line").unionByName(read_table(spark, tables_dir, "incident_logs").select("line"))
    return message_templates(tm.split_log_lines(lines).where(F.col("level").isNotNull()))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets that never arrived, per topic partition, over trip and document messages."""
    columns = ["topic", "partition", "offset", "timestamp"]
    trips, documents = (read_table(spark, tables_dir, name).select(*columns) for name in ("trip_messages", "connector_messages"))
    return tm.offset_gaps(trips.unionByName(documents))


TOPIC_OFFSET_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM trip_messages
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM connector_messages
), n AS (
  SELECT *, lead("offset") OVER w AS following, lead("timestamp") OVER w AS after_ts
  FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, following - 1 AS last_missing,
       following - "offset" - 1 AS missing, "timestamp" AS before_ts, after_ts
FROM n WHERE following > "offset" + 1
"""


def leader_rebalance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New leaders for topic partitions, so that brokers lead as evenly as the present replicas allow."""
    return rebalance_leaders(read_table(spark, tables_dir, "partition_assignments"))
