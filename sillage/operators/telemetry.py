"""Broker telemetry as table jobs: metric samples, consumer offsets, partition layout, logs.

Metric samples name their source with a JMX object name
``domain:key=value,...``. Deny patterns follow JMX object-name pattern rules
(``*`` wildcards; the property set must match exactly unless the pattern's
list ends in ``*``). Relabelling applies ordered regex rules to the text
``domain<key=value, ...><>attribute``; the first rule that matches names the
sample, and unmatched samples keep a null name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.functions.arrays import array_member

# ------------------------------------------------------------ metric samples


def _glob_regex(glob: str) -> str:
    return "^" + ".*".join(re.escape(part) for part in glob.split("*")) + "$"


def object_domain(name: Column) -> Column:
    """The domain of a JMX object name: the text before the first colon."""
    return F.substring_index(name, ":", 1)


def object_properties(name: Column) -> Column:
    """The key properties of an object name as map<string,string> (order does not matter)."""
    props = F.regexp_extract(name, r"^[^:]*:(.*)$", 1)
    pairs = F.filter(F.split(props, ","), lambda p: p != "")
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("key"),
        F.regexp_extract(p, r"^[^=]*=(.*)$", 1).alias("value"))))


def object_pattern(pattern: str, name: Column, properties: Column | None = None) -> Column:
    """True when an object name matches a JMX object-name pattern.

    ``properties`` is the name's property map when the caller already has it.
    """
    domain, _, props = pattern.partition(":")
    items = [p.strip() for p in props.split(",") if p.strip()]
    open_list = bool(items) and items[-1] == "*"
    pairs = [p.split("=", 1) for p in items if p != "*"]
    cond = object_domain(name).rlike(_glob_regex(domain))
    properties = object_properties(name) if properties is None else properties
    for key, value in pairs:
        cond = cond & F.map_contains_key(properties, F.lit(key)) & F.coalesce(
            F.element_at(properties, F.lit(key)).rlike(_glob_regex(value)), F.lit(False))
    if not open_list:
        cond = cond & (F.size(properties) == len(pairs))
    return F.coalesce(cond, F.lit(False))


# Object names of samples that describe an application instead of measuring it.
DENY_PATTERNS = ("*:type=app-info,*",)

# Metric types (the ``type`` property of the object name) that are kept.
ALLOWED_TYPES = ("BrokerTopicMetrics", "ReplicaManager", "KafkaController", "RequestMetrics", "Log",
                 "GarbageCollector", "Memory")

# Consumer groups left out of every report: test and dev groups.
EXCLUDED_GROUPS = r"^(test|dev).+"


def filter_metrics(samples: DataFrame, deny=DENY_PATTERNS, allow=ALLOWED_TYPES,
                   excluded_groups: str = EXCLUDED_GROUPS) -> DataFrame:
    """Drops denied object names, keeps allowed metric types, and drops test and dev groups.

    The object name's property map is built once per sample and shared by
    every pattern.
    """
    name = F.col("object_name")
    with_props = J.with_parsed(samples, _props=object_properties(name))
    props = F.col("_props")
    denied = F.lit(False)
    for pattern in deny:
        denied = denied | object_pattern(pattern, name, props)
    allowed = F.coalesce(F.element_at(props, F.lit("type")).isin(*allow), F.lit(False))
    group = F.coalesce(F.element_at(props, F.lit("group")), F.element_at(props, F.lit("groupId")))
    test_group = F.coalesce(group.rlike(excluded_groups), F.lit(False))
    return with_props.where(~denied & allowed & ~test_group).drop("_props")


@dataclass(frozen=True)
class AttributeRule:
    """What an attribute matching ``pattern`` adds to a metric: name ending, type and quantile label."""

    pattern: str
    ending: str
    type: str
    quantile: bool = False


# Ordered rules: the first whose pattern is found in the attribute counts.
ATTRIBUTE_RULES = (
    AttributeRule(r"^([0-9]+)thPercentile$", "", "GAUGE", quantile=True),
    AttributeRule(r"Count$", "_total", "COUNTER"),
    AttributeRule(r"Rate$", "_per_second", "GAUGE"),
    AttributeRule(r"", "", "GAUGE"),
)


def relabel_metrics(samples: DataFrame, rules=ATTRIBUTE_RULES) -> DataFrame:
    """Adds metric (lower-case name), type and labels to each sample.

    The name joins the object's domain, type and name; all its other
    properties, however many, become labels. The attribute decides the rest
    by the first matching rule. An object without a type gets no metric name.
    """
    props, attribute = F.col("_props"), F.coalesce("attribute", F.lit(""))
    chosen = None
    for rule in rules:
        quantile = F.concat(F.lit("0."), F.regexp_extract(attribute, rule.pattern, 1)) if rule.quantile else F.lit(None).cast("string")
        found = F.struct(F.lit(rule.ending).alias("ending"), F.lit(rule.type).alias("type"), quantile.alias("quantile"))
        hit = attribute.rlike(rule.pattern)
        chosen = F.when(hit, found) if chosen is None else chosen.when(hit, found)
    read = J.with_parsed(samples, _props=object_properties(F.col("object_name")), _rule=chosen)
    parts = F.concat_ws("_", object_domain(F.col("object_name")), F.element_at(props, F.lit("type")), F.element_at(props, F.lit("name")))
    own = F.map_filter(props, lambda k, v: ~k.isin("type", "name"))
    labels = F.when(F.col("_rule.quantile").isNull(), own).otherwise(
        F.map_concat(F.map_filter(own, lambda k, v: k != "quantile"), F.create_map(F.lit("quantile"), F.col("_rule.quantile"))))
    return read.select("ts", "broker_id", "object_name", "attribute",
                       F.when(F.element_at(props, F.lit("type")).isNotNull(), F.regexp_replace(
                           F.lower(F.concat(parts, F.col("_rule.ending"))), r"[^a-z0-9_]+", "_")).alias("metric"),
                       F.col("_rule.type").alias("type"), labels.alias("labels"), "value")


def _valid(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def topic_message_rates(samples: DataFrame) -> DataFrame:
    """Hourly incoming message rate per topic (distinct samples, brokers, mean and max rate)."""
    props = object_properties(F.col("object_name"))
    wanted = (
        (object_domain(F.col("object_name")) == "kafka.server")
        & (F.element_at(props, F.lit("type")) == "BrokerTopicMetrics")
        & (F.element_at(props, F.lit("name")) == "MessagesInPerSec")
        & F.map_contains_key(props, F.lit("topic"))
        & (F.col("attribute") == "OneMinuteRate") & _valid(F.col("value"))
    )
    rows = samples.where(F.coalesce(wanted, F.lit(False))).dropDuplicates()
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour"),
                        F.element_at(object_properties(F.col("object_name")), F.lit("topic")).alias("topic")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("broker_id").alias("brokers"),
        F.avg("value").alias("avg_rate"), F.max("value").alias("max_rate"))


UNDER_REPLICATED = "kafka.server:type=ReplicaManager,name=UnderReplicatedPartitions"


def under_replicated_hours(samples: DataFrame) -> DataFrame:
    """Hours in which a broker reported under-replicated partitions, with the worst value."""
    rows = samples.where((F.col("object_name") == UNDER_REPLICATED) & (F.col("attribute") == "Value")
                         & _valid(F.col("value")))
    hourly = rows.groupBy("broker_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") > 0).alias("positive"),
        F.max("value").alias("max_value"))
    return hourly.where(F.col("positive") > 0)


# ---------------------------------------------------------- consumer offsets

POLL_MICROS = 10_000_000

# Time-series steps work inside chunks of this many seconds of poll time and
# join the chunks afterwards, so no task orders more than one chunk of one series.
RUN_CHUNK_SECONDS = 86_400


def with_poll(polls: DataFrame) -> DataFrame:
    """Adds poll_ts: ts cut down to a multiple of 10 seconds."""
    micros = F.floor(F.unix_micros("ts") / POLL_MICROS) * POLL_MICROS
    return polls.withColumn("poll_ts", F.timestamp_micros(micros.cast("bigint")))


def end_offsets(polls: DataFrame) -> DataFrame:
    """Log end offset per poll, topic and partition (the largest when a poll repeats)."""
    ends = with_poll(polls).where(F.col("kind") == "end")
    return ends.groupBy("poll_ts", "topic", "partition").agg(F.max("offset").alias("end_offset"))


def committed_offsets(polls: DataFrame, excluded_groups: str = EXCLUDED_GROUPS) -> DataFrame:
    """Committed offsets per poll, group, topic and partition, test and dev groups left out."""
    commits = with_poll(polls).where(
        (F.col("kind") == "committed") & ~F.coalesce(F.col("group_id").rlike(excluded_groups), F.lit(False)))
    return commits.select("poll_ts", "group_id", "topic", "partition", F.col("offset").alias("committed"))


def consumer_lag(polls: DataFrame) -> DataFrame:
    """Offset lag per group, topic partition and poll: end offset minus committed, at least 0."""
    joined = committed_offsets(polls).join(end_offsets(polls), ["poll_ts", "topic", "partition"])
    return joined.select("poll_ts", "group_id", "topic", "partition", "committed", "end_offset",
                         F.greatest(F.col("end_offset") - F.col("committed"), F.lit(0)).alias("lag"))


def _numbered_polls(ends: DataFrame, chunk_seconds: int) -> DataFrame:
    """End rows with ``n``, their number within their topic partition, counted from chunk to chunk."""
    part, chunk = ["topic", "partition"], F.floor(F.unix_seconds("poll_ts") / chunk_seconds)
    rows = ends.withColumn("chunk", chunk)
    sizes = rows.groupBy(*part, "chunk").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy(*part).orderBy("chunk")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy(*part, "chunk").orderBy("poll_ts"))
    return rows.withColumn("n", within).join(sizes.withColumn("earlier", earlier), [*part, "chunk"]).select(
        "poll_ts", *part, "end_offset", (F.col("n") + F.col("earlier")).alias("n"))


def consumer_lag_seconds(polls: DataFrame, history: int = 120, chunk_polls: int = 8640,
                         chunk_seconds: int = RUN_CHUNK_SECONDS) -> DataFrame:
    """Time lag per group, topic partition and poll, read off the recent end-offset history.

    The last ``history`` end offsets of a topic partition (poll time at most
    p) are joined by straight lines; the lag is p minus the earliest time the
    line reaches the committed offset, 0 when the group is caught up, null
    when the committed offset is older than the history.

    End offsets never fall, so the line's crossing is found in one pass over
    end rows and commits sorted by offset: it lies between the last end row
    below the commit and the one after it. A pass covers ``chunk_polls`` polls
    of one topic partition and the history of the first of them.
    """
    part, t, size = ["topic", "partition"], F.unix_micros("poll_ts") / 1e6, F.lit(max(chunk_polls, history))
    ends = _numbered_polls(end_offsets(polls), chunk_seconds).withColumn("t", t)
    chunks = [F.floor(F.col("n") / size), F.floor((F.col("n") + history - 1) / size)]
    along = Window.partitionBy(*part, "chunk").orderBy("n")
    ends = ends.withColumn("chunk", F.explode(F.array_distinct(F.array(*chunks)))).select(
        "*", F.first(F.struct("t", "end_offset")).over(along.rowsBetween(-(history - 1), 0)).alias("oldest"),
        F.struct("n", "t", "end_offset", F.lead("t").over(along).alias("next_t"), F.lead("end_offset").over(along).alias("next_end")).alias("end"))
    commits = committed_offsets(polls).join(ends.where(F.col("chunk") == chunks[0]).drop("end"), ["poll_ts", *part])
    both = commits.withColumn("offset", F.col("committed")).unionByName(
        ends.withColumn("offset", F.col("end_offset")), allowMissingColumns=True)
    by_offset = Window.partitionBy(*part, "chunk").orderBy("offset", F.col("end").isNotNull(), "n")
    below = both.withColumn("below", F.last("end", ignorenulls=True).over(by_offset)).where(F.col("end").isNull())
    c, p, b = F.col("committed"), F.col("t"), F.col("below")
    crossing = b["t"] + (c - b["end_offset"]) * (b["next_t"] - b["t"]) / (b["next_end"] - b["end_offset"])
    lag_s = (F.when(c >= F.col("end_offset"), F.lit(0.0))
             .when(b["n"] > F.col("n") - history, p - crossing)
             .when(F.col("oldest.end_offset") == c, p - F.col("oldest.t")))
    lag = F.greatest(F.col("end_offset") - c, F.lit(0))
    return below.select("poll_ts", "group_id", *part, lag.alias("lag"), lag_s.alias("lag_seconds"))


def group_health(lags: DataFrame) -> DataFrame:
    """Per consumer group, topic and UTC hour: polls, largest and mean offset lag, largest time lag."""
    return lags.groupBy("group_id", "topic", F.date_trunc("hour", "poll_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"),
        F.max("lag_seconds").alias("max_lag_seconds"))


_SERIES = ["group_id", "topic", "partition"]


def value_runs(rows: DataFrame, series: list[str], order: str, value: Column,
               measure: str, chunk_seconds: int = RUN_CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive rows (by ``order`` within ``series``) sharing one value.

    Returns per run: the series columns, ``value``, ``start`` and ``end`` (first
    and last ``order``), ``rows``, ``max_measure`` and ``last_measure`` (the
    measure on the run's last row). Runs are cut at chunk borders first, with
    windows partitioned by series and chunk; the pieces that touch a border
    (at most two per chunk) are then joined with a window over those pieces
    only, so a series holding a large share of all rows is still spread over
    many tasks.
    """
    chunk = F.floor(F.unix_seconds(F.col(order)) / chunk_seconds)
    marked = rows.select(*series, F.col(order), value.alias("value"), F.col(measure).alias("measure"),
                         chunk.alias("chunk"))
    within = Window.partitionBy(*series, "chunk").orderBy(order)
    changed = F.coalesce(~F.col("value").eqNullSafe(F.lag("value").over(within)), F.lit(True))
    marked = marked.withColumn("piece", F.sum(changed.cast("int")).over(
        within.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = marked.groupBy(*series, "chunk", "piece", "value").agg(
        F.min(order).alias("start"), F.max(order).alias("end"), F.count(F.lit(1)).alias("rows"),
        F.max("measure").alias("max_measure"), F.max_by("measure", order).alias("last_measure"))
    pieces = pieces.withColumn("last_piece", F.max("piece").over(Window.partitionBy(*series, "chunk")))
    first, last = F.col("piece") == 1, F.col("piece") == F.col("last_piece")
    measures = ["start", "end", "rows", "max_measure", "last_measure"]
    interior = pieces.where(~first & ~last).select(*series, "value", *measures)
    border = pieces.where(first | last)
    along = Window.partitionBy(*series).orderBy("chunk", "piece")
    joins_previous = (first & F.coalesce(F.lag(last).over(along), F.lit(False))
                      & F.col("value").eqNullSafe(F.lag("value").over(along)))
    border = border.withColumn("run", F.sum((~joins_previous).cast("int")).over(
        along.rowsBetween(Window.unboundedPreceding, 0)))
    merged = border.groupBy(*series, "run", "value").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"),
        F.max("max_measure").alias("max_measure"), F.max_by("last_measure", "end").alias("last_measure"))
    return interior.unionByName(merged.drop("run"))


def lag_episodes(lag: DataFrame, threshold: int = 1000, min_polls: int = 6,
                 chunk_seconds: int = RUN_CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive polls with lag above ``threshold``, at least ``min_polls`` long.

    A missing poll does not break a run: runs follow the order of the polls
    present.
    """
    runs = value_runs(lag, _SERIES, "poll_ts", F.col("lag") > threshold, "lag", chunk_seconds)
    episodes = runs.where(F.col("value") & (F.col("rows") >= min_polls))
    return episodes.select(*_SERIES, F.col("start").alias("start_poll"), F.col("end").alias("end_poll"),
                           F.col("rows").alias("polls"), F.col("max_measure").alias("max_lag"))


def lag_breaches(lag: DataFrame, threshold: int = 1000) -> DataFrame:
    """Runs of polls with lag above ``threshold``, each with the poll that ended it (null while it lasts).

    Where a poll has several lags of one group and topic partition, the
    largest counts.
    """
    highest = lag.groupBy("poll_ts", *_SERIES).agg(F.max("lag").alias("lag"))
    runs = value_runs(highest, _SERIES, "poll_ts", F.col("lag") > threshold, "lag")
    ended = F.lead("start").over(Window.partitionBy(*_SERIES).orderBy("start"))
    return runs.withColumn("ended_at", ended).where("value").select(
        *_SERIES, F.col("start").alias("started_at"), "ended_at", F.col("max_measure").alias("max_lag"))


def stalled_episodes(lag: DataFrame, min_polls: int = 30, chunk_seconds: int = RUN_CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of polls with an unchanged committed offset, ending with lag above 0."""
    runs = value_runs(lag, _SERIES, "poll_ts", F.col("committed"), "lag", chunk_seconds)
    stalls = runs.where((F.col("rows") >= min_polls) & (F.col("last_measure") > 0))
    return stalls.select(*_SERIES, F.col("start").alias("start_poll"), F.col("end").alias("end_poll"),
                         F.col("rows").alias("polls"), F.col("value").alias("committed"),
                         F.col("last_measure").alias("lag_at_end"))


# --------------------------------------------------------- partition layout


def leader_skew(assignments: DataFrame) -> DataFrame:
    """Leaders, preferred leaders and replicas per broker, and leader load against the mean."""
    parts = assignments.dropDuplicates(["topic", "partition"])
    first = F.get(F.col("replicas"), 0)
    events = F.concat(
        F.array(F.struct(F.col("leader").alias("broker"), F.lit(1).alias("leader"), F.lit(0).alias("preferred"),
                         F.lit(0).alias("replica"),
                         F.when(~F.col("leader").eqNullSafe(first), 1).otherwise(0).alias("not_preferred"))),
        F.transform(F.array_distinct(F.col("replicas")), lambda b: F.struct(
            b.alias("broker"), F.lit(0).alias("leader"), F.when(b.eqNullSafe(first), 1).otherwise(0).alias("preferred"),
            F.lit(1).alias("replica"), F.lit(0).alias("not_preferred"))),
    )
    rows = parts.select(F.inline(events)).where(F.col("broker").isNotNull())
    per = rows.groupBy("broker").agg(
        F.sum("leader").cast("bigint").alias("leader_count"),
        F.sum("preferred").cast("bigint").alias("preferred_count"),
        F.sum("replica").cast("bigint").alias("replica_count"),
        F.sum("not_preferred").cast("bigint").alias("not_preferred"))
    mean = F.avg("leader_count").over(Window.partitionBy())  # one row per broker: a handful of rows
    return per.withColumn("leader_skew", F.when(mean != 0, F.col("leader_count") / mean))


def replica_membership(assignments: DataFrame, broker: int) -> DataFrame:
    """Whether a broker holds a replica of each partition, and its 1-based position."""
    member = array_member(F.col("replicas"), broker)
    position = F.array_position(F.col("replicas"), F.lit(broker))
    return assignments.select("topic", "partition", member.alias("member"),
                              F.when(member, position.cast("int")).alias("position"))


# ---------------------------------------------------------------------- logs

_HEADER = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] (\S+) (.*) \(([^()]*)\)$"


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Adds ts, level, message and logger for header lines; continuation lines keep the line as message."""
    header = F.col("line").rlike(_HEADER)

    def part(i):
        return F.when(header, F.regexp_extract("line", _HEADER, i))

    ts = F.try_to_timestamp(part(1), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
    return lines.select(
        "*", ts.alias("ts"), part(2).alias("level"),
        F.when(header, part(3)).otherwise(F.col("line")).alias("message"), part(4).alias("logger"))


def search_logs(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines matching ``pattern`` anywhere, case-insensitively, split into their parts."""
    hits = lines.where(F.col("line").rlike("(?i)" + pattern))
    return split_log_lines(hits).select("file", "line_no", "ts", "level", "message", "logger")


def level_counts_by_hour(lines: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Header lines per (file, hour, level), and continuation lines under those headers.

    A continuation line belongs to the nearest header above it in its file.
    Files are cut into chunks of ``chunk`` lines so no task sorts a whole
    file: within a chunk the nearest header comes from a window, and for
    lines before a chunk's first header it comes from the last header of the
    earlier chunks, carried over a small per-chunk summary.
    """
    split = split_log_lines(lines.dropDuplicates(["file", "line_no"])).withColumn(
        "chunk", F.floor(F.col("line_no") / chunk))
    is_header = F.col("level").isNotNull() & F.col("ts").isNotNull()
    group = F.when(is_header, F.struct(F.date_trunc("hour", "ts").alias("hour"), F.col("level").alias("level")))
    split = split.withColumn("grp", group)
    within = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    split = split.withColumn("owner", F.last("grp", ignorenulls=True).over(within))
    chunks = split.groupBy("file", "chunk").agg(
        F.max_by("grp", F.when(F.col("grp").isNotNull(), F.col("line_no"))).alias("chunk_last"))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("file", "chunk", F.last("chunk_last", ignorenulls=True).over(earlier).alias("carried"))
    owned = split.join(carry, ["file", "chunk"], "left").withColumn("owner", F.coalesce("owner", "carried"))
    counted = owned.where(F.col("owner").isNotNull()).groupBy(
        "file", F.col("owner.hour").alias("hour"), F.col("owner.level").alias("level")).agg(
        F.count_if(F.col("grp").isNotNull()).alias("lines"),
        F.count_if(F.col("grp").isNull()).alias("continuation"))
    return counted.select("file", "hour", "level", "lines", "continuation")


def top_loggers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k loggers with the most WARN and ERROR header lines."""
    split = split_log_lines(lines).where(F.col("level").isin("WARN", "ERROR") & F.col("ts").isNotNull())
    per = split.groupBy("logger").agg(
        F.count_if(F.col("level") == "ERROR").alias("errors"), F.count_if(F.col("level") == "WARN").alias("warnings"),
        F.count(F.lit(1)).alias("total"), F.count_distinct("file").alias("files"))
    order = [F.col("total").desc(), F.col("logger").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "logger", "errors", "warnings", "total", "files")


def error_bursts(lines: DataFrame, threshold: int = 5) -> DataFrame:
    """Runs of neighbouring minutes in which a file has more than ``threshold`` ERROR lines.

    Lines are first counted per file, minute and logger, so only those counts
    are ordered by time. ``top_logger`` wrote most of the burst's lines; of
    equals, the first in code-point order.
    """
    errors = split_log_lines(lines).where((F.col("level") == "ERROR") & F.col("ts").isNotNull())
    counts = errors.groupBy("file", F.date_trunc("minute", "ts").alias("minute"), "logger").agg(F.count("*").alias("n"))
    hot = counts.withColumn("in_minute", F.sum("n").over(Window.partitionBy("file", "minute"))).where(F.col("in_minute") > threshold)
    number = F.dense_rank().over(Window.partitionBy("file").orderBy("minute"))
    placed = hot.withColumn("burst", F.unix_seconds("minute") - 60 * number)
    by_logger = placed.groupBy("file", "burst", "logger").agg(
        F.sum("n").alias("n"), F.min("minute").alias("start"), F.max("minute").alias("end"), F.max("in_minute").alias("peak"))
    return by_logger.groupBy("file", "burst").agg(
        F.min("start").alias("start_minute"), F.max("end").alias("end_minute"), F.sum("n").alias("errors"),
        F.max("peak").alias("peak"), F.min_by("logger", F.struct(-F.col("n"), F.col("logger"))).alias("top_logger")).select(
        "file", "start_minute", "end_minute",
        ((F.unix_seconds("end_minute") - F.unix_seconds("start_minute")) / 60 + 1).cast("long").alias("minutes"),
        "errors", "peak", "top_logger")


# ------------------------------------------------------------ topic deliveries


def offset_gaps(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Ranges of offsets that never arrived between the first and last received ones of a topic partition.

    Neighbours are compared inside chunks of ``chunk`` offsets; the chunks'
    first and last messages are then compared with each other, so a partition
    with most of the messages is spread over many tasks.
    """
    part = ["topic", "partition"]
    received = messages.groupBy(*part, "offset").agg(F.min("timestamp").alias("ts")).withColumn("chunk", F.floor(F.col("offset") / chunk))
    message = F.struct("offset", "ts")
    inside = received.select(*part, message.alias("after"),
                             F.lag(message).over(Window.partitionBy(*part, "chunk").orderBy("offset")).alias("before"))
    ends = received.groupBy(*part, "chunk").agg(F.min(message).alias("first"), F.max(message).alias("last"))
    between = ends.select(*part, F.col("first").alias("after"),
                          F.lag("last").over(Window.partitionBy(*part).orderBy("chunk")).alias("before"))
    missing = F.col("after.offset") - F.col("before.offset") - 1
    return inside.unionByName(between).where(missing > 0).select(
        *part, (F.col("before.offset") + 1).alias("first_missing"), (F.col("after.offset") - 1).alias("last_missing"),
        missing.alias("missing"), F.col("before.ts").alias("before_ts"), F.col("after.ts").alias("after_ts"))
