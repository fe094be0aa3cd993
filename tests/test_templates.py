"""Message templates obey their laws on given logs and find generated templates again."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sillage.operators.telemetry import split_log_lines
from sillage.operators.templates import message_templates
from sillage.plans import telemetry as plans


def test_generated_lines_fall_back_into_their_templates(spark):
    kinds = ["Opened segment <*> of log <*> now", "Closed <*> after long wait", "Started", "Read <*> bytes from peer without errors"]
    pick = random.Random(4)
    rows = [("a", k.replace("<*>", "{}").format(*(pick.randrange(10**6) for _ in range(k.count("<*>")))))
            for k in kinds for _ in range(300)]
    pick.shuffle(rows)
    lines = spark.createDataFrame(rows, "logger string, message string").withColumn("ts", F.lit(None).cast("timestamp"))
    found = {r.template: r.lines for r in message_templates(lines.repartition(7)).collect()}
    assert found == {k: 300 for k in kinds}


def test_laws_hold_on_all_lines(spark, odd_tables):
    found = plans.log_message_templates(spark, odd_tables).collect()
    logs = [spark.read.parquet(f"{odd_tables}/{name}.parquet").select("line") for name in ("broker_logs", "incident_logs")]
    heads = split_log_lines(logs[0].union(logs[1])).where("level is not null").select("logger", "message").collect()
    assert sum(r.lines for r in found) == len(heads)
    groups = defaultdict(list)
    for r in found:
        words = r.template.split(" ") if r.template else []
        for other in groups[r.logger, len(words)]:
            assert 2 * sum(a == b != "<*>" for a, b in zip(words, other)) <= len(words)
        groups[r.logger, len(words)].append(words)
        assert r.lines == 1 or 2 * words.count("<*>") < max(1, len(words))
    for r in heads:
        words = [w for w in r.message.split(" ") if w]
        assert any(all(t in ("<*>", w) for t, w in zip(template, words)) for template in groups[r.logger, len(words)])
