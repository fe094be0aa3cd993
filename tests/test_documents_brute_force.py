"""Document delivery jobs against a plain-Python replay of the message table."""

import json
from collections import Counter

import pytest

from sillage.plans import documents, streams


def _object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _integer(value):
    return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None


def _string(value):
    return value if isinstance(value, str) else None


def _fields(obj):
    return _integer(obj.get("id")), _string(obj.get("msg")), _string(obj.get("agent_timestamp"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = spark.read.parquet(f"{folder}/connector_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    return folder, [r.asDict() for r in rows.collect()]


def test_index_and_dead_letters(spark, messages):
    folder, rows = messages
    index = Counter()
    dead = Counter()
    for r in rows:
        obj = _object(r["value"])
        if obj is not None:
            doc_id = f"{r['topic']}+{r['partition']}+{r['offset']}"
            index[(doc_id, r["partition"], r["offset"]) + _fields(obj) + (r["value"],)] += 1
        elif r["value"] is not None:
            dead[(r["topic"], r["partition"], r["offset"], r["key"], r["value"])] += 1
    got = Counter(tuple(x) for x in streams.document_index_stream(spark, folder).collect())
    assert got == index
    letters = streams.dead_letter_routing(spark, folder).collect()
    assert Counter(tuple(x)[:5] for x in letters) == dead
    assert all(x.reason for x in letters)


def test_keyed_upsert(spark, messages):
    folder, rows = messages
    latest = {}
    for r in sorted(rows, key=lambda x: x["offset"]):
        if r["key"] is None or (r["value"] is not None and _object(r["value"]) is None):
            continue
        latest[r["key"]] = r
    want = Counter((k, r["offset"]) + _fields(_object(r["value"])) + (r["value"],)
                   for k, r in latest.items() if r["value"] is not None)
    got = Counter(tuple(x) for x in streams.keyed_document_upsert(spark, folder).collect())
    assert got == want


def test_encode(spark, messages):
    folder, rows = messages
    want = Counter()
    for r in rows:
        obj = _object(r["value"])
        if obj is not None:
            want[(r["partition"], r["offset"], _fields(obj))] += 1
    got = Counter()
    for x in documents.connector_message_encode(spark, folder).collect():
        decoded = json.loads(x.json)
        assert list(decoded) == ["id", "msg", "agent_timestamp"]
        got[(x.partition, x.offset, tuple(decoded.values()))] += 1
    assert got == want
