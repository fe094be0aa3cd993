"""Flow-record jobs against a plain-Python evaluation of the same rules over whole tables."""

import json
from collections import Counter

import pytest

from sillage.plans import records as plans

_MISSING = object()


def _load_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _blank(value):
    return value is None or (isinstance(value, str) and value.strip() == "")


def _is_string(value):
    return isinstance(value, str)


def _fires(function, fields_text, args, record):
    names = fields_text.split(",")
    if function == "CHECKNULL":
        return any(n in record and _blank(record[n]) for n in names)
    if function == "CHECKNULL1":
        return any(k != "id_content" and _blank(v) for k, v in record.items())
    if function == "START_WITH":
        if args is None:
            return False
        return any(_is_string(record.get(n, _MISSING)) and any(record[n].startswith(a) for a in args)
                   for n in names)
    return function == "FORCEDTRUE"


FUNCTIONS = {"CHECKNULL", "CHECKNULL1", "START_WITH", "FORCEDTRUE", "FORCEDFALSE"}


def _rule_status(rule, record):
    """1 fires, 0 passes, -1 invalid (in target order)."""
    parts = rule.split("@")
    if parts[0] not in FUNCTIONS or len(parts) < 2:
        return -1
    for target in parts[1].split("#"):
        if target.count("*") > 1:
            return -1
        if "*" in target:
            names, args = target.split("*")
            if _fires(parts[0], names, args.split("|"), record):
                return 1
        elif _fires(parts[0], target, None, record):
            return 1
    return 0


def _rule_list_outcome(text, record):
    if record is None:
        return None, True
    if text is None:
        return 0, False
    rules = [r.strip() for r in text.strip().strip("[]").replace('"', "").split(",")]
    for rule in rules:
        status = _rule_status(rule.removeprefix("COMPUTE_SEPARATELY_"), record)
        if status == 1:
            return 1, False
        if status == -1:
            return None, True
    return 0, False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rows(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    table = spark.read.parquet(f"{folder}/flow_records.parquet")
    return folder, [r.asDict() for r in table.collect()]


def test_flag_blank(spark, rows):
    folder, records = rows
    want = Counter((r["record_id"], "nom" in o and _blank(o["nom"]))
                   for r in records if (o := _load_object(r["body"])) is not None)
    got = Counter((r.record_id, r.flag) for r in plans.flag_blank(spark, folder).collect())
    assert got == want


def test_flag_any_blank(spark, rows):
    folder, records = rows
    want = Counter((r["record_id"], any(k != "id_content" and _blank(v) for k, v in o.items()))
                   for r in records if (o := _load_object(r["body"])) is not None)
    got = Counter((r.record_id, r.flag) for r in plans.flag_any_blank(spark, folder).collect())
    assert got == want


def test_flag_prefix(spark, rows):
    folder, records = rows
    want = Counter((r["record_id"], isinstance(o.get("ville"), str) and o["ville"].startswith(("Sa", "Ka")))
                   for r in records if (o := _load_object(r["body"])) is not None)
    got = Counter((r.record_id, r.flag) for r in plans.flag_prefix(spark, folder).collect())
    assert got == want


def test_flag_rule(spark, rows):
    folder, records = rows
    want = Counter((r["record_id"], _rule_status(plans.DIRECT_RULE, o) == 1)
                   for r in records if (o := _load_object(r["body"])) is not None)
    got = Counter((r.record_id, r.flag) for r in plans.flag_rule(spark, folder).collect())
    assert got == want


def test_flag_ruleset(spark, rows):
    folder, records = rows
    rules = [x.strip() for x in plans.RULE_LIST.replace("COMPUTE_SEPARATELY_", "").strip("[]")
             .replace('"', "").split(",")]
    want = Counter((r["record_id"], int(any(_rule_status(rule, o) == 1 for rule in rules)))
                   for r in records if (o := _load_object(r["body"])) is not None)
    got = Counter((r.record_id, r.result) for r in plans.flag_ruleset(spark, folder).collect())
    assert got == want


def test_flow_rule_evaluation(spark, rows):
    folder, records = rows
    want = Counter((r["record_id"],) + _rule_list_outcome(r["patternprocess"], _load_object(r["body"]))
                   for r in records)
    got = Counter((r.record_id, r.result, r.failed) for r in plans.flow_rule_evaluation(spark, folder).collect())
    assert got == want


def test_json_field_extraction(spark, rows):
    folder, records = rows
    want = Counter()
    for r in records:
        o = _load_object(r["body"])
        names = list(dict.fromkeys(n.strip() for n in r["fields"].split(","))) if r["fields"] else []
        if o is not None and r["fields"] and r["fields"].strip() and all(n in o for n in names):
            want[(r["record_id"], "success", json.dumps([[n, o[n]] for n in names]))] += 1
        else:
            want[(r["record_id"], "failure", r["body"])] += 1
    got = Counter()
    for r in plans.json_field_extraction(spark, folder).collect():
        content = json.dumps([[k, v] for k, v in json.loads(r.content).items()]) if r.route == "success" \
            else r.content
        got[(r.record_id, r.route, content)] += 1
    assert got == want


def _typed(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    if kind == "int":
        return value if -(2**31) <= value < 2**31 else None
    return value if -(2**63) <= value < 2**63 else None


def test_flow_record_parse(spark, rows):
    from sillage.operators.records import RECORD_FIELDS
    folder, records = rows
    want = Counter()
    for r in records:
        o = _load_object(r["body"])
        typed = tuple(_typed(o.get(n), k) if o is not None else None for n, k in RECORD_FIELDS.items())
        want[(r["record_id"], o is not None) + typed] += 1
    got = Counter(tuple(r) for r in plans.flow_record_parse(spark, folder).collect())
    assert got == want
