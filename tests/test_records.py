import json

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sillage.functions import json as J
from sillage.operators import records as rec


def _bodies(spark, bodies, extra=None):
    rows = [(i, b) + ((extra[i],) if extra else ()) for i, b in enumerate(bodies)]
    schema = "record_id bigint, body string" + (", other string" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_select_fields_examples(spark):
    # Records, including the malformed ones, are made up for the test.
    bodies = ['{"nom":"toto", "age":25, "ville":"dakar"}', '{"age":1,"nom":null}', '{"nom":"x"}', "[1]", "{bad",
              '{"nom":"a","nom":"b","age":2}']
    df = spark.createDataFrame([(i, b, "nom, age") for i, b in enumerate(bodies)],
                               "record_id bigint, body string, fields string")
    got = {r.record_id: r for r in rec.select_fields(df).collect()}
    assert got[0].route == "success" and json.loads(got[0].content) == {"nom": "toto", "age": 25}
    assert list(json.loads(got[0].content)) == ["nom", "age"]
    assert got[1].route == "success" and list(json.loads(got[1].content).items()) == [("nom", None), ("age", 1)]
    assert got[2].route == "failure" and "age" in got[2].error and got[2].content == bodies[2]
    assert got[3].route == "failure" and got[3].content == "[1]"
    assert got[4].route == "failure" and got[4].content == "{bad"
    assert json.loads(got[5].content) == {"nom": "b", "age": 2}


def test_select_fields_repeated_and_missing_names(spark):
    df = spark.createDataFrame([(1, '{"a":1,"b":2}', "b , a, b"), (2, '{"a":1}', None), (3, '{"a":1}', "  ")],
                               "record_id bigint, body string, fields string")
    got = {r.record_id: r for r in rec.select_fields(df).collect()}
    assert list(json.loads(got[1].content).items()) == [("b", 2), ("a", 1)]
    assert got[2].route == "failure" and got[3].route == "failure"


def test_parse_records_types(spark):
    bodies = ['{"id_content": 5, "nom": " x ", "age": 3000000000, "prix": "12", "ville": 7}', "42",
              '{"id_content": 1.5, "age": 30, "prix": 12}']
    got = rec.parse_records(_bodies(spark, bodies)).orderBy("record_id").collect()
    assert (got[0].parsed, got[0].id_content, got[0].nom, got[0].age, got[0].prix, got[0].ville) == (
        True, 5, " x ", None, None, None)
    assert got[1].parsed is False and got[1].nom is None
    assert (got[2].id_content, got[2].age, got[2].prix) == (None, 30, 12)


def test_profile_laws(spark, tables):
    df = spark.read.parquet(f"{tables}/flow_records.parquet")
    objects = df.where(J.parse_object(F.col("body")).isNotNull()).count()
    for r in rec.field_profile(df).collect():
        assert r.present == r.nulls + r.strings + r.numbers + r.others
        assert r.present + r.absent == objects
        assert r.blanks <= r.strings


def test_route_orders(spark):
    bodies = ['{"destination":"local","nomclient":"A","ville":"V"}',
              '{"destination":"Local","nomclient":"A","ville":7}',
              '{"nomclient":null,"timestamp":"2024-01-01_000000"}', "[]"]
    got = rec.route_orders(_bodies(spark, bodies)).orderBy("record_id").collect()
    assert len(got) == 3
    assert got[0].route == "local" and got[0].file_name.startswith("local_") and got[0].nomclient is None
    assert (got[1].route, got[1].nomclient, got[1].ville) == ("publish", "A", "7")
    assert json.loads(got[2].message) == {"nomclient": None, "ville": None, "timestamp": "2024-01-01_000000"}


# ------------------------------------------------------------------ rules


def _flag(spark, body, rule_column):
    df = _bodies(spark, [body])
    return df.select(rule_column(J.parse_object(F.col("body"))).alias("f")).first().f


_field = st.sampled_from(["a", "b", "c"])
_value = st.one_of(st.none(), st.sampled_from(["", " ", "Sa", "xS", "Ka1"]), st.integers(-2, 2))
_rule = st.one_of(
    st.builds(lambda f: f"CHECKNULL@{f}", _field),
    st.builds(lambda f, g: f"CHECKNULL@{f}#{g}", _field, _field),
    st.just("CHECKNULL1@a"),
    st.builds(lambda f, p: f"START_WITH@{f}*{p}", _field, st.sampled_from(["S", "K|x", "", "Sa|Ka"])),
    st.builds(lambda f: f"START_WITH@{f}", _field),
    st.sampled_from(["FORCEDTRUE@a", "FORCEDFALSE@a"]),
)


def test_local_file_name_uses_the_given_clock(spark):
    import datetime as dt
    fixed = F.lit(dt.datetime(2024, 3, 1, 10, 11, 12)).cast("timestamp")
    got = rec.route_orders(_bodies(spark, ['{"destination":"local"}', '{"destination":"x"}']), now=fixed)
    rows = got.orderBy("record_id").collect()
    assert rows[0].file_name == "local_2024-03-01_101112.json"
    assert json.loads(rows[1].message)["timestamp"] == "2024-03-01_101112"
