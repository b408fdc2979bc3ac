"""Scalar functions and small operators on rows the tests build, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.jsontext import canonical_json, canonical_json_text
from tablesync.functions.numeric import numeric_form
from tablesync.operators import hierarchy, validate


def test_slug_replaces_each_non_ascii_alnum(spark):
    df = spark.createDataFrame([(1, "Q1: Café  P&L"), (2, None)], "id bigint, name string")
    got = df.select(hierarchy.entity_url(F.lit("https://bi.example.com"), F.lit("collection"), F.col("id"), F.col("name"))).collect()
    assert got[0][0] == "https://bi.example.com/collection/1-q1--caf---p-l"
    assert got[1][0] is None


def test_canonical_json_keeps_number_text():
    assert canonical_json_text('{"b": 1.50, "a": [2e3, true, null], "c": "x\\u00e9/\\n\\u0001"}') == (
        '{"a":[2e3,true,null],"b":1.50,"c":"xé/\\n\\u0001"}'
    )
    assert canonical_json_text("not json") is None


def test_canonical_json_udf(spark):
    df = spark.createDataFrame([('{"z": {"b": 1, "a": 2}}',), (None,)], "v string")
    assert [r[0] for r in df.select(canonical_json(F.col("v"))).collect()] == ['{"z":{"a":2,"b":1}}', None]


def test_numeric_form_rules(spark):
    rows = [(dt.datetime(1970, 1, 1, 0, 0, 1, 900000, tzinfo=dt.timezone.utc), dt.date(1970, 1, 2), True, "héllo", "01:02:03", '{"a": 1}')]
    df = spark.createDataFrame(rows, "ts timestamp, d date, b boolean, s string, t string, j string")
    got = df.select(
        numeric_form(F.col("ts"), T.TimestampType()),
        numeric_form(F.col("d"), T.DateType()),
        numeric_form(F.col("b"), T.BooleanType()),
        numeric_form(F.col("s"), T.StringType()),
        numeric_form(F.col("t"), T.StringType(), "time without time zone"),
        numeric_form(F.col("j"), T.StringType(), "jsonb"),
    ).first()
    assert [float(x) for x in got] == [1.0, 86400.0, 1.0, 5.0, 6.0, 7.0]


def test_match_places(spark):
    df = spark.createDataFrame([(1.234, 1.231), (1.4, 1.6), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(validate.match_places(F.col("a"), F.col("b"), 3)).collect()]
    assert got == [2, None, None]


def test_collection_paths_with_missing_ancestor(spark):
    rows = [(1, "/", "Root"), (2, "/1/", "Mid"), (3, "/1/2/", "Leaf"), (5, "/1/4/", "Orphan")]
    df = spark.createDataFrame(rows, "id bigint, location string, name string")
    got = {r.id: r.parents for r in hierarchy.collection_ancestors(df, salts=3).collect()}
    assert got == {1: None, 2: ["Root", "Mid"], 3: ["Root", "Mid", "Leaf"], 5: ["Root", None, "Orphan"]}
    parts = {(r.id, r.pos, r.part) for r in hierarchy.path_explode(df).collect()}
    assert (1, 1, None) in parts and (3, 2, 2) in parts


def test_ancestor_names_are_not_repeated_for_every_task(spark, small):
    # Of a stored table Spark knows the size before the names are repeated for the salts.
    found = hierarchy.collection_ancestors(spark.read.parquet(f"{small}/collections.parquet"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_sql_functions(spark):
    from tablesync.functions import sql

    sql.register(spark)
    row = spark.sql("SELECT entity_url('https://x', 'collection', 7, 'Q1: Café  P&L') AS u, slug(NULL) AS s").first()
    assert row.u == "https://x/collection/7-q1--caf---p-l" and row.s is None


def test_timestamp_encodings(spark):
    from tablesync.functions import timestamps as ts

    df = spark.createDataFrame(
        [("2025-01-03 10:11:12.5+00", "2025-01-01T06:32:07.113370+00:00", 0)], "src string, iso string, pg bigint"
    )
    row = df.select(
        ts.unix_micros(F.col("src")).alias("a"),
        ts.unix_micros(F.col("iso")).alias("b"),
        ts.from_protocol_micros(F.col("pg")).alias("c"),
        ts.naive_text(F.col("src").try_cast("timestamp_ntz")).alias("d"),
    ).first()
    assert row.a == 1_735_899_072_500_000 and row.b == 1_735_713_127_113_370
    assert row.c.replace(tzinfo=dt.timezone.utc) == dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
