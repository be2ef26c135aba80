"""Edge cases of manifest parsing and lenient typing, with hand-computed answers."""

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from capflow.functions import coerce
from capflow.functions.jsontext import json_kind, sanitize_json, truthy, with_parsed_json
from capflow.operators.manifests import read_manifests


def _one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sanitize_replaces_literals_outside_strings(spark):
    texts = ['{"a":NaN,"b":"NaN x","c":[-Infinity]}', '{"d": 1e999, "e": "x\\"NaN", "f": -1.5e400, "g": 1e308}',
             '{"a": "unterminated NaN', '[Infinity, 12, -0.5]', None]
    out = _one_col(spark, texts, sanitize_json)
    assert out[0] == '{"a":null,"b":"NaN x","c":[null]}'
    assert out[1] == '{"d": null, "e": "x\\"NaN", "f": null, "g": 1e308}'
    assert out[2] == '{"a": "unterminated NaN'
    assert out[3] == '[null, 12, -0.5]'
    assert out[4] is None


def test_parse_errors_and_objects(spark):
    # Made-up manifest texts covering each error code.
    texts = ['{"a":1,"a":2}', '﻿{"a":1}', '{"a":1} junk', '{"a":1', '', '[1]', None, '{"b":NaN}', ' {"c":{}}\n']
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    rows = read_manifests(df).select("error", "metadata_json").collect()
    errors = [r.error for r in rows]
    assert errors == [None, "invalid_json", "invalid_json", "invalid_json", "invalid_json", "not_object",
                      "unreadable", None, None]
    assert json.loads(rows[0].metadata_json) == {"a": 2}
    assert json.loads(rows[7].metadata_json) == {"b": None}
    assert json.loads(rows[8].metadata_json) == {"c": {}}


def _typed(spark, docs, fn):
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    parsed = with_parsed_json(df, F.col("t"), "v", "ok")
    return [r[0] for r in parsed.select(fn(F.col("v"))).collect()]


def test_boolean_rule(spark):
    assert _typed(spark, ['" YES "', '"0"', '1', '"t"', 'true', 'null', '" n"'], coerce.as_boolean) == [
        True, False, None, None, True, None, False]


def test_int_rule(spark):
    assert _typed(spark, ['7.9', '"7.9"', '" 7 "', 'true', '-7.9', '"+12"', '"n/a"'], coerce.as_int) == [
        7, None, 7, 1, -7, 12, None]


def test_double_rule(spark):
    out = _typed(spark, ['"93.5"', '"n/a"', 'false', '" -1e3 "', '"Infinity"', '"1_000"', '"1.5d"'], coerce.as_double)
    assert out[:5] == [93.5, None, 0.0, -1000.0, float("inf")]
    assert out[5:] == [None, None]


def test_date_rule(spark):
    out = _typed(spark, ['"2026-02-22T23:30:00-05:00"', '20260222', '"22/02/2026"', '{"$date":"2026-01-12T23:49:58Z"}',
                         '"2026-02-30"', '{"$date": 1768200000000}'], coerce.as_date)
    assert out == [date(2026, 2, 22), None, None, date(2026, 1, 12), None, date(2026, 1, 12)]


def test_timestamp_rule(spark):
    out = _typed(spark, ['"2026-01-06T16:11:11.397245Z"', '"2026-01-06T18:11:11+02:00"', '"2026-01-06 16:11"',
                         '"2026"', '"20260222T175519"', '{"$date":"2026-01-12T06:49:58.775Z"}', '"2026-02-30T00:00:00"'],
                 coerce.as_timestamp)
    utc = timezone.utc
    expected = [datetime(2026, 1, 6, 16, 11, 11, 397245, utc), datetime(2026, 1, 6, 16, 11, 11, tzinfo=utc),
                datetime(2026, 1, 6, 16, 11, tzinfo=utc), None, None,
                datetime(2026, 1, 12, 6, 49, 58, 775000, utc), None]
    got = [None if v is None else v.replace(tzinfo=utc) for v in out]
    assert got == expected


def test_truthiness_and_kinds(spark):
    docs = ['"false"', '0', 'null', '""', '[]', '{}', '[0]', '0.5', 'true']
    assert _typed(spark, docs, truthy) == [True, False, False, False, False, False, True, True, True]
    assert _typed(spark, docs, json_kind) == ["string", "number", "null", "string", "array", "object", "array",
                                              "number", "boolean"]


def test_long_and_overflowing_manifests(spark):
    numbers = "[" + ",".join(str(i / 7) for i in range(60_000)) + "]"
    texts = [f'{{"a":{numbers},"b":NaN}}', '{"a":10e308,"b":[1.8e308,-1.8e308,1.7e308],"c":"1e999"}', '{"a":1},0] junk',
             '{"a": "unclosed NaN']
    rows = read_manifests(spark.createDataFrame([(t,) for t in texts], "content string")).select("error", "metadata_json").collect()
    assert [r.error for r in rows] == [None, None, "invalid_json", "invalid_json"]
    first = json.loads(rows[0].metadata_json)
    assert len(first["a"]) == 60_000 and first["b"] is None
    assert json.loads(rows[1].metadata_json) == {"a": None, "b": [None, None, 1.7e308], "c": "1e999"}


def test_dates_out_of_range_are_null(spark):
    docs = ['{"$date": 9223372036854775807}', '{"$date": {"$numberLong": "-9223372036854775808"}}', '{"$date": 0}']
    assert [v and v.year for v in _typed(spark, docs, coerce.as_timestamp)] == [None, None, 1970]
