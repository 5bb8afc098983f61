"""Column helpers, checked on hand-computed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldflow.functions.jsontext import number_text, object_text, string_text, instant_text
from fieldflow.functions.text import code_point_sum, safe_name
from fieldflow.functions.times import parse_instant_lenient, parse_utc_z, parse_zoned_instant
from fieldflow.operators.enrich import md5_text
from fieldflow.plans.migration import hash_shard_of


def test_number_text_matches_shortest_round_trip(spark):
    cases = [(22.0, "22"), (1e7, "10000000"), (1.5e-4, "0.00015"), (41.09, "41.09"), (-0.0, "0"),
             (1e21, "1e+21"), (2.5e-7, "2.5e-7"), (-3.5, "-3.5"), (float("nan"), None), (None, None),
             (123456789.123, "123456789.123")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]
    assert got == [want for _, want in cases]


def test_document_checksum_matches_saved_digest(spark):
    # The sample document whose MD5 the original migration saved.
    df = spark.createDataFrame([("FARM-003", "SNS-1003", dt.datetime(2025, 11, 1, 6, 13), 41.09, 29.14, 3.53)],
                               "farmId string, deviceId string, ts_utc timestamp, soil_moisture double, "
                               "temp_c double, battery_v double")
    text = object_text([("farmId", string_text(F.col("farmId"))), ("deviceId", string_text(F.col("deviceId"))),
                        ("ts_utc", instant_text(F.col("ts_utc"))),
                        ("soil_moisture", number_text(F.col("soil_moisture"))),
                        ("temp_c", number_text(F.col("temp_c"))), ("battery_v", number_text(F.col("battery_v")))])
    row = df.select(text.alias("t"), md5_text(text).alias("m")).first()
    assert row.t == ('{"farmId":"FARM-003","deviceId":"SNS-1003","ts_utc":"2025-11-01T06:13:00Z",'
                     '"soil_moisture":41.09,"temp_c":29.14,"battery_v":3.53}')
    assert row.m == "a3ac45ac7617d1746a12c6ada00941f0"


def test_string_text_escapes(spark):
    # Made-up text with a quote, a backslash, a newline and non-ASCII letters.
    df = spark.createDataFrame([('a"b\\c\n日本',), (None,)], "s string")
    got = [r[0] for r in df.select(string_text(F.col("s"))).collect()]
    assert got == ['"a\\"b\\\\c\\n日本"', None]


def test_code_point_sum_and_hash_shard(spark):
    df = spark.createDataFrame([("SNS-1003",), ("",), (None,), ("é",)], "s string")
    rows = df.select(code_point_sum(F.coalesce(F.col("s"), F.lit(""))).alias("c"),
                     hash_shard_of(F.col("s"), 4).alias("h")).collect()
    assert [(r.c, r.h) for r in rows] == [(485, 2), (0, 1), (0, 1), (233, 2)]


def test_safe_name(spark):
    df = spark.createDataFrame([("readings_FARM 1.b/x:2025-10-01",)], "s string")
    assert df.select(safe_name(F.col("s"))).first()[0] == "readings_FARM_1.b_x_2025-10-01"


def test_instant_parsers(spark):
    texts = ["2025-09-07T08:25:09.207Z", "2025-09-26T04:31:35.000-08:00", "2025-09-07T08:25:09+05:30",
             "2025-09-07T08:25:09", "2025-09-07", "yesterday", "2025-09"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_zoned_instant(F.col("t")).alias("z"), parse_instant_lenient(F.col("t")).alias("l"),
                     parse_utc_z(F.col("t")).alias("u")).collect()
    assert rows[0].z == dt.datetime(2025, 9, 7, 8, 25, 9, 207000)
    assert rows[1].z == dt.datetime(2025, 9, 26, 12, 31, 35)
    assert rows[2].z == dt.datetime(2025, 9, 7, 2, 55, 9)
    assert rows[3].z is None and rows[3].l == dt.datetime(2025, 9, 7, 8, 25, 9)
    assert rows[4].z is None and rows[4].l == dt.datetime(2025, 9, 7)
    assert rows[5].l is None and rows[6].l is None
    assert rows[0].u is not None and rows[1].u is None and rows[3].u is None
