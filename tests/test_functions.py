"""Edge cases of the column expressions: tokens, parsing, time text, decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.functions import (
    decode_utf8,
    event_review_text,
    event_text,
    parse_click_line,
    tokens,
    ts_text,
    url_view_count_text,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("line, expected", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x y z", ["x y", "z"]),
    ("  lead", ["", "", "lead"]),
])
def test_tokens(spark, line, expected):
    assert one(spark, tokens(F.col("v")), line, "v string") == expected


@pytest.mark.parametrize("line, expected", [
    ("Mary ./home 1000", ("Mary", "./home", 1000)),
    ("Mary, ./home, 1000", ("Mary,", "./home,", 1000)),
    ("Bob ./cart 2000 extra", ("Bob", "./cart", 2000)),
    ("Bob ./cart 2000\t", ("Bob", "./cart", 2000)),
    ("Bob ./cart 2000\r", ("Bob", "./cart", 2000)),
    ("Bob ./cart +2000", ("Bob", "./cart", 2000)),
    ("Bob ./cart -5", ("Bob", "./cart", -5)),
    ("Bob ./cart 9223372036854775807", ("Bob", "./cart", 9223372036854775807)),
    ("Bob ./cart", None),
    ("Bob  ./cart 2000", None),
    ("Bob ./cart 1.5", None),
    ("Bob ./cart 1.5e12", None),
    ("Bob ./cart NaN", None),
    ("Bob ./cart 92233720368547758070", None),
    ("Mary,./home,1000", None),
    ("", None),
    (None, None),
])
def test_parse_click_line(spark, line, expected):
    got = one(spark, parse_click_line(F.col("v")), line, "v string")
    if expected is None:
        assert not got["ok"] and got["user"] is None and got["timestamp"] is None
    else:
        assert got["ok"] and (got["user"], got["url"], got["timestamp"]) == expected


@pytest.mark.parametrize("ms, text", [
    (1000, "1970-01-01 00:00:01.0"),
    (3300, "1970-01-01 00:00:03.3"),
    (1230, "1970-01-01 00:00:01.23"),
    (1001, "1970-01-01 00:00:01.001"),
    (-1, "1969-12-31 23:59:59.999"),
    (1777852800000, "2026-05-04 00:00:00.0"),
])
def test_ts_text(spark, ms, text):
    assert one(spark, ts_text(F.col("v")), ms, "v long") == text


def test_ts_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, ts_text(F.col("v")), 1230, "v long") == "1970-01-01 00:00:01.23"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_record_texts(spark):
    row = spark.createDataFrame([("Mary", None, 1000)], "user string, url string, timestamp long")
    out = row.select(event_text().alias("a"), event_review_text().alias("b")).first()
    assert out["a"] == "Event{user='Mary',url='null',timestamp=1970-01-01 00:00:01.0}"
    assert out["b"] == "EventReview{user='Mary', url='null', timestamp=1970-01-01 00:00:01.0}"
    uvc = spark.createDataFrame([("./home", 1, 0, 2000)],
                                "url string, count long, window_start long, window_end long")
    assert uvc.select(url_view_count_text().alias("t")).first()["t"] == (
        "UrlViewCount{url='./home', count=1, windowStart=1970-01-01 00:00:00.0, "
        "windowEnd=1970-01-01 00:00:02.0}")


@pytest.mark.parametrize("payload, text", [
    (b"Velka /x 1", "Velka /x 1"),
    (b"\xff\xfeab\xc3", "��ab�"),
    (b"a\xe2\x82b", "a�b"),
    (None, None),
])
def test_decode_utf8(spark, payload, text):
    # Byte strings made up for the test, some deliberately not valid UTF-8.
    assert one(spark, decode_utf8(F.col("v")), payload, "v binary") == text


def test_line_ends_of_other_scripts_are_no_part_of_a_number(spark):
    from clickflow.functions.parse import parse_click_line

    lines = spark.createDataFrame([("a b 12",), ("a b 12\u0085",), ("a b 12 ",), ("a b 12\r",)], "value string")
    assert [r.ok for r in lines.select(parse_click_line("value")["ok"].alias("ok")).collect()] == [True, False, False, True]


def test_any_64_bit_time_has_a_text(spark):
    from clickflow.functions.time import ts_text

    times = spark.createDataFrame([(1001,), (999_999_999_999_999,), (2**63 - 1,), (-2**63,)], "ms long")
    found = [r.t for r in times.select(ts_text("ms").alias("t")).collect()]
    assert found[:2] == ["1970-01-01 00:00:01.001", "33658-09-27 01:46:39.999"] and all(found)
    assert found[2].startswith("292278994-08-17 07:12:55")
