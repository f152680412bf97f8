"""Column expressions: split rule, UTF-8 repair, report text, cell bytes."""

import pytest
from pyspark.sql import functions as F

from zonepulse.functions.cells import int32_cell_value, text_cell_value
from zonepulse.functions.decode import decode_location, is_malformed_utf8
from zonepulse.functions.report import report_count, report_line, report_location
from zonepulse.functions.split import split_tokens, token_count
from zonepulse.functions.timebuckets import batch_number, epoch_floor, utc_day
from zonepulse.operators.console import java_split

SPLIT_CASES = [
    ("downtown, airport, suburb", ["downtown", " airport", " suburb"]),
    ("a,b,a", ["a", "b", "a"]),
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a,b,,", ["a", "b"]),
    (",,,", []),
    ("", [""]),
    ("a, ", ["a", " "]),
    ("A,a", ["A", "a"]),
    ('"a,b"', ['"a', 'b"']),
    ("São Paulo,東京", ["São Paulo", "東京"]),
    ("a,\r", ["a", "\r"]),
    ("x\r", ["x\r"]),
    (None, None),
]


def test_split_rule(spark):
    df = spark.createDataFrame([(v,) for v, _ in SPLIT_CASES], "value string")
    rows = df.select("value", split_tokens("value").alias("t"),
                     token_count("value").alias("n")).collect()
    expected = dict(SPLIT_CASES)
    for r in rows:
        assert r.t == expected[r.value], r.value
        assert r.n == len(expected[r.value] or [])


def test_split_law_joined_tokens_equal_line_without_trailing_commas(spark):
    lines = ["a,b,,c,,", ",x,", "only", " , ,", "a,b"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    for r in df.select("value", F.array_join(split_tokens("value"), ",").alias("j")).collect():
        assert r.j == r.value.rstrip(",")


@pytest.mark.parametrize("raw", [
    b"a\xffb", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"abc\xe2\x82",
    "São Paulo".encode(), b"", b"a,b", "東京　".encode(),
])
def test_decode_matches_maximal_subpart_replacement(spark, raw):
    df = spark.createDataFrame([(bytearray(raw),)], "v binary")
    r = df.select(decode_location("v").alias("s"), is_malformed_utf8("v").alias("bad")).first()
    assert r.s == raw.decode("utf-8", "replace")
    try:
        raw.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    assert r.bad == (not valid)


def test_decode_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "v binary")
    r = df.select(decode_location("v").alias("s"), is_malformed_utf8("v").alias("bad")).first()
    assert r.s is None and r.bad is False


REPORT_CASES = [
    ("downtown", 3, "Location: downtown - Demand Count: 3"),
    ("a,b", 3, "Location: a,b - Demand Count: 3"),
    ("", 3, "Location:  - Demand Count: 3"),
    (None, 3, "Location: null - Demand Count: 3"),
    ("zone: 5", 3, "Location: zone: 5 - Demand Count: 3"),
    ("north - gate", 3, "Location: north - gate - Demand Count: 3"),
    ("a - b: c", 3, "Location: a - b: c - Demand Count: 3"),
    ("x - Demand Count: 7", 12, "Location: x - Demand Count: 7 - Demand Count: 12"),
]


def test_report_round_trip(spark):
    df = spark.createDataFrame([(loc, n) for loc, n, _ in REPORT_CASES],
                               "location string, demand_count long")
    rows = df.select("location", "demand_count", report_line("location", "demand_count")
                     .alias("line")).collect()
    expected = {(loc, n): line for loc, n, line in REPORT_CASES}
    for r in rows:
        assert r.line == expected[(r.location, r.demand_count)]
    parsed = (spark.createDataFrame([(line,) for _, _, line in REPORT_CASES], "line string")
              .select(report_location("line").alias("l"), report_count("line").alias("c"))
              .collect())
    back = sorted((r.l, r.c) for r in parsed)
    want = sorted(("null" if loc is None else loc, n) for loc, n, _ in REPORT_CASES)
    assert back == want


def test_report_rejects_non_report_lines(spark):
    lines = ["junk", "Time: 1772409760000 ms", "Location: a - Demand Count: ",
             "Location: a - Demand Count: 9223372036854775808", "Location: a - Demand Count: 1x",
             "Location: a - Demand Count: 5\n"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    assert df.where(report_count("line").isNotNull()).count() == 0


def test_legacy_split_example(spark):
    df = spark.createDataFrame([("Location: a - b: c - Demand Count: 3",)], "c string")
    p = java_split(F.col("c"), " - ")
    r = df.select(java_split(F.get(p, 0), ": ").alias("a"),
                  java_split(F.get(p, 1), ": ").alias("b")).first()
    assert r.a[1] == "a" and r.b[1] == "c"


def test_java_split_drops_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("a - b - ",), (" - ",), ("",), ("x",)], "c string")
    got = {r.c: r.p for r in df.select("c", java_split(F.col("c"), " - ").alias("p")).collect()}
    assert got == {"a - b - ": ["a", "b"], " - ": [], "": [], "x": ["x"]}


@pytest.mark.parametrize("count,int32_hex,text_hex", [
    (1, "00000001", "31"),
    (10, "0000000A", "3130"),
    (256, "00000100", "323536"),
    (1000, "000003E8", "31303030"),
    (2147483647, "7FFFFFFF", "32313437343833363437"),
])
def test_cell_encodings(spark, count, int32_hex, text_hex):
    df = spark.createDataFrame([(count,)], "n long")
    r = df.select(F.hex(int32_cell_value("n")).alias("i"), F.hex(text_cell_value("n")).alias("t")
                  ).first()
    assert (r.i, r.t) == (int32_hex, text_hex)


def test_int32_cell_raises_beyond_range(spark):
    df = spark.createDataFrame([(2147483648,)], "n long")
    with pytest.raises(Exception):
        df.select(int32_cell_value("n")).collect()


def test_time_buckets_ignore_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-03-02 00:00:19.999999 UTC' AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = df.select(F.unix_micros(epoch_floor("t", 10_000_000)).alias("b"),
                      utc_day("t").alias("d"), batch_number("t").alias("n")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.b == 1772409610000000
    assert str(r.d) == "2026-03-02"
    assert r.n == 1
