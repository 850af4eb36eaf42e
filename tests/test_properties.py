"""Property tests: the strict text parsers against Python's own parsing, and dense keys against a sort."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time, parse_date_key, parse_integer, parse_money
from tidemark.operators.keys import dense_row_numbers

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
JAVA_SPACE = " \t\n\x0b\f\r"
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def money_expected(text):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    if not DECIMAL_TEXT.fullmatch(s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) <= Decimal("99999999.99") else None


def integer_expected(text):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    value = int(s)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def date_key_expected(text):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


number_like = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, min_value=Decimal("-1e9"), max_value=Decimal("1e9")).map(str),
    st.floats(allow_nan=True, allow_infinity=True, width=64).map(repr),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,10}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
    st.text(alphabet="0123456789.,eE+- aN\t", max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=60))
def test_money_and_integer_parsing_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.m, r.n) for r in df.select("i", parse_money("t").alias("m"), parse_integer("t").alias("n"))
           .collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == money_expected(t), (t, got[i][0])
        assert got[i][1] == integer_expected(t), (t, got[i][1])


date_like = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.from_regex(r"\A[1-9][0-9]{3}(0[0-9]|1[0-3])([0-3][0-9])\Z"),
    st.text(alphabet="0123456789- ", max_size=10),
)


@SETTINGS
@given(st.lists(date_like, min_size=1, max_size=60))
def test_date_keys_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_date_key("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == date_key_expected(t), (t, got[i])


time_like = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.isoformat()),
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S")),
    st.sampled_from(["", "not-a-time", "2026-13-02T10:00:00", "2026-12-01 10:00:00", "2026-12-01",
                     "2026-02-30T00:00:00"]),
)


@SETTINGS
@given(st.lists(time_like, min_size=1, max_size=40))
def test_event_times_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", event_time("t").alias("ts")).collect()}
    for i, t in enumerate(texts):
        try:
            want = dt.datetime.fromisoformat(t) if "T" in t else None
        except ValueError:
            want = None
        if want is not None and want.tzinfo is not None:
            want = None
        assert got[i] == want, (t, got[i])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 10 ** 6)), min_size=0, max_size=200,
                unique_by=lambda t: t[2]),
       st.integers(1, 9))
def test_dense_keys_number_every_row_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    order = [F.col("a").asc(), F.col("b").asc(), F.col("c").asc()]
    keyed = dense_row_numbers(df, order, "k", num_partitions=parts).collect()
    assert [(r.a, r.b, r.c) for r in sorted(keyed, key=lambda r: r.k)] == sorted(rows)
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))
