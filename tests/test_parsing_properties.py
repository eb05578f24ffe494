"""The text parsers against plain-Python versions of the same rules, on generated strings (made up for the
test, many deliberately malformed)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_date, parse_date_code, parse_date_time_12h, parse_int_text

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_int(text):
    if text is None:
        return None
    m = re.fullmatch(r" *([+-]?[0-9]+) *", text)
    if not m or not m.group(1).lstrip("+-").isascii():
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def python_code(text, year=2024):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime(year, int(text[0:2]), int(text[2:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return dt.datetime(int(text[6:10]), int(text[0:2]), int(text[3:5]))
    except ValueError:
        return None


def python_12h(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)", text)
    if not m:
        return None
    hour12 = int(m.group(4))
    if not 1 <= hour12 <= 12:
        return None
    hour = hour12 % 12 + (12 if m.group(7) == "PM" else 0)
    try:
        return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), hour, int(m.group(5)),
                           int(m.group(6)))
    except ValueError:
        return None


int_text = st.one_of(
    st.none(),
    st.text(alphabet=" +-0123456789,.aN\t\n１", max_size=14),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.tuples(st.sampled_from(["", " ", "  "]), st.integers(-(2**31), 2**31 - 1), st.sampled_from(["", " "]))
      .map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
)
code_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 x\n", max_size=9),
    st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61))
      .map(lambda t: "%02d%02d%02d%02d" % t),
)
date_text = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2025)).map(lambda t: "%02d/%02d/%04d" % t),
    st.tuples(st.integers(1, 12), st.integers(1, 28), st.integers(2000, 2024)).map(lambda t: "%d/%d/%04d" % t),
    st.text(alphabet="0123456789/ ", max_size=11),
)
dt12_text = st.one_of(
    st.none(),
    st.tuples(st.integers(1, 12), st.integers(1, 31), st.integers(2015, 2025), st.integers(0, 13),
              st.integers(0, 60), st.integers(0, 59), st.sampled_from(["AM", "PM", "am", "XM"]))
      .map(lambda t: "%02d/%02d/%04d %02d:%02d:%02d %s" % t),
)


def _spark(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.out for r in df.select("i", expr(F.col("t")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(int_text, min_size=1, max_size=40))
def test_integer_text_matches_python(spark, values):
    assert _spark(spark, values, parse_int_text) == [python_int(v) for v in values]


@SETTINGS
@given(st.lists(code_text, min_size=1, max_size=40))
def test_date_code_matches_python(spark, values):
    assert _spark(spark, values, lambda c: parse_date_code(c, 2024)) == [python_code(v) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_date_matches_python(spark, values):
    assert _spark(spark, values, parse_date) == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(dt12_text, min_size=1, max_size=40))
def test_12_hour_matches_python(spark, values):
    assert _spark(spark, values, parse_date_time_12h) == [python_12h(v) for v in values]


def _trunc_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def python_mean_fahrenheit(arr):
    if arr is None or len(arr) == 0 or any(t is None for t in arr):
        return None
    return _trunc_div(_trunc_div(sum(arr), len(arr)) * 9, 5) + 32


arrays = st.lists(st.one_of(st.none(), st.lists(st.one_of(st.integers(-60, 60), st.none()), max_size=8)),
                  min_size=1, max_size=30)


@SETTINGS
@given(arrays)
def test_array_folds_match_python(spark, values):
    from quarry.functions import arrays as A

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c array<int>")
    rows = df.select("i", A.to_fahrenheit("c").alias("f"), A.mean_fahrenheit("c").alias("m"),
                     A.above("c", 38).alias("h")).orderBy("i").collect()
    for r, arr in zip(rows, values):
        if arr is None:
            assert (r.f, r.m, r.h) == (None, None, None)
            continue
        assert r.f == [None if t is None else _trunc_div(t * 9, 5) + 32 for t in arr]
        assert r.m == python_mean_fahrenheit(arr)
        assert r.h == [t for t in arr if t is not None and t > 38]


@SETTINGS
@given(st.lists(st.one_of(
    st.tuples(st.integers(-9 * 10**12, 9 * 10**12), st.one_of(st.just(0), st.integers(10**5, 10**6))),
    st.tuples(st.integers(-(10**6), 10**6), st.integers(0, 1000)),
), min_size=1, max_size=30))
def test_exact_mean_matches_decimal_arithmetic(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from quarry.operators.aggregates import mean_decimal

    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(pairs)], "i int, s bigint, n bigint")
    got = [r.m for r in df.select("i", mean_decimal(F.col("s"), F.col("n")).alias("m")).orderBy("i").collect()]
    expected = [None if n == 0 else (Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for s, n in pairs]
    assert got == expected
