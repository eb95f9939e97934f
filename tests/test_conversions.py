"""Typing of raw text: numbers, flags, dates and the tenant key."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import tenant_key, try_boolean, try_date, try_number


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_round_half_away_from_zero(spark):
    values = ["2.5", "-2.5", "0.49", ".5", "+3", "1e3", " 7 ", "9" * 38, "79.5", "0.19", "5."]
    want = [3, -3, 0, 1, 3, 1000, 7, int("9" * 38), 80, 0, 5]
    assert [int(x) for x in _one(spark, try_number, values)] == want


def test_bad_numbers_become_null(spark):
    values = ["1,000", "$5", "abc", "NaN", "inf", "", "9" * 39, "12k", "n/a", None, "\t7"]
    assert _one(spark, try_number, values) == [None] * len(values)


def test_flags(spark):
    values = ["true", "T", "Yes", "y", "on", "1", " on ", "FALSE", "f", "No", "n", "off", "0", "2", "maybe", "N/A", None]
    want = [True] * 7 + [False] * 6 + [None] * 4
    assert _one(spark, try_boolean, values) == want


def test_dates(spark):
    ok = ["2025-01-31", "2025-1-5", "01/31/2025", "31-Jan-2025"]
    want = [dt.date(2025, 1, 31), dt.date(2025, 1, 5), dt.date(2025, 1, 31), dt.date(2025, 1, 31)]
    assert _one(spark, try_date, ok) == want
    bad = ["2025-02-30", "2025", "2025-01-31 junk", "1700000000", "2025-01-31 10:00:00", " 2025-01-31", "yesterday"]
    assert _one(spark, try_date, bad) == [None] * len(bad)


def test_tenant_key_upper_cases_fully_without_trimming(spark):
    assert _one(spark, tenant_key, ["india", "Straße", "türkiye ", None]) == ["INDIA", "STRASSE", "TÜRKIYE ", None]


def _python_number(text):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if len(str(abs(d))) > 38 else int(d)


numerals = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**6, max_value=10**6).map(str),
    st.from_regex(r"[ +-]?[0-9]{0,4}[.]?[0-9]{0,3}([eE][+-]?[0-9])?", fullmatch=True),
    st.text(max_size=6),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numerals, min_size=1, max_size=30))
def test_numbers_match_exact_decimal_rule(spark, values):
    got = _one(spark, try_number, values)
    assert [None if g is None else int(g) for g in got] == [_python_number(v) for v in values]
