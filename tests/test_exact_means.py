"""Means and ratios of any valid number, against exact fractions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction
from strata.functions.conversions import exact_decimal, try_number
from strata.functions.derived import like_ratio, safe_ratio

NINES = 10**38 - 1


def half_away(x: Fraction) -> int:
    whole = int(abs(x) + Fraction(1, 2))
    return whole if x >= 0 else -whole


def frame(spark, groups):
    rows = [(i, None if a is None else Decimal(a), None if b is None else Decimal(b)) for i, g in enumerate(groups) for a, b in g]
    return spark.createDataFrame(rows, "g int, a decimal(38,0), b decimal(38,0)")


def test_numerals_end_where_the_text_ends(spark):
    texts = ["79", "79\n", "1e-100000000", "1e100000000", "1e21", "9" * 38, "9" * 39, " 7 ", "1e3", "-2.5", "1e0003"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(try_number("t").alias("n"), exact_decimal("t").alias("e"))
    rows = df.collect()
    assert [None if r.n is None else int(r.n) for r in rows] == [79, None, 0, None, 10**21, NINES, None, 7, 1000, -3, 1000]
    assert rows[4].e >= 80 and rows[5].e >= 80 and rows[6].e is None


def test_ratios_of_the_widest_number(spark):
    row = frame(spark, [[(NINES, NINES)]]).select(like_ratio("a", "b").alias("l"), safe_ratio("a", "b").alias("s")).first()
    assert row.l == 1.0 and row.s == 1
