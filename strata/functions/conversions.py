"""Typing of raw profile text.

Every conversion is a built-in Spark expression, so the whole silver
projection stays inside one whole-stage-codegen span.  A value that does
not convert becomes NULL and the row survives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal numeral: optional sign, ASCII digits with an optional
# point and fraction (".5" and "5." allowed), optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Exponents of four digits and more: the value is nothing, or too wide.
TINY_PATTERN = r"[eE]-0*[1-9][0-9]{3,}\z"
HUGE_PATTERN = r"[eE][+]?0*[1-9][0-9]{3,}\z"

# Flag spellings, compared after trimming spaces and lower-casing.
TRUE_TOKENS = ["true", "t", "yes", "y", "on", "1"]
FALSE_TOKENS = ["false", "f", "no", "n", "off", "0"]

# Accepted date layouts: each regex guards the whole text, the pattern
# then checks that it names a real calendar date.
DATE_FORMATS: list[tuple[str, str]] = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeral(c: Column | str) -> Column:
    """The space-trimmed text when it is a plain numeral, else NULL.

    Exponents far outside 38 digits never reach the cast, which would build
    a number of that length.
    """
    t = F.trim(_col(c))
    plain = F.when(t.rlike(TINY_PATTERN), F.lit("0")).when(~t.rlike(HUGE_PATTERN), t)
    return F.when(t.rlike(NUMERAL_PATTERN), plain)


def try_number(c: Column | str, scale: int = 0) -> Column:
    """Raw text to ``decimal(38, scale)``, rounding half away from zero.

    Commas, currency signs, letters, NaN, infinity, empty text and values
    too wide for 38 digits give NULL.
    """
    return _numeral(c).try_cast(T.DecimalType(38, scale))


def exact_decimal(c: Column | str, scale: int = 18) -> Column:
    """Raw text as a finer decimal, for audits of the rounding itself.

    Values too wide for ``scale`` places, where rounding the fraction cannot
    matter any more, give the widest number that has them, with their sign.
    """
    n = _numeral(c)
    widest = F.lit(Decimal(10 ** (37 - scale))).cast(T.DecimalType(38, scale))
    wide = n.try_cast(T.DecimalType(38, 0))
    return F.coalesce(n.try_cast(T.DecimalType(38, scale)), F.when(wide > 0, widest).when(wide < 0, -widest))


def try_boolean(c: Column | str) -> Column:
    """Raw flag text to boolean; unknown spellings give NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(*TRUE_TOKENS), F.lit(True)).when(t.isin(*FALSE_TOKENS), F.lit(False))


def try_date(c: Column | str, formats: list[tuple[str, str]] | None = None) -> Column:
    """Raw text to a date when the whole text matches one accepted layout."""
    c = _col(c)
    parts = [F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in (formats or DATE_FORMATS)]
    return F.coalesce(*parts)


def tenant_key(c: Column | str) -> Column:
    """Tenant key: the country upper-cased with full Unicode mapping, untrimmed."""
    return F.upper(_col(c))


def number_cast(c: Column | str, scale: int = 0) -> Column:
    """Strict cast to the declared number type (rounds, never truncates)."""
    return _col(c).cast(T.DecimalType(38, scale))
