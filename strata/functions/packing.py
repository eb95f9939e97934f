"""Many text columns as one text, and back.

A row of 58 short texts takes about three times the memory of their characters, which
counts where whole rows are sorted or shuffled.  Packed texts compare like the
columns one after another, NULL lowest, and different columns never give equal packed texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# END stands between texts.  ESCAPE begins the pairs that stand for these two characters; alone it is an empty text.
END, ESCAPE = "\0", "\1"
PAIRS = [(ESCAPE, "\1\2"), (END, "\1\1")]


def _packed(text: Column) -> Column:
    """A text without END; NULL is nothing."""
    escaped = text
    for plain, pair in PAIRS:
        escaped = F.replace(escaped, F.lit(plain), F.lit(pair))
    return F.when(text == "", F.lit(ESCAPE)).otherwise(F.coalesce(escaped, F.lit("")))


def _unpacked(part: Column) -> Column:
    """The reverse of ``_packed``."""
    text = part
    for plain, pair in reversed(PAIRS):
        text = F.replace(text, F.lit(pair), F.lit(plain))
    return F.when(part == ESCAPE, F.lit("")).when(part != "", text)


def pack_texts(columns: list[str]) -> Column:
    """The texts of ``columns`` as one text."""
    return F.array_join(F.transform(F.array(*columns), _packed), END)


def unpack_texts(df: DataFrame, packed: str, columns: list[str]) -> DataFrame:
    """``df`` with the texts packed in column ``packed`` in its place.

    All texts come out of one array, so that expressions on them stay short when Spark plans them.
    """
    split = df.withColumn(packed, F.transform(F.split(packed, END), _unpacked))
    return split.selectExpr(*[f"`{c}`" for c in df.columns if c != packed], *[f"`{packed}`[{i}] AS `{c}`" for i, c in enumerate(columns)])
