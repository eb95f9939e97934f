"""Rows dealt to the partitions of a table that is about to be written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.packing import pack_texts, unpack_texts

_TEXTS = "__texts"


def deal_by(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` repartitioned and sorted by ``column``, with their texts packed on the way.

    The write finds them in the order that it needs, so it does not sort whole rows again.
    """
    texts = [f.name for f in rows.schema.fields if f.dataType == T.StringType() and f.name != column]
    packed = rows.select(*[c for c in rows.columns if c not in texts], pack_texts(texts).alias(_TEXTS)) if len(texts) > 1 else rows
    dealt = packed.repartition(column).sortWithinPartitions(column)
    return unpack_texts(dealt, _TEXTS, texts).select(*rows.columns) if len(texts) > 1 else dealt
