"""Keep one row per key by an ordering, as an aggregation.

``max`` over a struct compares its fields in order with NULL lowest, so the
greatest struct is the newest version.  Unlike a window ``row_number`` this
is an aggregate with a map-side partial step: a hot key holding a third of
all rows collapses to one row per input partition before the shuffle, and
no single task ever holds a whole group.

Neighbouring text columns are packed into one for the sort and the shuffle, as
wide rows would fill several times their share of both.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.packing import pack_texts, unpack_texts

_PACKED = "__greatest"


def keep_greatest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (NULL lowest).

    Columns not in ``order`` break remaining ties in their column order, so
    the result is deterministic; rows still tied are identical.
    """
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    kinds = {f.name: f.dataType for f in df.schema.fields}
    texts = [list(run) for is_text, run in groupby(order + rest, lambda c: kinds[c] == T.StringType()) if is_text]
    runs = {run[0]: run for run in texts if len(run) > 1}
    packed = {c for run in runs.values() for c in run[1:]}
    fields = [(pack_texts(runs[c]) if c in runs else F.col(c)).alias(c) for c in order + rest if c not in packed]
    # Packed in a step of its own, as the sort before an aggregate holds the columns that the aggregate reads.
    rows = df.select(*keys, F.struct(*fields).alias(_PACKED))
    out = rows.groupBy(*keys).agg(F.max(_PACKED).alias(_PACKED)).select(*keys, f"{_PACKED}.*")
    for first, run in runs.items():
        out = unpack_texts(out.withColumnRenamed(first, _PACKED), _PACKED, run)
    return out.select(*df.columns)


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], tie_break: list[str] | None = None) -> DataFrame:
    """Newest version per key: greatest ``order``, then ``tie_break`` columns.

    Rows with a NULL key are left out.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    ordered = order + [c for c in (tie_break or []) if c not in order and c not in keys]
    return keep_greatest(df.where(cond), keys, ordered)
