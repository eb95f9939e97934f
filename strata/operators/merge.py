"""Upserts expressed as joins.

Parquet has no row-level writes, so a merge computes the new state of the
target as a DataFrame, marked per row with ``_action`` (insert, update or
unchanged); the caller writes it to a new location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """``left.k <=> right.k`` for every key (NULL matches NULL)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_scd1(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 upsert on unique keys.

    A matched target row takes every source column, NULLs included, with no
    recency check; new keys are inserted; other target rows stay.  Both
    sides must be unique on ``keys`` and carry the same columns.  One full
    outer join on the keys: the side is chosen by a presence marker, never
    by ``coalesce``, so a NULL in the source still overwrites.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__present"))
    cond = reduce(lambda a, b: a & b, [F.col(f"t__{k}") == F.col(f"s__{k}") for k in keys])
    j = t.join(s, cond, "full_outer")
    from_source = F.col("s__present").isNotNull()
    action = (
        F.when(from_source & F.col("t__present").isNotNull(), F.lit(UPDATE))
        .when(from_source, F.lit(INSERT))
        .otherwise(F.lit(UNCHANGED))
    )
    return j.select(
        *[F.when(from_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in cols],
        action.alias(ACTION),
    )


def keyed_merge(target: DataFrame, source: DataFrame, keys: list[str],
                update_columns: list[str] | None = None) -> DataFrame:
    """Upsert where the target may repeat a key and NULL keys match.

    Every target row whose keys equal (NULL-safe) a source row's takes the
    source values of ``update_columns`` (default: all non-key columns);
    unmatched source rows are inserted; other target rows stay.  The source
    must be unique on ``keys``.
    """
    cols = target.columns
    update_columns = update_columns or [c for c in cols if c not in keys]
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__present"))
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(s[f"s__{k}"]) for k in keys])
    matched = target.join(s, cond, "left")
    hit = F.col("s__present").isNotNull()
    kept = matched.select(
        *[
            (F.when(hit, F.col(f"s__{c}")).otherwise(F.col(c)) if c in update_columns else F.col(c)).alias(c)
            for c in cols
        ],
        F.when(hit, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED)).alias(ACTION),
    )
    t_keys = target.select(*[F.col(k).alias(f"t__{k}") for k in keys])
    anti = reduce(lambda a, b: a & b, [source[k].eqNullSafe(t_keys[f"t__{k}"]) for k in keys])
    inserted = source.join(t_keys, anti, "left_anti").select(*cols, F.lit(INSERT).alias(ACTION))
    return kept.unionByName(inserted)


def action_metrics() -> list:
    """Aggregates counting a merge's inserted, updated and deleted rows, for ``observe``."""
    return [F.count_if(F.col(ACTION) == a).alias(f"rows_{name}") for a, name in ((INSERT, "inserted"), (UPDATE, "updated"), (DELETE, "deleted"))]


def action_counts(merged: DataFrame) -> DataFrame:
    """Rows inserted, updated and left unchanged by a merge, as one row."""
    a = F.col(ACTION)
    return merged.agg(
        F.count_if(a == INSERT).alias("rows_inserted"),
        F.count_if(a == UPDATE).alias("rows_updated"),
        F.count_if(a == UNCHANGED).alias("rows_unchanged"),
    )
