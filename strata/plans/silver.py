"""Clean (silver) users table: typing, newest version per user, upserts.

The clean table holds one row per ``user_id`` with 60 typed columns.  A
user's newest raw version wins: greatest ``load_timestamp``, then greatest
``source_file_name``, then the greatest 58 fields compared in column order
(NULL lowest).  Recency is by load, not by export date, so a late file
loaded after newer exports still wins.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.clock import ntz_literal
from strata.functions.conversions import tenant_key, try_boolean, try_date, try_number
from strata.operators.dedup import newest_per_key
from strata.operators.merge import ACTION, INSERT, UPDATE, merge_scd1
from strata.schemas import PROFILE_COLUMNS, PROFILE_FIELDS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

KEY = "user_id"
VERSION_ORDER = ["load_timestamp", "source_file_name"]
MERGE_STATUS = "Transformation completed successfully"
# The raw record that a stored clean row rests on; its order decides which of two versions is newer.
RECORD = "raw_record"
RECORD_ORDER = [*VERSION_ORDER, *PROFILE_COLUMNS]
CLEAN_STATE_SCHEMA = T.StructType([*SILVER_SCHEMA, T.StructField(RECORD, T.StructType([RAW_SCHEMA[c] for c in RECORD_ORDER]))])


def typed_column(name: str, kind: str):
    c = F.col(name)
    if kind == "n":
        return try_number(c).alias(name)
    if kind == "b":
        return try_boolean(c).alias(name)
    if kind == "d":
        return try_date(c).alias(name)
    return c.alias(name)


@lru_cache(maxsize=1)
def _typed_columns(application: str) -> list[Column]:
    """The clean columns by their raw names, built once for each Spark application.

    Building them takes over a second, which a stream would spend on every small batch.
    """
    cols = []
    for name, kind in PROFILE_FIELDS:
        cols.append(typed_column(name, kind))
        if name == "country":
            cols.append(tenant_key(F.col("country")).alias("tenant_id"))
    return [*cols, F.col("load_timestamp")]


def silver_projection(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type raw rows into the 60 clean columns; filters and deduplicates nothing.

    Numbers become ``decimal(38,0)``, flags booleans, the login date a date;
    ``tenant_id`` is the upper-cased country; ``source_file_name`` is dropped
    unless listed in ``keep``, whose columns pass through unchanged.
    """
    return raw.select(*_typed_columns(raw.sparkSession.sparkContext.applicationId), *keep)


def newest_versions(raw: DataFrame) -> DataFrame:
    """The newest raw version of each non-NULL user, lineage kept."""
    return newest_per_key(raw, [KEY], VERSION_ORDER, PROFILE_COLUMNS)


def silver_current_build(raw: DataFrame) -> DataFrame:
    """The clean users table rebuilt from a whole raw table.

    Deduplicates before typing, so only one row per user is converted.
    """
    return silver_projection(newest_versions(raw)).select(*SILVER_COLUMNS)


def struct_of(columns: list[str]) -> Column:
    """``columns`` as one struct, as a single expression, since a call for each column adds up in small batches."""
    return F.expr(f"struct({', '.join(columns)})")


def with_record(newest: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Raw versions typed into the clean columns, each with the raw record it rests on, and the columns ``keep``."""
    recorded = newest.withColumn(RECORD, struct_of(RECORD_ORDER))
    return silver_projection(recorded, keep=[RECORD, *keep]).select(*CLEAN_STATE_SCHEMA.names, *keep)


def silver_as_of(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The clean table as it stood after the loads up to ``as_of``."""
    t = ntz_literal(as_of)
    return silver_current_build(raw.where(F.col("load_timestamp") <= t))


def silver_upsert(silver: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into the clean table, marking each user.

    Each batch user takes its newest batch version, typed, overwriting every
    column (NULLs included, no recency check).  ``_action`` is insert,
    update (even if no value changed) or unchanged.
    """
    batch = silver_current_build(batch_raw)
    return merge_scd1(silver.select(*SILVER_COLUMNS), batch, [KEY])


def merge_summary(merged: DataFrame) -> DataFrame:
    """One summary row of a silver merge: users inserted, updated, deleted."""
    a = F.col(ACTION)
    return merged.agg(
        F.count_if(a == INSERT).cast("bigint").alias("rows_inserted"),
        F.count_if(a == UPDATE).cast("bigint").alias("rows_updated"),
        F.count_if(a == "delete").cast("bigint").alias("rows_deleted"),
    ).select("*", F.lit(MERGE_STATUS).alias("status"))


def recompute_touched(silver: DataFrame, after_raw: DataFrame, touched: DataFrame) -> DataFrame:
    """Recompute touched users from the raw rows they still have.

    ``touched`` holds the ``user_id`` values a raw change feed mentions.
    Untouched users keep their clean rows; a touched user with no raw rows
    left is deleted.  Returns the new clean table with ``_action``
    (insert, update, delete or unchanged); deleted users appear once, with
    their old row, so the caller can count them and filter them out.
    """
    keys = touched.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    # Filtered after the dedup, so that raw rows are shuffled once; few keys are filtered before it by the optimizer.
    fresh = silver_projection(newest_versions(after_raw).join(keys, KEY, "left_semi")).select(*SILVER_COLUMNS)
    old = silver.select(*SILVER_COLUMNS)
    kept = old.join(keys, KEY, "left_anti").withColumn(ACTION, F.lit("unchanged"))
    old_touched = old.join(keys, KEY, "left_semi")
    merged = merge_scd1(old_touched, fresh, [KEY])
    # Touched users that exist only in the old state lost all their rows.
    merged = merged.withColumn(ACTION, F.when(F.col(ACTION) == "unchanged", F.lit("delete")).otherwise(F.col(ACTION)))
    return kept.unionByName(merged)
