"""Audits of the raw table, the typing and the declared keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.conversions import tenant_key
from strata.functions.packing import pack_texts
from strata.plans.reports import export_date
from strata.plans.silver import typed_column
from strata.schemas import PROFILE_FIELDS, RAW_COLUMNS, TYPED_COLUMNS

# Declared keys of the layer tables.
DECLARED_KEYS: list[tuple[str, list[str]]] = [
    ("users_clean", ["user_id"]),
    ("tenant_engagement", ["tenant_id"]),
    ("user_snapshots", ["user_id", "snapshot_date"]),
    ("content_daily", ["tenant_id", "content_type_preference", "snapshot_date"]),
]


def user_version_history(raw: DataFrame) -> DataFrame:
    """Per user: raw versions, distinct loads, first and last load, distinct tenants."""
    return raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_distinct("load_timestamp").cast("bigint").alias("loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.count_distinct(tenant_key(F.col("country"))).cast("bigint").alias("tenants"),
    )


def tenant_key_map(raw: DataFrame) -> DataFrame:
    """Raw country spellings, the tenant key each feeds, rows and users per spelling."""
    return raw.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    ).select("country", tenant_key(F.col("country")).alias("tenant_id"), "rows", "users")


def tenant_distinct_users_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw rows and HyperLogLog++ distinct users per tenant over the whole raw table.

    Each task keeps one fixed-size sketch per tenant and the sketches merge
    after the shuffle, so memory does not grow with users.  A relative
    standard deviation of 1% keeps every estimate well within 5%.
    """
    return raw.select(tenant_key(F.col("country")).alias("tenant_id"), "user_id").groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
    )


def file_first_loads(raw: DataFrame) -> DataFrame:
    """Per source file, its earliest load time (one row per file)."""
    return raw.groupBy("source_file_name").agg(F.min("load_timestamp").alias("first_load"))


def daily_load_volume(raw: DataFrame) -> DataFrame:
    """Per load day: rows, files, users, rows lacking a user, rows of re-loaded files.

    Rows are first reduced to one row per (file, load, user); the per-file
    first load is joined to that small table, never to raw rows.
    """
    per = raw.groupBy("source_file_name", "load_timestamp", "user_id").agg(F.count(F.lit(1)).alias("n"))
    firsts = file_first_loads(raw)
    j = per.join(firsts, "source_file_name", "left")
    reloaded = F.when(F.col("load_timestamp") > F.col("first_load"), F.col("n")).otherwise(F.lit(0))
    return j.groupBy(F.to_date("load_timestamp").alias("load_date")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("source_file_name").cast("bigint").alias("files"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("null_user_rows"),
        F.sum(reloaded).cast("bigint").alias("reloaded_rows"),
    )


def file_load_report(raw: DataFrame) -> DataFrame:
    """Per (file, load): rows appended, loads of that file, rows lacking a user."""
    from pyspark.sql import Window

    per = raw.groupBy("source_file_name", "load_timestamp").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("user_id").isNull()).cast("bigint").alias("null_user_rows"),
    )
    loads = F.count(F.lit(1)).over(Window.partitionBy("source_file_name"))
    return per.select("source_file_name", "load_timestamp", "rows", loads.cast("bigint").alias("loads_of_file"),
                      "null_user_rows")


def late_file_report(raw: DataFrame) -> DataFrame:
    """Files first loaded on a later day than the export date in their name."""
    firsts = file_first_loads(raw).select(
        "source_file_name",
        export_date(F.col("source_file_name")).alias("export_date"),
        F.to_date("first_load").alias("first_load_date"),
    )
    return firsts.where(F.col("first_load_date") > F.col("export_date")).select(
        "source_file_name", "export_date", "first_load_date",
        F.datediff("first_load_date", "export_date").cast("int").alias("days_late"),
    )


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Raw records repeated within one load of one file (equal in all 60 columns).

    The other columns are compared by a SHA-256 digest, so that whole records are neither sorted nor shuffled.
    """
    shown = ["source_file_name", "load_timestamp", "user_id"]
    digest = F.unhex(F.sha2(pack_texts([c for c in RAW_COLUMNS if c not in shown]), 256)).alias("digest")
    groups = raw.groupBy(*shown, digest).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return groups.where(F.col("copies") > 1).select(*shown, "copies")


def conversion_loss_audit(raw: DataFrame) -> DataFrame:
    """Per typed column: raw values present, and present values lost by typing.

    One pass: every count is an aggregate of the same scan, and the single
    result row is turned into one row per column.
    """
    kinds = dict(PROFILE_FIELDS)
    aggs = []
    for c in TYPED_COLUMNS:
        typed = typed_column(c, kinds[c])
        aggs.append(F.count(F.col(c)).alias(f"p__{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & typed.isNull()).alias(f"l__{c}"))
    wide = raw.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p__{c}").alias("present"),
                               F.col(f"l__{c}").alias("lost")) for c in TYPED_COLUMNS])
    long = wide.select(F.explode(pairs).alias("r")).select("r.*")
    return long.select(
        "column_name",
        F.col("present").cast("bigint").alias("present"),
        F.col("lost").cast("bigint").alias("lost"),
        F.when(F.col("present") > 0, F.col("lost").cast("double") / F.col("present").cast("double")).alias("lost_ratio"),
    )


def key_quality(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Rows, rows with a NULL key part, repeated keys and the rows sharing them."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = df.select(*keys, null_key.alias("null_key")).groupBy(*keys, "null_key").agg(
        F.count(F.lit(1)).alias("n"))
    dup = ~F.col("null_key") & (F.col("n") > 1)
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("null_key"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("null_key_rows"),
        F.count_if(dup).cast("bigint").alias("duplicate_keys"),
        F.sum(F.when(dup, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*").fillna(0, subset=["rows", "null_key_rows", "duplicate_rows"])


def tenant_fold(tenant) -> F.Column:
    """Fold a tenant key: compatibility decomposition, no combining marks, one
    apostrophe form, spaces trimmed and collapsed, upper case.

    The decomposition runs as a vectorised pandas function (Spark has no
    Unicode normalisation); every other step is a built-in expression.
    """
    def decompose(s: pd.Series) -> pd.Series:
        # Defined here so workers receive it by value, without importing this package.
        from unicodedata import normalize

        return s.map(lambda v: None if v is None else normalize("NFKD", v))

    nfkd = F.pandas_udf(decompose, "string")(tenant)
    no_marks = F.regexp_replace(nfkd, r"\p{M}", "")
    apostrophe = F.regexp_replace(no_marks, "’", "'")
    spaced = F.trim(F.regexp_replace(apostrophe, r"\s+", " "))
    return F.upper(spaced)


def tenant_alias_candidates(raw: DataFrame) -> DataFrame:
    """Tenant keys that fold to the same text: one country split into several tenants.

    Raw rows are first counted per tenant key, so the fold runs once per
    distinct key, never per row.
    """
    keys = raw.select(tenant_key(F.col("country")).alias("tenant_id")).where(F.col("tenant_id").isNotNull()) \
        .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
    folded = keys.select("tenant_id", "rows", tenant_fold(F.col("tenant_id")).alias("alias_key"))
    groups = folded.groupBy("alias_key").agg(
        F.array_sort(F.collect_list("tenant_id")).alias("tenant_ids"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return groups.where(F.size("tenant_ids") >= 2).select("alias_key", "tenant_ids", "rows")


def null_overwrite_audit(before: DataFrame, merged: DataFrame) -> DataFrame:
    """Per clean column, values a merge replaced with NULL, and NULLs it filled.

    Only users the merge marked ``update`` count.  One join of the two
    states on ``user_id`` and one aggregate, turned into one row per column.
    """
    from strata.schemas import SILVER_COLUMNS

    cols = [c for c in SILVER_COLUMNS if c != "user_id"]
    b = before.select("user_id", *[F.col(c).alias(f"b__{c}") for c in cols])
    a = merged.where(F.col("_action") == "update").select("user_id", *[F.col(c).alias(f"a__{c}") for c in cols])
    j = a.join(b, "user_id")
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(f"b__{c}").isNotNull() & F.col(f"a__{c}").isNull()).alias(f"o__{c}"))
        aggs.append(F.count_if(F.col(f"b__{c}").isNull() & F.col(f"a__{c}").isNotNull()).alias(f"f__{c}"))
    wide = j.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o__{c}").cast("bigint").alias("overwritten_with_null"),
                              F.col(f"f__{c}").cast("bigint").alias("filled")) for c in cols])
    return wide.select(F.explode(rows).alias("r")).select("r.*")
