"""Reports over the clean users table and its published gold state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.conversions import exact_decimal
from strata.functions.derived import default_label, engagement_tier, like_ratio, subscriber_flag
from strata.operators.dedup import newest_per_key
from strata.plans.silver import KEY, VERSION_ORDER
from strata.schemas import TENANT_MEASURES


def _share(df: DataFrame, group: str, count: str) -> DataFrame:
    """Add ``share``: a row's count over its group's total, as a double.

    The input is already aggregated (one row per tenant and label), so the
    window sees a handful of rows per tenant.
    """
    total = F.sum(count).over(Window.partitionBy(group))
    return df.withColumn("share", F.col(count).cast("double") / total.cast("double"))


def tenant_tier_distribution(silver: DataFrame) -> DataFrame:
    tiers = silver.select("tenant_id", engagement_tier("user_engagement_score").alias("engagement_level"))
    counts = tiers.groupBy("tenant_id", "engagement_level").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return _share(counts, "tenant_id", "users")


def content_type_mix(silver: DataFrame) -> DataFrame:
    labels = silver.select("tenant_id", default_label("content_type_preference").alias("content_label"))
    counts = labels.groupBy("tenant_id", "content_label").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return _share(counts, "tenant_id", "users")


def stale_users(silver: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Per tenant: users, users not seen since ``days`` before ``day``, and unknown logins."""
    cutoff = F.date_sub(F.lit(day).cast("date"), days)
    return silver.groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("last_login_date") < cutoff).cast("bigint").alias("stale_users"),
        F.count_if(F.col("last_login_date").isNull()).cast("bigint").alias("unknown_login_users"),
    )


def subscription_status_audit(silver: DataFrame) -> DataFrame:
    """Clean users per exact status spelling, and whether it counts as active."""
    return silver.groupBy("subscription_status").agg(F.count(F.lit(1)).cast("bigint").alias("users")).select(
        "subscription_status", "users", subscriber_flag("subscription_status").alias("counts_active")
    )


def user_derived_fields(silver: DataFrame) -> DataFrame:
    return silver.select(
        "user_id",
        "tenant_id",
        engagement_tier("user_engagement_score").alias("engagement_level"),
        subscriber_flag("subscription_status").alias("subscriber"),
        default_label("content_type_preference").alias("content_label"),
        like_ratio("likes_given_per_day", "comments_written_per_day").alias("like_ratio"),
    )


def tier_rounding_audit(newest_raw: DataFrame) -> DataFrame:
    """Users whose tier from the rounded score differs from the tier of the exact score.

    ``newest_raw`` is the newest raw version per user, so the raw text and
    the clean score come from the same version.
    """
    from strata.functions.conversions import tenant_key, try_number

    raw_score = F.col("user_engagement_score")
    df = newest_raw.select(
        "user_id",
        tenant_key(F.col("country")).alias("tenant_id"),
        exact_decimal(raw_score).alias("exact"),
        engagement_tier(try_number(raw_score)).alias("rounded_tier"),
    ).select("*", engagement_tier(F.col("exact")).alias("exact_tier"))
    return df.where(F.col("rounded_tier") != F.col("exact_tier")).select(
        "user_id", "tenant_id", F.col("exact").cast("decimal(38,6)").alias("raw_score"), "rounded_tier", "exact_tier"
    )


def engagement_score_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the score per tenant.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches across partitions: rank error at most n/accuracy.
    """
    scored = silver.where(F.col("user_engagement_score").isNotNull())
    q = F.percentile_approx("user_engagement_score", [0.5, 0.9], accuracy)
    return scored.groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_users"), q.alias("q")
    ).select(
        "tenant_id",
        "scored_users",
        F.col("q")[0].cast("decimal(38,0)").alias("p50"),
        F.col("q")[1].cast("decimal(38,0)").alias("p90"),
    )


def latest_published_tenants(published: DataFrame) -> DataFrame:
    """Per non-NULL tenant, its row with the latest stamp, or ambiguous if several share it."""
    rows = published.where(F.col("tenant_id").isNotNull())
    latest = rows.groupBy("tenant_id").agg(F.max("last_updated").alias("latest"))
    top = rows.join(latest, "tenant_id").where(F.col("last_updated").eqNullSafe(F.col("latest")))
    counted = top.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in TENANT_MEASURES],
    )
    return counted.select(
        "tenant_id",
        (F.col("n") > 1).alias("ambiguous"),
        *[F.when(F.col("n") == 1, F.col(c)).alias(c) for c in TENANT_MEASURES],
    )


def tenant_metrics_drift(fresh: DataFrame, published: DataFrame) -> DataFrame:
    """New, vanished, changed and unchanged tenants between fresh and published metrics."""
    new = fresh.where(F.col("tenant_id").isNotNull()).select(
        "tenant_id", *[F.col(c).alias(f"new_{c}") for c in TENANT_MEASURES], F.lit(True).alias("in_new"))
    old = latest_published_tenants(published).select(
        "tenant_id", "ambiguous", *[F.col(c).alias(f"old_{c}") for c in TENANT_MEASURES], F.lit(True).alias("in_old"))
    j = old.join(new, "tenant_id", "full_outer")
    same = F.lit(True)
    for c in TENANT_MEASURES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    status = (
        F.when(F.col("ambiguous"), F.lit("ambiguous"))
        .when(F.col("in_old").isNull(), F.lit("new"))
        .when(F.col("in_new").isNull(), F.lit("vanished"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        "tenant_id",
        F.col("old_total_users").cast("bigint").alias("old_total_users"),
        F.col("new_total_users").cast("bigint").alias("new_total_users"),
        F.col("old_avg_engagement_score").cast("decimal(38,0)").alias("old_avg_engagement_score"),
        F.col("new_avg_engagement_score").cast("decimal(38,0)").alias("new_avg_engagement_score"),
        status.alias("status"),
    )


EXPORT_DATE_PATTERN = r"([0-9]{8})"


def export_date(file_name) -> F.Column:
    """The export date in a file's base name: its first run of 8 digits as yyyyMMdd."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    digits = F.regexp_extract(base, EXPORT_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def stale_overwrite_report(raw: DataFrame) -> DataFrame:
    """Users whose winning version came from a file exported earlier than one loaded before it.

    The raw rows are first reduced to one row per (user, file, load), so a
    user with a very large number of raw rows shrinks before the join.  The file and
    load of the winning version are the greatest of the user's, so no other field is read.
    """
    versions = (
        raw.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "source_file_name", "load_timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("user_id", "load_timestamp", export_date(F.col("source_file_name")).alias("export_date"))
    )
    winners = newest_per_key(raw.select(KEY, *VERSION_ORDER), [KEY], VERSION_ORDER).select(
        "user_id",
        F.col("source_file_name").alias("winning_file"),
        F.col("load_timestamp").alias("win_load"),
        export_date(F.col("source_file_name")).alias("winning_export_date"),
    )
    j = versions.join(winners, "user_id")
    overtaken = (F.col("load_timestamp") < F.col("win_load")) & (F.col("export_date") > F.col("winning_export_date"))
    agg = j.groupBy("user_id", "winning_file", "winning_export_date").agg(
        F.max(overtaken.cast("int")).alias("hit"), F.max("export_date").alias("newest_export_date"))
    return agg.where(F.col("hit") == 1).select("user_id", "winning_file", "winning_export_date", "newest_export_date")


def tenant_freshness(silver: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Per tenant: how current its clean rows are.

    Users, the oldest and newest load time of their current versions, and
    users whose current version was loaded more than ``days`` days before
    ``day`` (exports that stopped mentioning them).
    """
    cutoff = F.date_sub(F.lit(day).cast("date"), days)
    return silver.groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.min("load_timestamp").alias("oldest_load"),
        F.max("load_timestamp").alias("newest_load"),
        F.count_if(F.to_date("load_timestamp") < cutoff).cast("bigint").alias("not_refreshed_users"),
    )
