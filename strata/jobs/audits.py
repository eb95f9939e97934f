"""Audit and history jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import publish, raw, table
from strata.plans import audits as A
from strata.plans import history as H
from strata.plans import silver as S
from strata.sources.tables import table_copy
from strata.session import new_work_folder


def user_version_history(spark: SparkSession, root: str) -> DataFrame:
    return A.user_version_history(raw(spark, root))


def tenant_key_map(spark: SparkSession, root: str) -> DataFrame:
    return A.tenant_key_map(raw(spark, root))


def tenant_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.tenant_distinct_users_approx(raw(spark, root))


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_load_volume(raw(spark, root))


def file_load_report(spark: SparkSession, root: str) -> DataFrame:
    return A.file_load_report(raw(spark, root))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return A.late_file_report(raw(spark, root))


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_record_report(raw(spark, root))


def conversion_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.conversion_loss_audit(raw(spark, root))


def tenant_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.tenant_alias_candidates(raw(spark, root))


def key_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated declared keys of the clean (typed, undeduplicated) and gold tables."""
    sources = {
        "users_clean": S.silver_projection(raw(spark, root)),
        "tenant_engagement": table(spark, root, "tenant_engagement"),
        "user_snapshots": table(spark, root, "user_snapshots"),
        "content_daily": table(spark, root, "content_daily"),
    }
    parts = [A.key_quality(sources[name], name, keys) for name, keys in A.DECLARED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count per layer table; the clean count is the number of distinct users."""
    r = raw(spark, root)
    parts = [
        r.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("bronze").alias("layer"),
                                                           F.lit("profile_raw").alias("table_name"), "row_count"),
        r.agg(F.count_distinct("user_id").alias("row_count")).select(F.lit("silver").alias("layer"),
                                                                     F.lit("users_clean").alias("table_name"), "row_count"),
    ]
    for name in ["tenant_engagement", "user_snapshots", "content_daily"]:
        parts.append(table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("gold").alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts).select("layer", "table_name", F.col("row_count").cast("bigint"))


PROMOTED_TABLES = ["profile_raw", "user_snapshots", "tenant_engagement", "content_daily", "role_tenants"]


def environment_promotion(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Copy every layer table in full to another environment root, replacing it."""
    target_root = target_root or new_work_folder(spark, "env")
    parts = []
    for name in PROMOTED_TABLES:
        counts = table_copy(spark, root, name, target_root)
        parts.append(counts.select(F.lit(name).alias("table_name"), "source_rows", "target_rows"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_tier_transitions(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_tier_transitions(table(spark, root, "user_snapshots"))


def subscriber_churn(spark: SparkSession, root: str) -> DataFrame:
    return H.subscriber_churn(table(spark, root, "user_snapshots"))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_coverage(table(spark, root, "user_snapshots"))


def snapshot_tenant_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_tenant_daily_summary(table(spark, root, "user_snapshots"))


def content_metrics_trend(spark: SparkSession, root: str) -> DataFrame:
    return H.content_metrics_trend(table(spark, root, "content_daily"))


def content_daily_repair(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Restore one row per content key; the repaired table replaces that of ``out_root``, which may be ``root``."""
    return publish(spark, H.content_daily_repair(table(spark, root, "content_daily")), "content_daily", out_root)


def tenant_engagement_repair(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Restore one row per tenant; the repaired table replaces that of ``out_root``, which may be ``root``."""
    return publish(spark, H.tenant_engagement_repair(table(spark, root, "tenant_engagement")), "tenant_engagement", out_root)


def engagement_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return H.engagement_cohorts(table(spark, root, "user_snapshots"))
