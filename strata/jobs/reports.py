"""Report jobs over the clean users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.clock import DEFAULT_CLOCK, RunClock
from strata.jobs.common import clean_users, raw, table
from strata.plans import gold as G
from strata.plans import reports as R
from strata.plans import silver as S


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return clean_users(spark, root)


def tenant_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.tenant_tier_distribution(_silver(spark, root))


def content_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.content_type_mix(_silver(spark, root))


def stale_users(spark: SparkSession, root: str, clock: RunClock = DEFAULT_CLOCK) -> DataFrame:
    return R.stale_users(_silver(spark, root), clock.day)


def subscription_status_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.subscription_status_audit(_silver(spark, root))


def user_derived_fields(spark: SparkSession, root: str) -> DataFrame:
    return R.user_derived_fields(_silver(spark, root))


def tier_rounding_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.tier_rounding_audit(S.newest_versions(raw(spark, root)))


def engagement_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.engagement_score_quantiles(_silver(spark, root))


def tenant_metrics_drift(spark: SparkSession, root: str, clock: RunClock = DEFAULT_CLOCK) -> DataFrame:
    fresh = G.tenant_metrics(_silver(spark, root), clock.run_time)
    return R.tenant_metrics_drift(fresh, table(spark, root, "tenant_engagement"))


def stale_overwrite_report(spark: SparkSession, root: str) -> DataFrame:
    return R.stale_overwrite_report(raw(spark, root))


def tenant_freshness(spark: SparkSession, root: str, clock: RunClock = DEFAULT_CLOCK) -> DataFrame:
    """How current each tenant's clean rows are on the run day."""
    return R.tenant_freshness(_silver(spark, root), clock.day)
