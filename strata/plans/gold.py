"""Gold tables published from the clean users table.

* tenant metrics, one row per tenant, upserted (vanished tenants stay);
* user snapshots, one row per user and day, appended once per day;
* content metrics, one row per tenant, content type and day, upserted.

Tenants are countries: few groups of very uneven size.  Every gold
aggregate is a hash aggregate with a map-side partial step, so a tenant
holding a third of the users never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.clock import ntz_literal
from strata.functions.aggregates import rounded_mean, rounded_ratio_mean
from strata.functions.derived import ACTIVE_STATUS, default_label, engagement_tier, subscriber_flag
from strata.operators.merge import ACTION, INSERT, UNCHANGED, UPDATE, keyed_merge
from strata.schemas import CONTENT_MEASURES, TENANT_MEASURES

TENANT_STATUS = "Tenant engagement metrics loaded successfully"
CONTENT_STATUS = "Content performance metrics loaded successfully"
SNAPSHOT_STATUS = "User engagement snapshots created for {n} users"

TENANT_KEY = ["tenant_id"]
CONTENT_KEY = ["tenant_id", "content_type_preference", "snapshot_date"]


def _ts(t: dt.datetime):
    return ntz_literal(t)


def _day(d: dt.date):
    return F.lit(d).cast("date")


def tenant_metric_columns() -> list:
    """Per-tenant aggregates over clean rows (one row per user)."""
    return [
        # The clean table is unique on user_id, so counting non-NULL ids
        # counts distinct users without a second shuffle.
        F.count("user_id").cast("bigint").alias("total_users"),
        rounded_mean("daily_active_minutes_instagram").alias("avg_daily_usage_minutes"),
        rounded_mean("posts_created_per_week").alias("avg_posts_per_week"),
        rounded_mean("likes_given_per_day").alias("avg_likes_per_day"),
        rounded_mean("followers_count").alias("avg_followers"),
        rounded_mean("user_engagement_score").alias("avg_engagement_score"),
        F.count_if(F.col("subscription_status") == F.lit(ACTIVE_STATUS)).cast("bigint").alias("active_subscriptions"),
    ]


def tenant_metrics(silver: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Users, mean usage, posts, likes, followers and score, and active subscriptions per tenant."""
    return silver.groupBy("tenant_id").agg(*tenant_metric_columns()).select(
        "tenant_id", *TENANT_MEASURES, _ts(run_time).alias("last_updated")
    )


def tenant_metrics_refresh(published: DataFrame, fresh: DataFrame, delete_missing: bool = False) -> DataFrame:
    """Upsert fresh tenant metrics into the published table (NULL tenant matches NULL).

    Every matching published row, repeated NULL-tenant rows included, takes
    all fresh values and stamp; unmatched fresh rows are inserted; tenants
    that vanished keep their old row and stamp, unless ``delete_missing``
    drops them.
    """
    cols = ["tenant_id", *TENANT_MEASURES, "last_updated"]
    merged = keyed_merge(published.select(*cols), fresh.select(*cols), TENANT_KEY)
    return merged.where(F.col(ACTION) != UNCHANGED) if delete_missing else merged


def merge_counts(merged: DataFrame, status: str) -> DataFrame:
    a = F.col(ACTION)
    return merged.agg(
        F.count_if(a == INSERT).cast("bigint").alias("rows_inserted"),
        F.count_if(a == UPDATE).cast("bigint").alias("rows_updated"),
    ).select("*", F.lit(status).alias("status"))


def snapshot_rows(silver: DataFrame, day: dt.date) -> DataFrame:
    """The snapshot row of every clean user for ``day``."""
    return snapshot_rows_by_day(silver, _day(day))


def snapshot_rows_by_day(silver: DataFrame, day: Column) -> DataFrame:
    """Snapshot rows of clean rows, dated by the ``day`` expression."""
    return silver.select(
        "user_id",
        "tenant_id",
        engagement_tier("user_engagement_score").alias("engagement_level"),
        F.col("last_login_date").alias("last_active_date"),
        F.col("daily_active_minutes_instagram").alias("daily_avg_usage_minutes"),
        F.col("posts_created_per_week").alias("weekly_post_count"),
        subscriber_flag("subscription_status").alias("subscriber"),
        day.alias("snapshot_date"),
    )


def blocking_snapshots(history: DataFrame, day: dt.date) -> DataFrame:
    """Users holding a snapshot on or after ``day``; prunes to those dates only."""
    return history.where(F.col("snapshot_date") >= _day(day)).select("user_id", "snapshot_date")


def user_snapshot_append(silver: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot rows to append for ``day``: users not yet captured that day or later.

    An anti join against the history from ``day`` on, so a rerun on the
    same day appends nothing and only recent history is read.
    """
    blocked = blocking_snapshots(history, day).select("user_id")
    return snapshot_rows(silver, day).join(blocked, "user_id", "left_anti")


def latest_snapshot_per_user(silver: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Each clean user's latest snapshot day, defaulting to the day before ``day``."""
    latest = history.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("snapshot_date").alias("latest"), F.count(F.lit(1)).alias("n")
    )
    return silver.select("user_id").join(latest, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("latest"), F.date_sub(_day(day), 1)).alias("latest_snapshot_date"),
        F.col("n").isNotNull().alias("has_history"),
    )


def snapshot_blocked_users(silver: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Clean users the snapshot of ``day`` skips, with the earliest blocking day."""
    blocking = blocking_snapshots(history, day).groupBy("user_id").agg(F.min("snapshot_date").alias("blocking_date"))
    return silver.select("user_id").join(blocking, "user_id", "inner").select(
        "user_id", "blocking_date", (F.col("blocking_date") > _day(day)).alias("future")
    )


def content_metrics(silver: DataFrame, day: dt.date, run_time: dt.datetime) -> DataFrame:
    """The content metrics of one clean state, dated ``day``."""
    return content_metrics_by_day(silver.withColumn("snapshot_date", _day(day)), run_time)


def content_metrics_by_day(silver: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Mean like ratio, comments, reels and stories per ``snapshot_date``, tenant and content type.

    A missing content type is labelled before grouping, so it joins the
    raw 'UNKNOWN' group.  The like ratio is a mean of per-user ratios, not
    a ratio of sums, skipping users whose comments are -1.
    """
    labelled = silver.select(
        "snapshot_date",
        "tenant_id",
        default_label("content_type_preference").alias("content_type_preference"),
        "likes_given_per_day",
        "comments_written_per_day",
        "reels_watched_per_day",
        "stories_viewed_per_day",
    )
    return labelled.groupBy("tenant_id", "content_type_preference", "snapshot_date").agg(
        rounded_ratio_mean("likes_given_per_day", "comments_written_per_day").alias("avg_likes_per_interaction"),
        rounded_mean("comments_written_per_day").alias("avg_comments_per_interaction"),
        rounded_mean("reels_watched_per_day").alias("avg_reels_watched"),
        rounded_mean("stories_viewed_per_day").alias("avg_stories_viewed"),
    ).select(
        "tenant_id",
        "content_type_preference",
        *CONTENT_MEASURES,
        "snapshot_date",
        _ts(run_time).alias("last_updated"),
    )


def content_metrics_refresh(published: DataFrame, fresh: DataFrame, day: dt.date) -> DataFrame:
    """Upsert the day's content metrics into the dated content table.

    Only the day's rows take part in the join; every other day passes
    through untouched, so the history is never shuffled.
    """
    cols = published.columns
    today = F.col("snapshot_date") == _day(day)
    others = published.where(~today | F.col("snapshot_date").isNull()).withColumn(ACTION, F.lit(UNCHANGED))
    merged = keyed_merge(
        published.where(today), fresh.select(*cols), CONTENT_KEY, update_columns=[*CONTENT_MEASURES, "last_updated"]
    )
    return others.unionByName(merged)
