"""Rebuild the snapshot history by replaying every load day in order.

Replaying day by day from an empty clean table and history gives every
user one snapshot per load day from their first day on, valued from the
newest version loaded up to that day.  That is computed directly:

1. newest version per (user, load day), one aggregate with a partial step;
2. per user, the day its next version arrives (a window over that user's
   days, bounded by the calendar);
3. each version is expanded to the load days it stayed current: calendar
   days generated per span, kept where a load happened (an equi-join with
   the distinct load days, a calendar-bounded table).

No loop over days runs on Spark's driver, and no pairs are formed beyond the
output rows themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.broadcast import broadcast_if_small
from strata.operators.dedup import keep_greatest
from strata.plans.gold import snapshot_rows_by_day
from strata.plans.silver import silver_projection
from strata.schemas import PROFILE_COLUMNS


def version_spans(rows: DataFrame) -> DataFrame:
    """Each user's clean row after every ``load_day`` that changed it, and ``next_day``, when another one follows."""
    newest = keep_greatest(rows, ["user_id", "load_day"], ["load_timestamp", "source_file_name", *PROFILE_COLUMNS])
    w = Window.partitionBy("user_id").orderBy("load_day")
    return silver_projection(newest, keep=["load_day"]).select("*", F.lead("load_day").over(w).alias("next_day"))


def rows_by_load_day(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("user_id").isNotNull()).withColumn("load_day", F.to_date("load_timestamp"))


def clean_users_on_days(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The clean users table at the end of each of ``days``, told apart by ``snapshot_date``.

    Every version is repeated for the days on which it was current, so
    nothing is built anew for each day.
    """
    spans = version_spans(rows_by_load_day(raw))
    wanted = F.array(*(F.lit(day) for day in days)).cast("array<date>")
    current = lambda day: (day >= F.col("load_day")) & (F.col("next_day").isNull() | (day < F.col("next_day")))
    return spans.select("*", F.explode(F.filter(wanted, current)).alias("snapshot_date")).drop("load_day", "next_day")


def replay_snapshots(raw: DataFrame) -> DataFrame:
    rows = rows_by_load_day(raw)
    load_days = rows.select(F.col("load_day").alias("snapshot_date")).distinct()
    # One scalar: the last load day closes the span of every user's newest version.
    last_day = rows.agg(F.max("load_day")).first()[0]
    spans = version_spans(rows)
    end = F.coalesce(F.date_sub(F.col("next_day"), 1), F.lit(last_day).cast("date"))
    expanded = spans.select("*", F.explode(F.sequence(F.col("load_day"), end)).alias("snapshot_date"))
    current = expanded.join(broadcast_if_small(load_days), "snapshot_date", "left_semi")
    return snapshot_rows_by_day(current, F.col("snapshot_date"))
