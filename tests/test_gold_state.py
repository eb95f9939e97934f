"""Snapshot guard and dated content upserts across days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import gold as G
from strata.plans import silver as S
from strata.schemas import CONTENT_METRICS_SCHEMA, USER_SNAPSHOT_SCHEMA
from tests.helpers import SEVEN_USERS, raw_rows

D = dt.date(2026, 12, 1)


def test_snapshot_once_per_day_without_backfill(spark):
    silver = S.silver_current_build(raw_rows(spark, SEVEN_USERS))
    history = spark.createDataFrame([], USER_SNAPSHOT_SCHEMA)
    added = []
    for day in [D, D, D + dt.timedelta(days=1), D - dt.timedelta(days=1)]:
        new = spark.createDataFrame(G.user_snapshot_append(silver, history, day).collect(), USER_SNAPSHOT_SCHEMA)
        added.append(new.count())
        history = history.unionByName(new)
    assert added == [7, 0, 7, 0]


def test_content_refresh_updates_same_day_and_adds_new_days(spark):
    run = dt.datetime(2026, 12, 1, 8)
    silver = S.silver_current_build(raw_rows(spark, SEVEN_USERS))
    table = spark.createDataFrame([], CONTENT_METRICS_SCHEMA)
    actions = []
    for day in [D, D, D + dt.timedelta(days=1)]:
        merged = G.content_metrics_refresh(table, G.content_metrics(silver, day, run), day)
        rows = merged.collect()
        actions.append(sorted({r._action for r in rows if r.snapshot_date == day}))
        table = spark.createDataFrame([r[:-1] for r in rows], CONTENT_METRICS_SCHEMA)
    assert actions == [["insert"], ["update"], ["insert"]]
    assert table.count() == 8


def test_tenant_refresh_twice_keeps_one_null_tenant_row(spark):
    run = dt.datetime(2026, 12, 1, 8)
    fresh = G.tenant_metrics(S.silver_current_build(raw_rows(spark, SEVEN_USERS)), run)
    table = G.tenant_metrics_refresh(fresh.limit(0), fresh).drop("_action")
    table = G.tenant_metrics_refresh(table, fresh)
    assert table.where("tenant_id IS NULL").count() == 1
    assert {r._action for r in table.collect()} == {"update"}


def test_vanished_tenant_keeps_its_row_unless_asked(spark):
    run = dt.datetime(2026, 12, 1, 8)
    fresh = G.tenant_metrics(S.silver_current_build(raw_rows(spark, SEVEN_USERS)), run)
    old = fresh.withColumn("tenant_id", F.lit("GONE")).limit(1)
    kept = G.tenant_metrics_refresh(old, fresh)
    dropped = G.tenant_metrics_refresh(old, fresh, delete_missing=True)
    assert kept.where("tenant_id = 'GONE'").first()._action == "unchanged"
    assert dropped.where("tenant_id = 'GONE'").count() == 0
