"""Stored tables: versions, files left alone, stopped runs and copies between environments."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from strata.jobs.audits import environment_promotion
from strata.plans.silver import silver_current_build
from strata.schemas import CONTENT_METRICS_SCHEMA, TENANT_METRICS_SCHEMA, USER_SNAPSHOT_SCHEMA
from strata.sources.versions import read_versions, write_version
from tests.helpers import T0


def files_of(folder: str) -> dict[str, float]:
    found = [os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {name: os.stat(name).st_mtime_ns for name in found}


def test_versions_replace_partitions_and_ignore_a_stopped_writer(spark, scratch):
    days = [dt.date(2026, 12, day) for day in (1, 2, 3)]
    row = lambda tenant, day: (tenant, "Reels", None, None, None, None, day, T0)
    table = lambda *rows: spark.createDataFrame([row(*r) for r in rows], CONTENT_METRICS_SCHEMA)
    folder = f"{scratch}/content.versions"
    assert read_versions(spark, folder, CONTENT_METRICS_SCHEMA) is None
    write_version(table(("A", days[0]), ("B", days[1]), ("C", days[2])), folder, "snapshot_date")
    second = write_version(table(("D", days[1])), folder, "snapshot_date", [days[1], days[2]])
    tenants = lambda **how: sorted(r.tenant_id for r in read_versions(spark, folder, CONTENT_METRICS_SCHEMA, **how).collect())
    assert tenants() == ["A", "D"] and tenants(until=1) == ["A", "B", "C"] and tenants(partitions=[days[1]]) == ["D"]
    os.remove(f"{second.folder.removeprefix('file:')}/_partitions")  # as if its writer had stopped before the end
    assert tenants() == ["A", "B", "C"]
