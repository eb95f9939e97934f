"""Jobs that check the landing area before a load, or load it in spite of broken records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.clock import DEFAULT_CLOCK, RunClock
from strata.jobs.common import appended_table, existing_table, raw, table
from strata.operators.broadcast import broadcast_if_small
from strata.plans import landing as L
from strata.plans import quarantine as Q
from strata.session import new_work_folder
from strata.sources.landing import load_lineage
from strata.sources.tables import append_rows


def landing_validation(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_validation(table(spark, root, "landing_lines"), raw(spark, root).select("source_file_name"))


def unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    return L.unloaded_files(table(spark, root, "landing_files"), table(spark, root, "landing_lines"),
                            raw(spark, root).select("source_file_name"))


def quarantine_load(spark: SparkSession, root: str, out_root: str | None = None, clock: RunClock = DEFAULT_CLOCK) -> DataFrame:
    """Load new landed files even if some records are broken; return the records set aside, with their reasons.

    Sound records are appended to the raw table of ``out_root`` and broken ones
    to its ``quarantine`` table.  A file is new if the raw table lacks its name.
    Broken records are written first, and only for files that the quarantine
    lacks: a run after a stop between both writes adds just what is missing, and
    a rerun adds nothing, also for files without any sound record.
    """
    out_root = out_root or new_work_folder(spark, "env")
    loaded = appended_table(spark, root, out_root, "profile_raw").select(F.col("source_file_name").alias("file_name")).distinct()
    new = broadcast_if_small(table(spark, root, "landing_files").select("file_name").distinct().join(loaded, "file_name", "left_anti"))
    records = Q.record_problems(table(spark, root, "landing_lines").join(new, "file_name", "left_semi"))

    broken = records.where("reason is not null").select("file_name", "line_no", "line", "reason")
    held = existing_table(spark, out_root, "quarantine")
    if held is not None:
        broken = broken.join(held.select("file_name").distinct(), "file_name", "left_anti")
    append_rows(broken, out_root, "quarantine")
    append_rows(load_lineage(Q.sound_records(records), clock.load_time), out_root, "profile_raw")
    return table(spark, out_root, "quarantine")
