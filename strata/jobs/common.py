"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.merge import ACTION, UNCHANGED, action_metrics
from strata.plans.silver import silver_current_build
from strata.session import new_work_folder
from strata.sources.tables import PARTITIONED, VERSIONED, read_table, table_exists, table_path, versions_path, write_and_reload
from strata.sources.versions import VERSION, read_versions, versions, write_version
from strata.streaming.silver_stream import SilverStream

RUN_LOG_SCHEMA = "run_no long, run_day date, step string, rows_inserted long, rows_updated long, rows_deleted long, status string"


def raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_raw")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def publish(spark: SparkSession, df: DataFrame, name: str, out_root: str | None = None) -> DataFrame:
    """Write ``df`` as the whole table ``name`` of an environment, a fresh one by default, and return it.

    ``out_root`` may be the environment that ``df`` is read from where the table is a versioned one.
    """
    out_root, day = out_root or new_work_folder(spark, "env"), PARTITIONED.get(name)
    if name == "users_clean":
        stream = SilverStream(spark, out_root)
        stream.replace(df)
        return stream.clean_table()
    if name not in VERSIONED:
        return write_and_reload(df, table_path(out_root, name), partition_by=[day] if day else None)
    write_version(df, versions_path(out_root, name), day)
    return read_table(spark, out_root, name).select(*df.columns)


def publish_merge(spark: SparkSession, merged: DataFrame, name: str, out_root: str, status: str,
                  day: dt.date | None = None) -> tuple[DataFrame, dict]:
    """Write a merge result as the next version of table ``name``.

    Returns the rows with their actions, and a summary: rows inserted, updated and
    deleted, and ``status``.  A merge that touches one ``day`` leaves the files of other
    days alone, once the table has a version with a folder for each.
    """
    folder, partition = versions_path(out_root, name), PARTITIONED.get(name)
    only_day = day is not None and bool(versions(spark, folder))
    rows = merged.where(F.col(partition) == F.lit(day)) if only_day else merged
    written = write_version(rows, folder, partition, [day.isoformat()] if only_day else None, action_metrics())
    stored = read_versions(spark, folder, T.StructType([*VERSIONED[name], T.StructField(ACTION, T.StringType())]), until=written.number)
    action = F.when(F.col(VERSION) == written.number, F.col(ACTION)).otherwise(F.lit(UNCHANGED))
    return stored.select(*VERSIONED[name].names, action.alias(ACTION)), {**written.note, "status": status}


def existing_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table, or None where ``root`` does not hold it yet."""
    return table(spark, root, name) if table_exists(spark, root, name) else None


def latest_table(spark: SparkSession, root: str, out_root: str, name: str) -> DataFrame:
    """A table that runs replace: as published to ``out_root``, or else as ``root`` holds it."""
    published = existing_table(spark, out_root, name)
    return table(spark, root, name) if published is None else published


def appended_table(spark: SparkSession, root: str, out_root: str, name: str) -> DataFrame:
    """A table that runs append to: the rows of ``root`` and those appended in ``out_root``."""
    history = table(spark, root, name)
    appended = existing_table(spark, out_root, name) if out_root.rstrip("/") != root.rstrip("/") else None
    return history if appended is None else history.unionByName(appended)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean users table, or its rebuild from the raw table where none is stored."""
    stored = existing_table(spark, root, "users_clean")
    return silver_current_build(raw(spark, root)) if stored is None else stored


def written_clean_users(spark: SparkSession, root: str) -> DataFrame:
    """As ``clean_users``, with a rebuild written first, for jobs that read the table more than once."""
    if table_exists(spark, root, "users_clean"):
        return table(spark, root, "users_clean")
    return write_and_reload(clean_users(spark, root), table_path(new_work_folder(spark, "stage"), "users_clean"))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The summary of every step that finished in an environment."""
    stored = existing_table(spark, root, "run_log")
    return spark.createDataFrame([], RUN_LOG_SCHEMA) if stored is None else stored


def next_run(spark: SparkSession, root: str) -> int:
    """The number of the next run to be logged."""
    return (run_log(spark, root).agg(F.max("run_no")).first()[0] or 0) + 1


def log_step(spark: SparkSession, root: str, run_no: int, day: dt.date, step: str, summary: dict) -> dict:
    """Append a finished step's summary to the run log of an environment, and return it with its name."""
    values = {"run_no": run_no, "run_day": day, "step": step, "rows_inserted": 0, "rows_updated": 0, "rows_deleted": 0, **summary}
    columns = [field.split() for field in RUN_LOG_SCHEMA.split(", ")]
    row = spark.range(1, numPartitions=1).select(*(F.lit(values[name]).cast(kind).alias(name) for name, kind in columns))
    row.write.mode("append").parquet(table_path(root, "run_log"))
    return {"step": step, **summary}
