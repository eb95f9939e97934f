"""Jobs building and auditing the clean users table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.clock import DEFAULT_CLOCK, RunClock
from strata.jobs.common import log_step, next_run, publish, raw, written_clean_users
from strata.operators.merge import ACTION, DELETE, action_metrics
from strata.plans import silver as S
from strata.schemas import SILVER_COLUMNS
from strata.session import new_work_folder
from strata.sources.tables import write_observed
from strata.streaming.silver_stream import SilverStream

AS_OF = dt.datetime(2026, 10, 15, 23, 59, 59)


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row typed into the clean schema, nothing filtered."""
    return S.silver_projection(raw(spark, root))


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """The clean users table rebuilt from the whole raw table (not written)."""
    return S.silver_current_build(raw(spark, root))


def rebuild_clean_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the clean users table and write it, replacing the one of ``out_root``, by default a fresh environment."""
    stream = SilverStream(spark, out_root or new_work_folder(spark, "env"))
    stream.rebuild(raw(spark, root))
    return stream.clean_table()


def apply_corrections(spark: SparkSession, root: str, after: DataFrame, changes: DataFrame, clock: RunClock = DEFAULT_CLOCK,
                      out_root: str | None = None) -> DataFrame:
    """Write the clean users table after a correction of the raw table; returns it.

    ``changes`` is the feed of raw records that were deleted or inserted, and ``after``
    the raw table since then.  Only users named by the feed are recomputed.  Their numbers
    inserted, updated and deleted go to the run log of ``out_root``.
    """
    out_root = out_root or new_work_folder(spark, "env")
    result = S.recompute_touched(written_clean_users(spark, root), after, changes)
    staged, counts = write_observed(result, f"{new_work_folder(spark, 'stage')}/users_clean", action_metrics())
    corrected = publish(spark, staged.where(F.col(ACTION) != DELETE).select(*SILVER_COLUMNS), "users_clean", out_root)
    log_step(spark, out_root, next_run(spark, out_root), clock.day, "corrections", {**counts, "status": S.MERGE_STATUS})
    return corrected


def clean_table_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The clean users table as it stood after the loads up to ``as_of``."""
    return S.silver_as_of(raw(spark, root), as_of)
