"""Changes of the tenants themselves: folding split keys, and removing a tenant that leaves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.clock import DEFAULT_CLOCK, RunClock
from strata.functions.conversions import tenant_key
from strata.jobs.common import publish, raw, table, written_clean_users
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans.aliases import fold_tenants, folded_keys
from strata.schemas import RAW_COLUMNS, SILVER_COLUMNS
from strata.session import new_work_folder
from strata.sources.tables import VERSIONED, table_path, versions_path, write_observed, write_version

# The tenant removed when none is named.
DEPARTING_TENANT = "GERMANY"


def tenant_alias_map(spark: SparkSession, root: str, clock: RunClock = DEFAULT_CLOCK, out_root: str | None = None) -> DataFrame:
    """Fold aliased tenant keys in the clean users table, write it, and compute tenant metrics over the folded tenants.

    ``merged_keys`` counts the keys that were folded into each tenant, its own among
    them.  Metrics are taken over all users of the folded tenant, not over old metrics.
    """
    silver = written_clean_users(spark, root)
    folded = folded_keys(spark, table(spark, root, "tenant_aliases"))
    users = publish(spark, fold_tenants(silver, folded), "users_clean", out_root)
    keys = silver.select("tenant_id").distinct().withColumn("key", F.col("tenant_id"))
    merged = fold_tenants(keys, folded).groupBy(F.col("tenant_id").alias("folded")).agg(F.count("key").alias("merged_keys"))
    metrics = G.tenant_metrics(users, clock.run_time)
    columns = [c for c in metrics.columns if c != "tenant_id"]
    return metrics.join(merged, F.col("tenant_id").eqNullSafe(F.col("folded"))).select("tenant_id", "merged_keys", *columns)


def tenant_offboarding(spark: SparkSession, root: str, tenant: str = DEPARTING_TENANT, out_root: str | None = None) -> DataFrame:
    """Write an environment without one tenant; returns rows before, deleted and after for each table.

    Only users with deleted raw records are recomputed, from the records they have
    under other tenants; a user without any is deleted.  The old environment stays as it is
    until its owner clears it, so ``out_root`` must be another one.
    """
    out_root = out_root or new_work_folder(spark, "env")
    if out_root.rstrip("/") == root.rstrip("/"):
        raise ValueError("a tenant is removed by writing another environment")
    count = F.count(F.lit(1)).alias("rows")
    before, after = {}, {}

    def removed(name: str, rows: DataFrame, is_tenant) -> DataFrame:
        """Write the rows of all other tenants, counting both sides in the same pass."""
        gone = F.coalesce(is_tenant, F.lit(False))
        counts = [count, F.count_if(gone).alias("deleted")]
        if name in VERSIONED:
            note = write_version(rows, versions_path(out_root, name), metrics=counts, keep=~gone).note
            kept = table(spark, out_root, name)
        else:
            kept, note = write_observed(rows, table_path(out_root, name), counts, keep=~gone)
        before[name], after[name] = note["rows"], note["rows"] - note["deleted"]
        return kept

    records = raw(spark, root).select(*RAW_COLUMNS)
    of_tenant = tenant_key(F.col("country")) == F.lit(tenant)
    remaining = removed("profile_raw", records, of_tenant)
    for name in ("tenant_engagement", "user_snapshots", "content_daily", "role_tenants"):
        removed(name, table(spark, root, name), F.col("tenant_id") == F.lit(tenant))
    silver = written_clean_users(spark, root)
    users = S.recompute_touched(silver, remaining, records.where(of_tenant))
    left = publish(spark, users.where(F.col("_action") != "delete").select(*SILVER_COLUMNS), "users_clean", out_root)
    before["users_clean"], after["users_clean"] = silver.count(), left.count()
    return spark.createDataFrame(
        [(name, n, n - after[name], after[name]) for name, n in before.items()],
        "table_name string, rows_before long, rows_deleted long, rows_after long",
    )
