"""Jobs reading the layers as reader roles see them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.clock import DEFAULT_CLOCK, RunClock
from strata.jobs.common import clean_users, raw, table
from strata.plans import gold as G
from strata.plans import governance as V
from strata.sources.tables import LAYER_TABLES

GOLD_TABLES = ["tenant_engagement", "user_snapshots", "content_daily"]


def governed_silver_read(spark: SparkSession, root: str) -> DataFrame:
    """The clean users table as each reader role sees it (key and health columns)."""
    silver = clean_users(spark, root)
    cols = ["user_id", "tenant_id", "age", "body_mass_index", "blood_pressure_systolic", "blood_pressure_diastolic"]
    return V.governed_read_all_roles(silver.select(*cols), table(spark, root, "role_tenants"))


def governed_gold_read(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each gold table each reader role may see, with the table's total.

    Each table is reduced to rows per tenant first; role visibility is then
    applied to that small table.  The total equals what SYSADMIN sees.
    """
    mapping = table(spark, root, "role_tenants")
    roles = V.reader_roles(mapping)
    parts = []
    for name in GOLD_TABLES:
        per_tenant = table(spark, root, name).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
        seen = V.visible_tenant_counts(per_tenant, mapping).select(V.ROLE, "n")
        every_role = roles.select(V.ROLE, F.lit(0).cast("bigint").alias("n"))
        counts = seen.unionByName(every_role).groupBy(V.ROLE).agg(F.sum("n").cast("bigint").alias("visible_rows"))
        parts.append(counts.withColumn("table_name", F.lit(name)))
    out = reduce(DataFrame.unionByName, parts)
    everything = F.max(F.when(F.col(V.ROLE) == F.lit("SYSADMIN"), F.col("visible_rows"))) \
        .over(Window.partitionBy("table_name"))
    return out.select(V.ROLE, "table_name", "visible_rows", everything.cast("bigint").alias("total_rows"))


def read_as_role(spark: SparkSession, root: str, name: str, role: str) -> DataFrame:
    """A layer table as one role sees it; fails before anything is read if the role has no grant on the layer."""
    layer = dict((t, layer) for layer, t in LAYER_TABLES)[name]
    V.check_layer_grant(role, layer)
    if layer == "bronze":
        return raw(spark, root)  # has no tenants yet; its readers see all rows
    rows = clean_users(spark, root) if name == "users_clean" else table(spark, root, name)
    return V.governed_read(rows, role, table(spark, root, "role_tenants"))


def role_layer_access(spark: SparkSession, root: str) -> DataFrame:
    """Per reader role and layer table, whether the role may read it and how many rows it then sees."""
    mapping = table(spark, root, "role_tenants")
    roles = V.reader_roles(mapping)
    parts = []
    for layer, name in [x for x in LAYER_TABLES if x[0] in ("bronze", "silver", "gold")]:
        if layer == "bronze":
            total = raw(spark, root).agg(F.count(F.lit(1)).alias("n"))
            seen = roles.join(F.broadcast(total))
        else:
            rows = clean_users(spark, root) if name == "users_clean" else table(spark, root, name)
            per_tenant = rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
            seen = V.visible_tenant_counts(per_tenant, mapping).groupBy(V.ROLE).agg(F.sum("n").alias("n"))
        granted = V.is_granted(F.col(V.ROLE), layer)
        parts.append(roles.join(seen, V.ROLE, "left").select(
            V.ROLE, F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), granted.alias("granted"),
            F.when(granted, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("visible_rows")))
    return reduce(DataFrame.unionByName, parts)


def role_visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per reader role and tenant it can see, the number of visible clean users."""
    silver = clean_users(spark, root)
    per_tenant = silver.groupBy("tenant_id").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return V.visible_tenant_counts(per_tenant, table(spark, root, "role_tenants")).select(V.ROLE, "tenant_id", "users")


def role_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, NULL and dangling role-to-tenant grants."""
    mapping = table(spark, root, "role_tenants")
    pairs = mapping.groupBy("role_name", "tenant_id").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    silver = clean_users(spark, root)
    users = silver.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched_users"))
    j = pairs.join(users, "tenant_id", "left").select(
        "role_name", "tenant_id", "copies", F.coalesce(F.col("matched_users"), F.lit(0)).cast("bigint").alias("matched_users"))
    problem = (
        F.when(F.col("role_name").isNull(), F.lit("null_role"))
        .when(F.col("tenant_id").isNull(), F.lit("null_tenant"))
        .when(F.col("matched_users") == 0, F.lit("unknown_tenant"))
        .when(F.col("copies") > 1, F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return j.select("role_name", "tenant_id", "copies", "matched_users", problem.alias("problem"))


def governed_tenant_metrics(spark: SparkSession, root: str, clock: RunClock = DEFAULT_CLOCK) -> DataFrame:
    """Tenant metrics as each reader role may compute them from the rows it sees.

    The row filter keeps or drops whole tenants, so a role's metrics for a
    tenant equal the tenant's metrics: computed once, then filtered per role.
    """
    metrics = G.tenant_metrics(clean_users(spark, root), clock.run_time)
    return V.visible_to_all_roles(metrics, table(spark, root, "role_tenants")).select(V.ROLE, *metrics.columns)
