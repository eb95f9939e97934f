"""Row access by tenant and masking of health columns, by reader role.

Spark has no notion of the current role, so the reader's role is passed
in.  The filter and masks are plain expressions in the plan, applied
before any predicate of the reader: a filter on a masked column only ever
sees the mask.  This is a security boundary only where readers cannot
reach the files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.broadcast import broadcast_if_small
from strata.schemas import MASKED_COLUMNS

# Roles that see every row of every tenant.
ALL_ROWS_ROLES = ["SYSADMIN", "DEVELOPER_ROLE"]
# Roles that see health columns in clear text.
CLEAR_TEXT_ROLES = ["SYSADMIN", "ANALYST_ROLE"]
# Roles that exist whether or not the mapping names them.
BUILTIN_ROLES = ["SYSADMIN", "DEVELOPER_ROLE", "ANALYST_ROLE", "QA_ROLE"]
# The layers a role may read at all; roles not named here may read none.
LAYER_GRANTS = {
    "SYSADMIN": ["bronze", "silver", "gold"],
    "DEVELOPER_ROLE": ["bronze", "silver", "gold"],
    "ANALYST_ROLE": ["silver", "gold"],
    "QA_ROLE": ["silver", "gold"],
}
MASK_TOKEN = "***MASKED***"

ROLE = "reader_role"


def check_layer_grant(role: str, layer: str) -> None:
    """Raise unless ``role`` may read ``layer``, whatever tenants are mapped to it."""
    if layer not in LAYER_GRANTS.get(role, []):
        raise PermissionError(f"{role} has no grant on the {layer} layer")


def is_granted(role: Column, layer: str) -> Column:
    return role.isin(*[r for r, layers in LAYER_GRANTS.items() if layer in layers])


def reader_roles(mapping: DataFrame) -> DataFrame:
    """Built-in roles plus every distinct non-NULL role named by the mapping (exact text)."""
    spark = mapping.sparkSession
    builtin = spark.createDataFrame([(r,) for r in BUILTIN_ROLES], f"{ROLE} string")
    named = mapping.where(F.col("role_name").isNotNull()).select(F.col("role_name").alias(ROLE))
    return builtin.unionByName(named).distinct()


def role_tenant_pairs(mapping: DataFrame) -> DataFrame:
    """Distinct (role, tenant) grants of filtered roles; NULL tenants grant nothing."""
    return (
        mapping.where(F.col("role_name").isNotNull() & F.col("tenant_id").isNotNull()
                      & ~F.col("role_name").isin(*ALL_ROWS_ROLES))
        .select(F.col("role_name").alias(ROLE), "tenant_id")
        .distinct()
    )


def mask_column(c: str, role: Column) -> Column:
    """The number's plain text for clear-text roles, the mask token otherwise (NULLs too)."""
    return F.when(role.isin(*CLEAR_TEXT_ROLES), F.col(c).cast("string")).otherwise(F.lit(MASK_TOKEN)).alias(c)


def mask_columns(df: DataFrame, role: str | Column, columns: list[str] | None = None) -> DataFrame:
    """Health columns become text: clear for privileged roles, masked for all others."""
    role = F.lit(role) if isinstance(role, str) else role
    columns = columns or MASKED_COLUMNS
    return df.select(*[mask_column(c, role) if c in columns else F.col(c) for c in df.columns])


def row_access(df: DataFrame, role: str, mapping: DataFrame) -> DataFrame:
    """Rows one role may see: all for the two bypass roles, else its mapped tenants.

    A semi join, so repeated mappings never repeat rows; an unmapped role
    sees nothing.  The mapping is small and fixed, so it is broadcast when
    its planned size allows.
    """
    if role in ALL_ROWS_ROLES:
        return df
    grants = role_tenant_pairs(mapping).where(F.col(ROLE) == F.lit(role)).select("tenant_id")
    return df.join(broadcast_if_small(grants), "tenant_id", "left_semi")


def governed_read(df: DataFrame, role: str, mapping: DataFrame) -> DataFrame:
    """A table as one role sees it: tenant filter, then masks (if it has health columns)."""
    visible = row_access(df, role, mapping)
    if any(c in df.columns for c in MASKED_COLUMNS):
        visible = mask_columns(visible, role, [c for c in MASKED_COLUMNS if c in df.columns])
    return visible


def tenant_roles(mapping: DataFrame) -> DataFrame:
    """Per granted tenant, the filtered roles that may see it (one short list per tenant)."""
    return role_tenant_pairs(mapping).groupBy("tenant_id").agg(F.collect_set(ROLE).alias("roles"))


def visible_to_all_roles(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """``df`` as every reader role sees it, with a ``reader_role`` column (no masks).

    One pass over ``df``: each row is joined with its tenant's list of
    granted roles (a small, fixed-size table, broadcast when its planned
    size allows), the bypass roles are added, and the list is exploded.
    """
    grants = broadcast_if_small(tenant_roles(mapping))
    bypass = F.array(*[F.lit(r) for r in ALL_ROWS_ROLES])
    roles = F.concat(bypass, F.coalesce(F.col("roles"), F.array().cast("array<string>")))
    joined = df.join(grants, "tenant_id", "left")
    return joined.select(F.explode(roles).alias(ROLE), *[joined[c] for c in df.columns])


def governed_read_all_roles(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every role's governed view of ``df``, masks applied per row's role."""
    visible = visible_to_all_roles(df, mapping)
    masked = [c for c in MASKED_COLUMNS if c in df.columns]
    return visible.select(ROLE, *[mask_column(c, F.col(ROLE)) if c in masked else F.col(c) for c in df.columns])


def register_governed_view(df: DataFrame, role: str, mapping: DataFrame, view_name: str) -> DataFrame:
    """Expose a table to SQL users as one role sees it, under ``view_name``.

    Queries on the view are planned together with the filter and masks, so
    their predicates run after them.
    """
    view = governed_read(df, role, mapping)
    view.createOrReplaceTempView(view_name)
    return view


def visible_tenant_counts(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per role and tenant, the per-tenant ``counts`` a role may see.

    ``counts`` holds one row per tenant (NULL tenant included).  Filtering
    by tenant commutes with grouping by tenant, so per-role results come
    from one per-tenant aggregate instead of one aggregate per role.
    """
    return visible_to_all_roles(counts, mapping)
