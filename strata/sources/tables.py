"""Layer tables stored as Parquet under an environment root.

A table ``name`` of environment ``root`` lives at ``{root}/{name}.parquet``.
An environment (dev, qa, prod, or a backup) is nothing more than a root.

Tables that runs replace keep their versions beside that, at
``{root}/{name}.versions`` (see ``strata.sources.versions``); ``read_table`` takes the
latest one.  Tables that runs append to are plain folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import CONTENT_METRICS_SCHEMA, SILVER_SCHEMA, TENANT_METRICS_SCHEMA
from strata.sources.versions import VERSION, file_system, read_versions, versions, write_version

# Tables of one environment, by layer.
LAYER_TABLES: list[tuple[str, str]] = [
    ("bronze", "profile_raw"),
    ("silver", "users_clean"),
    ("gold", "tenant_engagement"),
    ("gold", "user_snapshots"),
    ("gold", "content_daily"),
    ("governance", "role_tenants"),
]

# Tables that runs replace.
VERSIONED = {"users_clean": SILVER_SCHEMA, "tenant_engagement": TENANT_METRICS_SCHEMA, "content_daily": CONTENT_METRICS_SCHEMA}
# Dated tables, so that a reader of one day opens only its files.
PARTITIONED = {"user_snapshots": "snapshot_date", "content_daily": "snapshot_date"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def versions_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as last written."""
    stored = read_versions(spark, versions_path(root, name), VERSIONED[name]) if name in VERSIONED else None
    return spark.read.parquet(table_path(root, name)) if stored is None else stored.drop(VERSION)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    fs, path = file_system(spark, table_path(root, name))
    return fs.exists(path) or bool(versions(spark, versions_path(root, name)))


def is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the files of the table at ``path`` lie in a folder for each value of ``column``."""
    fs, p = file_system(spark, path)
    return fs.getFileStatus(p).isDirectory() and any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(p))


def append_rows(rows: DataFrame, root: str, name: str) -> None:
    """Append to a plain table in the layout that it has, or in its declared one if it is new.

    Spark reads only one of both layouts of a table, so they must not mix.
    """
    path, day = table_path(root, name), PARTITIONED.get(name)
    writer = rows.write.mode("append")
    if day and (not table_exists(rows.sparkSession, root, name) or is_partitioned(rows.sparkSession, path, day)):
        writer = writer.partitionBy(day)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    The returned DataFrame reads the committed files, so its lineage is cut
    and a lost executor cannot force the upstream plan to rerun.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def write_observed(df: DataFrame, path: str, metrics: list, mode: str = "overwrite",
                   partition_by: list[str] | None = None, drop: list[str] | None = None,
                   keep: Column | None = None) -> tuple[DataFrame, dict]:
    """Write ``df`` while computing aggregate ``metrics`` in the same pass.

    Returns the written table and the metric values; ``drop`` names columns
    used by the metrics but not stored.  The metrics cover all rows, of which
    only those that meet ``keep`` are written.
    """
    from pyspark.sql import Observation

    obs = Observation("write")
    observed = df.observe(obs, *metrics)
    if keep is not None:
        observed = observed.where(keep)
    if drop:
        observed = observed.drop(*drop)
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    cols = [c for c in df.columns if c not in (drop or [])]
    return df.sparkSession.read.parquet(path).select(*cols), obs.get


def table_copy(spark: SparkSession, root: str, name: str, target_root: str) -> DataFrame:
    """Copy a whole table to another environment, replacing the one there; returns both row counts.

    The copy has the table's declared layout, whatever that of the source.  The
    source count is observed while the copy is written, so the source is scanned once.
    """
    rows, day = read_table(spark, root, name), PARTITIONED.get(name)
    count = F.count(F.lit(1)).alias("rows")
    if name in VERSIONED:
        source_rows = write_version(rows, versions_path(target_root, name), day, metrics=[count]).note["rows"]
    else:
        source_rows = write_observed(rows, table_path(target_root, name), [count], partition_by=[day] if day else None)[1]["rows"]
    target_rows = read_table(spark, target_root, name).count()
    return spark.createDataFrame([(source_rows, target_rows)], "source_rows long, target_rows long")


def column_defaults(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Conform rows to a declared table schema.

    Columns present in ``df`` are cast to their declared type; an omitted
    column takes its default from ``defaults`` (a Column or a value), else
    NULL.  An explicit NULL in ``df`` stays NULL.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            expr = value if isinstance(value, F.Column) else F.lit(value)
            cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
