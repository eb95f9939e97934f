"""Fold tenant keys that mean the same tenant, by a reviewed alias list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.broadcast import broadcast_if_small
from strata.session import new_work_folder
from strata.sources.tables import write_and_reload


def reviewed_aliases(aliases: DataFrame) -> DataFrame:
    """(alias, target) of the aliases that apply: reviewed, with a target other than the key itself.

    Of a key listed more than once, the latest review counts.
    """
    applies = F.col("reviewed_at").isNotNull() & F.col("tenant_id").isNotNull() & (F.col("alias_tenant_id") != F.col("tenant_id"))
    latest = F.max(F.struct("reviewed_at", "tenant_id"))["tenant_id"]
    return aliases.where(applies).groupBy(F.col("alias_tenant_id").alias("alias")).agg(latest.alias("target"))


def folded_keys(spark: SparkSession, aliases: DataFrame) -> DataFrame:
    """(alias, target) where ``target`` is the end of the chain that starts at ``alias``.

    Every round replaces each target by the target's own, which doubles the part of
    the chain that is behind it, so n aliases take log2(n) rounds.  What still points at an
    alias after that many rounds is on a cycle or leads into one, and is left out.
    """
    links = write_and_reload(reviewed_aliases(aliases), new_work_folder(spark, "aliases"))
    starts = links.select(F.col("alias").alias("target"))
    for _ in range(links.count().bit_length()):
        onward = links.select(F.col("alias").alias("target"), F.col("target").alias("onward"))
        links = links.join(onward, "target", "left").select("alias", F.coalesce("onward", "target").alias("target"))
        links = write_and_reload(links, new_work_folder(spark, "aliases"))
    return links.join(starts, "target", "left_anti").select("alias", "target")


def fold_tenants(rows: DataFrame, folded: DataFrame) -> DataFrame:
    """``rows`` with every aliased ``tenant_id`` replaced; all other columns and keys stay."""
    to = broadcast_if_small(folded.select(F.col("alias").alias("tenant_id"), F.col("target").alias("__target")))
    tenant = F.coalesce("__target", "tenant_id").alias("tenant_id")
    return rows.join(to, "tenant_id", "left").select(*[tenant if c == "tenant_id" else F.col(c) for c in rows.columns])
