"""Mix sources to target weights by Poisson replication.

A source that should fill a share of the mixture gets a mean repetition rate:
the documents it should have over those it has.  Each document is repeated a
Poisson number of times with that mean, read off the inverse distribution at
a uniform number hashed from its id.  The choice needs no coordination, is
the same on every run and after every retry, and mixtures of growing corpora
agree on the documents they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Without given weights a source weighs its size to this power, which lifts small sources.
SMOOTHING = 0.7
#: Means are inverted in parts of at most this size, for which exp(-mean) is exact enough.
PART_MEAN = 16.0
#: Rates of up to so many sources, under 1 KB each, are sent to every executor.
MAX_BROADCAST_SOURCES = 50_000
#: Steps that cover a part's distribution to below the spacing of the hashed numbers.
PART_STEPS = 80


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / F.lit(float(2**53))


def poisson_steps(mean: Column) -> Column:
    """The cumulative probabilities P(count <= k), k = 0, 1, ..., of a mean up to ``PART_MEAN``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    grow = lambda state, k: F.struct(
        (state["p"] * mean / k).alias("p"),
        F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["p"] * mean / k)).alias("sums"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(PART_STEPS)), start, grow, lambda state: state["sums"])


def source_rates(
    documents: DataFrame, weights: dict[str, float] | None = None, total: int | None = None, source_column: str = "source"
) -> DataFrame:
    """Per source its mean repetition rate, in equal parts with their distribution.

    ``total`` is the wanted number of documents, by default as many as there
    are.  With given ``weights`` a source without one weighs nothing.  NULL is
    a source of its own.
    """
    sizes = documents.groupBy(F.col(source_column).alias("mixed_source")).count()
    if weights is None:
        weight = F.pow("count", F.lit(SMOOTHING))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("mixed_source") == source, F.lit(float(value))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    sums = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("count").alias("all_count"))
    wanted = F.lit(total) if total is not None else F.col("all_count")
    rate = F.when(F.col("all_weight") > 0, wanted * F.col("weight") / F.col("all_weight") / F.col("count")).otherwise(0.0)
    return (
        weighed.join(F.broadcast(sums))
        .withColumn("rate", rate)
        .withColumn("mixed_parts", F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int"))
        .select("mixed_source", "rate", "mixed_parts", poisson_steps(F.col("rate") / F.col("mixed_parts")).alias("mixed_steps"))
    )


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    total: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Every document as often as drawn, in an order shuffled over all copies.

    Returns the columns of ``documents`` and ``copy`` (1, 2, ...).  Rows with
    equal ids are repeated equally often; rows without an id draw by their content.
    """
    rates = source_rates(documents, weights, total, source_column).drop("rate")
    if rates.count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    id_ = F.coalesce(F.col(id_column).cast("string"), F.concat(F.lit("content "), F.xxhash64(*documents.columns)))
    draws = F.transform(
        F.sequence(F.lit(1), F.col("mixed_parts")),
        lambda part: F.size(F.filter("mixed_steps", lambda reached: reached <= uniform(id_, F.lit(seed), part))),
    )
    copies = F.aggregate(draws, F.lit(0), lambda a, b: a + b)
    name = "copy" if "copy" not in [c.lower() for c in documents.columns] else "copy_number"
    return (
        documents.join(rates, F.col(source_column).eqNullSafe(F.col("mixed_source")))
        .withColumn("mixed_copies", copies)
        .where("mixed_copies > 0")
        .select(*documents.columns, F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))).alias(name))
        .withColumn("mixed_order", F.xxhash64(id_, F.lit(seed), F.col(name), F.lit("order")))
        .repartition("mixed_order")
        .sortWithinPartitions("mixed_order")
        .drop("mixed_order")
    )
