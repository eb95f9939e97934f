"""Quality rules from how a public vocabulary breaks up a text.

Running text in a language costs a steady number of tokens.  Three measures
over a SentencePiece vocabulary with byte fallback show texts that are not
such text:

* ``chars_per_token``: characters of all words for each token,
* ``byte_share``: share of tokens that stand for single bytes,
* ``token_entropy``: entropy of the text's tokens, as a share of the largest
  possible for its length.

Each language has a band of accepted values for each measure and length
class (texts of 2^k to 2^(k+1) tokens), since short texts vary more.  Bands
are the quartiles over such documents, widened by ``width`` times their
distance, or less where labelled documents show that more bad than good ones
lie further out.  Sources weigh equally, so that a large bad one doesn't set
the band, and classes with few documents share those of their neighbours.
Rules on length and repetition come first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_text import (
    NOT_SPACE, byte_set, slices, span_hashes, utf8, window_hashes, word_spans,
)
from strata.llm.sharing import Shared, share
from strata.llm.word_tokens import WordTokens, piece_encoder, ragged
from strata.session import new_work_folder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Bands, one for each language and length class, are broadcast up to this number (10 MB).
MAX_BROADCAST_BANDS = 100_000
#: Quartile distances that a measure may lie outside the quartiles.
BAND_WIDTH = 4.0
#: Steps of one quartile distance in which labelled documents narrow a band.
STEPS = 4
#: Documents that a band rests on, as far as there are so many.
MIN_BAND_DOCUMENTS = 100
#: Sources that these come from, as far as the language has so many.
MIN_BAND_SOURCES = 5
#: Quantiles that stand for the documents of one source, language and length class.
QUANTILES = [(i + 0.5) / 20 for i in range(20)]
#: The least quartile distance assumed, so that uniform corpora keep a band.
LEAST_SPREAD = {"chars_per_token": 0.03, "byte_share": 0.01, "token_entropy": 0.01}

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)
_NOT_NEWLINE = ~byte_set((0x0A, 0x0A))
_SYMBOL = np.isin(np.arange(256), [ord(x) for x in SYMBOLS])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has an equal one anywhere, and one before it."""
    order = np.lexsort([hashes, owner])  # stable: equal ones keep their order
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    anywhere, before = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    before[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return anywhere, before


def measure(texts: pa.Array, table: WordTokens, is_byte: np.ndarray) -> list[np.ndarray]:
    """The columns of ``RESULT`` for each text; texts without words have zeros."""
    data, bounds = utf8(texts)
    n = len(texts)
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)
    hashes = span_hashes(data, starts, ends)
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    word_chars = count(NOT_SPACE[data] & ((data & 0xC0) != 0x80))

    line_starts, line_ends, first_line = word_spans(data, bounds, _NOT_NEWLINE)
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_owner = np.repeat(np.arange(n), np.diff(first_line))[worded]
    _, earlier = _repeats(line_owner, span_hashes(data, line_starts[worded], line_ends[worded]))

    windows, first_window = window_hashes(hashes, first, REPEAT_WINDOW)
    window_owner = np.repeat(np.arange(n), np.diff(first_window))
    twice, _ = _repeats(window_owner, windows)
    begin = (np.arange(len(windows)) - first_window[window_owner] + first[window_owner])[twice]
    edge = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + REPEAT_WINDOW, -1)
    repeated = np.bincount(owner, np.cumsum(edge)[: len(starts)] > 0, n)

    rows = table.rows(data, starts, ends, hashes) if len(starts) else np.zeros(0, np.int64)
    lengths = table.length[rows]
    tokens = table.tokens[ragged(table.first[rows], lengths)]
    token_owner = np.repeat(owner, lengths)
    n_tokens = np.bincount(token_owner, minlength=n)
    by_byte = np.bincount(token_owner, is_byte[tokens], n)
    pairs, times = np.unique(token_owner * len(is_byte) + tokens, return_counts=True)
    spread = np.bincount(pairs // len(is_byte), times * np.log2(times), n)
    total = np.maximum(n_tokens, 1)
    entropy = np.where(n_tokens > 1, (np.log2(total) - spread / total) / np.log2(np.clip(n_tokens, 2, len(is_byte))), 0)
    return [
        words, word_chars, count(_SYMBOL[data]), np.bincount(line_owner, earlier, n), repeated,
        n_tokens, word_chars / total, by_byte / total, np.maximum(entropy, 0),
    ]


@lru_cache(maxsize=2)
def _vocabulary(shared: Shared) -> tuple[WordTokens, np.ndarray]:
    encode, is_byte = piece_encoder(shared.value)
    return WordTokens(encode), is_byte


def text_measures(spark: SparkSession, text: Column, model: bytes) -> Column:
    """A struct of ``RESULT`` for each text by the SentencePiece ``model``; NULL has no words."""
    shared = share(spark, model)
    names, types = zip(*(part.split() for part in RESULT.split(", ") for part in part.split(",")))
    arrow = [pa.float64() if kind == "double" else pa.int64() for kind in types]

    @F.arrow_udf(RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure(part, *_vocabulary(shared)) for part in slices(texts)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(x).cast(kind) for x, kind in zip(columns, arrow)], list(names))

    return measured(text)


def language_bands(measures: DataFrame) -> DataFrame:
    """Per language and length class the quartiles of each measure, as ``<measure>_low`` and ``<measure>_high``.

    Quartiles are over the documents that pass the rules on length and
    repetition.  A class with fewer than ``MIN_BAND_DOCUMENTS`` takes in the
    nearest classes of its language until it has enough, and a language with
    fewer those of the same length in all languages.
    """
    parts = measures.where(~F.col("base_failed")).groupBy("language", "source", "length_class").agg(
        F.count("*").alias("documents"), *(F.percentile_approx(name, QUANTILES, 10_000).alias(name) for name in MEASURES)
    )
    folder = new_work_folder(measures.sparkSession, "source-quantiles")
    parts.write.parquet(folder)
    parts = measures.sparkSession.read.parquet(folder)
    classes = measures.select("language", F.col("length_class").alias("for_class")).distinct()
    sizes = parts.groupBy("language").agg(F.sum("documents").alias("size"), F.count_distinct("source").alias("sources"))
    most = F.ceil(MIN_BAND_DOCUMENTS / F.least("sources", F.lit(MIN_BAND_SOURCES)))  # so that one source is never enough where there are others
    parts = parts.join(sizes.select("language", "sources"), "language").withColumn("counted", F.least("documents", most)).drop("sources")
    small = classes.join(sizes, "language", "left").where(F.coalesce("size", F.lit(0)) < MIN_BAND_DOCUMENTS).select("language", "for_class")
    own = classes.join(parts, "language").withColumn("distance", F.abs(F.col("length_class") - F.col("for_class")))
    others = parts.withColumn("source", F.concat_ws(":", "language", "source")).withColumnRenamed("language", "other")
    others = small.join(others, F.col("for_class") == F.col("length_class")).where("other != language").drop("other").withColumn("distance", F.lit(1_000))
    pool = own.unionByName(others)
    near = pool.groupBy("language", "for_class", "distance").agg(F.sum("counted").alias("n"))
    before = Window.partitionBy("language", "for_class").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("nearer", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("nearer") < MIN_BAND_DOCUMENTS)
    pool = pool.join(near.select("language", "for_class", "distance"), ["language", "for_class", "distance"])
    of_source = pool.groupBy("language", "for_class", "source").agg(F.sum("documents").alias("of_source"))
    points = pool.join(of_source, ["language", "for_class", "source"]).select(
        "language", "for_class", F.ceil(1e6 * F.col("documents") / F.col("of_source")).cast("long").alias("weight"), F.explode(F.arrays_zip(*MEASURES)).alias("point")
    )
    quartiles = points.groupBy("language", F.col("for_class").alias("length_class")).agg(
        *(F.percentile(F.round(f"point.{name}", 4), [0.25, 0.75], F.col("weight")).alias(name) for name in MEASURES)
    )
    return quartiles.select(
        "language", "length_class", *(F.col(name)[i].alias(f"{name}_{side}") for name in MEASURES for i, side in enumerate(("low", "high")))
    )


def _beyond(name: str) -> list[Column]:
    """How many quartile distances a measure lies below and above the quartiles; NULL without a band."""
    low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
    spread = F.greatest(high - low, F.lit(LEAST_SPREAD[name]))
    return [(low - F.col(name)) / spread, (F.col(name) - high) / spread]


def band_widths(judged: DataFrame, labels: DataFrame, width: float) -> list[float]:
    """For both sides of each measure the width, up to ``width``, that tells labelled documents apart best.

    ``labels`` has ``id`` and ``good``.  Best is where the bad documents
    outside exceed the good ones by most.
    """
    steps = int(width * STEPS)
    sides = [F.least(F.floor(x * STEPS), F.lit(steps)) for name in MEASURES for x in _beyond(name)]
    outside = judged.where(~F.col("base_failed")).join(labels, "id").select("good", F.posexplode(F.array(*sides)).alias("side", "step"))
    score = F.sum(F.when(F.col("good"), -1).otherwise(1))
    gains = {(x["side"], x["step"]): x["gain"] for x in outside.where("step > 0").groupBy("side", "step").agg(score.alias("gain")).collect()}
    widths = []
    for side in range(len(sides)):
        total = {k: sum(gains.get((side, i), 0) for i in range(k, steps + 1)) for k in range(steps, 0, -1)}
        best = max(total, key=total.get, default=steps)  # the widest of equals
        widths.append(width if best == steps else best / STEPS)
    return widths


def quality_rules(
    spark: SparkSession,
    documents: DataFrame,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    labels: DataFrame | None = None,
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Per document all measures, whether a base rule failed and whether it is kept.

    Measures are written once to the shared folder, as bands need all of them
    before the first verdict.  Documents without a language share a band.
    ``labels`` has the id column and ``quality``, 1 for good documents and 0
    for bad ones; without it all bands have the full ``width``.
    """
    measured = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        text_measures(spark, F.col(text_column), model).alias("measures"),
    ).select("id", "language", "source", "measures.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    folder = new_work_folder(spark, "text-measures")
    measured.withColumn("base_failed", failed).withColumn(
        "length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    folder = new_work_folder(spark, "language-bands")
    language_bands(rows).write.parquet(folder)
    bands = spark.read.parquet(folder)
    if bands.count() <= MAX_BROADCAST_BANDS:  # a large language would otherwise meet its band in one task
        bands = F.broadcast(bands)
    judged = rows.join(bands, ["language", "length_class"], "left")
    sides = [x for name in MEASURES for x in _beyond(name)]
    widths = [width] * len(sides)
    if labels is not None:
        known = labels.where(F.col("quality").isNotNull()).select(F.col(id_column).alias("id"), (F.col("quality") == 1).alias("good"))
        widths = band_widths(judged, known, width)
    outside = F.lit(False)
    for side, most in zip(sides, widths):
        outside |= F.coalesce(side > most, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~outside).select(
        F.col("id").alias(id_column), *(x for x in rows.columns if x not in ("id", "language", "source", "length_class")), "kept"
    )
