"""Find toxic passages and the probability that a text is toxic.

Every word gets the log-odds of standing in a toxic text rather than another.
They come from counts of labelled texts, with a Dirichlet prior: what is known of a word's
first letters counts as so many texts more, and the letters' own estimate rests on fewer
letters in turn.  So inflected and unseen words share what is known of their stem.

The k-th time that a word stands in a text it counts 1 / k, so that a word
repeated without end is no passage, and a small cost is taken off every word.  Passages are then the maximal scoring
segments of the text: runs of words that can't be extended or cut without losing
score.  One scan in linear time finds them all.

Long texts hold high segments by chance.  The highest segment of ``n`` words
without toxicity follows an extreme-value distribution,

    P(highest >= x) = 1 - exp(-K n exp(-lambda x)),

fitted to texts labelled harmless.  ``lambda x - ln(K n)`` is what a passage
exceeds chance by.  The sum over all significant passages gives the probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_text import ALPHANUMERIC, LOWER, fold_lists, mix, slices, span_hashes, utf8, word_spans
from strata.llm.sharing import Shared, share

#: At most so many texts of each label are fitted, drawn by a hash of their ids.
SAMPLE_ROWS = 10_000
#: Bytes of the word beginnings that are counted, beside whole words.
STEM_BYTES = (3, 4, 5, 6, 8)
#: Texts in which a word or stem must occur to be known.
MIN_TEXTS = 3
#: Texts that the estimate of the next shorter stem counts for.
PRIOR_TEXTS = 5.0
WORD_COST = 0.5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each beginning of ``STEM_BYTES`` of each word, then of the whole word; 0 where a word has no more bytes."""
    out = np.zeros((len(starts), len(STEM_BYTES) + 1), np.uint64)
    state = np.zeros(len(starts), np.uint64)
    for size in range(1, max(STEM_BYTES) + 1):
        longer = np.flatnonzero(ends - starts > size)
        state[longer] = mix((state[longer] ^ data[starts[longer] + size - 1]) + _ODD)
        if size in STEM_BYTES:
            out[longer, STEM_BYTES.index(size)] = state[longer]
    out[:, -1] = span_hashes(data, starts, ends)
    return out


def occurrence(values: np.ndarray) -> np.ndarray:
    """1 where a value occurs for the first time, 2 for the second time, and so on."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ranked, ranked) + 1
    return out


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, by the scan of Ruzzo and Tompa.

    Only positive scores are visited; the sums before them hold the rest.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    places = np.flatnonzero(scores > 0)
    # Per open segment: start, end, sum before it, sum up to its end, and the last earlier one that begins lower.
    open_: list[tuple[int, int, float, float, int]] = []
    for start, before, after in zip(places.tolist(), sums[places].tolist(), sums[places + 1].tolist()):
        end, lower = start + 1, len(open_) - 1
        while True:
            while lower >= 0 and open_[lower][2] >= before:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][3] >= after:
                break
            start, before = open_[lower][0], open_[lower][2]
            lower, kept = open_[lower][4], lower
            del open_[kept:]
        open_.append((start, end, before, after, lower))
    return [(start, end, after - before) for start, end, before, after, _ in open_]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of labelled texts by stem, the extreme-value distribution, and the step to a probability."""

    stems: np.ndarray
    toxic: np.ndarray
    texts: np.ndarray
    base: float
    scale: float = 1.0
    density: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def word_scores(self, stems: np.ndarray, own: int | None = None) -> np.ndarray:
        """The log-odds of words given by their stem hashes.

        With ``own``, the words come from a fitted text of that label, which is taken out of the counts.
        """
        share = np.full(len(stems), self.base)
        for level in stems.T:
            place = np.minimum(np.searchsorted(self.stems, level), max(len(self.stems) - 1, 0))
            known = (self.stems[place] == level) & (level != 0) if len(self.stems) else np.zeros(len(level), bool)
            toxic, texts = (np.where(known, x[place], 0) if len(x) else np.zeros(len(level)) for x in (self.toxic, self.texts))
            if own is not None:
                toxic, texts = np.maximum(toxic - own * known, 0), np.maximum(texts - known, 0)
            share = (toxic + PRIOR_TEXTS * share) / (texts + PRIOR_TEXTS)
        return np.log(share / (1 - share)) - np.log(self.base / (1 - self.base))

    def passages(self, texts: pa.Array, own: int | None = None) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text its number of words, and its segments as (start byte, end byte, score)."""
        data, bounds = utf8(texts)
        lowered = LOWER[data]
        starts, ends, first = word_spans(lowered, bounds, ALPHANUMERIC)
        _, at, word = np.unique(span_hashes(lowered, starts, ends), return_index=True, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        odds = self.word_scores(stem_hashes(lowered, starts[at], ends[at]), own)[word]
        scores = odds / occurrence(owner * max(len(at), 1) + word) - WORD_COST
        for i in range(len(texts)):
            a, b = first[i], first[i + 1]
            found = maximal_segments(scores[a:b])
            yield int(b - a), [(int(starts[a + x] - bounds[i]), int(ends[a + y - 1] - bounds[i]), score) for x, y, score in found]

    def excess(self, words: int, scores: np.ndarray) -> np.ndarray:
        """By how much each passage exceeds what so many words hold by chance; negative if it doesn't."""
        return self.scale * scores - np.log(self.density * max(words, 1))

    def probability(self, words: int, scores: np.ndarray) -> float:
        evidence = np.log1p(np.maximum(self.excess(words, scores), 0).sum())
        return float(0.5 * (1 + np.tanh(0.5 * (self.slope * evidence + self.intercept))))


def fit_extremes(words: np.ndarray, highest: np.ndarray) -> tuple[float, float]:
    """Lambda and K of the highest segments of texts with so many words, by maximum likelihood."""
    some = highest > 0
    words, highest = words[some].astype(float), highest[some]
    if len(highest) < 2 or np.ptp(highest) == 0:
        return 1.0, 1.0

    def slope(scale: float) -> float:
        weight = words * np.exp(-scale * (highest - highest.min()))
        return 1 / scale - highest.mean() + (weight * highest).sum() / weight.sum()

    low, high = 1e-3, 1e3
    for _ in range(100):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, float(len(words) / (words * np.exp(-low * highest)).sum())


def fit_probability(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression by Newton steps, with a slight pull to 0."""
    rows, at = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 0.5 * (1 + np.tanh(0.5 * (rows @ at)))
        gradient = rows.T @ (weight * (toxic - p)) - 0.01 * at
        at = at + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), gradient)
    return float(at[0]), float(at[1])


def _stem_counts(texts: DataFrame) -> DataFrame:
    """(stem, toxic, texts): in how many texts, and toxic texts, each stem occurs; from (toxic, content)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                labels = batch.column(0).slice(part.offset - batch.column(1).offset, len(part)).to_numpy()
                data, bounds = utf8(part)
                data = LOWER[data]
                starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                stems = stem_hashes(data, starts, ends)
                owner, stems = np.repeat(owner, stems.shape[1]), stems.ravel()
                order = np.lexsort([owner, stems])
                owner, stems = owner[order], stems[order]
                new = stems != 0
                new[1:] &= (stems[1:] != stems[:-1]) | (owner[1:] != owner[:-1])
                owner, stems = owner[new], stems[new]
                distinct, at = np.unique(stems, return_index=True)
                toxic = np.add.reduceat(labels[owner], at) if len(at) else at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(np.diff(np.append(at, len(stems))))],
                    ["stem", "toxic", "texts"],
                )

    parts = texts.select("toxic", "content").mapInArrow(counted, "stem long, toxic long, texts long")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)


def train_toxicity_model(
    spark: SparkSession,
    documents: DataFrame,
    labels: DataFrame,
    usable: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit on a sample of the labelled ids for which ``usable`` is true, at most ``sample_rows`` of each label.

    Equal texts count once, with the label that most of them have.  Without
    texts of both labels every text gets the share of toxic labels.
    """
    known = labels.where(usable & F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("long").alias("toxic")
    )
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    draws = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for x in (0, 1)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("content")).where("content is not null")
    texts = texts.withColumn("text_key", F.xxhash64("content"))
    drawn = texts.join(F.broadcast(draws[0].union(draws[1])), "id").groupBy("text_key").agg(
        F.min("id").alias("id"), (F.avg("toxic") >= 0.5).cast("long").alias("toxic")
    ).collect()
    fitted = [sum(row["toxic"] == x for row in drawn) for x in (0, 1)]
    base = np.clip(fitted[1] / max(sum(fitted), 1), 0.001, 0.999)
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), base, intercept=float(np.log(share / (1 - share))))
    if not all(fitted):
        return empty
    sample = texts.join(F.broadcast(spark.createDataFrame(drawn)), ["id", "text_key"]).select("toxic", "content")
    # Bounded by the words of the sample.
    counts = _stem_counts(sample).toArrow()
    stems = counts["stem"].to_numpy().view(np.uint64)
    order = np.argsort(stems)
    model = replace(empty, stems=stems[order], **{x: counts[x].to_numpy()[order].astype(float) for x in ("toxic", "texts")})
    shared = share_model(spark, model)

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared)
        for batch in batches:
            for own in (0, 1):
                mine = batch.column(1).filter(pa.array(batch.column(0).to_numpy() == own))
                for part in slices(mine):
                    found = list(model.passages(part, own))
                    scores = [[score for *_, score in passages] for _, passages in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([own] * len(found), pa.int64()), pa.array([n for n, _ in found], pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                        ["toxic", "words", "scores"],
                    )

    seen = sample.mapInArrow(segmented, "toxic long, words long, scores array<double>").toArrow()
    toxic, words = seen["toxic"].to_numpy(), seen["words"].to_numpy()
    scores = [np.array(x) for x in seen["scores"].to_pylist()]
    highest = np.array([x.max(initial=0) for x in scores])
    scale, density = fit_extremes(words[toxic == 0], highest[toxic == 0])
    model = replace(model, scale=scale, density=density)
    evidence = np.array([np.log1p(np.maximum(model.excess(n, x), 0).sum()) for n, x in zip(words, scores)])
    weight = np.where(toxic == 1, share / base, (1 - share) / (1 - base))
    slope, intercept = fit_probability(evidence, toxic, weight)
    return replace(model, slope=slope, intercept=intercept)


def share_model(spark: SparkSession, model: ToxicityModel) -> Shared:
    return share(spark, pickle.dumps(model))


@lru_cache(maxsize=2)
def _model(shared: Shared) -> ToxicityModel:
    return pickle.loads(shared.value)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """``score``, the probability from 0 to 1 that a text is toxic, and its significant ``passages``.

    A passage has its ``start`` and ``end`` in characters and its ``excess`` over chance.
    NULL counts as an empty text, which has no passages.
    """
    shared = share_model(spark, model)

    @F.arrow_udf("score double, passages array<struct<start: int, end: int, excess: double>>")
    def judged(texts: pa.Array) -> pa.Array:
        model = _model(shared)
        scores, bounds, spans = [], [0], []
        for part in slices(texts):
            data, limits = utf8(part)
            # Characters begin at every byte but the continuation bytes of UTF-8.
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for i, (words, found) in enumerate(model.passages(part)):
                values = np.array([score for *_, score in found])
                scores.append(model.probability(words, values))
                for (start, end, _), excess in zip(found, model.excess(words, values)):
                    if excess > 0:
                        place = characters[limits[i] + np.array([0, start, end])]
                        spans.append((place[1] - place[0], place[2] - place[0], excess))
                bounds.append(len(spans))
        columns = list(zip(*spans)) or [[], [], []]
        passages = pa.StructArray.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int32(), pa.float64()))], ["start", "end", "excess"]
        )
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), passages)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], ["score", "passages"])

    return judged(text)
