"""Score texts with a log-bilinear language model trained by noise contrast.

The model predicts a word from the two before it.  Words stand in order of
frequency and are cut into classes of equal size, so that

    p(w | a, b) = p(class of w | a, b) * p(w | class of w, a, b)

and both factors are softmaxes of a bilinear form, over a few hundred entries
each:  exp(target . (A context_a + B context_b) + bias).  Training needs no
softmax: it tells each word of the corpus from words drawn by frequency
(noise-contrastive estimation).  Every task trains a copy of the model on all
its texts; the copies are averaged row by row, weighted by how often each row
was used, and the next pass starts from the average.

Up to ``WORDS`` frequent words have vectors of their own.  All others share
one entry, within which a word has its smoothed relative frequency, taken from
the counts of all words, so that a text's probability is one over words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_text import LOWER, NOT_SPACE, fold_lists, slices, span_hashes, utf8, word_spans
from strata.llm.sharing import Shared, share
from strata.session import new_work_folder

#: Words with vectors of their own, and the least count of such a word.
WORDS, LEAST_COUNT = 1 << 16, 5
#: Words in a class, and length of a vector; its last place holds the bias.
CLASS, WIDTH = 256, 32
#: Words drawn for each token, and classes drawn for each step.
NOISE, CLASS_NOISE = 4, 32
BATCH = 2_048
#: Learning rate of each pass over the corpus.
RATES = (0.1, 0.03)
#: A small corpus is repeated within a pass until about so many tokens were seen, but at most so often.
LEAST_TOKENS, MOST_REPEATS = 1_000_000, 50
#: Tokens for each training task, where the input's own partitions are smaller.
TASK_TOKENS = 4_000_000
#: Numbers of the end of a text and of all words without a vector.
END, OTHER = 0, 1
#: Counts of up to so many frequent words (12 bytes each) go to every worker; the rest are joined.
FREQUENT = 1_000_000
#: Stands for the end of a text among word hashes.
END_HASH = np.uint64(0xE0D)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and its end, and each text's first token."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    hashes = np.insert(span_hashes(data, starts, ends), first[1:], END_HASH)
    return hashes, first + np.arange(len(first))


def _positions(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in ``sorted_values``, -1 if nowhere."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


@dataclass
class Vocabulary:
    """Numbers of the words that have vectors, found by hash."""

    hashes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray) -> Vocabulary:
        """Number ``hashes``, which are in descending frequency and hold no end."""
        known = np.append(hashes, END_HASH)
        numbers = np.append(np.arange(len(hashes)) + 2, END)
        order = np.argsort(known)
        return cls(known[order], numbers[order])

    def trigrams(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's number and those of the two before it; ends stand before a text."""
        at = _positions(self.hashes, hashes)
        here = np.where(at >= 0, self.numbers[at], OTHER)
        one, two = np.full(len(here), END), np.full(len(here), END)
        one[1:], two[2:] = here[:-1], here[:-2]
        one[first[:-1]] = two[first[:-1]] = END
        second = first[:-1] + 1
        two[second[second < first[1:]]] = END
        return two, one, here


def sum_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``rows``, the sum of the values of each, and how often each occurs."""
    found, place, times = np.unique(rows, return_inverse=True, return_counts=True)
    sums = np.empty((values.shape[1], len(found)))
    for column, total in zip(np.ascontiguousarray(values.T, float), sums):
        total[:] = np.bincount(place, column, len(found))
    return found, sums.T.astype(values.dtype), times


def _log_softmax_at(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log softmax of each row of ``scores``, which is used up, at one place."""
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(at)), at]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


class LogBilinear:
    """All parameters are rows of one matrix: word contexts, word targets, class targets, and the maps A and B."""

    def __init__(self, counts: np.ndarray):
        """``counts`` of every numbered word, none of them zero.  An untrained model gives their frequencies."""
        self.used = len(counts)
        self.classes = -(-self.used // CLASS)
        self.words = self.classes * CLASS
        share = np.zeros(self.words)
        share[: self.used] = counts / counts.sum()
        self.edges = np.append(0, np.cumsum(share))
        of_class = share.reshape(-1, CLASS).sum(axis=1)
        within = share / np.repeat(of_class, CLASS)
        self.log_class = np.log(of_class).astype(np.float32)
        self.log_within = np.log(np.maximum(within, 1e-300)).astype(np.float32)  # places without a word get no share
        self.weights = np.zeros((2 * self.words + self.classes + 2 * WIDTH, WIDTH), np.float32)
        context, target, group, near, far = self.parts()
        context[:] = np.random.default_rng(3).normal(0, 0.3, context.shape)
        target[:, -1], group[:, -1] = self.log_within, self.log_class
        near[:], far[:] = np.eye(WIDTH), np.eye(WIDTH) * 0.5

    def parts(self) -> list[np.ndarray]:
        return np.split(self.weights, np.cumsum([self.words, self.words, self.classes, WIDTH]))

    def log_probabilities(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after the two before it."""
        context, target, group, near, far = self.parts()
        after_one, after_two = context @ near, context @ far
        out = np.empty(len(word))
        order = np.argsort(word // CLASS, kind="stable")
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            state = after_one[one[at]] + after_two[two[at]]
            state[:, -1] = 1
            classes, members = np.divmod(word[at], CLASS)
            logs = _log_softmax_at(state @ group.T, classes)
            cuts = np.flatnonzero(np.diff(classes)) + 1
            for low, high in zip(np.append(0, cuts), np.append(cuts, len(at))):
                words = target[classes[low] * CLASS : (classes[low] + 1) * CLASS]
                logs[low:high] += _log_softmax_at(state[low:high] @ words.T, members[low:high])
            out[at] = logs
        return out / np.log(10)


class Trainer:
    """Trains a copy of a model's parameters by noise-contrastive estimation."""

    def __init__(self, model: LogBilinear, rate: float, seed: int):
        self.model = copy(model)
        self.model.weights = model.weights.copy()
        self.rate, self.rng = rate, np.random.default_rng(seed)
        self.speeds = np.ones(len(model.weights), np.float32)
        self.uses = np.zeros(len(model.weights), np.int64)

    def learn(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> None:
        """One pass over the trigrams in random order."""
        order = self.rng.permutation(len(word))
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            self._step(two[at], one[at], word[at])

    def _step(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> None:
        model, rng = self.model, self.rng
        context, target, group, near, far = model.parts()
        before_one, before_two = context[one], context[two]
        state = before_one @ near + before_two @ far
        state[:, -1] = 1

        def error(scores: np.ndarray, log_noise: np.ndarray) -> np.ndarray:
            """Minus the probability that a word came from the corpus and not from the noise."""
            return -0.5 * (1 + np.tanh(0.5 * (scores - log_noise)))

        classes = word // CLASS
        drawn = np.searchsorted(model.edges[CLASS::CLASS], rng.random(CLASS_NOISE), "right")
        drawn = np.minimum(drawn, model.classes - 1)
        own, noise = group[classes], group[drawn]
        hit = 1 + error(np.einsum("bw,bw->b", state, own), log(CLASS_NOISE) + model.log_class[classes])[:, None]
        miss = error(state @ noise.T, log(CLASS_NOISE) + model.log_class[drawn])
        back = hit * own + miss @ noise

        # Noise words come from the same class as the token.
        low, high = model.edges[classes * CLASS], model.edges[(classes + 1) * CLASS]
        others = np.searchsorted(model.edges, (low + rng.random((NOISE, len(word))) * (high - low)), "right") - 1
        others = np.clip(others, classes * CLASS, np.minimum(classes * CLASS + CLASS, model.used) - 1)
        words = np.vstack([word, others])
        vectors = target[words]
        errors = error(np.einsum("kbw,bw->kb", vectors, state), log(NOISE) + model.log_within[words])
        errors[0] += 1
        back += np.einsum("kb,kbw->bw", errors, vectors)
        back[:, -1] = 0

        first_class, first_map = 2 * model.words, 2 * model.words + model.classes
        rows = [one, two, model.words + words.ravel(), first_class + classes, first_class + drawn, first_map + np.arange(2 * WIDTH)]
        slopes = [
            back @ near.T, back @ far.T, (errors[:, :, None] * state).reshape(-1, WIDTH), hit * state, miss.T @ state,
            before_one.T @ back, before_two.T @ back,
        ]
        found, slope, times = sum_rows(np.concatenate(rows), np.concatenate(slopes))
        self.speeds[found] += np.einsum("rw,rw->r", slope, slope) / WIDTH
        model.weights[found] += self.rate * slope / np.sqrt(self.speeds[found])[:, None]
        self.uses[found] += times


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    network: LogBilinear
    frequent: np.ndarray
    frequent_counts: np.ndarray


@lru_cache(maxsize=2)
def _loaded(shared: Shared) -> LanguageModel | tuple[Vocabulary, LogBilinear]:
    return pickle.loads(shared.value)


LEARNED = "row int, uses float, change binary"


def _learned(rows: np.ndarray, uses: np.ndarray, changes: np.ndarray) -> pa.RecordBatch:
    """Changes of the given rows, as half-precision numbers."""
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * WIDTH), len(rows), [None, pa.py_buffer(changes.astype(np.float16).tobytes())])
    columns = [pa.array(rows, pa.int32()), pa.array(uses.astype(np.float32)), packed.cast(pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["row", "uses", "change"])


def _changes(packed: pa.Array) -> np.ndarray:
    return utf8(packed)[0].view(np.float16).reshape(-1, WIDTH).astype(np.float32)


def train_pass(spark: SparkSession, texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear, rate: float, repeats: int) -> None:
    """Train ``network`` on the column ``content``: every task for itself, then average.

    A task returns the changes of the rows it used, and the averages are at
    most as many as the model has rows.  Give ``texts`` few enough partitions
    that these changes are small beside the texts of each.
    """
    shared, size = share(spark, pickle.dumps((vocabulary, network))), len(network.weights)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(_loaded(shared)[1], rate, TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch.column(0)):
                trigrams = _loaded(shared)[0].trigrams(*token_hashes(part))
                for _ in range(repeats):
                    trainer.learn(*trigrams)
        rows = np.flatnonzero(trainer.uses)
        yield _learned(rows, trainer.uses[rows], trainer.model.weights[rows] - _loaded(shared)[1].weights[rows])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, changes = np.zeros(size), np.zeros((size, WIDTH))
        for batch in batches:
            if batch.num_rows:
                times = batch.column(1).to_numpy()
                values = _changes(batch.column(2)) * times[:, None]
                rows, sums, _ = sum_rows(batch.column(0).to_numpy(), np.column_stack([times, values]))
                uses[rows] += sums[:, 0]
                changes[rows] += sums[:, 1:]
        rows = np.flatnonzero(uses)
        yield _learned(rows, uses[rows], changes[rows] / uses[rows][:, None])

    found = texts.select("content").mapInArrow(trained, LEARNED).repartition("row").mapInArrow(averaged, LEARNED).toArrow()
    if found.num_rows:
        for batch in found.to_batches():
            network.weights[batch.column(0).to_numpy()] += _changes(batch.column(2))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of every token hash in the column ``content``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words, n = np.unique(token_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("content").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_own double,"
    " n_other long, log_model double, rare array<long>, times array<long>"
)


def _score_part(part: pa.RecordBatch, row: int, model: LanguageModel) -> pa.RecordBatch:
    """``SCORED`` but for what words outside the frequent ones add; those are listed."""
    hashes, first = token_hashes(part.column(2))
    n = part.num_rows
    owner = np.repeat(np.arange(n), np.diff(first))
    at = _positions(model.frequent, hashes)
    seen = at >= 0
    logs = np.where(seen, np.log10(np.append(model.frequent_counts, 0)[at] + 1.0), 0.0)
    trigrams = model.vocabulary.trigrams(hashes, first)
    other = trigrams[2] == OTHER
    order = np.lexsort([hashes[~seen], owner[~seen]])
    rare, rare_owner = hashes[~seen][order], owner[~seen][order]
    new = np.ones(len(rare), bool)
    new[1:] = (rare[1:] != rare[:-1]) | (rare_owner[1:] != rare_owner[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(rare)))
    bounds = np.searchsorted(rare_owner[new], np.arange(n + 1))
    per_text = lambda values: np.bincount(owner, values, n)
    columns = [
        pa.array(row + np.arange(n)), part.column(0), part.column(1), pa.array(np.diff(first)),
        pa.array(per_text(seen).astype(np.int64)), pa.array(per_text(logs)), pa.array(per_text(np.where(other, 0, logs))),
        pa.array(per_text(other).astype(np.int64)), pa.array(per_text(model.network.log_probabilities(*trigrams))),
        fold_lists(rare[new].view(np.int64), bounds), fold_lists(times, bounds),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCORED.split(", ") for field in field.split(",")])


def language_model_scores(
    spark: SparkSession, documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probabilities of every text by the model and by word frequency alone.

    The model learns from all rows where ``held_out`` is false; NULL counts as
    held out.  Columns: doc_id, held_out, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (add-one unigram) and score.  An
    empty or NULL text is just its end.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_column).alias("content")
    )
    training = texts.where("not held_out")
    folder = new_work_folder(spark, "word-counts")
    count_words(training).write.parquet(folder)
    words = spark.read.parquet(folder)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The least count that leaves at most FREQUENT words; few counts are large, so their list is short.
    least, held = None, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        if held + row["words"] > FREQUENT:
            break
        least, held = row["n"], held + row["words"]
    frequent = words.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
    hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.lexsort([hashes, -counts])
    order = order[(counts[order] >= LEAST_COUNT) & (hashes[order] != END_HASH)][: WORDS - 2]
    vocabulary, ends = Vocabulary.build(hashes[order]), int(counts[hashes == END_HASH].sum())
    other_tokens, other_words = total - int(counts[order].sum()) - ends, distinct - len(order) - (ends > 0)
    network = LogBilinear(np.concatenate([[ends + 1, other_tokens + 1], counts[order]]))
    repeats = min(MOST_REPEATS, 1 + LEAST_TOKENS // max(total, 1))
    for rate in RATES:
        train_pass(spark, training.coalesce(1 + total // TASK_TOKENS), vocabulary, network, rate, repeats)
    order = np.argsort(hashes)
    model = LanguageModel(vocabulary, network, hashes[order], counts[order].astype(np.uint32 if total < 2**32 else np.int64))
    shared = share(spark, pickle.dumps(model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            start = 0
            for part in slices(batch.column(2)):
                yield _score_part(batch.slice(start, len(part)), row, _loaded(shared))
                start, row = start + len(part), row + len(part)

    folder = new_work_folder(spark, "text-scores")
    texts.mapInArrow(scored, SCORED).write.parquet(folder)
    rows = spark.read.parquet(folder)
    rare = (
        rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
        .select("row", F.col("w.rare").alias("word"), "w.times")
        .join(words, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        F.col("doc_id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more_logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (
            F.col("log_model") + F.col("log_counts") - F.col("log_own") + more_logs
            - F.col("n_other") * float(np.log10(other_tokens + other_words + 1))
        ).alias("score"),
    )
