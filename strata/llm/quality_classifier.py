"""A text quality classifier learned from positive and unlabelled documents.

Trusted good documents are the positives; web text of unknown quality is the
unlabelled set, a mixture of good and bad documents with an estimated share
of good ones (the class prior).  The risk over negatives follows from the two
sets without a single negative label:

    risk = prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

The second part cannot be negative for any true distribution, so steps that
push it below zero are reversed instead of followed (non-negative risk).
With the logistic loss the output estimates the probability of good quality.

Inputs are shapes of the text alone: shares of byte kinds and punctuation,
word lengths and repetition.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_text import LOWER, NOT_SPACE, slices, span_hashes, utf8, word_spans
from strata.llm.sharing import Shared, share

#: At most so many positives, and so many unlabelled documents, are fitted.
SAMPLE_ROWS = 20_000
HIDDEN = 32
STEPS = 2_500
BATCH = 512
#: Bytes of text that are scored in one step, which take some fifty times as much memory.
TEXT_BYTES = 500_000
#: The class prior where no labelled document is bad or none is labelled.
DEFAULT_PRIOR = 0.9

_PUNCTUATION = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
#: The group of each byte: one for each ASCII mark, then kinds of letters and space.
_GROUP = np.zeros(256, np.int64)
for _i, _b in enumerate(_PUNCTUATION):
    _GROUP[_b] = _i
for _i, (_low, _high) in enumerate(
    [(0x00, 0x08), (0x09, 0x0D), (0x20, 0x20), (0x0E, 0x1F), (0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x7F, 0xFF)]
):
    _GROUP[_low : _high + 1] = np.where(np.isin(np.arange(_low, _high + 1), _PUNCTUATION), _GROUP[_low : _high + 1], len(_PUNCTUATION) + _i)
_GROUPS = len(_PUNCTUATION) + 8
N_FEATURES = _GROUPS + 6


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for each text; empty texts have defined values."""
    data, bounds = utf8(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    groups = np.bincount(owner * _GROUPS + _GROUP[data], minlength=n * _GROUPS).reshape(n, _GROUPS)
    share_of = groups / np.maximum(np.diff(bounds), 1)[:, None]
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    words = np.diff(first)
    text = np.repeat(np.arange(n), words)
    hashes = span_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort([hashes, text])
    new = np.ones(len(hashes))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    lengths = (ends - starts).astype(float)
    per_word = [np.bincount(text, x, n) / np.maximum(words, 1) for x in (again, lengths, lengths**2)]
    distinct = np.bincount(text[order], new, n)
    return np.column_stack(
        [
            np.log(share_of + 1e-3),
            per_word[0],
            np.log1p(per_word[1]),
            np.log1p(np.maximum(per_word[2] - per_word[1] ** 2, 0)),
            np.log1p(words),
            np.log1p(distinct),
            distinct / np.maximum(words, 1),
        ]
    ).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _backward(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        inner = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(np.clip((rows - self.mean) / self.scale, -8, 8))[1].astype(float))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk by Adam over batches of both sets."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate([positive, unlabelled]).reshape(-1, N_FEATURES)
    if not len(rows):
        rows = np.zeros((1, N_FEATURES), np.float32)
    start = [rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.full(1, np.log(prior / (1 - prior)))]
    model = QualityModel(rows.mean(0), rows.std(0) + 1e-2, start)
    if not len(positive) or not len(unlabelled):
        return model
    positive, unlabelled = (np.clip((x - model.mean) / model.scale, -8, 8) for x in (positive, unlabelled))
    first = [np.zeros_like(w) for w in model.weights]
    second = [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), BATCH)]
        u = unlabelled[rng.integers(0, len(unlabelled), BATCH)]
        (p_hidden, p_out), (u_hidden, u_out) = model._forward(p), model._forward(u)
        negative_risk = np.logaddexp(0, u_out).mean() - prior * np.logaddexp(0, p_out).mean()
        p_negative, u_negative = -prior * _sigmoid(p_out) / BATCH, _sigmoid(u_out) / BATCH
        if negative_risk >= 0:
            p_slope, u_slope = p_negative - prior * _sigmoid(-p_out) / BATCH, u_negative
        else:
            p_slope, u_slope = -p_negative, -u_negative
        slopes = [a + b for a, b in zip(model._backward(p, p_hidden, p_slope), model._backward(u, u_hidden, u_slope))]
        rate = 0.005 * (1 - step / (steps + 1))
        for w, g, m, v in zip(model.weights, slopes, first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _sampled_features(documents: DataFrame, ids: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """Features of one document for each of ``ids``, a bounded table of the same id column.

    Of different texts with one id, the first in binary order is taken.
    """

    @F.arrow_udf("binary")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for part in slices(texts) for x in features(part)], pa.binary())

    found = documents.select(id_column, text_column).join(F.broadcast(ids), id_column, "left_semi")
    found = found.groupBy(id_column).agg(F.min(text_column).alias(text_column))
    content = b"".join(bytes(row[0]) for row in found.select(rows(text_column)).collect())
    return np.frombuffer(content, np.float32).reshape(-1, N_FEATURES)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit on a sample of the ids for which ``usable`` is true.

    Positives are documents labelled 1.  The unlabelled set is drawn from all
    documents.  The class prior is the share of 1 among the labelled ones.
    Ids are drawn in the order of their hash, at most ``sample_rows`` a set.
    """
    known = labels.where(usable & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    good = known.agg(F.avg((F.col(label_column) == 1).cast("double")).alias("share")).first()["share"]
    prior = min(max(good, 0.01), 0.99) if good else DEFAULT_PRIOR
    draw = lambda ids: ids.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(sample_rows)
    positive = _sampled_features(documents, draw(known.where(F.col(label_column) == 1)), id_column, text_column)
    unlabelled = _sampled_features(documents, draw(documents.where(usable & F.col(id_column).isNotNull())), id_column, text_column)
    return fit(positive, unlabelled, prior)


@lru_cache(maxsize=2)
def _model(shared: Shared) -> QualityModel:
    return pickle.loads(shared.value)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is of good quality; NULL counts as empty."""
    shared = share(spark, pickle.dumps(model))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [_model(shared).score(features(part)) for part in slices(texts, TEXT_BYTES)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scored(text)
