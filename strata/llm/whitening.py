"""Whiten embeddings with components found by spectral divide and conquer.

Whitened embeddings have unit variance and no correlation, so that distances
no longer follow the few directions in which all vectors vary most.

Entries are counted in whole steps of 1/64.  Sums of whole numbers are exact,
whatever the order in which tasks finish, so a rerun gives the same mean.

The components come from the covariance V by splitting it again and again.  For
a shift s between its eigenvalues, the polar factor U of V - sI has the eigenvalue
1 above s and -1 below, so (U + I) / 2 projects on the components above s.
QDWH finds U in a few steps of QR factorisation.  V falls apart into a block on
either side, until blocks hold one component each.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sharing import Shared, share

COMPONENTS = 32
STEPS_PER_UNIT = 64
#: Added to every step count, so that counts of usual embeddings are positive.
OFFSET = 1_000_000
#: Vectors with an entry beyond this size can't be counted exactly.
MAX_ENTRY = 2.0**40
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by QDWH iteration."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS / n  # no singular value that can be told from 0 is smaller
    while abs(1 - low) > 10 * _EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the components above some shift, and their number."""
    n = len(matrix)
    diagonal = np.diag(matrix)
    # The mean lies between the least and the greatest eigenvalue; the median halves the work where it does too.
    for shift in (np.median(diagonal), diagonal.mean(), diagonal.mean() + 1e-3 * np.linalg.norm(matrix - diagonal.mean() * np.eye(n))):
        shifted = matrix - shift * np.eye(n)
        if not shifted.any():
            continue
        factor = polar_factor(shifted)
        above = int(round((np.trace(factor) + n) / 2))
        # A shift that hits an eigenvalue leaves a factor that isn't orthogonal.
        if 0 < above < n and np.abs(factor @ factor - np.eye(n)).max() < 1e-8:
            projector = (factor + np.eye(n)) / 2
            basis = np.random.default_rng(n).normal(size=(n, above))
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
            return basis, above
    return None


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, as columns, of a symmetric matrix."""
    scale = np.linalg.norm(matrix)
    values, vectors = [], []
    blocks = [np.eye(len(matrix))]
    while blocks:
        basis = blocks.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        apart = np.abs(block - np.diag(np.diag(block))).max(initial=0) > 4 * _EPS * scale
        found = _split(block) if apart else None
        if found:
            blocks += [basis @ found[0][:, : found[1]], basis @ found[0][:, found[1] :]]
        else:  # one component, or several that share an eigenvalue
            values.append(np.diag(block))
            vectors.append(basis)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the mean as exact sums, and the components with their variances."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, in exact whole numbers."""
        return self.count * steps - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.count @ (self.components / np.sqrt(self.variances))


def _usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > MAX_ENTRY))
    return vector.isNotNull() & (F.size(vector) > 0) & ~wrong


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and step counts of the vectors of each length."""
    bounds = vectors.offsets.to_numpy()
    entries = vectors.values.to_numpy(zero_copy_only=False).astype(float)
    lengths = np.diff(bounds)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        table = entries[bounds[:-1][rows][:, None] + np.arange(length)]
        yield rows, np.floor(STEPS_PER_UNIT * table).astype(np.int64) + OFFSET


def _step_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the sums of their entries, for the most common length."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, steps in _by_length(batch.column(0)):
                # The last place counts the vectors.
                sums[steps.shape[1]] = sums.get(steps.shape[1], 0) + np.append(steps.sum(0), len(rows))
        yield pa.RecordBatch.from_pydict(
            {"length": pa.array(list(sums), pa.int32()), "sums": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))}
        )

    parts = vectors.mapInArrow(summed, "length int, sums array<long>").select("length", F.posexplode("sums").alias("place", "part"))
    total = parts.groupBy("length", "place").agg(F.sum("part").alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in total.collect():
        found.setdefault(row["length"], {})[row["place"]] = row["total"]
    if not found:
        return 0, np.zeros(0, np.int64)
    length = max(found, key=lambda x: (found[x][x], x))
    return found[length][length], np.array([found[length][i] for i in range(length)], np.int64)


def _covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of the step counts; each task adds up its own part, centred before multiplying."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            for _, steps in _by_length(batch.column(0)):
                if steps.shape[1] == len(sums):
                    centred = (count * steps - sums) / count
                    total += centred.T @ centred
        yield pa.RecordBatch.from_pydict(
            {"line": pa.array(range(len(sums)), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))}
        )

    def added(parts: pa.Table) -> pa.Table:
        entries = parts["products"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
        # In a fixed order, so that a rerun rounds alike.
        entries = entries[np.lexsort(entries.T[::-1])]
        return pa.table({"line": parts["line"][:1], "products": pa.array([entries.sum(0)], pa.list_(pa.float64()))})

    kind = "line int, products array<double>"
    lines = vectors.mapInArrow(products, kind).groupBy("line").applyInArrow(added, kind).orderBy("line").collect()
    total = np.array([row["products"] for row in lines]) / count
    return (total + total.T) / 2


def fit_whitening(embeddings: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out, as are those of another length than most.  Directions in which the
    vectors don't vary are no components.
    """
    vectors = embeddings.where(_usable(F.col(vector_column))).select(vector_column)
    count, sums = _step_sums(vectors)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    covariance = _covariance(vectors, count, sums)
    values, found = spectral_components(covariance)
    kept = min(components, int((values > len(values) * _EPS * max(values.max(), 1)).sum()))
    values, found = values[:kept], found[:, :kept]
    # Whitening is linear, so the covariance of the whitened vectors follows from that of the vectors.
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max(initial=0)
    return Whitening(count, sums, found, values, values / max(np.trace(covariance), _EPS), float(error))


@lru_cache(maxsize=2)
def _whitening(shared: Shared) -> Whitening:
    return pickle.loads(shared.value)


def whiten(spark: SparkSession, embeddings: DataFrame, model: Whitening, vector_column: str = "embedding") -> DataFrame:
    """Usable rows with ``whitened``, one number for each component, and ``deviation``.

    The deviation is the squared distance from the mean in steps, times the
    squared number of vectors; NULL where it exceeds 64 bits.
    """
    shared = share(spark, pickle.dumps(model))

    @F.arrow_udf("deviation long, whitened array<double>")
    def applied(vectors: pa.Array) -> pa.Array:
        model = _whitening(shared)
        deviation = np.zeros(len(vectors), np.int64)
        exact = np.zeros(len(vectors), bool)
        whitened = np.zeros((len(vectors), len(model.variances)))
        for rows, steps in _by_length(vectors):
            if steps.shape[1] == len(model.sums):
                centred = model.centred(steps)
                deviation[rows] = (centred**2).sum(1)
                exact[rows] = (centred.astype(float) ** 2).sum(1) < 2.0**63
                whitened[rows] = model.whitened(steps)
        return pa.StructArray.from_arrays(
            [pa.array(deviation, mask=~exact), pa.array(list(whitened), pa.list_(pa.float64()))], ["deviation", "whitened"]
        )

    usable = _usable(F.col(vector_column)) & (F.size(vector_column) == len(model.sums))
    columns = [c for c in embeddings.columns if c.lower() not in ("deviation", "whitened", "found")]
    found = embeddings.where(usable).select(*columns, applied(vector_column).alias("found"))
    return found.select(*columns, "found.deviation", "found.whitened")
