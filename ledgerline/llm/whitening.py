"""Whitening of embedding vectors with an incrementally updated eigendecomposition.

1. Each partition keeps the eigenvectors and eigenvalues of the scatter of the vectors it has
   seen.  A centred vector changes them by a rank-one update: new eigenvalues are the roots of a
   secular equation, and parts that the vector doesn't touch are left out (deflation).  Of a
   batch, a triangular factor with the same scatter is added, so d updates do for thousands of rows.
2. Partitions are combined in groups: the scatter of one is added to the other eigenvector
   by eigenvector, each again a rank-one update, and the distance of the means is one more.
3. All vectors are projected on the resulting basis once more, and the small matrix of their
   covariances there is decomposed (Rayleigh-Ritz), which removes the rounding of many updates.

A task holds one basis of d x d numbers for vectors of d entries, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

TOGETHER = 16               # spectra that one task combines
SETTLED = 1e-13             # of a root, a step that ends the search for it
NOTHING = 1e-15             # of the largest eigenvalue, a difference or weight that counts as zero


def _roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(weights / (values - r)), one above each value, and all values less each root.

    ``values`` rise and ``weights`` are positive.  Each root is sought as its distance from the nearer
    of the values around it, so that small differences keep all their digits.  A step replaces the
    terms of the values on either side by one fraction each, with the same sum and slope.
    """
    n = len(values)
    at, lower = np.arange(n), np.tri(n, dtype=bool).T                # lower[j, i]: value j is below root i
    above = np.append(values[1:], values[-1] + weights.sum())
    middle = (above - values) / 2
    apart = values[:, None] - values - middle
    excess = 1 + (weights[:, None] / apart).sum(0)
    right = (excess < 0) & (at < n - 1)
    near = at + right
    gap = values[:, None] - values[near]                             # each value less the nearer one
    floor, roof = values - values[near], above - values[near]
    low, high = np.where(excess >= 0, floor, floor + middle), np.where(excess >= 0, floor + middle, roof)
    root = floor + middle
    for _ in range(60):
        apart = gap - root
        terms = weights[:, None] / apart
        excess = 1 + terms.sum(0)
        low, high = np.where(excess < 0, root, low), np.where(excess < 0, high, root)
        slopes = terms / apart
        under = np.where(lower, slopes, 0).sum(0)
        below, over = floor - root, roof - root
        s, t = under * below ** 2, (slopes.sum(0) - under) * over ** 2
        rest = excess - s / below - np.divide(t, over, out=np.zeros(n), where=t > 0)
        # rest + s / (floor - x) + t / (roof - x) = 0, for x counted from the nearer of the two.
        sign, width = np.where(right, -1.0, 1.0), roof - floor
        own, rest = np.where(right, t, s), rest * sign
        b = rest * width + s + t
        new = sign * 2 * own * width / (b + np.sqrt(np.maximum(b * b - 4 * rest * own * width, 0)))
        new[-1] = s[-1] / rest[-1] if rest[-1] > 0 else low[-1]
        done = np.abs(new - root) <= SETTLED * np.abs(new)
        new = np.where(done | (new > low) & (new < high), new, (low + high) / 2)
        root = new
        if done.all():
            break
    return values[near] + root, gap - root


class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as rising eigenvalues and eigenvectors in columns."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.vectors = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def add_direction(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself to the scatter."""
        part = vector @ self.vectors
        scale = self.values[-1] + weight * (part @ part)
        if not scale > 0:
            return
        # Among equal eigenvalues any basis will do: take one in which the vector has a single part.
        edges = np.flatnonzero(np.diff(self.values, prepend=-np.inf, append=np.inf) > NOTHING * scale)
        for lo, hi in zip(edges, edges[1:]):
            length = np.linalg.norm(part[lo:hi])
            if hi - lo > 1 and length > 0:
                mirror = part[lo:hi].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, lo:hi] -= 2 * np.outer(self.vectors[:, lo:hi] @ mirror, mirror)
                part[lo:hi] = 0
                part[hi - 1] = length         # its sign has no effect once the vector is turned with it
                self.vectors[:, hi - 1] *= np.sign(vector @ self.vectors[:, hi - 1]) or 1
        live = np.flatnonzero(weight * part * part > NOTHING * scale)
        if not len(live):
            return
        old = self.values[live]
        roots, apart = _roots(old, weight * part[live] ** 2)
        # The vector for which these roots are exact, which keeps eigenvectors at right angles.
        between = old[:, None] - old
        np.fill_diagonal(between, 1)
        exact = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(part[live])
        turn = exact[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, live] = self.vectors[:, live] @ turn
        self.values[live] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vectors: np.ndarray) -> None:
        """Add the rows of a matrix."""
        mean = vectors.mean(0)
        off = vectors - mean
        for row in np.linalg.qr(off, "r") if len(off) > len(mean) else off:
            self.add_direction(row, 1.0)
        self._move(mean, len(vectors))

    def _move(self, mean: np.ndarray, n: int) -> None:
        """Count in ``n`` vectors around ``mean``, whose own scatter has been added."""
        off, total = mean - self.mean, self.n + n
        self.add_direction(off, self.n * n / total)
        self.mean = self.mean + off * (n / total)
        self.n = total

    def merge(self, other: Spectrum) -> None:
        """Add all vectors of another spectrum."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add_direction(vector, value)
        self._move(other.mean, other.n)

    def pack(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @staticmethod
    def unpack(data: bytes, size: int) -> Spectrum:
        out, numbers = Spectrum(size), np.frombuffer(data).copy()
        out.n, out.mean, out.values = int(numbers[0]), numbers[1:size + 1], numbers[size + 1:2 * size + 1]
        out.vectors = numbers[2 * size + 1:].reshape(size, size)
        return out


class Whitening(NamedTuple):
    """What whitens vectors: their number and sums, the falling variances along the unit ``directions`` (rows), and the whole variance."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is of the most frequent length and has no null, NaN or infinite entry."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True)))
    lengths = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (lengths["size"] if lengths else 0))


def fit(vectors: DataFrame, vector: str) -> Whitening | None:
    """Learn from all rows, which must be :func:`usable`; None if there are none."""
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "spectra")
    first = vectors.select(F.size(vector)).first()
    if first is None:
        return None
    size = first[0]
    only = vectors.select(F.col(vector).alias("v"))
    totals = only.agg(F.count("*"), *(F.sum(F.get("v", F.lit(k))) for k in range(size))).first()
    n, sums = totals[0], np.array(totals[1:])
    mean = sums / n

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for batch in batches:
            if len(batch):
                own.add(_matrix(batch.column(0), size))
        if own.n:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([own.pack()])], ["part", "spectrum"])

    def combine(group: pa.Table) -> pa.Table:
        first, *others = [Spectrum.unpack(s.as_py(), size) for s in group.sort_by("part")["spectrum"]]
        for other in others:
            first.merge(other)
        return pa.table({"part": pa.array([group["part"][0].as_py() // TOGETHER], pa.int64()), "spectrum": pa.array([first.pack()])})

    only.mapInArrow(learn, "part long, spectrum binary").write.parquet(f"{folder}/0")
    level, spectra = 0, spark.read.parquet(f"{folder}/0")
    while spectra.count() > 1:
        level += 1
        spectra.groupBy(F.floor(F.col("part") / TOGETHER).alias("group")).applyInArrow(combine, "part long, spectrum binary").write.parquet(f"{folder}/{level}")
        spectra = spark.read.parquet(f"{folder}/{level}")
    basis, _ = np.linalg.qr(Spectrum.unpack(spectra.first()["spectrum"], size).vectors)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((size, size))
        for batch in batches:
            off = (_matrix(batch.column(0), size) - mean) @ basis
            seen += off.T @ off
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(seen.ravel())], ["at", "x"])

    cells = only.mapInArrow(project, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()       # size x size numbers
    small = np.zeros(size * size)
    small[[c["at"] for c in cells]] = [c["x"] / n for c in cells]
    small = small.reshape(size, size)
    variances, turn = np.linalg.eigh((small + small.T) / 2)
    kept = np.flatnonzero(variances > 1e-12 * max(variances[-1], 0))[::-1]
    return Whitening(n, sums, variances[kept], (basis @ turn).T[kept], float(np.trace(small)))


def whiten(vectors: DataFrame, vector: str, model: Whitening, components: int, output: str = "whitened") -> DataFrame:
    """Add the vector's first ``components`` whitened coordinates as ``output``, an array of doubles.

    Each coordinate has mean 0 and variance 1 over the fitted rows and doesn't correlate with the
    others.  Directions along which the fitted vectors don't vary have none, so there can be fewer.
    """
    mean, size = model.sums / model.n, len(model.sums)
    turn = (model.directions[:components] / np.sqrt(model.variances[:components, None])).T

    def apply(column: pa.Array) -> pa.Array:
        found = (_matrix(column, size) - mean) @ turn
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return vectors.withColumn(output, F.arrow_udf(apply, "array<double>")(vector))
