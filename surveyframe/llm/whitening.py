"""Whitening of embeddings by spectrum slicing.

The covariance is reduced to a tridiagonal matrix, whose shifted LDLᵀ
factorisation tells how many eigenvalues lie above any shift.  Halving the
range isolates each leading eigenvalue, Rayleigh quotient iteration then finds
it with its vector, and the counts on both sides of it certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.tables import read_table

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000  # components become whole numbers: floor(SCALE * c) + SHIFT
_FARTHEST = 2.0**50  # whole numbers beyond it would not fit with their sums


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        size = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= size
        if norm := np.linalg.norm(x):
            x /= norm
            rest = a[k + 1:, k + 1:]
            p = rest @ x
            w = 2 * (p - (x @ p) * x)
            rest -= np.outer(x, w) + np.outer(w, x)
        a[k, k + 1] = size
    return a.diagonal().copy(), a.diagonal(1).copy()


class Spectrum:
    """The leading eigenvalues of a symmetric matrix and their vectors."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.size = matrix, len(matrix)
        self.middle, self.beside = tridiagonal(matrix)
        self.reach = float(np.abs(matrix).sum(axis=1).max()) or 1.0  # no eigenvalue is larger

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
        tiny, pivot, many = self.reach * 1e-30, 1.0, 0
        for a, b in zip(self.middle.tolist(), [0.0, *self.beside.tolist()]):
            pivot = a - shift - b * b / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            many += pivot > 0
        return many

    def isolate(self, number: int, narrow: float) -> tuple[float, float]:
        """A range with the eigenvalue of this number (1: the greatest) alone, or one no wider than ``narrow``."""
        low, high = -self.reach * 1.001, self.reach * 1.001
        below, over = self.size, 0
        while below - over > 1 and high - low > narrow:
            middle = (low + high) / 2
            many = self.above(middle)
            if many >= number:
                low, below = middle, many
            else:
                high, over = middle, many
        return low, high

    def leading(self, many: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``many`` greatest eigenvalues, falling, and their unit vectors as columns.

        Equal eigenvalues have any perpendicular vectors of their common space.
        """
        rng = np.random.default_rng(0)
        values, vectors = np.zeros(many), np.zeros((self.size, many))
        exact = self.reach * 1e-13
        for i in range(many):
            low, high = self.isolate(i + 1, exact)
            while True:
                values[i], vectors[:, i] = self._iterate(low, high, vectors[:, :i], rng)
                margin = max(8 * exact, (high - low) * 1e-9)
                if self.above(values[i] + margin) <= i < self.above(values[i] - margin) or high - low <= exact:
                    break
                middle = (low + high) / 2  # the iteration went to a neighbour: start closer
                low, high = (middle, high) if self.above(middle) > i else (low, middle)
        order = np.argsort(-values, kind="stable")
        return values[order], vectors[:, order]

    def _iterate(self, low: float, high: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from the middle of a range, perpendicular to what was found."""
        vector, shift = rng.normal(size=self.size), (low + high) / 2
        for step in range(60):
            shifted = self.matrix - shift * np.eye(self.size)
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(shifted + self.reach * 1e-15 * np.eye(self.size), vector)
            for _ in range(2):
                vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
            value = vector @ self.matrix @ vector
            if np.linalg.norm(self.matrix @ vector - value * vector) <= self.reach * 1e-14:
                break
            if step and low <= value <= high:
                shift = value
        return value, vector


def whole_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's embeddings as whole numbers; shorter ones count as zero beyond their end."""
    lists = batch.column(batch.schema.get_field_index("embedding"))
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return np.clip(np.floor(SCALE * out), -_FARTHEST, _FARTHEST).astype(np.int64) + SHIFT


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``part(rows)``, a matrix of the given type, over all vectors.

    Every task adds up its own, and the rows of the matrices are added up
    apart from each other.  No vectors give None.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(whole_vectors(batch, width))
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([r.astype(kind).tobytes() for r in total])], names=["line", "packed"])

    def merge(lines: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, kind) for x in lines["packed"].to_pylist())
        return pa.table({"line": lines["line"][:1], "packed": [total.tobytes()]})

    form = "line int, packed binary"
    lines = vectors.select("embedding").mapInArrow(add, form).groupBy("line").applyInArrow(merge, form).toArrow().sort_by("line")
    return np.stack([np.frombuffer(x, kind) for x in lines["packed"].to_pylist()]) if len(lines) else None


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's leading principal components, scaled to variance one, a row for each component.

    ``vectors`` has vec_id and embedding; other columns are ignored.  The
    statistics cover all vectors without missing or non-finite entries, and
    these are returned.  Result: vec_id, ``component`` (from 1), ``n``
    (vectors), ``deviation`` (exact squared distance of n times the
    whole-number vector from the sum of all; null where a long cannot hold
    it), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (the largest deviation of the whitened vectors'
    covariance from the identity, measured on them).

    Shorter vectors count as zero beyond their end.  Components without
    variance are left out, so equal vectors, a single one, and empty tables
    give no rows.  Repeated rows count as often as they occur.
    """
    usable = vectors.filter("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))").select("vec_id", "embedding")
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], kind)
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return nothing
    count, *sums = summed(usable, width, lambda x: np.append(len(x), x.sum(axis=0))[None], "<i8")[0].tolist()
    mean = np.array([s // count for s in sums]) + np.array([s % count / count for s in sums])

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    covariance = summed(usable, width, products, "<f8") / count
    values, axes = Spectrum(covariance).leading(min(components, width))
    real = values > np.trace(covariance) * width * 1e-14
    values, axes = values[real], axes[:, real]
    if not len(values):
        return nothing
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)

    def whitened_products(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled
        return white.T @ white

    error = float(np.abs(summed(usable, width, whitened_products, "<f8") / count - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_vectors(batch, width)
            many, white = len(values), (rows - mean) @ scaled
            apart = np.abs(rows - mean).max(initial=0) * count
            if apart**2 * width < 2.0**62:
                deviation = ((count * rows - np.array(sums)) ** 2).sum(axis=1).tolist()
            else:
                exact = (sum((count * x - s) ** 2 for x, s in zip(row, sums)) for row in rows.tolist())
                deviation = [d if d < 1 << 63 else None for d in exact]
            number = np.repeat(np.arange(len(rows)), many)
            yield pa.record_batch([batch.column(0).take(pa.array(number)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(number), count)),
                                   pa.array(deviation, pa.int64()).take(pa.array(number)), pa.array(white.ravel()), pa.array(np.tile(explained, len(rows))),
                                   pa.array(np.full(len(number), error))], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, kind)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in 32 whitened components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
