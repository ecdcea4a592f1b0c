"""Whiten embeddings: turn them to their principal axes and scale each to unit variance.

Every task keeps the eigendecomposition of what it has read and updates it by centred
rank-one terms, each of which solves one secular equation; a block of vectors is first
condensed to as many such terms as there are dimensions. The tasks' spectra are combined
the same way, a few at a time. The result is close but carries the rounding of many
updates, so a last pass over the vectors measures their covariance along the axes
(Rayleigh-Ritz) and turns the axes to its exact eigenvectors.

What travels are sums and matrices with one row per dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import table
from marquee.llm.vector_search import usable

#: A component c becomes the whole number floor(SCALE * c) + SHIFT, and one beyond LARGEST either way counts as LARGEST.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 2 ** 31
COMPONENTS = 32
#: Vectors condensed at a time.
BLOCK = 4096
#: Share of the largest variance below which an axis counts as having none.
FLAT = 1e-12

PART = "n long, sums array<long>, numbers array<double>"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers without ``SHIFT``; missing components of shorter ones count as zero."""
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out


def secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Distances ``poles[i] - root[j]`` for the roots of ``1 + sum(z² / (poles - x)) = 0``; poles ascend, no z is 0."""
    gaps = np.append(np.diff(poles), z @ z)
    apart = poles[:, None] - poles
    middle = 1 + (z[:, None] ** 2 / (apart - gaps / 2)).sum(axis=0)
    right = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)  # measured from the nearer pole, which keeps digits
    near = apart - np.where(right, gaps, 0)
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, np.where(middle < 0, gaps, gaps / 2))
    for _ in range(60):
        x = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (z[:, None] ** 2 / (near - x)).sum(axis=0) >= 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    return near - (low + high) / 2


def add_rank_one(values: np.ndarray, axes: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``axes @ diag(values) @ axes.T + outer(v, v)``."""
    z = axes.T @ v
    size = max(float(values[-1]), float(z @ z))
    if size == 0:
        return values, axes
    tiny = 8 * np.finfo(float).eps * size
    axes = axes.copy()
    # Deflation: of two equal values one can be turned away from v; it stays as it is, like one that v hardly touches.
    for i in np.flatnonzero(np.diff(values) <= tiny):
        if r := float(np.hypot(z[i], z[i + 1])):
            c, s = z[i + 1] / r, z[i] / r
            axes[:, i], axes[:, i + 1] = c * axes[:, i] - s * axes[:, i + 1], s * axes[:, i] + c * axes[:, i + 1]
            z[i], z[i + 1] = 0.0, r
    live = np.flatnonzero(np.abs(z) * np.sqrt(size) > tiny)
    if len(live):
        poles = values[live]
        away = secular_roots(poles, z[live])
        # The update that has exactly these roots (Gu and Eisenstat); its eigenvectors are orthogonal.
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, 1.0)
        ratio = -away / np.where(np.eye(len(live), dtype=bool), 1.0, apart)
        own = np.sqrt(np.abs(ratio.prod(axis=1))) * np.sign(z[live])
        turn = own[:, None] / away
        turn /= np.linalg.norm(turn, axis=0)
        values = values.copy()
        values[live] = poles - np.diag(away)
        axes[:, live] = axes[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


@dataclass
class Spectrum:
    """Number, exact sums and scatter of some vectors; the scatter by its eigenvalues and eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def grown(self, n: int, sums: np.ndarray, terms: np.ndarray) -> Spectrum:
        """With ``n`` more vectors whose scatter about their own mean is the sum of the terms' squares."""
        values, axes = self.values, self.axes
        if self.n and n:
            between = (sums / n - self.sums / self.n) * np.sqrt(self.n * (n / (self.n + n)))
            terms = np.vstack([terms, between])
        for term in terms:
            values, axes = add_rank_one(values, axes, term)
        return Spectrum(self.n + n, self.sums + sums, values, axes)

    def add(self, x: np.ndarray) -> Spectrum:
        """With the vectors ``x``."""
        if not len(x):
            return self
        sums = x.sum(axis=0)
        return self.grown(len(x), sums, np.linalg.qr(centred(x, len(x), sums), mode="r"))

    def join(self, other: Spectrum) -> Spectrum:
        """With the vectors of another spectrum."""
        return self.grown(other.n, other.sums, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self) -> tuple:
        return self.n, self.sums, np.concatenate([self.values, self.axes.ravel()])

    @classmethod
    def of(cls, n: int, sums: np.ndarray, numbers: np.ndarray) -> Spectrum:
        width = len(sums)
        return cls(n, sums, numbers[:width], numbers[width:].reshape(width, width))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean ``sums / n``; the mean's whole part is taken off exactly."""
    base = sums // n
    return (x - base) - (sums - n * base) / n


def gather(parts: DataFrame, merge: Callable[[tuple, tuple], tuple]) -> tuple | None:
    """All rows of ``PART`` merged to one: first some in each of a few tasks, then the few that remain."""
    def read(batch: pa.RecordBatch | pa.Table) -> list[tuple]:
        lists = [[np.array(x) for x in batch.column(k).to_pylist()] for k in (1, 2)]
        return list(zip(batch.column(0).to_pylist(), *lists))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            merged = reduce(merge, read(batch), *([merged] if merged else []))
        if merged:
            yield part_row(*merged)

    few = max(1, round(parts.sparkSession.sparkContext.defaultParallelism ** 0.5))
    found = read(parts.repartition(few).mapInArrow(run, PART).toArrow())
    return reduce(merge, found) if found else None


def part_row(n: int, sums: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([sums], pa.list_(pa.int64())),
                                       pa.array([numbers], pa.list_(pa.float64()))], names=["n", "sums", "numbers"])


def scatter_along(vectors: DataFrame, axes: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along ``axes``, one per column."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((axes.shape[1], axes.shape[1])), 0
        for batch in batches:
            along = centred(whole(batch.column(0), width), n, sums) @ axes
            total, seen = total + along.T @ along, seen + len(along)
        if seen:
            yield part_row(seen, np.zeros(0, np.int64), total.ravel())

    _, _, total = gather(vectors.select("embedding").mapInArrow(run, PART), lambda a, b: (a[0] + b[0], a[1], a[2] + b[2]))
    return total.reshape(axes.shape[1], -1) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact squared length of each ``n * x - sums``; null where 64 bits can't hold it."""
    most = int(max(np.abs(x).max(initial=0), np.abs(sums // n).max(initial=0) + 1))
    if (2 * n * most) ** 2 * max(1, len(sums)) < 2 ** 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return [d if d < 2 ** 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, columns as in ``WHITENED``, components by falling variance.

    ``explained`` is the component's share of the total variance, ``deviation`` the vector's
    exact squared distance from the mean times ``n``², and ``identity_error`` tells how far the
    whitened components' covariance is from the identity, as measured on all vectors.

    Vectors that are null or hold a null or a number that isn't finite take no part. Repeated
    rows count each. Axes without variance can't be scaled and are left out, so that a single
    vector or equal ones give no rows.
    """
    context = vectors.sparkSession.sparkContext
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    width = good.agg(F.max(F.size("embedding"))).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                spectrum = spectrum.add(whole(batch.column(0).slice(k, BLOCK), width))
        if spectrum.n:
            yield part_row(*spectrum.row())

    made = width and gather(good.select("embedding").mapInArrow(read, PART),
                            lambda a, b: Spectrum.of(*a).join(Spectrum.of(*b)).row())
    if not made:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    near = Spectrum.of(*made)
    n, sums = near.n, near.sums
    basis = np.linalg.qr(near.axes)[0]
    values, turn = np.linalg.eigh(scatter_along(good, basis, n, sums))
    keep = np.argsort(-values, kind="stable")[:components]
    keep = keep[values[keep] > FLAT * max(values.max(), 0)]
    scaled = basis @ turn[:, keep] / np.sqrt(values[keep])
    if not len(keep):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error = float(np.abs(scatter_along(good, scaled, n, sums) - np.eye(len(keep))).max())
    sent = context.broadcast((scaled, values[keep] / values.sum()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, explained = sent.value
        m = len(explained)
        for batch in batches:
            x = whole(batch.column(1), width)
            away = pa.array(deviations(x, n, sums), pa.int64())
            rows = np.repeat(np.arange(len(x)), m)
            yield table(WHITENED, batch.column(0).take(pa.array(rows)), np.tile(np.arange(1, m + 1), len(x)),
                        np.full(len(rows), n), away.take(pa.array(rows)), (centred(x, n, sums) @ axes).ravel(),
                        np.tile(explained, len(x)), np.full(len(rows), error))

    return good.mapInArrow(run, WHITENED)
