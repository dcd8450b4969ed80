"""Whiten embeddings: project them on the leading eigenvectors of their covariance, each scaled to unit variance.

The covariance is summed up by Spark from integers, so it comes out the same on
any number of tasks. Only this small square matrix reaches the calling process, which
finds its leading eigenvalues one by one by spectrum slicing: the signs of the
pivots of a shifted matrix count the eigenvalues above the shift. Counts isolate
an eigenvalue, Rayleigh quotient iteration converges on it, and counts on
both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are stored as whole numbers of this fraction, moved up by ``OFFSET``.
STEPS = 1024
OFFSET = 100_000
#: Whole numbers beyond this size are held at it.
LARGEST = 2.0**62
#: Vectors are multiplied this many at a time.
BLOCK_ROWS = 2000
#: Eigenvalues closer than this share of the largest count as equal.
SAME = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law they are as many as the positive pivots D of
    ``matrix - shift = L D L'``. The largest pivot on the diagonal goes first;
    where all are small against the rest, two rows are eliminated together.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        i = int(diagonal.argmax())
        aside = np.abs(a - np.diag(a.diagonal()))
        largest = float(aside.max()) if len(a) > 1 else 0.0
        if diagonal[i] == 0 and largest == 0:
            return above  # what is left equals the shift
        if diagonal[i] >= 0.64 * largest:
            pivots = [i]
        else:
            pivots = list(np.unravel_index(int(aside.argmax()), a.shape))
        rest = np.delete(np.arange(len(a)), pivots)
        block, side = a[np.ix_(pivots, pivots)], a[np.ix_(rest, pivots)]
        # a pair of rows is only taken where its own eigenvalues have opposite signs
        above += int(block[0, 0] > 0) if len(pivots) == 1 else 1
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, start: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, at right angles to the columns of ``found``."""
    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    def solved(shift: float, v: np.ndarray) -> np.ndarray:
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            w = np.linalg.solve(shifted, v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            w = np.linalg.solve(shifted + np.eye(len(matrix)) * np.abs(matrix).max() * 1e-15, v)
        largest = np.abs(w).max()
        return w / largest if np.isfinite(largest) else v

    v = clean(np.random.default_rng(seed).normal(size=len(matrix)))
    for _ in range(3):
        v = clean(solved(start, v))
    value, error = float(v @ matrix @ v), np.inf
    for _ in range(20):
        w = clean(solved(value, v))
        after = float(w @ matrix @ w)
        off = float(np.linalg.norm(matrix @ w - after * w))
        if off >= error:
            break
        v, value, error = w, after, off
    return value, v


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if not bound:
        return np.zeros(min(most, size)), np.eye(size)[:, :most]
    values, vectors = np.zeros(0), np.zeros((size, 0))
    top = bound * 1.001
    for k in range(1, min(most, size) + 1):
        low, high = -top, top  # at least k eigenvalues exceed low, fewer than k exceed high
        isolated = False
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, high = (middle, high) if above >= k else (low, middle)
            narrow = high - low <= SAME * top
            isolated = isolated or count_above(matrix, low) == k and count_above(matrix, high) == k - 1
            if not (isolated or narrow):
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, k)
            slack = SAME * top
            if narrow or low - slack <= value <= high + slack:
                # certified: fewer than k lie above it, and at least k lie above or at it
                sure = count_above(matrix, value + 10 * slack) < k <= count_above(matrix, value - 10 * slack)
                if sure or narrow:
                    break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


@dataclass
class Whitener:
    """What whitening needs: counts, exact sums, and the scaled eigenvectors as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        """Vectors over the root of their eigenvalue; NaN where there is no variance."""
        return np.where(self.values > 0, self.vectors / np.sqrt(np.where(self.values > 0, self.values, 1)), np.nan)


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    c = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(STEPS * c) + OFFSET, -LARGEST, LARGEST).astype(np.int64)


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite numbers."""
    v = F.col(vector)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return df.where(v.isNotNull() & (F.size(v) > 0) & finite)


def fit(df: DataFrame, most: int = 8, vector: str = "embedding") -> Whitener | None:
    """Learn the whitening of all usable vectors; None if there are none.

    Vectors of another length than most have no place in the covariance and are left out.
    Two passes: the sums, then products of what is left after taking off the
    rounded mean. Both are sums of whole numbers, exact in any order.
    """
    rows = usable(df, vector).select(F.col(vector).alias("v"))
    common = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common["size"], common["n"]
    rows = rows.where(F.size("v") == size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += whole_numbers(batch.column(0), size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "s"])

    found = rows.mapInArrow(add_up, "i long, s long").groupBy("i").agg(F.sum("s").alias("s")).toArrow().sort_by("i")
    sums = found.column("s").to_numpy()
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                y = (whole_numbers(batch.column(0).slice(start, BLOCK_ROWS), size) - centre).astype(np.float64)
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["i", "s"])

    found = rows.mapInArrow(multiply, "i long, s double").groupBy("i").agg(F.sum("s").alias("s")).toArrow().sort_by("i")
    covariance = np.zeros((size, size))
    covariance[upper] = found.column("s").to_numpy() / n
    left = np.array([(int(s) - n * int(c)) / n for s, c in zip(sums, centre, strict=True)])
    covariance[upper] -= np.outer(left, left)[upper]  # the mean is at most half a step from the centre
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, vectors = leading_eigenpairs(covariance, most)
    values[values <= SAME * max(1e-300, float(np.trace(covariance)))] = 0.0
    result = Whitener(n, sums, values, vectors, float(np.trace(covariance)), 0.0)
    scaled = result.scaled[:, values > 0]
    off = scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])
    result.identity_error = float(np.abs(off).max()) if off.size else 0.0
    return result


def whiten(df: DataFrame, most: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every vector that ``fit`` used.

    One row for each of the ``most`` leading components, fewer where vectors are
    shorter. ``deviation`` is the exact sum of squares of ``n * x - sums``, null
    where 64 bits can't hold it. Without variance along a component
    ``whitened`` is null, and ``explained`` is null where no component has any.
    Repeated keys keep all their rows.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    model = fit(df, most, vector)
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    n, sums, scaled, size = model.n, model.sums, model.scaled, len(model.sums)
    explained = model.values / model.total if model.total > 0 else np.full(len(model.values), np.nan)
    error, k = model.identity_error, len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = whole_numbers(part.column(1), size)
                off = n * x - sums
                centred = off / n
                wide = (np.abs(x.astype(float) * n - sums).max(axis=1) > 2**62) | (
                    (centred * centred).sum(axis=1) * float(n) ** 2 >= 2.0**63)
                white = (centred @ scaled).ravel()
                rows = len(x)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    pa.array(np.repeat((off * off).sum(axis=1), k), mask=np.repeat(wide, k)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(explained, rows), mask=np.isnan(np.tile(explained, rows))),
                    pa.array(np.full(rows * k, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable(df, vector).where(F.size(vector) == size).select(key, vector).mapInArrow(project, schema)
