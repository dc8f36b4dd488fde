"""Whitening of embeddings: coordinates on the main axes, each with variance 1.

The axes are eigenvectors of the covariance matrix, which is never built.  A block of
vectors is multiplied with it by passes over the rows, and a Chebyshev polynomial of
such products damps the part of the spectrum that isn't wanted.  QR and Rayleigh-Ritz
steps turn the block into axes, until their residuals prove them exact.

Entries become whole numbers, 1024ths above a common offset, so that sums don't depend
on the order of the rows, and rows are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import stored

SCALE, OFFSET = 1024, 100_000
#: An axis is exact when its residual is this small, measured against the first variance.
TOLERANCE = 1e-12
#: Vectors in the block for each wanted axis; products in one polynomial at most; how
#: far it may pull the first and last wanted axis apart, which costs digits.
SPARE, DEGREE, PULL = 4, 12, 1e8
#: Entries of a stored block.
_CELLS = 2**19


@dataclass(frozen=True)
class Axes:
    """Fitted on ``n`` rows with the ``sums`` of each dimension: ``vectors`` as columns,
    their ``variances``, largest first, and the ``total`` variance of all dimensions."""
    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each row from the mean, exact."""
        return self.n * numbers - self.sums

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.deviations(numbers) / self.n @ self.vectors / np.sqrt(self.variances)


def usable(embeddings: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` has only finite entries, and its length.  A null or empty
    vector is not usable, nor is one of another length than most."""
    rows = embeddings.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & (F.size(vector) > 0))
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    return rows.where(F.size(vector) == width), width


def _numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _blocks(rows: DataFrame, vector: str, width: int) -> DataFrame:
    """The numbers of all rows, stored as blocks for the passes to come."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.column(0), width)
            for part in np.array_split(numbers, -(-numbers.size // _CELLS)) if numbers.size else ():
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["block"])
    return stored(rows.select(vector).mapInArrow(pack, "block binary"), "blocks")


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks.  Tasks add up their own, Spark theirs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["cell", "total"])
    cells = blocks.mapInArrow(add, f"cell long, total {kind}").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    return np.array([cell["total"] for cell in sorted(cells)])


def _lowest(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 8) -> float:
    """A value below about all of the spectrum, by a few Lanczos steps."""
    basis, inner, links = [np.random.default_rng(1).normal(size=width)], [], [0.0]
    basis[0] /= np.linalg.norm(basis[0])
    while len(inner) < min(steps, width):
        rest = product(basis[-1][:, None])[:, 0]
        inner.append(basis[-1] @ rest)
        for _ in range(2):
            rest = rest - np.array(basis).T @ (np.array(basis) @ rest)
        links.append(np.linalg.norm(rest))
        if links[-1] <= 1e-12 * abs(inner[0]):
            break
        basis.append(rest / links[-1])
    values = np.linalg.eigvalsh(np.diag(inner) + np.diag(links[1:len(inner)], 1) + np.diag(links[1:len(inner)], -1))
    return max(0.0, values[0] - links[-1])


def _damped(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, values: np.ndarray,
            wanted: int, low: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``.  It is small from ``low`` to
    the last of ``values``, and grows fast above; ``image`` is the first product."""
    high = max(values[-1], low * (1 + 1e-9) + 1e-300)
    centre, half = (high + low) / 2, (high - low) / 2
    growth = np.arccosh(np.maximum(1, (values[[0, wanted - 1]] - centre) / half))
    degree = int(np.clip(np.log(PULL) / max(growth[0] - growth[1], 1e-9), 1, DEGREE))
    # Scaled by its value at the largest variance, so that nothing overflows.
    scale = first = half / (values[0] - centre)
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (product(now) - centre * now) - scale * after * before
        scale = after
    return now


def fit_axes(rows: DataFrame, vector: str, width: int, components: int) -> tuple[Axes, float]:
    """The first ``components`` axes of all ``rows``, and the largest difference of their
    whitened covariance from the identity.  Axes without variance are left out."""
    blocks = _blocks(rows, vector, width)
    sums = _total(blocks, width, lambda x: np.append(len(x), x.sum(0)), "long")
    n, sums = int(sums[0]), sums[1:]

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return (centred.T @ (centred @ block)).ravel()
        return _total(blocks, width, part).reshape(block.shape) / n

    total = _total(blocks, width, lambda x: np.array([np.square((n * x - sums) / n).sum()]))[0] / n
    wanted, size = min(components, width), min(SPARE * components, width)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    low, best = None, np.inf
    while True:
        image = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        worst = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        exact = worst <= TOLERANCE * max(values[0], 0)
        # Below the tolerance, go on for as long as it helps.
        if exact and worst > best / 10 or total == 0 or size == width:
            break
        low = _lowest(product, width) if low is None else low
        block = _damped(product, block, image, values, wanted, low)
        if not exact and worst > best / 2:
            # Many variances are alike: a larger block holds them, at the latest one of full width.
            size = min(2 * size, width)
            block = np.hstack([block, np.random.default_rng(size).normal(size=(width, size - block.shape[1]))])
        best, block = worst, np.linalg.qr(block)[0]
    real = np.flatnonzero(values[:wanted] > 1e-12 * total)
    vectors = block[:, real]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(real))])
    axes = Axes(n, sums, vectors, values[real], total)

    def moments(x: np.ndarray) -> np.ndarray:
        white = axes.whitened(x)
        return np.append(white.sum(0), white.T @ white)
    if not len(real):
        return axes, 0.0
    found = _total(blocks, width, moments) / n
    mean, squares = found[:len(real)], found[len(real):].reshape(len(real), -1)
    return axes, float(np.abs(squares - np.outer(mean, mean) - np.eye(len(real))).max())


def whiten(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """Coordinates of every usable row (see :func:`usable`) on the first ``components``
    axes of all of them, one row each.

    Returns ``key``, ``component`` from 1, ``n`` rows in the fit, ``deviation`` (``n`` squared
    times the row's squared distance from the mean, in whole numbers; null from 2**63),
    ``whitened``, ``explained`` (the axis's share of all variance) and ``identity_error``.
    Keys may be null or repeated.  With fewer dimensions, or axes without variance, there are
    fewer components; equal rows only, or none, give an empty result.
    """
    schema = f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    rows, width = usable(embeddings.select(key, vector), vector)
    if not width:
        return embeddings.sparkSession.createDataFrame([], schema)
    axes, error = fit_axes(rows, vector, width, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(axes.variances)
        for batch in batches:
            numbers = _numbers(batch.column(1), width)
            apart = axes.deviations(numbers)
            # Whole-number sums wrap around, so they are right whenever the true sum fits.
            fits = np.square(apart.astype(np.float64)).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(apart).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(numbers)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(numbers))),
                pa.array(np.full(len(each), axes.n)), deviation.take(each), pa.array(axes.whitened(numbers).ravel()),
                pa.array(np.tile(axes.variances / axes.total, len(numbers))), pa.array(np.full(len(each), error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight main axes."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
