"""Whitening embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. One pass over
the vectors multiplies their covariance V with a small block of directions, as
Xt(XQ) with centred X, without ever forming V. A polynomial in V, built by the
three-term recurrence of the Chebyshev polynomials from such passes, damps the
part of the spectrum that isn't wanted; QR and Rayleigh-Ritz then turn the block
towards the eigenvectors, until the residuals certify them.

Vectors are scaled to whole numbers first, so counts, sums and distances from the
mean are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.session import fresh_dir

#: Whole numbers for each unit of an embedding.
SCALE = 256
#: Vectors with scaled entries of this size or more are left out, so that the sums of 8 billion vectors fit 64 bits.
LARGEST = 1 << 30
#: Directions that are followed at once, and how much a filter may favour the first over the others.
BLOCK, GAIN = 32, 1e8
#: Residual, as a part of the largest eigenvalue, that certifies a component; rounds after which it has to be reached.
CERTIFIED, ROUNDS = 1e-13, 200
#: Tasks that add up the partial products of a pass.
ADDERS = 8


@dataclass(frozen=True)
class Whitening:
    """Components of the distinct vectors: how many there are, their sums, and eigenvalues and unit eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray  #: falling; zero ones are left out
    vectors: np.ndarray  #: one column for each value
    explained: np.ndarray
    identity_error: float  #: largest entry of the whitened vectors' covariance minus the identity


def scaled_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``table`` with ``x``, the vector times SCALE rounded down, as packed 64-bit numbers.

    Rows whose vector is null or empty, or holds null, non-finite or too large
    entries, are left out, and so are vectors of another length than most have.
    """
    names = [c for c in table.columns if c not in (column, "x")]
    schema = table.select(*names, F.lit(b"").alias("x")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            sizes = np.asarray(lists.value_lengths().fill_null(0), np.int64)
            entries = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            wrong = ~(np.abs(entries) < LARGEST)
            good = (np.bincount(np.repeat(np.arange(len(sizes)), sizes)[wrong], minlength=len(sizes)) == 0) & (sizes > 0)
            data = np.where(wrong, 0, entries).astype("<i8").tobytes()
            ends = np.concatenate(([0], np.cumsum(sizes * 8)))
            packed = pa.array([data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], packed], names=[*names, "x"]).filter(pa.array(good))

    scaled = table.select(*names, F.col(column)).mapInArrow(run, schema)
    usual = scaled.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).head()
    return scaled.where(F.octet_length("x") == (usual.bytes if usual else 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def _pass(fit: DataFrame, size: int, work: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``work`` over all batches of vectors, added up in tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((work(_matrix(batch.column(0), size)) for batch in batches), start=0)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"part": [total.astype(kind).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(part.as_py(), kind) for batch in batches for part in batch.column(0)]
        if parts:
            yield pa.RecordBatch.from_pydict({"part": [sum(parts).tobytes()]})

    added = fit.mapInArrow(run, "part binary").repartition(ADDERS).mapInArrow(add, "part binary")
    return sum(np.frombuffer(row.part, kind) for row in added.collect())


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 6) -> float:
    """An estimate from below of the smallest eigenvalue, by some Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    while True:
        now = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(float(now @ basis[-1]))
        for direction in basis * 2:
            now -= (now @ direction) * direction
        beside.append(float(np.linalg.norm(now)))
        if len(diagonal) == min(steps, len(start)) or beside[-1] <= 1e-12 * abs(diagonal[0]):
            ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
            return max(0.0, float(ritz[0]) - beside[-1])
        basis.append(now / beside[-1])


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, as columns.

    ``multiply`` applies a symmetric matrix without negative eigenvalues to a block of columns.
    """
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((size, min(size, max(BLOCK, 2 * wanted)))))[0]
    low = _lower_bound(multiply, random.standard_normal(size)) if block.shape[1] < size else 0.0
    least = math.inf
    for _ in range(ROUNDS):
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = float(np.linalg.norm(product - block * values, axis=0)[:wanted].max())
        # Rounding ends the descent at times just above the mark; then the next round doesn't halve the residual.
        if residual <= CERTIFIED * values[0] or (residual <= 100 * CERTIFIED * values[0] and residual > least / 2):
            return values[:wanted], block[:, :wanted]
        least = min(least, residual)
        high = float(values[-1])
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-3 * high, 1e-300)
        degree = max(2, int(math.log(GAIN) / math.acosh(max(1.01, (values[0] - centre) / half))))
        before, now = block, (product - centre * block) / half
        for _ in range(min(degree, 24) - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {ROUNDS} rounds: residual {least}")


def fit_whitening(scaled: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector ``x`` of ``scaled`` once; None if there is none."""
    path = fresh_dir(scaled.sparkSession, "whitening")
    scaled.select("x").distinct().write.parquet(path)
    fit = scaled.sparkSession.read.parquet(path)
    first = fit.head()
    if first is None:
        return None
    size = len(first.x) // 8

    def count(x: np.ndarray) -> np.ndarray:
        return np.append(x.sum(0), len(x))

    *sums, n = _pass(fit, size, count, np.int64).tolist()
    mean = np.array([s / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``."""
        def project(x: np.ndarray) -> np.ndarray:
            return (x - mean).T @ ((x - mean) @ block)

        return _pass(fit, size, project, np.float64).reshape(block.shape) / n

    values, vectors = leading_components(multiply, size, min(components, size))
    real = values > CERTIFIED * size * max(values[0], 1e-300)
    values, vectors = values[real], vectors[:, real]

    def check(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ vectors / np.sqrt(values)
        return np.append(white.T @ white, ((x - mean) ** 2).sum())

    *white, trace = _pass(fit, size, check, np.float64) / n
    error = np.abs(np.reshape(white, (len(values), len(values))) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, np.array(sums, np.int64), values, vectors, values / trace if trace else values, float(error))


def whiten(scaled: DataFrame, model: Whitening) -> DataFrame:
    """``scaled`` without ``x``, with ``whitened`` and ``deviation``.

    ``whitened`` has one number for each component: the vector minus the mean,
    projected and divided by the root of the eigenvalue. ``deviation`` is the exact
    squared length of n times the vector minus the sum of all.
    """
    names = [c for c in scaled.columns if c not in ("x", "deviation", "whitened")]
    schema = scaled.select(*names, F.lit(0).cast("decimal(38, 0)").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    size = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            white = (x - model.sums / model.n) @ model.vectors / np.sqrt(model.values)
            # Beyond 64 bits, Python's own whole numbers take over.
            fits = (2.0 * model.n * np.abs(x).max(initial=1)) ** 2 * size < 2**63
            exact = x if fits else x.astype(object)
            far = ((exact * model.n - model.sums.astype(exact.dtype)) ** 2).sum(1)
            ends = pa.array(np.arange(len(x) + 1) * len(model.values), pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array([Decimal(int(v)) for v in far], pa.decimal128(38, 0)),
                                              pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=[*names, "deviation", "whitened"])

    return scaled.mapInArrow(run, schema)


def whitened_components(table: DataFrame, key: str, column: str = "embedding", components: int = 4) -> DataFrame:
    """Each vector of ``table`` on its leading components, one row for each component.

    ``key`` names the column that is kept beside ``component`` (from 1), ``n`` (how
    many distinct vectors the components were fitted on), ``deviation``,
    ``whitened``, ``explained`` (the component's part of the whole variance) and
    ``identity_error``. Vectors that :func:`scaled_vectors` leaves out have no rows,
    and directions in which nothing varies are no components. Repeated rows and
    keys, null ones included, are returned as often as they come.
    """
    scaled = scaled_vectors(table.select(key, column), column)
    model = fit_whitening(scaled, components)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), *[np.zeros(0)] * 3, 0.0)
        scaled = scaled.limit(0)
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    rows = whiten(scaled, model).select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(key, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
