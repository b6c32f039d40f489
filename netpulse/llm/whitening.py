"""Whitening of embeddings: leading principal components at unit variance, without rounding on the way.

Vectors become integers first, so sums and products over any number of rows are
exact and don't depend on how Spark splits them.  Their scatter matrix is reduced
to a few numbers a dimension; :mod:`netpulse.llm.exact_spectrum` finds its leading
eigenvalues and eigenvectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import exact_spectrum
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
#: Primes that one task takes the polynomial by.
PRIME_BLOCK = 16


def fixed_point(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Columns ``id_col`` and ``vector``, of longs floor(scale * entry) + offset.

    Rows are left out where the vector or an entry is NULL, where an entry isn't
    finite, or where it is too large to scale exactly.
    """
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0 ** 50 / scale))
    return embeddings.where(F.col(vector_col).isNotNull() & usable).select(
        id_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")).alias("vector"))


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and rows of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def exact_product(x: np.ndarray) -> np.ndarray:
    """The matrix x' x, with Python's integers where doubles couldn't hold every sum."""
    bits = 2 * int(np.abs(x).max(initial=0)).bit_length() + len(x).bit_length()
    if bits > 53:
        return x.astype(object).T @ x.astype(object)
    real = x.astype(np.float64)
    return (real.T @ real).astype(np.int64).astype(object)


def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector length: number, sums and products of the rows of a task, a row for each cell."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in matrices(batch.column(0)):
            x = np.column_stack([np.ones(len(x), np.int64), x])
            totals[x.shape[1] - 1] = totals.get(x.shape[1] - 1, 0) + exact_product(x)
    for size, total in totals.items():
        cells = total[np.triu_indices(size + 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * len(cells), pa.int32()), pa.array(np.arange(len(cells)), pa.int64()),
             pa.array([Decimal(c) for c in cells], pa.decimal128(38, 0))], ["size", "cell", "value"])


@dataclass
class Whitening:
    """A fitted transformation: ``n`` vectors with sums ``sums``, and their leading components."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Fit to a column ``vector`` of longs.

    Vectors of another length than most have (of equally many: than the longest)
    don't count.  There are at most ``count`` components, and none without variance.
    """
    cells = (vectors.select("vector").mapInArrow(moments, "size int, cell long, value decimal(38, 0)")
             .groupBy("size", "cell").agg(F.sum("value").alias("value")).collect())  # as many as a matrix has entries
    number = {r["size"]: int(r["value"]) for r in cells if r["cell"] == 0}
    size = max(number, key=lambda s: (number[s], s), default=0)
    n, total = number.get(size, 0), np.zeros((size + 1, size + 1), object)
    rows, columns = np.triu_indices(size + 1)
    for r in cells:
        if r["size"] == size:
            total[rows[r["cell"]], columns[r["cell"]]] = total[columns[r["cell"]], rows[r["cell"]]] = int(r["value"])
    sums = total[0, 1:]
    scatter = (n * total[1:, 1:] - np.outer(sums, sums)).tolist()  # n * n times the covariance
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return Whitening(n, sums.tolist(), np.zeros((0, size)), [], [])
    roots = exact_spectrum.leading_roots(characteristic_polynomial(vectors.sparkSession, scatter), count)
    unit = 1 << exact_spectrum.ROOT_BITS
    return Whitening(n, sums.tolist(), np.array(list(exact_spectrum.eigenvectors(scatter, roots))),
                     [float(Fraction(r, unit * n * n)) for r in roots], [float(Fraction(r, unit * trace)) for r in roots])


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x I - matrix), constant term first; tasks share the primes."""
    primes = exact_spectrum.primes_for(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                part = primes[block * PRIME_BLOCK:(block + 1) * PRIME_BLOCK]
                found = exact_spectrum.polynomials_modulo(matrix, part).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                                 ["prime", "residues"])

    blocks = math.ceil(len(primes) / PRIME_BLOCK)
    found = dict(spark.range(0, blocks, 1, blocks).mapInArrow(residues, "prime long, residues array<long>").collect())
    return exact_spectrum.combine(np.array([found[p] for p in primes], object), primes)


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id") -> DataFrame:
    """Columns ``id_col``, ``deviation`` and ``whitened``, for vectors of the fitted length.

    ``deviation`` is the exact sum of (n x - sums)**2 over the dimensions, NULL where a
    long can't hold it.  ``whitened`` has an entry for each component.
    """
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T / max(fitted.n, 1)
    sums = np.array(fitted.sums, object)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch.column(1)):
                if x.shape[1] != len(sums):
                    continue
                small = fitted.n * int(np.abs(x).max(initial=0)) + max(map(abs, fitted.sums), default=0) < 1 << 62
                apart = fitted.n * x - sums.astype(np.int64) if small else fitted.n * x.astype(object) - sums
                widest = int(np.abs(apart).max(initial=0))
                squares = apart if widest * widest * len(sums) < 1 << 63 else apart.astype(object)
                deviation = [d if d < 1 << 63 else None for d in (squares * squares).sum(axis=1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(deviation, pa.int64()),
                     pa.array((apart.astype(np.float64) @ scaled).tolist(), pa.list_(pa.float64()))],
                    [id_col, "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, "vector").mapInArrow(transform, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, size: int) -> float | None:
    """The largest difference between the covariance of ``size`` whitened entries and the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    if not pairs:
        return None
    found = whitened.agg(*[F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading components, a row for each of them."""
    checkpoint_root(spark)
    vectors = fixed_point(read_table(spark, tables_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    rows = whiten(vectors, fitted).checkpoint()
    shares = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(identity_error(rows, len(fitted.explained))).cast("double").alias("identity_error"))
