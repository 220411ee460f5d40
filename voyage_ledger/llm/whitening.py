"""Whitening of embeddings by the polarisation identity.

No product of two dimensions is ever aggregated.  One pass sums the squares of
every dimension and of every sum of two dimensions; because

    var(a + b) = var(a) + var(b) + 2 cov(a, b),

differences of those variances give all covariances.  Vectors are put on an
integer grid and centred at the integer next to their mean first, so the sums
are exact at any number of rows, in any order, and after any retry; what is left
of the mean is taken off exactly at the end.  Only these sums, whose number
depends on the dimensions alone, reach the driver, which solves for the
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Grid steps per unit, and what is added so that usual values are positive.
GRID, OFFSET = 1024, 100_000
#: Rows that are worked on at a time.
ROWS = 2048
#: Directions with a smaller share of the variance count as having none.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """A fitted whitening: rows fitted on, the sum of each dimension on the
    grid, components as columns by falling variance, the variance of each and
    of all together, and the largest entry by which the covariance of the
    whitened vectors differs from the identity."""
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None = None


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is known, not empty, and has only finite entries."""
    value = F.col(vector_col).cast("array<double>")
    broken = F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return table.filter(value.isNotNull() & (F.size(value) > 0) & ~broken)


def _grid(column: pa.Array, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors on the grid, some rows at a time, with the first row's number."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    for first in range(0, len(values), ROWS):
        yield first, np.floor(GRID * values[first : first + ROWS]).astype(np.int64) + OFFSET


def _add_up(vectors: DataFrame, dims: int, count: int, measure: Callable[[np.ndarray], np.ndarray],
            whole: bool = True) -> list[int | float]:
    """The sum over all vectors of the `count` numbers, `whole` ones or not, that
    `measure` gives for a block of them."""
    kind, name, wide = (pa.int64(), "long", "decimal(38,0)") if whole else (pa.float64(), "double", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, dtype=kind.to_pandas_dtype())
        for batch in batches:
            for _, block in _grid(batch["vector"], dims):
                total += measure(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count), pa.int32()), pa.array(total, kind)], names=["at", "x"])

    parts = vectors.select("vector").mapInArrow(run, f"at int, x {name}")
    sums = {r["at"]: r["x"] for r in parts.groupBy("at").agg(F.sum(F.col("x").cast(wide)).alias("x")).collect()}
    return [int(sums[i]) if whole else sums[i] for i in range(count)]


def covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariances from sums of squares of every dimension and pair sum, in the
    order of numpy's upper triangle, less `rest`, what centring left of each
    dimension's sum."""
    dims = len(rest)
    rows, cols = np.triu_indices(dims)
    spread = {}
    for i, j, square in zip(rows.tolist(), cols.tolist(), squares, strict=True):
        left = rest[i] if i == j else rest[i] + rest[j]
        spread[i, j] = n * square - left * left
    found = np.empty((dims, dims))
    for (i, j), both in spread.items():
        exact = both if i == j else Fraction(both - spread[i, i] - spread[j, j], 2)
        found[i, j] = found[j, i] = float(Fraction(exact) / (n * n))
    return found


def fit_whitening(table: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Fits on every usable vector of `table`; None if there are none.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left
    out.  Where lengths differ, the commonest one counts (of equally common ones
    the longest) and the others are left out too.  Directions without variance
    give no component, so repeated rows alone give none at all.
    """
    usable = usable_vectors(table, vector_col).select(F.col(vector_col).cast("array<double>").alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return None
    dims, n = common["dims"], common["n"]
    vectors = usable.filter(F.size("vector") == dims)

    sums = _add_up(vectors, dims, dims, lambda x: x.sum(axis=0))
    middle = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    rows, cols = np.triu_indices(dims)

    def squares(block: np.ndarray) -> np.ndarray:
        centred = np.ascontiguousarray((block - middle).T)
        found = []
        for i in range(dims):
            pair_sums = centred[i:] + centred[i]
            pair_sums[0] = centred[i]
            found.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
        return np.concatenate(found)

    rest = [s - n * int(m) for s, m in zip(sums, middle, strict=True)]
    variance = covariances(n, rest, _add_up(vectors, dims, len(rows), squares))
    values, directions = np.linalg.eigh(variance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(np.trace(variance), 0.0)]
    fitted = Whitening(n, sums, directions[:, order], values[order], float(np.trace(variance)))
    kept = len(order)
    if not kept:
        return fitted

    def moments(block: np.ndarray) -> np.ndarray:
        white = _whitened(fitted, block)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = np.array(_add_up(vectors, dims, kept + kept * kept, moments, whole=False)) / n
    off = found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept]) - np.eye(kept)
    return fitted._replace(identity_error=float(np.abs(off).max()))


def _whitened(fitted: Whitening, block: np.ndarray) -> np.ndarray:
    mean = np.array([s / fitted.n for s in fitted.sums])
    return (block - mean) @ fitted.components / np.sqrt(fitted.variances)


def _deviations(fitted: Whitening, block: np.ndarray) -> list[int | None]:
    """The squared distance of each vector from the mean, times n squared; None
    where that is more than a long holds."""
    if fitted.n * int(np.abs(block).max()) < 1 << 62:
        scaled = fitted.n * block - np.array(fitted.sums, dtype=np.int64)
        if int(np.abs(scaled).max()) ** 2 * block.shape[1] < 1 << 63:
            return (scaled * scaled).sum(axis=1).tolist()
    exact = [sum((fitted.n * x - s) ** 2 for x, s in zip(row, fitted.sums, strict=True)) for row in block.tolist()]
    return [d if d < 1 << 63 else None for d in exact]


def whiten(table: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, whitened array, deviation) of every vector that the fit counts: its
    coordinates along the components, each with variance 1, and its squared
    distance from the mean times n squared.  An id may be NULL or repeated; each
    row gives a row."""
    id_type = table.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    dims = len(fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _grid(batch["vector"], dims):
                white = _whitened(fitted, block)
                ends = np.arange(len(block) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(block)), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                     pa.array(_deviations(fitted, block), pa.int64())], names=schema.names)

    vectors = usable_vectors(table, vector_col).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return vectors.filter(F.size("vector") == dims).mapInArrow(run, schema)
