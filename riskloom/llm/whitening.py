"""Whitened embeddings, from an exact covariance.

Only squares are summed: those of the sum of every two dimensions, centred
beforehand. As (a + b)^2 = a^2 + b^2 + 2ab, differences of these variances
give every covariance. Entries are whole numbers, so each sum is exact and the
same whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.common import stored
from riskloom.llm.vectors import as_matrix, usable_vectors

SCALE, OFFSET = 1024, 100_000
# A component with a smaller share of the variance counts as constant.
LEAST_SHARE = 1e-13


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """The entries on a grid of 1/1024, shifted by 100,000."""
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + OFFSET


def exact(values: np.ndarray, squares: int) -> np.ndarray:
    """``values`` in a type in which that many of their squares add up without overflow."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * largest * squares < 2**63 else values.astype(object)


def summed(df: DataFrame, column: str, compute: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all vectors in ``column`` of a table of whole numbers that ``compute`` makes of each batch."""
    schema = StructType.fromDDL("i int, j int, total decimal(38,0)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=object)
        for batch in batches:
            if len(batch):
                total += compute(as_matrix(batch.column(0)))
        i, j = np.indices(shape, dtype=np.int32)
        sums = pa.array([Decimal(int(t)) for t in total.ravel()], pa.decimal128(38))
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), sums], names=schema.names)

    table = np.zeros(shape, dtype=object)
    # The driver receives one number per pair of dimensions.
    for i, j, total in df.select(column).mapInArrow(run, schema).groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)")).collect():
        table[i, j] = int(total)
    return table


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """For every two dimensions the sum over all rows of (a + b)^2."""
    rows = exact(centred, 4 * len(centred))
    return np.array([np.square(rows[:, [i]] + rows).sum(axis=0) for i in range(rows.shape[1])], dtype=object)


@dataclass
class Whitening:
    """A fitted transformation. ``components`` holds unit vectors as columns, by falling ``eigenvalues``."""

    n: int
    middle: np.ndarray  # the whole part of each dimension's mean
    rest: np.ndarray  # what is left of each dimension's sum after n times ``middle``
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Learn the transformation from all ``vectors``, which must be usable."""
    first = vectors.select(F.size(column)).first()
    dims, n = (first[0] if first else 0), vectors.count()
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = summed(vectors, column, lambda batch: exact(whole_numbers(batch), len(batch)).sum(axis=0, keepdims=True), (1, dims))[0]
    middle = (sums // n).astype(np.int64)
    rest = sums - n * middle.astype(object)
    squares = summed(vectors, column, lambda batch: pair_squares(whole_numbers(batch) - middle), (dims, dims))
    # n^2 times the variance of each sum of two dimensions; on the diagonal that is four times the dimension's own.
    spread = n * squares - np.square(rest[:, None] + rest)
    own = np.diag(spread)
    covariance = ((4 * spread - own[:, None] - own) / (8 * n * n)).astype(np.float64)
    values, components = np.linalg.eigh(covariance)
    return Whitening(n, middle, rest.astype(np.int64), values[::-1], components[:, ::-1], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, components: int = 8, column: str = "embedding") -> DataFrame:
    """``vectors`` plus ``whitened``, their first ``components``, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times n^2, as a whole number. A
    component in which all rows agree is 0. Columns with these two names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    schema = StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(model.eigenvalues > LEAST_SHARE * model.trace, 1 / np.sqrt(model.eigenvalues), 0.0)
    project = (model.components * scale)[:, :components]
    at = vectors.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = whole_numbers(as_matrix(batch.column(at))) - model.middle
            found = (centred - model.rest / model.n) @ project
            ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            apart = exact(centred, model.n**2 * 4 * centred.shape[1]) * model.n - model.rest
            away = [Decimal(int(d)) for d in np.square(apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())), pa.array(away, pa.decimal128(38))],
                names=[*batch.schema.names, *schema.names])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, *schema.fields]))


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened components is from the identity, at its worst entry."""
    size = min(len(model.eigenvalues), whitened.select(F.max(F.size("whitened"))).first()[0] or 0)
    if not size:
        return 0.0
    pairs = [F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i in range(size) for j in range(i, size)]
    varies = model.eigenvalues[:size] > LEAST_SHARE * model.trace
    same = [float(i == j and varies[i]) for i in range(size) for j in range(i, size)]
    return float(np.abs(np.array(whitened.agg(*pairs).first()) - same).max())


def whitened_components(df: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """Every usable vector's first ``components``, one row each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (the number of
    vectors), ``deviation``, ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error``. Rows whose vector is NULL, empty, of
    unusual length or holds a NULL or non-finite entry take no part. Repeated rows count each time. If
    all vectors agree, every value is 0. Other columns are ignored.
    """
    vectors = usable_vectors(df.select("vec_id", column), column)
    model = fit_whitening(vectors, column)
    found = stored(whiten(vectors, model, components, column).drop(column), "whitened")
    shares = (model.eigenvalues[:components] / (model.trace or 1.0)).tolist()
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(identity_error(found, model)).alias("identity_error"))
