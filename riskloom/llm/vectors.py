"""Embedding columns: which vectors are usable, and whole batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Whether the vector and each of its entries are there and finite."""
    entries = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(entries, F.lit(False))


def usable_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``df`` with a finite vector of the commonest length.

    Of equally common lengths the longest counts. An empty vector is not usable.
    """
    finite = df.where(is_finite(column) & (F.size(column) > 0))
    # One row per length that occurs.
    commonest = finite.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return finite.where(F.size(column) == (commonest["n"] if commonest else 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
