"""Embedding columns: which rows hold a usable vector, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(frame: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector has no null or non-finite entry, and the vectors' length; 0 if there are none.

    Of vectors with different lengths the most frequent length counts, the greater one in a tie.
    """
    finite = F.forall(column, lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))
    whole = frame.where((F.size(column) > 0) & finite)
    lengths = whole.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length = most.length if most else 0
    return whole.where(F.size(column) == length), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
