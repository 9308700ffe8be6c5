"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

Entries become fixed-point numbers, so sums and products are exact integers and the
model is the same however the rows are spread over tasks. Spark sums them; only
totals by dimension, and by pair of dimensions, reach the driver, where the spectrum is sliced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.spectrum import leading_eigenpairs
from profitlens.llm.tables import read_table, stored
from profitlens.llm.vectors import matrix, usable_vectors

#: Fixed-point steps in one unit of an entry.
STEPS = 1024
#: Added to each fixed-point number. No result but the sums depends on it.
OFFSET = 100_000
#: Integers up to this size are exact as doubles.
_EXACT = 1 << 53

_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _fixed_point(vectors: pa.Array, length: int) -> np.ndarray:
    return np.floor(STEPS * matrix(vectors, length)).astype(np.int64) + OFFSET


def _product(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` in exact integers."""
    greatest = int(np.abs(values).max(initial=0))
    exact = greatest * greatest * len(values) < _EXACT
    product = values.astype(np.float64 if exact else object)
    return (product.T @ product).astype(np.int64 if exact else object).astype(object)


def _total(vectors: DataFrame, length: int, centre: np.ndarray | None) -> np.ndarray:
    """Exact sums over all vectors: of the entries, or of the products of any two entries less ``centre``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = _fixed_point(batch.column(0), length)
            part = values.sum(axis=0).astype(object) if centre is None else _product(values - centre)[np.triu_indices(length)]
            total = part if total is None else total + part
        if total is not None:
            sums = pa.array([Decimal(int(value)) for value in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), sums], ["place", "total"])

    parts = vectors.select("embedding").mapInArrow(summed, "place int, total decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return np.array([int(row.total) for row in rows], dtype=object)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the number of vectors, their sums by dimension, and the components as rows."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers next to the means."""
        return np.array([(2 * int(s) + self.n) // (2 * self.n) for s in self.sums], dtype=np.int64)


def fit_whitening(vectors: DataFrame, length: int, most: int = 8) -> Whitening:
    """The model of all ``vectors``, which have ``length`` entries each, with up to ``most`` components.

    Products are taken about whole numbers next to the means, and what these lack is
    made up for exactly, so the covariance is that of the centred vectors to the last
    bit of a double.
    """
    n = vectors.count()
    model = Whitening(n, _total(vectors, length, None), np.zeros(0), np.zeros((0, length)), 0.0)
    above, pairs = np.triu_indices(length), _total(vectors, length, model.centre)
    apart = [int(s) - n * int(c) for s, c in zip(model.sums, model.centre, strict=True)]
    covariance = np.zeros((length, length))
    covariance[above] = [(n * int(p) - apart[i] * apart[j]) / n**2 for p, i, j in zip(pairs, *above, strict=True)]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    variances, components = leading_eigenpairs(covariance, most)
    return Whitening(n, model.sums, variances, components, float(np.trace(covariance)))


def project(vectors: DataFrame, length: int, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of each vector.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum) ** 2`` and
    ``whitened`` holds the projections, each divided by its component's standard deviation.
    """
    n, centre = model.n, model.centre
    apart = np.array([int(s) - n * int(c) for s, c in zip(model.sums, centre, strict=True)], dtype=object)
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _fixed_point(batch.column("embedding"), length) - centre
            exact = values.astype(object)
            deviation = n * n * (exact * exact).sum(axis=1) - 2 * n * (exact @ apart) + (apart * apart).sum()
            whitened = (values - (apart / n).astype(np.float64)) @ scaled
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").cast(pa.int64()),
                    pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return vectors.select("vec_id", "embedding").mapInArrow(
        projected, "vec_id long, deviation decimal(38,0), whitened array<double>"
    )


def identity_error(projections: DataFrame, components: int) -> float:
    """The greatest absolute entry of the projections' covariance less the identity."""
    entries = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - (1.0 if i == j else 0.0))
        for i in range(components)
        for j in range(i, components)
    ]
    return max(projections.agg(*entries).first())


def whitened_vectors(vectors: DataFrame, most: int = 8) -> DataFrame:
    """A row for each vector ``(vec_id, embedding)`` and component, numbered from 1 by falling variance.

    ``explained`` is the component's share of the whole variance, and
    ``identity_error`` tells how far the results' covariance is from the identity.
    Rows whose vector is null, or has a null or non-finite entry or another length
    than most, are left out. Repeated rows each count and return their rows.
    Components without variance are left out too, so vectors that are all equal, or
    an empty table, return nothing. Other columns are ignored.
    """
    usable, length = usable_vectors(vectors.select("vec_id", "embedding"))
    model = fit_whitening(usable, length, most) if length else None
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], _RESULT)
    projections = stored(project(usable, length, model), "whitened")
    error = identity_error(projections, len(model.variances))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances])
    rows = projections.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their eight leading components. A deviation too large for a long is null."""
    rows = whitened_vectors(read_table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
