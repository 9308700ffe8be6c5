"""A quality classifier from trusted good documents and unlabelled ones, by non-negative unbiased risk.

Unlabelled web text is a mixture of good and bad in unknown shares. The risk on
the bad class is that on unlabelled text less what its good part adds, held at
zero or above; so no bad example is needed.

Every document counts in the fit. Documents with similar statistics are summed up in one
cell, and the number of cells is bounded, so the model is fitted on the driver at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.statistics import SHARES, document_counts, shares
from profitlens.llm.tables import read_table, stored

#: Steps of the scores' histogram, from which the share of good documents is estimated.
SCORE_STEPS = 2000
#: Weight of the squared weights in the risk. Without it, few documents let a share and its root take large opposite weights.
PENALTY = 1e-2


def _inputs(counts) -> np.ndarray:
    """The shares and their roots, as small shares tell most."""
    x = shares(counts)
    return np.column_stack([x, np.sqrt(x)])


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(gradient, size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Weights after steps of Adam that shrink to nothing, so that the last ones don't swing about the least risk."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(weights) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        pace = rate * (1 - (step - 1) / steps)
        weights = weights - pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


class Cells(NamedTuple):
    """Inputs of many documents: the mean of each cell, and the cells' shares of all documents."""

    means: np.ndarray
    parts: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        """The mean over all documents of what each cell's documents have in common."""
        return self.parts @ values


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled, from histograms of one score that is higher for trusted ones.

    Above any score lies at least that share of the unlabelled that the good
    part brings; the least ratio of the two tails is the estimate.
    """
    above_trusted, above_all = (1 - np.cumsum(h) / max(h.sum(), 1) for h in (trusted, unlabelled))
    told = above_trusted > 0.3
    return float(np.clip((above_all[told] / above_trusted[told]).min(initial=1.0), 0.05, 0.99))


def tell_apart(trusted: Cells, unlabelled: Cells) -> np.ndarray:
    """Weights of a logistic model that tells trusted from unlabelled documents, each class with half of the weight."""
    return _descend(
        lambda w: trusted.mean((_probability(trusted.means @ w) - 1)[:, None] * trusted.means)
        + unlabelled.mean(_probability(unlabelled.means @ w)[:, None] * unlabelled.means),
        trusted.means.shape[1],
    )


def fit(trusted: Cells, unlabelled: Cells, prior: float) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative risk."""

    def risk(w):
        p, u = _probability(trusted.means @ w), _probability(unlabelled.means @ w)
        bad_part = prior * trusted.mean(np.log1p(-np.minimum(p, 1 - 1e-12))) - unlabelled.mean(np.log1p(-np.minimum(u, 1 - 1e-12)))
        bad = unlabelled.mean(u[:, None] * unlabelled.means) - prior * trusted.mean(p[:, None] * trusted.means)
        return prior * trusted.mean((p - 1)[:, None] * trusted.means) + bad if bad_part >= 0 else -bad

    return _descend(risk, trusted.means.shape[1])


def _summed(counts: DataFrame, values: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> dict[bool, tuple]:
    """Sums over trusted and over all documents: for each cell its number, its documents, and the sums of their values.

    ``values`` makes a cell number and a row of values of each document's inputs.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, rows = values(_inputs(batch.to_pandas()))
            known = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for trusted, held in ((True, known), (False, np.ones(len(known), bool))):
                number, place, documents = np.unique(cells[held], return_inverse=True, return_counts=True)
                sums = np.column_stack([np.bincount(place, column[held], len(number)) for column in rows.T])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(number), trusted)),
                        pa.array(number.astype(np.int64)),
                        pa.array(documents.astype(np.int64)),
                        pa.array(list(sums), pa.list_(pa.float64())),
                    ],
                    ["trusted", "cell", "documents", "sums"],
                )

    parts = counts.mapInArrow(add, "trusted boolean, cell long, documents long, sums array<double>")
    width = len(values(np.zeros((1, 2 * len(SHARES))))[1][0])
    totals = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)]
    found = parts.groupBy("trusted", "cell").agg(F.sum("documents").alias("documents"), *totals).orderBy("trusted", "cell").toPandas()
    return {
        trusted: (rows["cell"].to_numpy(), rows["documents"].to_numpy(float), rows.iloc[:, 3:].to_numpy(float))
        for trusted in (True, False)
        for rows in [found[found["trusted"] == trusted]]
    }


def quality_scores(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: good likelier) of every document ``(doc_id, text)``.

    ``trusted`` has the ``doc_id`` of documents known to be good; all of them count, as
    do all documents as unlabelled ones. Repeated rows each count and return a row. A null or
    empty text scores as one without words. With no trusted document every score
    is 0.5, and an empty table gives no rows. Other columns are ignored.
    """
    known = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    counts = document_counts(documents).join(known, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    counts = stored(counts, "counts")

    one_cell = _summed(counts, lambda x: (np.zeros(len(x), np.int64), np.column_stack([x, x * x])))
    weights, middle, spread = np.zeros(2 * len(SHARES) + 1), 0.0, 1.0
    if len(one_cell[True][0]):
        mean, square = np.split(one_cell[False][2][0] / one_cell[False][1][0], 2)
        middle, spread = mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - middle) / spread, np.ones(len(x))])

    def cell(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # below, about or above the mean in each share's root: at most 3 ** len(SHARES) cells
        x = scaled(x)
        level = np.clip(np.rint(x[:, len(SHARES) : -1]), -1, 1).astype(np.int64) + 1
        return level @ 3 ** np.arange(len(SHARES)), x

    if len(one_cell[True][0]):
        sums = _summed(counts, cell)
        good, every = (Cells(total / n[:, None], n / n.sum()) for _, n, total in (sums[True], sums[False]))
        first = tell_apart(good, every)

        def step(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (_probability(scaled(x) @ first) * SCORE_STEPS).astype(np.int64), np.zeros((len(x), 1))

        steps = _summed(counts, step)
        histograms = [np.bincount(steps[of][0], steps[of][1], SCORE_STEPS + 1) for of in (True, False)]
        weights = fit(good, every, class_prior(*histograms))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_probability(scaled(_inputs(batch.to_pandas())) @ weights))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return counts.mapInArrow(score, "doc_id long, score double")


def held_out(modulus: int, remainder: int):
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def classified_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` by a model that learns from four fifths of the labels."""
    trusted = labels.where((F.col("quality") == 1) & ~held_out(5, 0))
    scored = quality_scores(documents, trusted)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return classified_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
