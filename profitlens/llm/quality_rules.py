"""Quality rules: fixed limits on text statistics, and an isolation forest for texts that are odd in other ways.

Each tree splits a random few texts at random values of random statistics. A
text that is cut off after few splits is unlike the rest. How short a path is
too short comes from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.statistics import COUNTS, SHARES, document_counts, shares
from profitlens.llm.tables import read_table, stored

TREES, TREE_ROWS = 128, 256
#: The statistics that each forest splits. Most texts have none of the second kind, and splits at nothing would
#: drown what the first kind tells, so each kind has a forest and a limit of its own.
FORESTS = {
    "oddness": [SHARES.index(name) for name in ("symbols", "closed_words", "different_words", "word_length")],
    "rare_oddness": [SHARES.index(name) for name in ("repeat_words", "dup_lines", "upper", "marks", "equal_neighbours")],
}


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` values."""
    n = np.asarray(n, float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0)


def grow_forest(rows: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees as arrays over their nodes in heap order: split column (-1 at a leaf), split value, path length at a leaf."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(TREE_ROWS)))
    column = np.full((TREES, 2 << depth), -1, np.int64)
    value, path = np.zeros(column.shape), np.zeros(column.shape)
    for tree in range(TREES):
        waiting = [(1, 0, rows[random.permutation(len(rows))[:TREE_ROWS]])]
        while waiting:
            node, level, held = waiting.pop()
            varied = np.flatnonzero(held.max(0) > held.min(0)) if len(held) > 1 else []
            if level == depth or not len(varied):
                path[tree, node] = level + _expected_path(len(held))
                continue
            column[tree, node] = pick = random.choice(varied)
            value[tree, node] = cut = random.uniform(held[:, pick].min(), held[:, pick].max())
            low = held[:, pick] <= cut
            waiting += [(2 * node, level + 1, held[low]), (2 * node + 1, level + 1, held[~low])]
    return column, value, path


def oddness(forest: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row: higher for shorter mean paths."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for column, value, path in zip(*forest, strict=True):
        node = np.ones(len(rows), np.int64)
        while (inner := column[node] >= 0).any():
            right = rows[every, column[node]] > value[node]
            node = np.where(inner, 2 * node + right, node)
        total += path[node]
    return 2 ** (-total / TREES / _expected_path(TREE_ROWS))


def _threshold(scored: DataFrame, oddness: str, labels: DataFrame, lost_share: float) -> float:
    """The limit that tells bad from good labelled documents best while it rejects ``lost_share`` of the good at most."""
    counts = (
        scored.join(labels.where("quality is not null"), "doc_id")
        .groupBy(F.ceil(F.col(oddness) * 1000).alias("step"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .toPandas()
        .sort_values("step")
    )
    good, bad = counts["good"].to_numpy(float), counts["bad"].to_numpy(float)
    if not len(counts) or not good.sum():
        return 1.0
    lost, caught = 1 - good.cumsum() / good.sum(), 1 - bad.cumsum() / max(bad.sum(), 1)
    gain = np.where(lost <= lost_share, caught - lost, -1)
    best = counts["step"].to_numpy(float)[gain >= gain.max() - 1e-9]
    return (best[0] + best[-1]) / 2000


def quality_verdicts(documents: DataFrame, labels: DataFrame, lost_share: float = 0.005) -> DataFrame:
    """Statistics and verdict of every document ``(doc_id, text)``: ``doc_id``, ``COUNTS``, ``base_failed``, the oddness by each of ``FORESTS``, ``kept``.

    A text fails the base rules with under 50 words, or when over half of its
    words lie in three-word runs that it holds more than once. Of the others,
    those that a forest finds odder than labelled good ones are not kept.
    A null text has no words and fails. The forests grow from about
    ``TREES * TREE_ROWS`` documents that pass the base rules, by a hash of ``doc_id``; the limits are set over all labelled ones.
    Without labels (``doc_id, quality``) only the base rules reject.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    counts = stored(document_counts(documents).withColumn("base_failed", failed), "counts")
    passed = counts.where("not base_failed")
    part = min(1.0, TREES * TREE_ROWS / max(passed.count(), 1))
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53) < part
    sample = passed.where(chosen).orderBy("doc_id", *COUNTS).select(*COUNTS).toPandas()
    forests = {name: grow_forest(shares(sample)[:, split]) if len(sample) else None for name, split in FORESTS.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = shares(batch.to_pandas())
            found = [oddness(forest, rows[:, FORESTS[name]]) if forest else np.zeros(len(rows)) for name, forest in forests.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *forests])

    columns = ", ".join(f"{c} long" for c in COUNTS)
    scored = stored(counts.mapInArrow(score, f"doc_id long, {columns}, base_failed boolean, oddness double, rare_oddness double"), "scored")
    kept = ~F.col("base_failed")
    for name in FORESTS:
        limit = _threshold(scored.where(kept), name, labels.select("doc_id", "quality"), lost_share / len(FORESTS))
        kept = kept & (F.col(name) <= limit)
    return scored.withColumn("kept", kept)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    found = quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*base, *FORESTS)
