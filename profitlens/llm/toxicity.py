"""Toxic passages: runs of words whose log-odds of toxicity add up to more than chance gives.

A word's log-odds come from labelled documents under a Dirichlet prior centred on
the share of its beginning, so an unseen compound of a toxic stem is recognised.
One pass over a text finds every passage that no neighbouring words would
strengthen. How strong the best passage of a harmless text of that length may be
follows an extreme-value distribution, against which all passages are measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.quality_model import held_out
from profitlens.llm.tables import read_table, stored
from profitlens.llm.words import Words, find_words, hashed_spans, mixed, slices, utf8

#: Most labelled documents that the model is fitted on.
FIT_ROWS = 20_000
#: Bytes of a word's beginnings, shortest first; the whole word comes last.
BEGINNINGS = (4, 5, 6, 7)
PRIOR_WEIGHT = 20.0
#: Taken from each word's log-odds, so that weak evidence, however often repeated, is no passage.
DRIFT = 2.0
#: Bins for each unit of a word's score, where the scores of harmless texts are summed up.
BINS = 256
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Passages(NamedTuple):
    """Passages of many texts: text, first word, word after the last, and summed log-odds."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


class Counts(NamedTuple):
    """Uses of each word or beginning in labelled documents, by ascending fingerprint; the last entry is an empty one."""

    keys: np.ndarray
    uses: np.ndarray
    toxic: np.ndarray  # those in toxic documents


class Model(NamedTuple):
    """What is learned from labelled documents."""

    counts: Counts
    base: float  # share of toxic documents
    chance: tuple[float, float]  # scale and log size factor of the extreme-value distribution
    curve: tuple[float, float]  # from surprise to probability


def _keys(data: np.ndarray, words: Words) -> list[np.ndarray]:
    """Fingerprints of each word's beginnings and of the word, different for each length of beginning."""
    spans = [np.minimum(words.starts + size, words.ends) for size in BEGINNINGS]
    hashes = [hashed_spans(data, words.starts, ends) for ends in spans] + [words.hashes]
    return [mixed(h + np.uint64(level)).view(np.int64) for level, h in enumerate(hashes)]


def _read(batch: pa.RecordBatch) -> tuple[Words, list[np.ndarray]]:
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    words = find_words(data, offsets)
    return words, _keys(data, words)


def key_counts(labelled: DataFrame) -> DataFrame:
    """How often each word or beginning occurs in all documents, and in toxic ones: ``key, uses, toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, keys = _read(batch)
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(words.first))
            key, position = np.unique(np.concatenate(keys), return_inverse=True)
            in_toxic = np.bincount(position, np.tile(toxic, len(keys)), len(key)).astype(np.int64)
            counts = [np.bincount(position, minlength=len(key)), in_toxic]
            yield pa.RecordBatch.from_arrays([pa.array(key), *map(pa.array, counts)], ["key", "uses", "toxic"])

    found = labelled.select("text", "toxic").mapInArrow(count, "key long, uses long, toxic long")
    return found.groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))


def _gathered(counts: DataFrame) -> Counts:
    """The counts as sorted arrays, brought to the driver in narrow columns."""
    held = counts.selectExpr("key", "float(uses) uses", "float(toxic) toxic").toArrow()
    keys = held.column("key").to_numpy()
    order = np.argsort(keys)
    others = [np.append(held.column(name).to_numpy()[order], np.float32(0)) for name in ("uses", "toxic")]
    return Counts(np.append(keys[order], np.iinfo(np.int64).max), *others)


def word_log_odds(keys: list[np.ndarray], counts: Counts, base: float) -> np.ndarray:
    """Log-odds of each word against the share ``base``: every longer beginning is drawn to the share of the shorter one.

    What no labelled document holds leaves the share as it is.
    """
    _, chosen, word = np.unique(keys[-1], return_index=True, return_inverse=True)
    share = np.full(len(chosen), base)
    for key in keys:
        key = key[chosen]
        at = np.searchsorted(counts.keys, key)
        seen = counts.keys[at] == key
        share = (seen * counts.toxic[at] + PRIOR_WEIGHT * share) / (seen * counts.uses[at] + PRIOR_WEIGHT)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return (np.log(share / (1 - share)) - np.log(base / (1 - base)))[word]


def best_passages(scores: np.ndarray, first: np.ndarray) -> Passages:
    """All maximal-scoring passages of each text, in time linear in the words.

    A passage is one whose every beginning and every ending adds to it, and that
    lies in no larger such one. Only words with a positive score are visited;
    sums before each come from one running total.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    owner = np.searchsorted(first, positive, "right") - 1
    found: list[tuple[int, int, int, float]] = []
    held: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest with less before
    current = -1

    def close() -> None:
        found.extend((current, start, end, after - before) for start, end, before, after, _ in held)
        held.clear()

    for text, start, before, after in zip(
        owner.tolist(), positive.tolist(), total[positive].tolist(), total[positive + 1].tolist(), strict=True
    ):
        if text != current:
            close()
            current = text
        end = start + 1
        while True:
            near = len(held) - 1
            while near >= 0 and held[near][2] >= before:
                near = held[near][4]
            if near < 0 or held[near][3] >= after:
                held.append((start, end, before, after, near))
                break
            start, before = held[near][0], held[near][2]
            del held[near:]
    close()
    columns = list(zip(*found, strict=True)) or [(), (), (), ()]
    return Passages(*(np.array(c, float if i == 3 else np.int64) for i, c in enumerate(columns)))


def _surprise(passages: Passages, lengths: np.ndarray, chance: tuple[float, float]) -> np.ndarray:
    """For each passage, minus the log of how many as strong a harmless text of that length has by chance."""
    scale, size = chance
    return scale * passages.score - size - np.log(np.maximum(lengths[passages.text], 1))


def _chance(word_scores: np.ndarray, counts: np.ndarray, best: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Scale and log size factor of the distribution of harmless texts' best passages.

    The scale makes the mean of exp(scale * score) over harmless words 1, where
    ``counts`` tells how many words have each of the ``word_scores``; the
    factor makes the expected count at their median best passage log 2.
    """
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = np.average(np.exp(np.minimum(middle * word_scores, 50)), weights=counts)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low, float(np.median(low * best - np.log(np.maximum(lengths, 1)))) + float(np.log(np.log(2)))


def _strength(batch: pa.RecordBatch, counts: Counts, base: float):
    """The words of each text, their scores, and the passages that rise from them."""
    words, keys = _read(batch)
    scores = word_log_odds(keys, counts, base) - DRIFT
    return words, scores, best_passages(scores, words.first)


def _text_surprise(passages: Passages, lengths: np.ndarray, chance: tuple[float, float]) -> np.ndarray:
    """Minus the log of how many sets of passages as strong as a text's own there are by chance; -20 without any.

    ``r`` passages that chance gives ``a, b, ...`` times each form ``a * b * ... / r!``
    sets. The least likely set of a text's strongest passages counts, so several
    passages tell of toxicity where none alone does.
    """
    surprise = _surprise(passages, lengths, chance)
    order = np.lexsort((-surprise, passages.text))
    text, total = passages.text[order], np.append(0.0, np.cumsum(surprise[order]))
    begins = np.searchsorted(text, text)
    rank = np.arange(len(text)) - begins
    orders = np.cumsum(np.log(np.arange(1, len(text) + 1)))
    best = np.full(len(lengths), -20.0)
    np.maximum.at(best, text, total[1:] - total[begins] + orders[rank])
    return np.clip(best, -20, 60)


def _curve(surprise: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve through labelled surprises, held in by one made-up document of either kind."""
    x = np.column_stack([np.append(surprise, [60, -20]) / 10, np.ones(len(surprise) + 2)])
    y, w = np.append(toxic, [1, 0]), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * w)
        w = w - np.clip(step, -2, 2)
    return float(w[0] / 10), float(w[1])


def fit(labelled: DataFrame) -> Model | None:
    """The model from ``doc_id, text, toxic``; None without documents of both kinds.

    Three quarters of the documents give the word counts; the last quarter, whose
    words are then unseen, gives the distribution of harmless texts and the curve.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    shares = labelled.where(part > 0).agg(F.count("*"), F.sum("toxic")).first()
    if not shares[1] or shares[0] == shares[1]:
        return None
    base = shares[1] / shares[0]
    counts = _gathered(key_counts(labelled.where(part > 0)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, scores, passages = _strength(batch, counts, base)
            held = [np.split(v, np.searchsorted(passages.text, np.arange(1, batch.num_rows))) for v in passages]
            binned = np.rint(scores * BINS).astype(np.int32)
            spread = [np.unique(binned[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            lists = [pa.array([v.tolist() for v in held[3]], pa.list_(pa.float64()))]
            lists += [pa.array([v.tolist() for v in column], pa.list_(pa.int32())) for column in zip(*spread, strict=True)]
            columns = [batch.column("toxic").cast(pa.int64()), pa.array(np.diff(words.first)), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "n_words", "passages", "bins", "counts"])

    schema = "toxic long, n_words long, passages array<double>, bins array<int>, counts array<int>"
    rest = labelled.where(part == 0).select("text", "toxic").mapInArrow(measure, schema).toPandas()
    rest = rest[rest["n_words"] > 0]
    lengths, labels = rest["n_words"].to_numpy(), rest["toxic"].to_numpy()
    harmless = rest[rest["toxic"] == 0]
    if not len(harmless):
        return None
    best = np.array([max(p, default=0.0) for p in harmless["passages"]])
    bins, at = np.unique(np.concatenate(harmless["bins"].to_list()), return_inverse=True)
    held_words = np.bincount(at, np.concatenate(harmless["counts"].to_list()))
    chance = _chance(bins / BINS, held_words, best, harmless["n_words"].to_numpy())
    sizes = [len(p) for p in rest["passages"]]
    scores = np.concatenate([np.zeros(0), *rest["passages"]])
    passages = Passages(np.repeat(np.arange(len(rest)), sizes), scores, scores, scores)
    return Model(counts, base, chance, _curve(_text_surprise(passages, lengths, chance), labels))


def toxic_passages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, passages`` for every document ``(doc_id, text)``.

    ``score`` (0 to 1) is the likelihood that the text is toxic. ``passages`` lists
    those that chance does not explain: first word, word after the last, and surprise.
    ``labels`` (``doc_id, toxic``) teach the model; at most ``FIT_ROWS`` of them are
    used, chosen by a hash of ``doc_id``. Empty and null texts score as harmless ones
    without passages. Without labels of both kinds every score is 0. Repeated documents
    are scored each, and count once for each of their labels when the model learns.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(FIT_ROWS)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = fit(stored(labelled, "labelled"))
    shared = documents.sparkSession.sparkContext.broadcast(found)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            if shared.value is None:
                scores, passages = np.zeros(n), [[] for _ in range(n)]
            else:
                model = shared.value
                words, _, runs = _strength(batch, model.counts, model.base)
                lengths = np.diff(words.first)
                scores = 1 / (1 + np.exp(-(model.curve[0] * _text_surprise(runs, lengths, model.chance) + model.curve[1])))
                surprise = _surprise(runs, lengths, model.chance)
                passages = [[] for _ in range(n)]
                for i in np.flatnonzero(surprise > 0).tolist():
                    text = int(runs.text[i])
                    start = int(words.first[text])
                    passages[text].append(
                        {"first": int(runs.first[i]) - start, "last": int(runs.last[i]) - start, "surprise": float(surprise[i])}
                    )
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("surprise", pa.float64())]))
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    schema = "doc_id long, score double, passages array<struct<first: long, last: long, surprise: double>>"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def classified_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, n_passages`` by a model that learns from three quarters of the labels."""
    scored = toxic_passages(documents, labels.where(~held_out(4, 2)))
    return scored.select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return classified_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
