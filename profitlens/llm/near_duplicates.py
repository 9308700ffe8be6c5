"""Documents whose sets of word shingles are nearly equal: an exact Jaccard join by vertical partitioning.

Shingles are ordered by their fingerprint, and that order is cut into fragments.
Two sets as similar as asked differ in few shingles, so with one fragment more
than they can differ in, at least one fragment is the same in both. Documents
meet where a whole fragment is equal, which a passage shared by many documents
does not bring about. The overlap of a pair is then counted fragment by
fragment, in separate tasks, and summed.

A document with too many shingles that no other has cannot be like any other. A
sample of the shingles, the same for all documents, shows this for most of them,
and only the rest are cut into fragments.

Only the groups are asked for, so pairs within a group that is already joined
need no look. In a few turns, each document is tested against the closest one that it
meets of another group. Whatever that leaves apart is tested in full, but for pairs
that an outline of both sets rules out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.components import connected_components
from profitlens.llm.tables import read_table, stored
from profitlens.llm.words import find_words, mixed, shingles, slices, utf8
from profitlens.operators.strategy import with_likely_keys

#: Fragments in which overlaps are counted.
OVERLAP_FRAGMENTS = 8
#: Two to this power is the number of places in which the shingles of a set are counted to bound an overlap.
BOUND_BITS = 4
_COUNTS = tuple(f"count_{i}" for i in range(1 << BOUND_BITS))
#: How often each document is tested against its closest one before pairs are listed; changes the work, not the result.
TURNS = 3
#: The bits that bound how far two sets differ, 64 to a column.
_BITS = tuple(f"bits_{i}" for i in range(16))
#: Other orders of the shingles that are tried for a set with many empty fragments.
ORDERS = 6


def _size_classes() -> np.ndarray:
    """Least set size of each class; a class spans a third of its least size."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, -(-least[-1] * 4 // 3)))
    return np.array(least)


_CLASSES = _size_classes()


def _fragments(size_class: int, percent: int) -> tuple[int, int]:
    """How many fragments a class has, and how many of them may be empty in a set; 0 if only equal sets are alike."""
    least, most = int(_CLASSES[size_class]), int(_CLASSES[size_class + 1]) - 1
    differing = (100 - percent) * 2 * most // (100 + percent)
    if not differing:
        return 0, 0
    spare = 1 + int(2 * (differing + 2) * exp(-least / (differing + 2)))
    return differing + 1 + spare, spare


def set_signatures(grams: np.ndarray, percent: int) -> list[np.ndarray]:
    """Fingerprints of a set's fragments. Two unequal sets that are alike have one in common.

    ``grams`` are the set's distinct fingerprints in ascending order. A set signs
    for its own size class and for each in which a larger partner may lie. Alike
    sets share more fragments than may be empty, so if those that they share
    are all empty, both sets have too many empty ones, and both go on to the next order.
    """
    found = []
    size_class = int(np.searchsorted(_CLASSES, len(grams), "right")) - 1
    while _CLASSES[size_class] * percent <= 100 * len(grams):
        count, spare = _fragments(size_class, percent)
        for order in range(ORDERS if count else 0):
            ordered = grams if not order else np.sort(mixed(grams + np.uint64(order)))
            fragment = (ordered >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            heads = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
            label = np.uint64(size_class * ORDERS + order + 1 << 40)
            found.append(mixed(np.add.reduceat(ordered, heads) ^ label))
            if count - len(heads) <= spare:
                break
        else:
            if count:
                found.append(np.array([size_class], np.uint64))
        size_class += 1
    return found


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches):
        grams, first = shingles(find_words(*utf8(batch.column("text")), lower=True), width)
        yield batch, [_distinct(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """For each document the size of its shingle set and two fingerprints of the whole set."""

    def summed(batches):
        for batch, sets in _sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b"],
            )

    return documents.select("doc_id", "text").mapInArrow(summed, "doc_id long, n_shingles long, sum_a long, sum_b long")


def _per_shingle(documents: DataFrame, width: int, name: str, chosen: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """A row ``(doc_id, n_shingles, <name>)`` for each value that ``chosen`` makes of a document's set."""

    def flat(batches):
        for batch, sets in _sets(batches, width):
            values = [chosen(s) if len(s) else s for s in sets]
            rows = pa.array(np.repeat(np.arange(len(sets)), [len(v) for v in values]))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            found = pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64))
            columns = [batch.column("doc_id").cast(pa.int64()).take(rows), sizes.take(rows), found]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", name])

    return documents.select("doc_id", "text").mapInArrow(flat, f"doc_id long, n_shingles long, {name} long")


def may_have_partners(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``doc_id`` of every document that may be like another: no partner is left out.

    A set lacks at most ``100 - percent`` hundredths of its shingles in a partner's.
    The sample holds half as many again, so a text of its own shows more than that.
    An id with several rows stays, as its texts are not told apart here.
    """
    lacking = 100 - percent
    limit = np.uint64(min(lacking * 3 * (1 << 64) // 200, (1 << 64) - 1))
    sample = _per_shingle(documents, width, "gram", lambda s: s[: np.searchsorted(s, limit, "right")])
    alone = sample.groupBy("gram").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    alone = alone.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    sizes = sets.groupBy("doc_id").agg(F.count("*").alias("texts"), F.max("n_shingles").alias("size"))
    ruled_out = F.expr(f"texts = 1 and 100 * coalesce(alone, 0) > {lacking} * size")
    return sizes.where("size > 0").join(alone, "doc_id", "left").where(~ruled_out).select("doc_id")


def set_fragments(documents: DataFrame, width: int) -> DataFrame:
    """The shingles of each document, in ``OVERLAP_FRAGMENTS`` rows: ``doc_id, fragment, grams``."""

    def cut(batches):
        for batch, sets in _sets(batches, width):
            if not (n := len(sets)):
                continue
            bounds = np.arange(1, OVERLAP_FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // OVERLAP_FRAGMENTS)
            parts = [part for s in sets for part in np.split(s, np.searchsorted(s, bounds))]
            ids = np.repeat(batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False), OVERLAP_FRAGMENTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.tile(np.arange(OVERLAP_FRAGMENTS, dtype=np.int32), n)), _lists(parts)],
                ["doc_id", "fragment", "grams"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, fragment int, grams array<long>")


def linked_pairs(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b, size_a, size_b)`` that are alike: overlaps counted in each fragment, then summed.

    The pairs are stored first, so only the sets of documents in a pair, and few others, are shuffled.
    """
    pairs = stored(pairs, "pairs")
    ends = pairs.select("a").union(pairs.select("b"))
    held = with_likely_keys(fragments.where(F.size("grams") > 0), "doc_id", ends)
    left, right = held.toDF("a", "fragment", "grams_a"), held.toDF("b", "fragment", "grams_b")
    shared = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
    overlaps = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(shared).alias("shared"))
    )
    return overlaps.where(F.expr(f"100 * shared >= {percent} * (size_a + size_b - shared)")).select("a", "b")


def _grouped(company: DataFrame, labels: DataFrame) -> DataFrame:
    """``company`` with the ``label`` of each document's group so far."""
    named = labels.toDF("doc_id", "label")
    return company.join(named, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))


def _closest_pairs(grouped: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each document beside the one of another group that it met most often.

    In each fragment it meets a single member of another group: in the first ``turn`` one with
    much ``company``, then any. Those that it shares rare fragments with, it meets most often. A
    fragment costs as many rows as it has documents, and no pairs are listed.
    """
    weight = F.col("company") if not turn else F.xxhash64(F.lit(turn), "signature", "label")
    drawn = F.xxhash64(F.lit(turn), "signature", "doc_id")
    member = F.struct(weight.alias("weight"), "label", drawn.alias("drawn"), "doc_id", "n_shingles")
    ends = grouped.groupBy("signature").agg(F.min(member).alias("least"), F.max(member).alias("most")).where("least.label <> most.label")
    other = F.when(F.col("label") != F.col("most.label"), F.col("most")).otherwise(F.col("least"))
    beside = grouped.join(ends, "signature").select("doc_id", "n_shingles", other.alias("other"))
    beside = beside.select("doc_id", "n_shingles", F.col("other.doc_id").alias("other"), F.col("other.n_shingles").alias("size"))
    met = beside.where(F.expr(f"100 * least(size, n_shingles) >= {percent} * greatest(size, n_shingles)"))
    met = met.groupBy("doc_id", "n_shingles", "other", "size").agg(F.count("*").alias("n"))
    closest = met.groupBy("doc_id", "n_shingles").agg(F.max(F.struct("n", -F.col("other"), "size")).alias("closest"))
    return closest.select(
        (-F.col("closest.col2")).alias("a"),
        F.col("doc_id").alias("b"),
        F.col("closest.size").alias("size_a"),
        F.col("n_shingles").alias("size_b"),
    )


def _outlines(fragments: DataFrame) -> DataFrame:
    """What bounds the overlap of two sets from above: ``doc_id, able`` and the columns of ``_COUNTS`` and ``_BITS``.

    A shingle that no other of these documents has is in no overlap. ``able`` counts the
    others, and each count those in one part of the shingles' order: the lesser counts of
    two sets add up to their overlap at least. The bits tell whether a set has an odd number
    of the shingles that share a bit: two sets differ in one shingle or more for each bit that differs.
    """
    grams = fragments.select("doc_id", F.explode("grams").alias("gram"))
    alone = grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")).where("holders = 1")
    signed = grams.select("doc_id", "gram", F.lit(1).alias("n")).union(alone.select("doc_id", "gram", F.lit(-1)))
    place = F.shiftrightunsigned("gram", 64 - BOUND_BITS)
    word, bit = F.shiftrightunsigned("gram", 6) % len(_BITS), F.expr("shiftleft(1L, cast(gram & 63 as int))")
    counts = [F.coalesce(F.sum(F.when(place == i, F.col("n"))), F.lit(0)).cast("int").alias(c) for i, c in enumerate(_COUNTS)]
    bits = [F.coalesce(F.bit_xor(F.when((F.col("n") == 1) & (word == i), bit)), F.lit(0)).cast("long").alias(c) for i, c in enumerate(_BITS)]
    return signed.groupBy("doc_id").agg(F.sum("n").alias("able"), *counts, *bits)


def _remaining_pairs(grouped: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a fragment, may be alike, and lie in different groups so far.

    Two sets that are alike overlap by ``percent`` of ``100 + percent`` parts of
    their sizes at least, and differ by the rest at most. Their outlines rule out most others.
    """
    labels = grouped.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    grouped = grouped.join(labels.where("low < high").select("signature"), "signature", "left_semi")
    grouped = stored(grouped.select("signature", "doc_id", "label", "n_shingles"), "apart")
    open_ids = grouped.select("doc_id").distinct()
    able = grouped.join(_outlines(fragments.join(open_ids, "doc_id", "left_semi")), "doc_id")
    able = stored(able.where(F.expr(f"100 * able >= {percent} * n_shingles")), "able")
    sizes = able.groupBy("signature", "label").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("signature").agg(F.max(F.struct("members", "label")).alias("largest"), F.count("*").alias("n"))
    able = able.join(largest.where("n > 1"), "signature").withColumn("outside", F.col("label") != F.col("largest.label"))
    able = able.drop("largest", "n")
    x, y = able.where("outside").alias("x"), able.alias("y")
    overlap = " + ".join(f"least(x.{c}, y.{c})" for c in _COUNTS)
    differing = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in _BITS)
    may_link = (
        (F.col("x.signature") == F.col("y.signature"))
        & (F.col("x.label") != F.col("y.label"))
        & F.expr(f"{100 + percent} * least(x.able, y.able) >= {percent} * (x.n_shingles + y.n_shingles)")
        & F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (x.n_shingles + y.n_shingles)")
        & F.expr(f"{100 + percent} * ({overlap}) >= {percent} * (x.n_shingles + y.n_shingles)")
    )
    return (
        x.join(y, may_link)
        .select(
            F.least("x.doc_id", "y.doc_id").alias("a"),
            F.greatest("x.doc_id", "y.doc_id").alias("b"),
            F.when(F.expr("x.doc_id < y.doc_id"), F.col("x.n_shingles")).otherwise(F.col("y.n_shingles")).alias("size_a"),
            F.when(F.expr("x.doc_id < y.doc_id"), F.col("y.n_shingles")).otherwise(F.col("x.n_shingles")).alias("size_b"),
        )
        .distinct()
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document ``(doc_id, text)``.

    Two documents are linked when their sets of ``width``-word shingles, A-Z in
    lower case, have a Jaccard similarity of at least ``percent`` hundredths.
    ``component_id`` is the least ``doc_id`` that a document reaches over links.
    A text of fewer words is one shingle. A text without words, or a null, is
    linked with nothing. Rows that repeat a ``doc_id`` each return a row; other
    columns are ignored. No pair is left out and no group is capped.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    sets = stored(shingle_sets(documents, width), "sets")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "classes")

    open_ids = may_have_partners(documents, sets, width, percent)
    open_ids = stored(open_ids.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "open")
    likely = with_likely_keys(documents, "doc_id", open_ids)  # most other texts are dropped before the shuffle
    near = stored(likely.repartition("doc_id").join(open_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near")
    signed = _per_shingle(near, width, "signature", lambda s: np.concatenate([s[:0], *set_signatures(s, percent)]))
    met = signed.groupBy("signature").agg(F.count("*").alias("met")).where("met > 1")
    company = stored(signed.join(met, "signature"), "met")
    total = company.groupBy("doc_id").agg(F.sum("met").alias("company"))
    company = stored(company.drop("met").join(total, "doc_id"), "company")

    alike = near.join(company.select("doc_id").distinct(), "doc_id", "left_semi")
    fragments = stored(set_fragments(alike, width), "fragments")
    labels = spark.createDataFrame([], "node long, component long")
    for turn in range(TURNS):
        pairs = _closest_pairs(_grouped(company, labels), percent, turn)
        links = stored(linked_pairs(pairs, fragments, percent), "links")
        if links.isEmpty():
            break
        labels = connected_components(labels.toDF("a", "b").union(links))
    more = linked_pairs(_remaining_pairs(_grouped(company, labels), fragments, percent), fragments, percent)
    labels = connected_components(labels.toDF("a", "b").union(more)).toDF("first_id", "label")

    named = classes.join(labels, "first_id", "left").select(*same_set, F.coalesce("label", "first_id").alias("label"))
    return sets.join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)
