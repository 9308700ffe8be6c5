"""Mixing sources to target weights: how often each document is repeated so that every source has its share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.llm.tables import read_table, stored

#: Hash seeds that are tried for each source; the one that brings it nearest to its target is taken.
SEEDS = 32


def word_count(text: str) -> Column:
    """The number of words of a text; 0 for a null. Words are parted by spaces, tabs and line ends."""
    words = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(F.translate(words, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def _drawn(doc_id: str, seed: int | Column) -> Column:
    """A number from 0 to 1, fixed by the document's id and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) * F.lit(2.0**-53)


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` ``(source, source_size, weight)`` with ``target``, the words that the mix is to take of each.

    The mix has ``share`` times all words. It is dealt out by weight, and no source
    gives more than ``most`` times its words: what it lacks goes to the others by
    weight, until none is above. Only three sums a turn reach the driver.
    """
    full = F.lit(most) * F.col("source_size")
    level, before = 0.0, None
    while level != before:
        held = full <= F.lit(level) * F.col("weight")
        sums = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(held, full)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0)).alias("weights"),
        ).first()
        before = level
        level = (share * sums.words - sums.held) / sums.weights if sums.weights else level
    return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))


def source_rates(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target, rate, seed`` for each source of the documents ``(doc_id, source, size)``.

    ``weights`` holds ``(source, weight)``; sources that it lacks have no share. Null
    is a source too. A source's ``rate`` is how often the mix repeats its documents on average.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("named"), "weight")
    totals = totals.join(weighted, F.col("source").eqNullSafe(F.col("named")), "left")
    totals = stored(totals.select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "sources")
    targets = source_targets(totals, share, most).select("source", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = stored(targets.withColumn("rate", rate), "rates")

    part = F.col("rate") - F.floor("rate")
    joined = sizes.join(rated.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    once_more = [F.coalesce(F.sum(F.when(_drawn("doc_id", seed) < part, F.col("size"))), F.lit(0)) for seed in range(SEEDS)]
    drawn = joined.groupBy("source", "source_size", "target", "rate").agg(F.array(*once_more).alias("drawn"))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.transform("drawn", lambda words, seed: F.struct(F.abs(words - wanted).alias("off"), seed.alias("seed")))
    return stored(drawn.select("source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed")), "mix")


def with_copies(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """``document, source_size, target, copies`` for each of the ``documents``, whose row is kept whole in ``document``.

    Each document is taken as often as the whole part of its source's rate says, and
    once more with the probability of the remaining part, by a hash of its id.
    """
    whole = documents.select(F.struct("*").alias("document"))
    joined = whole.join(rates, F.col("document.source").eqNullSafe(F.col("source")))
    once_more = _drawn("document.doc_id", F.col("seed")) < F.col("rate") - F.floor("rate")
    copies = F.floor("rate") + once_more.cast("long")
    return joined.select("document", "source_size", "target", copies.alias("copies"))


def mixed_documents(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix of ``documents`` ``(doc_id, source, text, ...)``: their rows with all columns, each as often as it is taken.

    The same documents always give the same mix. Rows that repeat a ``doc_id`` are taken
    equally often. Null and empty texts have no words; a source without any is left out, and an
    empty table gives an empty mix.
    """
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    taken = with_copies(documents, source_rates(sizes, weights, share, most)).where("copies > 0")
    repeated = taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select("document.*")


def alternating_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``(source, weight)``: the weights dealt to the distinct ``sources`` in ascending order, null last, over and over.

    Ranks are counted within sorted partitions and moved on by the sizes of those before.
    """
    ordered = sources.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = placed.join(before, part == F.col("part")).withColumn("rank", F.col("before") + F.col("place") % (1 << 33))
    dealt = F.array(*[F.lit(w) for w in weights])
    return ranked.select("source", dealt[(F.col("rank") % len(weights)).cast("int")].alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that has half as many words again as all documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    sizes = stored(documents, "sizes")
    taken = with_copies(sizes, source_rates(sizes, alternating_weights(sizes)))
    words = (F.col("copies") * F.col("document.size")).alias("taken")
    return taken.select("document.doc_id", "document.size", "source_size", "target", words)
