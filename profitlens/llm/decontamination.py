"""Documents that hold benchmark passages, even in another order: greedy string tiling.

A document meets a benchmark item where they share a run of words. Their longest
common runs are then marked, longest first, each word once, until no run of the
least length is left. The share of the item's words under marks tells whether it leaked.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.tables import read_table, stored
from profitlens.llm.words import BASE, Words, find_words, power_table, shingles, slices

#: Fewest words of a marked run; an item with fewer is sought as a whole.
LEAST_RUN = 5
#: Share of an item's words, in hundredths, that make a document contaminated.
LEAST_COVER = 50
#: Benchmark text that one pass over the documents compares, in bytes; more is compared in further passes.
PASS_BYTES = 8 << 20
_FILTER_BITS = 22
#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, Tai, Japanese and Chinese ones.
_UNSPACED = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
)


def _caseless_words(texts: pa.Array) -> Words:
    """The words of all texts without differences of case in any script; bytes that are no UTF-8 stay as they are.

    In scripts without spaces between words each character is a word.
    """
    held = [(t or b"").decode(errors="surrogateescape").casefold() for t in texts.cast(pa.large_binary()).to_pylist()]
    folded = [(t if t.isascii() else _UNSPACED.sub(r" \1 ", t)).encode(errors="surrogateescape") for t in held]
    offsets = np.cumsum([0, *map(len, folded)], dtype=np.int64)
    return find_words(np.frombuffer(b"".join(folded), np.uint8), offsets)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A rolling fingerprint of every run of ``size`` words, from one running total over all of them."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power_table(BASE, len(words))[: len(words)], out=total[1:])
    return (total[size:] - total[:-size]) * power_table(pow(BASE, -1, 1 << 64), len(words))[: len(words) - size + 1]


def tiles(text: np.ndarray, item: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Marked runs ``(begin in text, begin in item, words)`` of two sequences of word fingerprints.

    The longest run that both have and nothing marks comes first; of equal ones, the
    earliest in the text, then in the item. The search length starts at the item's
    and halves once no run as long is left. Where a run is partly marked by now,
    its free rests wait for their turn by their own length.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    found: list[tuple[int, int, int]] = []
    size = min(len(text), len(item))
    while size >= least:
        seeds = defaultdict(list)
        item_runs = np.flatnonzero(np.convolve(free_item, np.ones(size, int), "valid") == size)
        text_runs = np.flatnonzero(np.convolve(free_text, np.ones(size, int), "valid") == size)
        for at, key in zip(item_runs.tolist(), _run_hashes(item, size)[item_runs].tolist(), strict=True):
            seeds[key].append(at)
        text_keys = _run_hashes(text, size)[text_runs]
        near = np.isin(text_keys, np.fromiter(seeds, np.uint64, len(seeds))) if seeds else np.zeros(len(text_keys), bool)
        matches = []
        for at, key in zip(text_runs[near].tolist(), text_keys[near].tolist(), strict=True):
            for other in seeds[key]:
                if at and other and free_text[at - 1] and free_item[other - 1] and text[at - 1] == item[other - 1]:
                    continue  # the run that begins a word earlier holds this one
                length = size
                while (
                    at + length < len(text)
                    and other + length < len(item)
                    and free_text[at + length]
                    and free_item[other + length]
                    and text[at + length] == item[other + length]
                ):
                    length += 1
                matches.append((-length, at, other))
        heapq.heapify(matches)
        while matches:
            length, at, other = heapq.heappop(matches)
            free = free_text[at : at - length] & free_item[other : other - length]
            if free.all():
                free_text[at : at - length] = free_item[other : other - length] = False
                found.append((at, other, -length))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
            for begin, end in edges.reshape(-1, 2).tolist():
                if end - begin >= size:
                    heapq.heappush(matches, (begin - end, at + begin, other + begin))
        size = size // 2 if size >= 2 * least else least if size > least else 0
    return found


def _passes(benchmark: DataFrame) -> list[DataFrame]:
    """The items, split by a hash of ``item_id`` and text so that each part is expected to hold ``PASS_BYTES`` at most."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // PASS_BYTES)
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(count, 1)))
    return [benchmark.where(place == i) for i in range(count)]


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, least_cover: int = LEAST_COVER) -> DataFrame:
    """``doc_id, item_id, covered, item_words`` for each document ``(doc_id, text)`` that holds a benchmark item.

    A pair is returned when marked runs of at least ``LEAST_RUN`` words, whatever
    their case, cover ``least_cover`` hundredths of the words of the item
    ``(item_id, text)``. An item with fewer words than a run is found where all of
    them stand in a row, so an item of one word is found in every text with that word;
    drop such items first where that is unwanted. In scripts without spaces each character counts as a word.
    Null and empty texts are never found. Repeated rows are compared and returned each.
    """
    schema = "doc_id long, item_id long, covered long, item_words long"
    spark, results = documents.sparkSession, []
    passes = _passes(benchmark.select("item_id", "text").where("text is not null"))
    for part in passes:
        rows = part.collect()
        words = _caseless_words(pa.array([r["text"] for r in rows], pa.string()))
        grams, first = shingles(words, LEAST_RUN)
        order = np.argsort(grams, kind="stable")
        items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        owner = np.repeat(np.arange(len(rows)), np.diff(first))[order]
        widths = sorted({min(len(item), LEAST_RUN) for item in items} - {0})
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], items, grams[order], owner, widths))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, items, seeds, owner, widths = shared.value
            may_be = np.zeros(1 << _FILTER_BITS, bool)
            may_be[seeds >> np.uint64(64 - _FILTER_BITS)] = True
            for batch in slices(batches):
                words = _caseless_words(batch.column("text"))
                met = set()
                for width in widths:  # a short item's only shingle equals that of the same words in a text
                    grams, first = shingles(words, width)
                    near = np.flatnonzero(may_be[grams >> np.uint64(64 - _FILTER_BITS)])
                    begin, end = np.searchsorted(seeds, grams[near]), np.searchsorted(seeds, grams[near], "right")
                    texts = np.searchsorted(first, near, "right") - 1
                    places = set(zip(texts.tolist(), begin.tolist(), end.tolist(), strict=True))
                    met |= {(t, o) for t, a, b in places for o in owner[a:b].tolist()}
                found = []
                for text, item in sorted(met):
                    covered = size = len(items[item])
                    if size >= LEAST_RUN:
                        marked = tiles(words.hashes[words.first[text] : words.first[text + 1]], items[item])
                        covered = sum(length for _, _, length in marked)
                    if covered and 100 * covered >= least_cover * size:
                        found.append((batch.column("doc_id")[text].as_py(), ids[item], covered, size))
                columns = list(zip(*found, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "covered", "item_words"]
                )

        found = documents.select("doc_id", "text").mapInArrow(search, schema)
        results.append(found if len(passes) == 1 else stored(found, "leaks"))
        if len(passes) > 1:
            shared.destroy()
    result = spark.createDataFrame([], schema)
    for found in results:
        result = found if len(results) == 1 else result.unionByName(found)
    return result


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with how much of it."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
