"""Source mixing against targets and sums computed row by row."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from profitlens.llm.mixing import alternating_weights, document_mix, mixed_documents, source_targets, word_count

SCHEMA = "doc_id long, source string, text string, copies string"


def dealt(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by dealing the excess again and again."""
    target, full = {s: 0.0 for s in sizes}, set()
    left = share * sum(sizes.values())
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        for s in set(sizes) - full:
            target[s] += left * weights[s] / total
        left = 0.0
        for s in set(sizes) - full:
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def made_up_documents() -> list[tuple]:
    """Many short texts in uneven sources, a long one, null and empty texts, and a null source."""
    rows = [(i, "abc"[min(i % 7, 2)], "word " * (i % 40), "x") for i in range(2000)]
    rows += [(2000 + i, None, " three\tmore\nwords ", None) for i in range(300)]
    return [*rows, (3000, "a", "w x " * 900, "x"), (3001, "b", None, "x"), (3002, "d", "", "x"), (3003, "b", "\t \n", "x")]


def test_words_are_counted_like_runs_of_other_characters(spark):
    texts = ["", " ", "a", " a  b\tc\r\nd\x0be\x0c", "w w w", "été \U0001f600 www", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in frame.select("i", word_count("text").alias("n")).collect()}
    assert got == {i: len(re.findall(r"[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(texts)}


def test_weights_are_dealt_in_order(spark):
    names = [(n,) for n in ("b", None, "a", "é", "Z", "a", "c")]
    got = {r.source: r.weight for r in alternating_weights(spark.createDataFrame(names, "source string")).collect()}
    assert got == {"Z": 3, "a": 1, "b": 2, "c": 3, "é": 1, None: 2}


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0, 3.0])
def test_targets_equal_dealing_the_excess_again(spark, share):
    sizes = {"a": 1000, "b": 10, "c": 300, "d": 0, "e": 77}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1}
    frame = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(frame, share).collect()}
    assert got == pytest.approx(dealt(sizes, weights, share, 2.0))


def test_the_mix_meets_its_targets(spark):
    rows = made_up_documents()
    frame = spark.createDataFrame(rows, SCHEMA)
    weights = alternating_weights(frame)
    mixed = mixed_documents(frame, weights)
    assert mixed.schema == frame.schema
    taken = Counter(tuple(r) for r in mixed.collect())
    assert taken == Counter(tuple(r) for r in mixed_documents(frame.repartition(5), weights).collect())
    assert set(taken) <= set(rows) and max(taken.values()) <= 2
    sizes, words = defaultdict(int), defaultdict(int)
    for row in rows:
        size = len(re.findall(r"[^\x20\x09-\x0d]+", row[2] or ""))
        sizes[row[1]] += size
        words[row[1]] += size * taken[row]
    want = dealt(sizes, {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}, 1.5, 2.0)
    assert all(abs(words[s] - want[s]) <= 0.01 * want[s] for s in sizes)


def test_an_empty_table_gives_an_empty_mix(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert mixed_documents(frame, alternating_weights(frame)).count() == 0


def test_every_document_is_in_the_report(spark, sf001):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    got = document_mix(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(sources)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    for source in set(sources.values()):
        mine = [r for r in got if sources[r.doc_id] == source]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) < 0.02 * mine[0].target
