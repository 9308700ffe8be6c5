"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from profitlens.llm.near_duplicates import linked_pairs, near_duplicates


def made_up_texts() -> dict[int, str | None]:
    """Made-up texts: a large group of near copies, some only alike through others, exact copies, and short or missing texts."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]

    def edited(text: list[str], edits: int) -> list[str]:
        text = list(text)
        for _ in range(edits):
            text[draw.randrange(len(text))] = draw.choice(words)
        return text

    base = [draw.choice(words) for _ in range(160)]
    texts = [edited(base, draw.randrange(7)) for _ in range(150)]  # around both limits
    chain = [draw.choice(words) for _ in range(120)]
    for _ in range(12):
        chain = edited(chain, 2)
        texts.append(chain)
    texts += [[draw.choice(words) for _ in range(draw.randrange(3, 60))] for _ in range(60)]
    texts += texts[:5] + texts[-5:]
    found: dict[int, str | None] = {i: " ".join(t) for i, t in enumerate(texts)}
    odd = [None, "", " \t", "one", "ONE", "one two", "One  two\n", "é", "É", "a b c d e", "a b c d e " * 3]
    return found | {1000 + i: t for i, t in enumerate(odd)}


def compared(texts: dict[int, str | None], width: int, percent: int) -> set[tuple[int, int, int]]:
    """``doc_id, n_shingles, component_id`` by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0d]+", lowered)
        sets[i] = {tuple(found[j : j + width]) for j in range(max(1, len(found) - width + 1))} if found else set()
    label = {i: i for i in texts}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {(i, len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 90)])
def test_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    got = {tuple(r) for r in near_duplicates(frame, width, percent).collect()}
    want = compared(texts, width, percent)
    sizes = [sum(r[2] == c for r in want) for c in {r[2] for r in want}]
    assert max(sizes) > 20 and sizes.count(1) > 20
    assert got == want


def test_no_documents_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_with_a_repeated_id_or_without_one(spark):
    texts = made_up_texts()
    want = {r[0]: r for r in compared(texts, 5, 80)}
    rows = [*texts.items(), (0, texts[0]), (1001, texts[1001]), (None, texts[3]), (None, "a text of its own, without an id"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    odd = [want[0], want[1001], (None, *want[3][1:]), (None, 4, None), (None, 0, None)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [*want.values(), *odd]))


def test_only_sets_of_documents_in_a_pair_are_shuffled(spark):
    sets = [(i, fragment, list(range(40 * fragment + i % 2, 40 * fragment + 40))) for i in range(2000) for fragment in range(2)]
    fragments = spark.createDataFrame(sets, "doc_id long, fragment int, grams array<long>")
    pairs = spark.createDataFrame([(1, 3, 78, 78), (2, 5, 80, 78)], "a long, b long, size_a long, size_b long")
    links = linked_pairs(pairs, fragments, 98)
    assert [tuple(r) for r in links.collect()] == [(1, 3)]
    # the sets of both ends are filtered by id before they are shuffled
    assert links._jdf.queryExecution().executedPlan().toString().count("LeftSemi") >= 2
