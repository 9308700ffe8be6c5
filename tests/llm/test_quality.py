"""Text statistics against plain Python, and verdicts and scores on made-up texts whose quality is known."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from profitlens.llm.quality_model import Cells, class_prior, fit, quality_scores
from profitlens.llm.quality_rules import grow_forest, oddness, quality_verdicts

SCHEMA = "doc_id long, text string, n_words string"


def plain_counts(text: str | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and whether the base rules reject."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def made_up_texts() -> tuple[list[tuple], dict[int, int]]:
    """Made-up documents and their quality: prose is good; symbols, long words and shouting are bad."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioudnrst", k=draw.randint(2, 9))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + ("." if draw.random() < 0.1 else "") + ("\n" if draw.random() < 0.05 else "") for _ in range(n))

    good = [prose(draw.randint(60, 200)) for _ in range(1500)]
    bad = [" ".join(draw.choice(["#$%", "|||", "<<>>", "x" * 30]) + draw.choice(words) for _ in range(90)) for _ in range(60)]
    odd = [None, "", " \n\t ", "one", "a b c " * 40, "line one\nline one\n\nline one", "é ü $", prose(5000)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad + odd)]
    return rows + rows[:3], {i: int(i < len(good)) for i in range(len(good) + len(bad))}


@pytest.fixture(scope="module")
def documents(spark):
    rows, labels = made_up_texts()
    return rows, spark.createDataFrame(rows, SCHEMA), labels


def test_counts_and_verdicts(spark, documents):
    rows, frame, labels = documents
    found = quality_verdicts(frame, spark.createDataFrame(list(labels.items()), "doc_id long, quality int")).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in found) == Counter((i, *plain_counts(t)) for i, t, _ in rows)
    kept = {r.doc_id: r.kept for r in found}
    assert not any(r.kept and r.base_failed for r in found)
    good, bad = ([kept[i] for i, q in labels.items() if q == want] for want in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.05


def test_without_labels_only_the_base_rules_reject(spark, documents):
    _, frame, _ = documents
    found = quality_verdicts(frame, spark.createDataFrame([], "doc_id long, quality int"))
    assert found.where("kept = base_failed").count() == 0


def test_lone_values_are_odd():
    rows = np.random.default_rng(0).normal(size=(2000, 3))
    scores = oddness(grow_forest(rows), np.vstack([rows, [[9, 9, 9]]]))
    assert scores[-1] > scores[:-1].max()


def test_scores_tell_good_from_bad(spark, documents):
    rows, frame, labels = documents
    trusted = spark.createDataFrame([(i,) for i, q in labels.items() if q and i % 2], "doc_id long")
    scores = quality_scores(frame, trusted).collect()
    assert Counter(r.doc_id for r in scores) == Counter(i for i, _, _ in rows) and all(0 <= r.score <= 1 for r in scores)
    score = {r.doc_id: r.score for r in scores}
    held_out = [i for i, q in labels.items() if q and not i % 2]
    assert np.mean([score[i] >= 0.3 for i in held_out]) > 0.97
    assert max(score[i] for i, q in labels.items() if not q) < 0.3


def test_nothing_to_learn_from(spark, documents):
    _, frame, _ = documents
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.score for r in quality_scores(frame, nobody).collect()} == {0.5}
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_scores(empty, nobody).count() == 0
    assert quality_verdicts(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_the_share_of_good_documents_is_found():
    draw = np.random.default_rng(2)
    good, bad = draw.normal(2, 1, (4000, 1)), draw.normal(-2, 1, (4000, 1))
    mixed = np.vstack([good[:3000], bad[:1000]])
    histograms = [np.histogram(x, 400, (-8, 8))[0] for x in (good, mixed)]
    prior = class_prior(*histograms)
    assert abs(prior - 0.75) < 0.05
    cells = [Cells(np.column_stack([x, np.ones(len(x))]), np.full(len(x), 1 / len(x))) for x in (good, mixed)]
    weights = fit(*cells, prior)
    assert ((good @ weights[:1] + weights[1]) > 0).mean() > 0.95 and ((bad @ weights[:1] + weights[1]) < 0).mean() > 0.95
