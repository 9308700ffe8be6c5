"""Which documents the stages of the pipeline keep, on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, distinct_documents, good_documents, harmless_documents, untainted_documents

DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("aeioudnrst", k=DRAW.randint(2, 8))) for _ in range(500)]


def prose(n: int) -> list[str]:
    return DRAW.choices(WORDS, k=n)


ITEM, TEXT = prose(40), prose(120)
DOCUMENTS = {
    1: " ".join(TEXT),
    2: " ".join(TEXT),
    3: " ".join([*TEXT[:-2], "another", "end"]),
    4: " ".join(prose(120)),
    5: " ".join([*prose(50), *ITEM[20:], *prose(5), *ITEM[:20]]).upper(),
    6: " ".join([*prose(50), *ITEM[:10]]),
    7: None,
    8: "",
    9: None,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(ITEM)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, text, "x", None) for i, text in DOCUMENTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, item_id string, component_id long"), folder


@pytest.mark.parametrize("stage, dropped", [(untainted_documents, {5}), (distinct_documents, {2, 3})])
def test_only_the_documents_meant_are_dropped(spark, corpus, stage, dropped):
    documents, folder = corpus
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in DOCUMENTS.items() if i not in dropped}


def labelled_folder(spark, folder: str, kind: str, labels: dict[int, int]) -> str:
    """``folder`` with a labels table whose column ``kind`` holds the labels; the other says nothing."""
    columns = {"quality": "cast(null as int)", "toxic": "cast(null as int)"} | {kind: "label"}
    frame = spark.createDataFrame(list(labels.items()), "doc_id long, label int")
    frame.selectExpr("doc_id", *[f"{value} as {name}" for name, value in columns.items()]).write.parquet(f"{folder}/labels.parquet")
    return folder


def kept_ids(spark, stage, texts: list[str | None], folder: str) -> set[int]:
    documents = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, predicted string, score double")
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    found = [r.doc_id for r in kept.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_documents_of_bad_quality_go(spark, tmp_path):
    """Made-up prose is good; made-up lines of signs and stuck-together words are bad."""
    bad = {i for i in range(1200) if i % 10 == 3}
    texts = [
        " ".join(DRAW.choice(["#$%", "|||", "<<>>", "x" * 30]) + w for w in prose(90)) if i in bad else " ".join(prose(DRAW.randint(60, 200)))
        for i in range(1200)
    ]
    folder = labelled_folder(spark, str(tmp_path), "quality", {i: int(i not in bad) for i in range(0, 1200, 2)})
    kept = kept_ids(spark, good_documents, texts, folder)
    assert not kept & bad
    assert len(kept) >= 0.98 * (1200 - len(bad))


def test_documents_with_toxic_passages_go(spark, tmp_path):
    """A made-up passage of words that only toxic texts use stands within otherwise calm prose."""
    vile = ["vile" + "".join(DRAW.choices("xyzw", k=2)) for _ in range(12)]
    toxic = {i for i in range(1000) if i % 9 == 4}
    texts = [" ".join([*prose(80), *(DRAW.choices(vile, k=10) if i in toxic else []), *prose(60)]) for i in range(1000)]
    folder = labelled_folder(spark, str(tmp_path), "toxic", {i: int(i in toxic) for i in range(0, 1000, 2)})
    kept = kept_ids(spark, harmless_documents, [*texts, None, ""], folder)
    assert len(kept & toxic) <= 0.02 * len(toxic)
    assert len(kept - toxic) >= 0.99 * (1002 - len(toxic)) and {1000, 1001} <= kept


def test_stages_take_an_empty_table(spark, corpus, tmp_path):
    documents, folder = corpus
    labelled_folder(spark, str(tmp_path), "quality", {1: 1, 4: 0})
    for name, stage in STAGES:
        source = str(tmp_path) if name in ("quality", "toxicity") else folder
        assert stage(spark, documents.limit(0), source).count() == 0, name
