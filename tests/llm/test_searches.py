"""Searches over token files, texts and labelled documents against plain versions of them, on texts made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.llm import token_counts
from profitlens.llm.archives import read_packages, with_references, write_packages
from profitlens.llm.decontamination import contaminated_documents, tiles
from profitlens.llm.files import arrow_path, new_file, read_in_turn
from profitlens.llm.token_counts import document_lengths, write_flat_files
from profitlens.llm.toxicity import toxic_passages

END = 50256


def plain_tiles(text: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Mark the longest common run without a marked word, until none of ``least`` words is left."""
    free_text, free_item, found = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and free_text[a + n] and free_item[b + n]:
                    n += 1
                best = min(best, (-n, a, b))
        n, a, b = -best[0], *best[1:]
        if n < least:
            return found
        free_text[a : a + n] = free_item[b : b + n] = [False] * n
        found.append((a, b, n))


def test_tiles_equal_plain_tiling():
    chance = random.Random(11)
    for _ in range(400):
        item = chance.choices(range(chance.choice([2, 4, 9])), k=chance.randint(1, 24))
        text = []
        while len(text) < 30:
            start = chance.randrange(len(item))
            text += item[start : start + chance.randint(1, 14)] + chance.choices(range(9), k=chance.randint(0, 2))
        assert tiles(np.array(text, np.uint64), np.array(item, np.uint64), 3) == plain_tiles(text, item, 3)


def test_lengths_of_documents_across_blocks(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "one", "one", "x " * 300, "<|endoftext|> is plain text here", "é 日本", *[f"word {i} " * (i % 9) for i in range(60)]]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    monkeypatch.setattr(token_counts, "BLOCK", 64)
    files = write_flat_files(documents, path, END)
    names = files.select("path", F.posexplode("doc_ids").alias("position", "doc_id"))
    found = document_lengths(files, END).join(names, ["path", "position"]).collect()
    plain = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts) if i != 5}
    assert len(found) == len(texts)
    assert {r.doc_id: r.n_tokens for r in found if r.doc_id != 5} == plain
    assert document_lengths(files.unionAll(files), END).count() == len(texts)


def test_no_documents_give_no_files(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    files = write_flat_files(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END)
    assert document_lengths(files, END).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_packages(write_packages(with_references(pages))).count() == 0


def test_file_ranges_are_spread_over_tasks(spark):
    rows = [(f"/files/{i}", i) for i in range(64)]
    work = token_counts.spread(spark.createDataFrame(rows, "path string, begin long").coalesce(1), "path", "begin")
    assert work.select(F.spark_partition_id().alias("task")).distinct().count() > 20


def test_neighbouring_ranges_are_read_in_turn(tmp_path, monkeypatch):
    monkeypatch.setattr("profitlens.llm.files.READ_BYTES", 10)
    path, stream = new_file(str(tmp_path), "x")
    stream.write(bytes(range(60)))
    stream.close()
    assert list(read_in_turn(path, 2, [3, 0, 7, 25, 1])) == [bytes(range(a, b)) for a, b in ((2, 5), (5, 5), (5, 12), (12, 37), (37, 38))]


def test_stores_are_named_as_arrow_knows_them():
    assert arrow_path("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert arrow_path("/mnt/a:b") == "/mnt/a:b"
    assert arrow_path("hdfs://host:8020/x") == "hdfs://host:8020/x"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        arrow_path("wasbs://box@account/x")


def test_items_and_documents_without_text_share_nothing(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f")], "item_id long, text string")
    assert [tuple(r) for r in contaminated_documents(documents, items).collect()] == [(None, None, 6, 6)]
    assert contaminated_documents(documents, items.limit(0)).count() == 0


def test_compounds_of_a_rare_stem_are_toxic_in_numbers(spark):
    """Toxic texts use six compounds of a stem; a harmless one may hold a single one."""
    chance, calm = random.Random(3), ["".join(random.Random(n).choices("abcdefgh", k=5)) for n in range(300)]

    def text(uses: int) -> str:
        words = chance.choices(calm, k=200)
        for at in chance.sample(range(200), uses):
            words[at] = "vilestem" + "".join(chance.choices("abcdefgh", k=3))
        return " ".join(words)

    rows = [(i, text(6 if i % 8 == 0 else i % 11 == 0), int(i % 8 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = frame.where("doc_id < 600").select("doc_id", "toxic")
    documents = frame.select("doc_id", "text").unionAll(spark.createDataFrame([(900, None), (901, ""), (901, "")], "doc_id long, text string"))
    scores = toxic_passages(documents, learned).where("doc_id >= 600").collect()
    assert len(scores) == 203
    flagged = {r.doc_id for r in scores if r.score >= 0.3}
    toxic = {i for i in range(600, 800) if i % 8 == 0}
    assert len(flagged & toxic) >= 0.9 * len(toxic)
    assert len(flagged - toxic) <= 2
    assert {r.score for r in toxic_passages(documents, learned.limit(0)).collect()} == {0.0}
