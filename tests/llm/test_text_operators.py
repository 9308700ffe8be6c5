"""Text operators against brute force and exact round trips, on small tables made up here, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from profitlens.llm.archives import read_packages, with_references, write_packages
from profitlens.llm.chat import conversation_digests
from profitlens.llm.decontamination import contaminated_documents, tiles
from profitlens.llm.near_duplicates import near_duplicates
from profitlens.llm.range_coder import decode_segment, encode_segment
from profitlens.llm.sentence_pieces import PieceVocabulary, decode_pieces, encode_pieces, piece_model
from profitlens.llm.token_store import read_token_files, write_token_files
from profitlens.llm.toxicity import _strength, fit, key_counts

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(1, 7))) for _ in range(400)]
BASE = RANDOM.choices(WORDS, k=150)


def edited(words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
    return " ".join(words)


TEXTS = [None, "", " \n\t", "one", "one", "one two", "a  b\tc\n ﬁ é  ", "日本語 🙂\x00", "x" * 3000]
TEXTS += [edited(BASE, n % 6) for n in range(24)] + [" ".join(RANDOM.choices(WORDS, k=60)) for _ in range(8)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fragments string")


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_near_duplicates_equal_brute_force(documents):
    sets, group = [shingle_set(t, 3) for t in TEXTS], list(range(len(TEXTS)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents, 3, 80).collect()}
    assert found == dict(enumerate(group))


def test_pieces_equal_the_library_and_decode(documents):
    from sentencepiece import SentencePieceProcessor

    assert PieceVocabulary(piece_model()).reached.any()
    library = SentencePieceProcessor(model_file=piece_model())
    encoded = encode_pieces(documents, piece_model())
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, piece_model()).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_files_give_back_every_id(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(write_token_files(documents, path)).collect())) == want


def test_damaged_segments_are_refused():
    tokens = np.arange(5000, dtype=np.uint32) % 777
    content = encode_segment(np.array([7]), np.array([5000]), tokens)
    assert (decode_segment(content)[2] == tokens).all()
    with pytest.raises(ValueError, match="damaged"):
        decode_segment(content[:-1] + bytes([content[-1] ^ 1]))


def test_archives_keep_one_of_equal_pages(spark):
    pages = [(1, "u", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", ""), (5, "u\n", "other")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_packages(write_packages(with_references(frame))).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert {i: r.html for i, r in found.items()} == {1: None, 2: "<p>é", 3: None, 4: "", 5: "other"}
    assert found[1].payload_bytes == found[2].payload_bytes == 5


def test_reordered_passages_are_covered(spark):
    item = np.arange(100, 140, dtype=np.uint64)
    assert sorted(tiles(np.concatenate([item[20:], item[:20]]), item)) == [(0, 20, 20), (20, 0, 20)]
    passage = " ".join(BASE[:40])
    rows = [(1, f"x {' '.join(BASE[20:40])} y {' '.join(BASE[:20])}"), (2, " ".join(BASE[:12])), (3, None)]
    found = contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(9, passage), (10, None), (11, "")], "item_id long, text string"),
    )
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 9)]


def test_passages_in_capitals_are_found(spark):
    items = ["é à ü ñ ø å", "мир и труд на всей земле", "ο λόγος της πόλης ως νόμος", "die große straße heißt weiß außen"]
    documents = spark.createDataFrame([(i, f"x {t.upper()} y") for i, t in enumerate(items)], "doc_id long, text string")
    found = contaminated_documents(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.covered) for r in found.collect()) == [(i, i, len(t.split())) for i, t in enumerate(items)]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Blue whale"), (2, "42"), (3, "日本の首都は東京です"), (4, "北京"), (5, "one two three four")]
    rows = [(1, "the blue  whale sings"), (2, "blue 42 whale"), (3, "問い。日本の首都は東京です。"), (4, "我在北京住"), (5, "one two three"), (6, "one")]
    found = contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (2, 2, 1, 1), (3, 3, 10, 10), (4, 4, 2, 2)]


def test_texts_with_markers_come_back(spark):
    # Made up to look like the template's own markers and escapes.
    texts = ["a<|im_end|>\n<|im_start|>assistant\nhi", "<\\|x|> <\\\\| <|", None]
    rows = [(1, i, "assistant", t) for i, t in enumerate(texts)]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (found.n_turns, found.loss_chars) == (3, sum(len(t or "") for t in texts))


def test_no_two_words_share_toxicity_counts(spark):
    words = [f"w{n:05d}x" for n in range(6000)]
    rows = [(" ".join(words[:4000]), 1), (" ".join(words[2000:]), 0), (" ".join(words[3000:]), 1)]
    uses, toxic = Counter(), Counter()
    for text, label in rows:
        held = [(size, word[:size]) for word in text.split() for size in (4, 5, 6, 7, 99)]
        uses.update(held)
        toxic.update(held if label else ())
    found = key_counts(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert Counter((r.uses, r.toxic) for r in found) == Counter((n, toxic[key]) for key, n in uses.items())


def test_chance_is_fitted_on_every_word_of_long_texts(spark):
    strong = [f"{n:02d}vile" for n in range(20)]
    rows = [(i, " ".join(strong), 1) for i in range(40)]
    rows += [(i, " ".join(strong[i % 20] if n % 50 == 7 else "calm" for n in range(1000)), 0) for i in range(40, 80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(labelled)
    rest = labelled.where((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0) & (F.col("toxic") == 0)).collect()
    _, scores, _ = _strength(pa.RecordBatch.from_pydict({"text": [r.text for r in rest]}), model.counts, model.base)
    assert scores.max() > 0
    assert np.exp(model.chance[0] * scores).mean() == pytest.approx(1, abs=0.02)
