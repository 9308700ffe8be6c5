"""Rule statistics of whole texts: sizes, symbols, repeated lines and words, letter case and punctuation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitlens.llm.words import find_words, hashed_spans, mixed, positions, shingles, slices, utf8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_marks",
    "n_closed_words",
    "n_equal_neighbours",
    "n_different_words",
)
#: What the models look at: each count's share of the words or characters of its text, and the mean word length.
SHARES = (
    "symbols",
    "repeat_words",
    "dup_lines",
    "upper",
    "marks",
    "closed_words",
    "equal_neighbours",
    "different_words",
    "word_length",
)


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS, _CLOSING = _flags("#*$%&|<>"), _flags("!?;:_=+~^@/\\"), _flags(".,;:!?")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys in text order: which are equal to an earlier one of the same owner, and which to any other."""
    own = mixed(keys + mixed(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a string column; a null counts as an empty text."""
    data, offsets = utf8(column)
    words = find_words(data, offsets)
    n = len(column)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    owner = np.repeat(np.arange(n), np.diff(words.first))
    grams, gram_first = shingles(words, 3)
    gram_owner = np.repeat(np.arange(n), np.diff(gram_first))
    position = np.arange(len(grams)) - gram_first[gram_owner] + words.first[gram_owner]
    repeated = position[_repeats(grams, gram_owner)[1]]
    cover = np.bincount(repeated, minlength=len(owner) + 3) - np.bincount(repeated + 3, minlength=len(owner) + 3)

    line_starts = positions(len(data), offsets, np.flatnonzero(data == 10) + 1)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((data[line_ends - 1] == 10) if len(data) else 0)
    filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    dup_lines = _repeats(hashed_spans(data, line_starts, line_ends), line_owner)[0]

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    neighbours = np.zeros(len(owner), bool)
    neighbours[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[dup_lines], minlength=n),
        "n_repeat_words": per_text(np.cumsum(cover)[: len(owner)] > 0, words.first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_upper": per_text(_UPPER[data], offsets),
        "n_marks": per_text(_MARKS[data], offsets),
        "n_closed_words": per_text(_CLOSING[data[words.ends - 1]], words.first),
        "n_equal_neighbours": per_text(neighbours, words.first),
        "n_different_words": per_text(~_repeats(words.hashes, owner)[0], words.first),
    }


def document_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document ``(doc_id, text)``; memory is bounded by the longest text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(batch.column("text"))
            columns = [batch.column("doc_id").cast(pa.int64()), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def shares(counts) -> np.ndarray:
    """One row of ``SHARES`` per text, from a mapping or frame of ``COUNTS``."""
    c = {name: np.asarray(counts[name], float) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack(
        [
            np.minimum(c["n_symbols"] / words, 4),
            c["n_repeat_words"] / words,
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_upper"] / chars,
            np.minimum(c["n_marks"] / words, 4),
            c["n_closed_words"] / words,
            c["n_equal_neighbours"] / words,
            c["n_different_words"] / words ** 0.9,
            np.minimum(c["word_chars"] / words, 40),
        ]
    )
