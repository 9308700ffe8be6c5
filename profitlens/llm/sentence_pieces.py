"""SentencePiece encoding and decoding by suffix-array matching.

All different words of a batch are laid end to end. Their suffixes are sorted,
and each piece of the vocabulary finds all its occurrences by binary search. The
occurrences are edges between text positions. Taken in order of position, an edge
is relaxed when the merges that would join the piece before it with its own text
leave both pieces as they are. Exactly one chain of edges then covers a word:
what merging pair by pair gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.pieces import PieceCodes
from profitlens.llm.tables import read_table
from profitlens.llm.words import slices, utf8

_SPACE_MARK = "▁"
#: Texts that are decoded at once.
DECODED_ROWS = 256
_NEVER = np.int64(1 << 40)


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``begin``, one span after the other."""
    after = np.cumsum(size)
    return np.arange(after[-1] if len(after) else 0) + np.repeat(begin - after + size, size)


class PieceVocabulary:
    """A byte-pair vocabulary with byte fallback, read from a SentencePiece model file.

    The model must split at spaces and add one before a text, as such models do.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        names = {i: model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in plain}
        if any(" " in name.lstrip(" ") for name in names.values()):
            raise ValueError("pieces of this model go across spaces")
        self.size = n
        self.of_byte = np.zeros(256, np.int64)
        self.bytes_of = [b""] * n
        for i in range(n):
            if model.is_byte(i):
                self.of_byte[int(model.id_to_piece(i)[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            elif i in names:
                self.bytes_of[i] = names[i].encode()
        self.byte_text = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.byte_sizes = np.array([len(b) for b in self.bytes_of], np.int64)
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self._merges(names, {i: model.get_score(i) for i in plain})
        self._search_keys([i for i in plain if self.reached[i]])

    def _merges(self, names: dict[int, str], scores: dict[int, float]) -> None:
        """When each piece is made by merging, from which two, and which two pieces make another."""
        of_name = {name: i for i, name in names.items()}
        order = {i: k for k, i in enumerate(sorted(scores, key=lambda i: -scores[i]))}
        self.made = np.full(self.size, -1, np.int64)
        self.parts = np.zeros((self.size, 2), np.int64)
        self.reached = np.zeros(self.size, bool)
        joins: dict[int, int] = {}
        for i, name in names.items():
            for cut in range(1, len(name)):
                pair = of_name.get(name[:cut]), of_name.get(name[cut:])
                if None not in pair:
                    joins[pair[0] * self.size + pair[1]] = order[i]
            parts = [of_name.get(c) for c in name]
            while len(parts) > 1 and None not in parts:
                found = [(order[j], k) for k in range(len(parts) - 1) if (j := of_name.get(names[parts[k]] + names[parts[k + 1]])) is not None]
                if not found:
                    break
                k = min(found)[1]
                if len(parts) == 2:
                    self.made[i], self.parts[i] = order[i], parts
                parts[k : k + 2] = [of_name[names[parts[k]] + names[parts[k + 1]]]]
            self.reached[i] = parts == [i]
        self.join_codes = np.array(sorted(joins), np.int64)
        self.join_order = np.array([joins[c] for c in self.join_codes.tolist()], np.int64)

    def _search_keys(self, ids: list[int]) -> None:
        """Pieces as pairs of 8-byte keys, with the least and greatest text that begins with each."""
        self.ids = np.array(ids, np.int64)
        self.sizes = np.array([len(self.bytes_of[i]) for i in ids], np.int64)

        def keys(fill: bytes) -> np.ndarray:
            return np.frombuffer(b"".join(self.bytes_of[i][:16].ljust(16, fill) for i in ids), ">u8").reshape(-1, 2).astype(np.uint64)

        self.least, self.greatest = keys(b"\x00"), keys(b"\xff")

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of both pieces gives the two again, pair by pair.

        Goes back through the merges that made them, latest first. At each point the
        two pieces at the seam would have merged, had their joint piece come before
        either was used up; of equal merges the left one comes first.
        """
        apart = np.ones(len(left), bool)
        active, a, b = np.arange(len(left)), left, right
        until_a, until_b = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(active):
            code = a * self.size + b
            at = np.minimum(np.searchsorted(self.join_codes, code), len(self.join_codes) - 1)
            joined = np.where(self.join_codes[at] == code, self.join_order[at], _NEVER)
            merges = (joined < until_a) & (joined <= until_b)
            apart[active[merges]] = False
            made_a, made_b = self.made[a], self.made[b]
            keep = ~merges & (np.maximum(made_a, made_b) >= 0)
            undo_a = made_a > made_b
            until_a, until_b = np.where(undo_a, made_a, until_a)[keep], np.where(undo_a, until_b, made_b)[keep]
            a, b = np.where(undo_a, self.parts[a, 1], a)[keep], np.where(undo_a, b, self.parts[b, 0])[keep]
            active = active[keep]
        return apart

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, size and piece of every occurrence in ``text``."""
        padded = np.concatenate([text, np.zeros(16, np.uint8)])
        first = np.zeros(len(text) + 8, np.uint64)
        for j in range(8):
            first = (first << np.uint64(8)) | padded[j : j + len(first)]
        begins = np.flatnonzero(text & 0xC0 != 0x80)
        key, rest = first[begins], first[begins + 8]
        suffixes = np.lexsort((rest, key))
        key, rest = key[suffixes], rest[suffixes]
        low = np.searchsorted(key, self.least[:, 0])
        high = np.searchsorted(key, self.greatest[:, 0], "right")
        for k in np.flatnonzero((self.sizes > 8) & (low < high)).tolist():
            within = rest[low[k] : high[k]]
            high[k] = low[k] + np.searchsorted(within, self.greatest[k, 1], "right")
            low[k] += np.searchsorted(within, self.least[k, 1])
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        begin, size = begins[suffixes[_spans(low, count)]], self.sizes[piece]
        right = np.ones(len(begin), bool)
        for e in np.flatnonzero(size > 16).tolist():
            right[e] = text[begin[e] : begin[e] + size[e]].tobytes() == self.bytes_of[self.ids[piece[e]]]
        return begin[right], size[right], self.ids[piece[right]]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        words = [w.replace(_SPACE_MARK.encode(), b" ") for w in words]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(words)), lengths)
        begin, size, piece = self._edges(text)
        inside = begin + size <= (starts + lengths)[owner[begin]]
        begin, size, piece = begin[inside], size[inside], piece[inside]

        # A character that no piece names is an edge of its own, which nothing merges with.
        heads = np.flatnonzero(text & 0xC0 != 0x80)
        width = np.diff(np.append(heads, len(text)))
        named = np.zeros(len(text), bool)
        named[begin[size == width[np.searchsorted(heads, begin)]]] = True
        other = ~named[heads]
        begin, size = np.append(begin, heads[other]), np.append(size, width[other])
        piece = np.append(piece, np.full(other.sum(), -1))

        node = begin + owner[begin]  # every word has one position more than bytes
        end = node + size
        offset = begin + size - starts[owner[begin]]
        order = np.argsort(offset, kind="stable")
        node, end, piece, offset = node[order], end[order], piece[order], offset[order]
        last = np.full(len(text) + len(words), -3, np.int64)  # the piece that ends at each position; -3: none
        come_from = np.zeros(len(last), np.int64)
        last[starts + np.arange(len(words))] = -2
        bounds = np.flatnonzero(np.diff(offset)) + 1
        for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(offset)], strict=True):
            before, now = last[node[a:b]], piece[a:b]
            fits = before != -3
            test = np.flatnonzero((before >= 0) & (now >= 0))
            fits[test] = self.stay_apart(before[test], now[test])
            to = end[a:b][fits]
            last[to], come_from[to] = now[fits], node[a:b][fits]
        return self._chains(text, starts, lengths, last, come_from)

    def _chains(self, text, starts, lengths, last, come_from) -> list[list[int]]:
        """Follow each word's edges back from its end."""
        ids: list[list[int]] = [[] for _ in starts]
        words = np.arange(len(starts))
        at = starts + words + lengths
        while len(words):
            inner = last[at] != -2
            words, at = words[inner], at[inner]
            previous = come_from[at]
            for word, piece, begin, end in zip(words.tolist(), last[at].tolist(), previous.tolist(), at.tolist(), strict=True):
                if piece >= 0:
                    ids[word].append(piece)
                else:
                    ids[word].extend(self.of_byte[text[begin - word : end - word]][::-1].tolist())
            at = previous
        return [found[::-1] for found in ids]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts of ids ``first[i]`` to ``first[i + 1]``, without the space that encoding put before each."""
        size = self.byte_sizes[ids]
        text = self.byte_text[_spans(self.byte_starts[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[first].tolist()
        return [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _before_spaces(data: np.ndarray) -> np.ndarray:
    """Spaces after a plain character, where no piece goes across."""
    return np.flatnonzero((data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] < 0x80)) + 1


_loaded: dict[str, tuple[PieceVocabulary, PieceCodes]] = {}


def _load(path: str) -> tuple[PieceVocabulary, PieceCodes]:
    if path not in _loaded:
        vocabulary = PieceVocabulary(path)
        _loaded[path] = vocabulary, PieceCodes(_before_spaces, vocabulary.encode)
    return _loaded[path]


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every document ``(doc_id, text)``; a null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _load(model)[1]
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            filled = np.diff(offsets) > 0
            spaced = np.insert(data, offsets[:-1][filled], 0x20)
            ids, first = codes.encode(spaced, offsets + np.concatenate([[0], np.cumsum(filled)]))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``; null or no ids give an empty text, a broken character the sign for one."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(model)[0]
        for batch in batches:
            for begin in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(begin, DECODED_ROWS)
                lists = pc.fill_null(part.column("ids"), [])
                ids = lists.flatten().to_numpy()
                first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                texts = pa.array(vocabulary.decode(ids, first), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and the text that they give when decoded."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), piece_model())
    return decode_pieces(encoded, piece_model()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")
