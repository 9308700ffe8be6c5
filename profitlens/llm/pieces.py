"""Token ids of many texts, where each different piece of text is encoded once and then looked up.

A tokenizer that treats the words of a text apart gives a piece the same ids
wherever it stands. Texts are cut into such pieces as byte spans; a piece is
known by its fingerprint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from profitlens.llm.words import hashed_spans, positions

#: Pieces that one Python worker remembers; beyond them it starts anew.
REMEMBERED = 2_000_000


class PieceCodes:
    """Encodes texts piece by piece.

    ``cuts`` gives, for the bytes of many texts, where pieces begin besides the
    texts' own beginnings. ``encode`` gives the ids of each of a list of pieces.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[bytes]], list[list[int]]]):
        self._cuts, self._encode = cuts, encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # ascending
        self._where = np.zeros((0, 2), np.int64)  # begin in the ids, and size
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids = self._encode(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for piece in ids for i in piece), np.uint32, int(sizes.sum()))
        if self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(len(self._ids) + len(flat), np.uint32)])
        self._ids[self._used : self._used + len(flat)] = flat
        where = np.column_stack([self._used + np.cumsum(sizes) - sizes, sizes])
        self._used += len(flat)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._where = np.insert(self._where, at, where, axis=0)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each begin."""
        if len(self._hashes) > REMEMBERED:
            self._forget()
        starts = positions(len(data), self._cuts(data), offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, sample, piece = np.unique(hashed_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b] for a, b in spans])
        begin, size = self._where[np.searchsorted(self._hashes, hashes)][piece].T if len(piece) else np.zeros((2, 0), np.int64)
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.arange(after[-1]) + np.repeat(begin - after[:-1], size)]
        return ids, after[np.searchsorted(starts, offsets)]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that begin a character which is surely no white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False


_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,;:!?")] = True


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Where byte-level tokenizers always split: at single spaces and line feeds between visible characters, and before stops."""
    lone = ~_SPACE[data[:-2]] & _VISIBLE[data[2:]]
    line = np.flatnonzero(lone & (data[1:-1] == 0x0A)) + 1
    stop = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
    return np.concatenate([np.flatnonzero(lone & (data[1:-1] == 0x20)) + 1, line, line + 1, stop])


_codes: dict[tuple[str, bool], PieceCodes] = {}


def byte_level_codes(path: str, special: bool) -> PieceCodes:
    """Codes of the byte-level tokenizer in a ``tokenizers`` file, kept while the Python worker lives.

    With ``special`` the names of special tokens in a text stand for those tokens, else they are plain text.
    """
    if (path, special) not in _codes:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not special

        def encode(pieces: list[bytes]) -> list[list[int]]:
            found = tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
            return [e.ids for e in found]

        _codes[path, special] = PieceCodes(byte_level_cuts, encode)
    return _codes[path, special]
