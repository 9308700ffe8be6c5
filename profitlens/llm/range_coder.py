"""Static range asymmetric numeral system over token ids, vectorised over interleaved states.

A segment holds whole documents: their ids and lengths, one frequency table, and
blocks of tokens. All blocks share the table. Each begins with a checkpoint, the
states from which its decoding starts, and a checksum, so any block can be
decoded alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Frequencies of a table add up to two to this power, so a segment may use as many different ids.
SCALE_BITS = 20
BLOCK_TOKENS, STATES = 1 << 18, 1 << 10
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sQQII")
_BLOCK = struct.Struct("<III")
_MAGIC = b"TKR1"


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and their frequencies, each at least 1, scaled to ``SCALE_BITS``."""
    symbols, counts = np.unique(tokens, return_counts=True)
    if len(symbols) >= 1 << SCALE_BITS:
        raise ValueError(f"more than {1 << SCALE_BITS} different token ids in one segment")
    room = (1 << SCALE_BITS) - len(symbols)
    scaled = 1 + counts * room // max(len(tokens), 1)
    if len(symbols):
        scaled[np.argmax(counts)] += (1 << SCALE_BITS) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def _encode_block(place: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> bytes:
    """``place`` gives each token's row in the table. Tokens go to the states in turn, last ones first."""
    states, words = np.full(STATES, _LOW), []
    bits, most = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    for step in range(-(-len(place) // STATES) - 1, -1, -1):
        at = place[step * STATES : (step + 1) * STATES]
        f, x = frequency[at], states[: len(at)]
        full = x >= f << most
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // f
        states[: len(at)] = (quotient << bits) + (x - quotient * f) + start[at]
    flow = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    body = states.tobytes() + flow.tobytes()
    return _BLOCK.pack(len(place), len(flow), zlib.crc32(body)) + body


def _decode_block(body: memoryview, count: int, symbol_of: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> np.ndarray:
    states = np.frombuffer(body[: 8 * STATES], np.uint64).copy()
    flow = np.frombuffer(body[8 * STATES :], np.uint32)
    place, used = np.empty(count, np.int64), 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for begin in range(0, count, STATES):
        x = states[: min(STATES, count - begin)]
        slot = x & mask
        at = symbol_of[slot]
        place[begin : begin + len(x)] = at
        x = frequency[at] * (x >> np.uint64(SCALE_BITS)) + slot - start[at]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << np.uint64(32)) | flow[used : used + len(low)]
        used += len(low)
        states[: len(x)] = x
    return place


def encode_segment(doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """Bytes of a segment. ``tokens`` holds those of all documents in a row."""
    symbols, frequencies = frequency_table(tokens)
    wide = frequencies.astype(np.uint64)
    start = np.cumsum(wide) - wide
    row = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, np.int64)
    row[symbols] = np.arange(len(symbols))
    place = row[tokens]
    blocks = [_encode_block(place[i : i + BLOCK_TOKENS], wide, start) for i in range(0, len(place), BLOCK_TOKENS)]
    index = doc_ids.astype(np.int64).tobytes() + lengths.astype(np.int64).tobytes()
    table = symbols.tobytes() + frequencies.tobytes()
    head = _HEAD.pack(_MAGIC, len(doc_ids), len(tokens), len(symbols), zlib.crc32(index + table))
    return b"".join([head, index, table, *blocks])


def decode_segment(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_ids, lengths, tokens`` of a segment; damaged content raises ``ValueError``."""
    magic, documents, count, size, check = _HEAD.unpack_from(content)
    view, at = memoryview(content), _HEAD.size
    end = at + 16 * documents + 8 * size
    if magic != _MAGIC or zlib.crc32(view[at:end]) != check:
        raise ValueError("damaged segment head")
    doc_ids, lengths = np.frombuffer(view[at : at + 16 * documents], np.int64).reshape(2, -1)
    symbols, frequencies = np.frombuffer(view[at + 16 * documents : end], np.uint32).reshape(2, -1)
    wide = frequencies.astype(np.uint64)
    start, symbol_of = np.cumsum(wide) - wide, np.repeat(np.arange(size), frequencies)
    tokens, filled, at = np.empty(count, np.uint32), 0, end
    while filled < count:
        held, flow, check = _BLOCK.unpack_from(view, at)
        body = view[at + _BLOCK.size : at + _BLOCK.size + 8 * STATES + 4 * flow]
        if zlib.crc32(body) != check:
            raise ValueError("damaged block")
        tokens[filled : filled + held] = symbols[_decode_block(body, held, symbol_of, wide, start)]
        filled, at = filled + held, at + _BLOCK.size + len(body)
    return doc_ids, lengths, tokens
