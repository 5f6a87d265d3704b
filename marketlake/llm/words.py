"""Fast 64-bit hashes of a text's words, computed for all words at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

ASCII_SPACE = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20
NEXT_SPACE = re.compile(rb"[ \t-\r]")

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(ASCII_SPACE)] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    table = _powers[kind]
    if len(table) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        while len(table) < size:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[kind] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut long texts at white space, so that memory stays bounded."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = NEXT_SPACE.search(data, start + PIECE_BYTES)
        if cut is None:
            break
        yield data[start:cut.start()]
        start = cut.start()
    yield data[start:]


def _hash_piece(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Polynomial hash of every word from one running sum over the bytes.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (raw.astype(np.uint64) + np.uint64(1)) * _power_table("up", len(raw))[:len(raw)])])
    words = (sums[ends] - sums[starts]) * _power_table("down", len(raw))[starts]
    return mix(words + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of ``text`` in order: A-Z lower-cased, cut at ASCII white space."""
    data = text.encode("utf-8", "surrogatepass").lower()
    if len(data) <= PIECE_BYTES:
        return _hash_piece(data)
    return np.concatenate([_hash_piece(piece) for piece in _pieces(data)])


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(3) + words[i:len(words) - size + 1 + i])
    return np.unique(runs)
