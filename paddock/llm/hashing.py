"""Vectorised hashing of the words and character n-grams of many texts at once.

A text is lower-cased and read as UTF-8 bytes. Every byte gets a random 64-bit value, and a run of
bytes is hashed as a polynomial in those values, so the hash of any run is a difference of two
prefix sums. Hashes depend only on the content of a run, never on its place, its text or the
machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_CHARS = 1 << 17  # the arrays for a block take some 100 bytes a character
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray | int, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = np.asarray(values, dtype=np.uint64) + np.uint64((seed * 0xD1342543DE82EF95 + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(values: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((values >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


BYTE_VALUES = mix(np.arange(256))
#: ASCII letters and digits, and all bytes of other scripts' characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LETTER_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; grows with the longest block seen."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = 1 << max(16, size - 1).bit_length() if size > 1 << 16 else 1 << 16
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def blocks(texts: list[str], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts with about ``chars`` characters each, with their first index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= chars:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


class TextBytes:
    """The lower-cased bytes of several texts in one array, each followed by a line break."""

    def __init__(self, texts: list[str], keep: np.ndarray = WORD_BYTES):
        parts = [text.lower().encode() for text in texts]
        self.data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
        self.ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
        self.kept = keep[self.data]
        size = len(self.data)
        values = np.where(self.kept, BYTE_VALUES[self.data], BYTE_VALUES[32])
        self.prefix = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, size)[:size], out=self.prefix[1:])
        self.inverse = _power_table(_INVERSE, size + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte runs [start, end)."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word (one more at the end).

    A word is a run of letters and digits; characters outside ASCII count as letters.
    """
    if not texts:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    block = TextBytes(texts)
    edges = np.flatnonzero(np.diff(block.kept.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.searchsorted(starts, block.ends)])
    return block.runs(starts, ends), offsets


def ngram_hashes(texts: list[str], sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: hashes of all runs of that many bytes that hold a letter, and the text of each run."""
    block = TextBytes(texts, LETTER_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(block.ends, prepend=0))
    letters = np.concatenate([[0], np.cumsum(block.kept)])
    for size in sizes:
        starts = np.arange(max(0, len(block.data) - size + 1))
        starts = starts[(letters[starts + size] > letters[starts]) & (owner[starts] == owner[starts + size - 1])]
        yield block.runs(starts, starts + size), owner[starts]
