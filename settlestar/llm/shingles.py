"""Word shingles of whole texts as 64-bit hashes, computed on Arrow's UTF-8 buffers.

A word is a run of letters, digits and combining marks of any script, in lower case.
In scripts written without spaces, every character is a word. A shingle is five words in a row; a shorter
text that has words is one shingle. Word hashes are polynomials over the bytes,
or characters, taken from prefix sums, so the work for each is a few vector operations.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORDS = 5
SEGMENT = 1 << 20
"""Bytes hashed at once; a single word longer than this is cut."""

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Thai, Lao, Tibetan, Myanmar, Khmer, kana and bopomofo, Chinese characters, and half-width kana: first and last code points.
_UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x312F), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D)]
_REST = 0x20000
"""Characters from here on are rare Chinese ones."""


@cache
def _folded() -> np.ndarray:
    """For each code point up to ``_REST`` its lower-case form, or 0 where it separates words."""
    table = np.zeros(_REST + 1, np.uint32)
    for c in range(_REST):
        char = chr(c)
        if char.isalnum() or (c > 127 and unicodedata.category(char)[0] == "M"):
            table[c] = ord(char.lower()[0])
    table[_REST] = _REST
    return table


@cache
def _alone() -> np.ndarray:
    """Whether each code point up to ``_REST`` is a word by itself."""
    table = np.zeros(_REST + 1, bool)
    for a, b in _UNSPACED:
        table[a : b + 1] = True
    table[_REST] = True
    return table & (_folded() > 0)


def _characters(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters, which of them are words by themselves, and where texts begin among them."""
    if not data.size or data.max() < 128:
        return _folded()[data], np.zeros(len(data), bool), texts
    codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, _REST)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return _folded()[codes], _alone()[codes], before[texts]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up = np.full(SEGMENT + 1, _BASE, np.uint64)
    down = np.full(SEGMENT + 1, pow(_BASE, -1, _MODULUS), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hash_words(data: np.ndarray, texts: np.ndarray, letters: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the first word of each text, where texts begin at the given bytes.

    With ``letters``, only so many first characters of each word count."""
    up, down = _powers()
    c, alone, texts = _characters(data, texts)
    inside = c != 0
    # A word begins after a gap, at and after a character that is a word, and with each text.
    start = np.ones(len(c) + 1, bool)
    start[1:-1] = ~inside[:-1] | alone[:-1] | alone[1:]
    start[texts] = True
    end = np.flatnonzero(inside & (start[1:] | ~np.append(inside[1:], False))) + 1
    start = np.flatnonzero(start[:-1] & inside)
    first = np.searchsorted(start, texts)
    if letters:
        end = np.minimum(end, start + letters)
    sums = np.zeros(len(c) + 1, np.uint64)
    np.cumsum(c * up[: len(c)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), first


def _long_text(data: np.ndarray, letters: int | None) -> np.ndarray:
    """Word hashes of one text of more than a segment, cut between words."""
    found, at = [], 0
    while at < len(data):
        part = data[at : at + SEGMENT]
        if at + SEGMENT < len(data):
            # At a space or the like; in texts without any, before a character.
            gaps = np.flatnonzero((part < 128) & (_folded()[part] == 0))
            part = part[: gaps[-1] + 1 if gaps.size else np.flatnonzero((part & 0xC0) != 0x80)[-1]]
        found.append(_hash_words(part, np.zeros(1, np.int64), letters)[0])
        at += len(part)
    return np.concatenate(found)


def _segments(column: pa.Array, letters: int | None = None) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Word hashes of many short texts or one long text at a time, and where each text's begin."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SEGMENT, "right")) - 1)
        part, texts = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if len(part) > SEGMENT:
            words = _long_text(part, letters)
            yield words, [0, len(words)]
        else:
            words, first = _hash_words(part, texts, letters)
            yield words, first.tolist()
        i = j


def words(column: pa.Array, letters: int | None = None) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow string column, in order and with
    repeats, or those of the words' first ``letters`` characters; none for a null text."""
    for found, first in _segments(column, letters):
        for a, b in zip(first, first[1:]):
            yield found[a:b]


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for j in range(n):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[j : j + len(total)]
    return mix(total)


def shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each text of an Arrow string column, in order and with
    repeats; none for a null text."""
    for found, first in _segments(column):
        runs = _runs(found, WORDS)
        for a, b in zip(first, first[1:]):
            yield runs[a : b - WORDS + 1] if b - a >= WORDS else _runs(found[a:b], b - a) if b > a else runs[:0]
