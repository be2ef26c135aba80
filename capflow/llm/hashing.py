"""Hashes of the words and shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together.
CHUNK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return mixed(lower.astype(np.uint64) + np.uint64(1)), ~space


VALUE, IN_WORD = _byte_tables()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about CHUNK_BYTES: the place of the first, their bytes, and where each text starts (and the end).

    A null text is empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    _, ends, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, data[starts[at]:starts[to]], starts[at:to + 1] - starts[at]
        at = to


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first and the last byte of each word of a chunk.

    Words are runs of bytes other than ASCII white space within one text.
    """
    n, inside = len(data), IN_WORD[data]
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word between these places; A-Z count as a-z."""
    up, down = powers(len(data))
    sums = np.cumsum(VALUE[data] * up, dtype=np.uint64)
    before = np.where(begins > 0, sums[begins - 1], np.uint64(0)) if len(sums) else 0
    return mixed((sums[ends] - before) * down[begins])


def text_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a chunk, and the place of each text's first word (and the end)."""
    begins, ends = word_bounds(data, starts)
    return word_hashes(data, begins, ends), np.searchsorted(begins, starts)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words of each text, and the place of each text's first one (and the end).

    A text with fewer words has one shingle of all of them, one without words has none.
    """
    count = np.diff(firsts)
    found = np.zeros(len(words), np.uint64)
    for k in range(size):
        found[:len(words) - k] += words[k:] * np.uint64(2 * k * k + 6 * k + 3)
    # The last places of a text start no whole shingle; the first place of a short text stands for all of it.
    keep = np.ones(len(words), bool)
    for k in range(1, size):
        keep[(firsts[1:] - k)[count >= k]] = False
    for i in np.flatnonzero((count > 0) & (count < size)):
        part = words[firsts[i]:firsts[i + 1]]
        found[firsts[i]] = (part * np.arange(3, 3 + 2 * len(part), 2, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(len(part))
        keep[firsts[i]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mixed(found[keep]), kept[firsts]
