"""Periodic runs of words in each text: stretches in which a phrase repeats back to back.

The first phase of Baier's suffix sorter arranges the places of a text in
groups that share their longest Lyndon prefix. The length of that prefix at
each place is the Lyndon array. Every run holds such a prefix of exactly one
period under the order of the words or under its reverse, so extending all of
them as far as the period reaches gives all runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_WORDS = 12
#: Bytes of text whose results are handed on together.
OUTPUT_BYTES = 1 << 23
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place, for ranks 0, 1, 2, ... without gaps.

    Groups of places are taken from the highest down. A place follows the
    nearest one before it that lies in a lower group; that one's prefix grows by
    the prefixes that follow it, which moves it to a new group right above its
    old one.
    """
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks) + 1)]
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
    group = [0, *ranks]
    width = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    lower = [-1] * (n + 1)  # the place before in a lower group, once known; place 0 lies before the text
    lengths = [0] * (n + 1)
    current = len(members) - 1
    while current >= 0:
        size = width[current]
        followers: dict[int, int] = {}
        for place in members[current]:
            if group[place] == current:
                lengths[place] = size
                before = place - 1
                while lower[before] >= 0:
                    before = lower[before]
                lower[place] = before
                followers[before] = followers.get(before, 0) + 1
        followers.pop(0, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for place, count in followers.items():
            moved.setdefault((count, group[place]), []).append(place)
        for count, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[count, old])
            width.append(width[old] + count * size)
            for place in members[new]:
                group[place] = new
            over = above[old]
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        current = below[current]
    return lengths[1:]


class Extensions:
    """How far two places of a sequence agree, forwards and backwards, from names of all blocks of 1, 2, 4, ... words."""

    def __init__(self, codes: np.ndarray):
        self.n, self.names = len(codes), [codes]
        while 2 << len(self.names) - 1 <= self.n:
            last, half = self.names[-1], 1 << len(self.names) - 1
            pairs = last[:-half] * np.int64(self.n + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from a and b (a < b) on."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, inside = self.names[k], b + same + (1 << k) <= self.n
            at = np.where(inside, same, 0)
            last = len(names) - 1
            same += (inside & (names[np.minimum(a + at, last)] == names[np.minimum(b + at, last)])).astype(np.int64) << k
        return same

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words right before a and b (a < b)."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, from_a = self.names[k], a - same - (1 << k)
            inside = from_a >= 0
            from_a = np.where(inside, from_a, 0)
            same += (inside & (names[from_a] == names[np.minimum(from_a + b - a, len(names) - 1)])).astype(np.int64) << k
        return same


def runs_of(codes: np.ndarray, least: int) -> np.ndarray:
    """The runs (start, length, period) of a sequence of numbers that are as long as `least` and two periods."""
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    places = np.arange(len(ranks))
    roots = []
    for order in (ranks, ranks.max() - ranks):
        periods = np.array(lyndon_lengths(order.tolist()), np.int64)
        inside = places + periods < len(ranks)
        # A run has a root in its first period, so its first word comes again.
        again = inside & (ranks == ranks[np.where(inside, places + periods, 0)])
        roots.append(np.stack([places[again], periods[again]]))
    start, period = np.unique(np.concatenate(roots, axis=1), axis=1)
    reach = Extensions(ranks)
    back = reach.backwards(start, start + period)
    length = back + period + reach.forwards(start, start + period)
    long = length >= np.maximum(least, 2 * period)
    return np.unique(np.stack([start - back, length, period])[:, long], axis=1).T


def repeated_stretches(codes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The stretches (start, end) covered by windows of `size` words that occur twice or more."""
    n = len(codes) - size + 1
    if n < 2:
        return []
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return []
    repeated = np.zeros(n, np.int64)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = 1
    cover = np.zeros(len(codes) + 2, np.int64)
    cover[1:n + 1] += repeated
    cover[size + 1:] -= repeated
    edges = np.flatnonzero(np.diff((np.cumsum(cover) > 0).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def word_runs(words: list[bytes], least: int = MIN_WORDS) -> np.ndarray:
    """The runs (start, length, period) of a text's words, by start, then length and period.

    Each word of a run lies in a window of half the least length that occurs
    again one period on or before. Sorting is left to the stretches of such
    windows, which hold every run whole.
    """
    found = []
    if len(words) >= least:
        known: dict[bytes, int] = {}
        codes = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
        if len(known) < len(words):
            for start, end in repeated_stretches(codes, (least + 1) // 2):
                if end - start >= least:
                    found.append(runs_of(codes[start:end], least) + np.array([start, 0, 0]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that lie in no run beyond its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Find all periodic runs of words in every whole text.

    A run is a stretch of at least `least` words and two periods that no
    neighbouring word extends; its period is the smallest one. Returns a row for
    each input row: `doc_id`, `n_words`, `runs` (start, length and period in
    words, by start, then period) and `collapsed`, the text in UTF-8 with one
    space between words and each run cut to its first period.

    A null or empty text has no words and no runs. Repeated rows give equal
    rows, a null id stays null, and an empty table gives an empty one. Only one
    text is sorted at a time, so memory follows the longest text, not the table.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null(b"")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // OUTPUT_BYTES)) + 1
            for first, last in pairwise([0, *cuts.tolist(), len(texts)]):
                yield results(batch["doc_id"].slice(first, last - first), texts.slice(first, last - first))

    def results(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        counts, runs, collapsed = [], [], []
        for text in texts.to_pylist():
            words = text.split()  # at ASCII white space
            found = word_runs(words, least)
            if len(found):
                found = found[np.lexsort((found[:, 2], found[:, 0]))]
                words, n = collapse(words, found), len(words)
            else:
                n = len(words)
            counts.append(n)
            runs.append(found)
            collapsed.append(b" ".join(words))
        ends = np.cumsum([0, *map(len, runs)])
        flat = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(RUN_TYPE))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
             pa.array(collapsed, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("doc_id", "cast(text AS binary) AS text").mapInArrow(find, RESULT)
