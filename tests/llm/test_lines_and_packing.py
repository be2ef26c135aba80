"""Line deduplication and packing against plain Python."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from capflow.llm import linededup, packing
from tests.llm.rows import SCHEMA, corpus

SPACES = " \t\n\x0b\x0c\r"


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def brute_dedup(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    order = lambda i: (i is not None, i)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)], key=order)]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(found)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("batches", [1, 7])
def test_shared_lines_stay_in_the_newest_document(spark, seed, batches):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = linededup.dedup_lines(docs, batches=batches).collect()
    assert Counter((r.doc_id, r.text, *r.line_counts) for r in found) == brute_dedup([r[:2] for r in rows])
    assert all(r.n_chars == len(r.text) and r.line == "x" for r in found if r.doc_id is not None)


def test_runs_are_merged_by_level(spark):
    runs = linededup.LineRuns(spark, min_documents=2, fan_out=2)
    for doc in range(9, 0, -1):
        runs.add(spark.createDataFrame([(doc, "often"), (doc, f"once{doc}")], "doc_id long, line string"))
    assert [len(level) for level in runs.levels] == [1, 0, 0, 1]
    assert [(r.line, r.n_docs, r.keeper) for r in runs.settled().collect()] == [("often", 2, 9)]


@pytest.mark.parametrize("seed", [1, 2])
def test_packing_round_trip(spark, tokenizer, seed):
    rows = [(r[0], r[1]) for r in corpus(seed)]
    # Made up: special tokens, contractions, a control character and marks that combine.
    rows += [(900, "<|endoftext|> it's we'll\x1cx ΟΔΟΣ ΟΔΟΣ. é ́a  A B C"), (901, "of " * 2047), (902, "of " * 2048)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    wanted = []
    for i, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        wanted += [(i, k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                   for k, at in enumerate(range(0, len(ids), 2048))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == Counter(wanted)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        ends = [0, *(offset + length for offset, length in pieces)]
        assert [offset for offset, _ in pieces] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(w[3] for w in wanted) // 2048) + 1


def test_best_fit_takes_the_fullest_bin():
    assert best_sizes([6, 5, 4, 3, 2], 10) == [[6, 4], [5, 3, 2]]
    assert best_sizes([10, 1], 10) == [[10], [1]]


def best_sizes(sizes, room):
    return [[sizes[i] for i in b] for b in packing.best_fit(sizes, room)]


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], SCHEMA)
    assert linededup.dedup_lines(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer).count() == 0
