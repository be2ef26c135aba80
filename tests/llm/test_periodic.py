"""Periodic runs, compared with a search over all periods."""

import random

from capflow.llm.periodic import find_runs, lyndon_lengths
from capflow.llm.queries import with_run_digests
from tests.llm.rows import SCHEMA, corpus


def runs_by_period(words: list, least: int) -> list[tuple[int, int, int]]:
    """All runs, found by comparing each word with the one a period later, for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)  # a longer period of the same stretch is no run of its own
            at = max(at, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str]:
    rng = random.Random(3)
    out = []
    for _ in range(300):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            phrase = rng.choices("abcdé", k=rng.randint(1, 9))
            words += phrase * rng.randint(1, 6) + phrase[:rng.randrange(len(phrase))]
        out.append(rng.choice([" ", "\n", " \t"]).join(words))
    thue_morse = "a"
    for _ in range(11):
        thue_morse += thue_morse.translate(str.maketrans("ab", "ba"))
    return [*out, " ".join(thue_morse), "one " * 5000, " ".join(map(str, range(5000)))]


def test_lyndon_lengths_end_at_the_next_smaller_suffix():
    rng = random.Random(5)
    for _ in range(300):
        text = [rng.randrange(3) for _ in range(rng.randint(1, 30))]
        ranks = [sorted(set(text)).index(x) for x in text]
        want = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert lyndon_lengths(ranks) == want


def test_runs_and_collapsed_texts(spark):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = text.split()
        if len(words) == 2048:  # without cubes and with squares of 1, 2, 3, 4, 6, ... words only
            words_found = [tuple(r) for r in got[doc_id].runs]
            assert words_found and all(length < 3 * period for _, length, period in words_found)
        want = runs_by_period(words, 12) if len(words) < 3000 else [(0, 5000, 1)] if words[0] == "one" else []
        assert [tuple(r) for r in got[doc_id].runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[doc_id].collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_and_digests(spark):
    docs = spark.createDataFrame(corpus(8), SCHEMA)
    found = with_run_digests(find_runs(docs)).collect()
    assert len(found) == docs.count()
    assert all((r.n_runs == 0) == (r.start is None) for r in found)
    assert with_run_digests(find_runs(docs.limit(0))).collect() == []
    two = spark.createDataFrame([(1, "x y " * 8 + "z " + "p q r s " * 4)], "doc_id long, text string")
    best = with_run_digests(find_runs(two)).first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 0, 16, 2, 8000)
