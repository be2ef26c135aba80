"""Sharding, mixing, quality rules, license scans and fingerprints against plain Python."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from capflow.llm import fingerprints, licenses, mixing, quality, sharding
from tests.llm.rows import SCHEMA, corpus

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return corpus(request.param)


@pytest.fixture
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return SPACE.findall(text or "")


def test_shards_are_even_gapless_and_repeatable(docs, rows):
    found = sharding.shard_documents(docs, shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1
    again = sharding.shard_documents(docs.repartition(5), shards=7).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 100, 4097])
def test_permutation_hits_every_number_once(spark, n):
    numbers = spark.range(n)
    placed = [r[0] for r in numbers.select(sharding.permuted(numbers.id, n, seed=3)).collect()]
    assert sorted(placed) == list(range(n))
    assert n < 17 or placed != sorted(placed)


def brute_targets(sizes, most=3):
    """Fill sources to their limit one round after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(docs, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    targets = brute_targets(sizes)
    found = mixing.plan_mix(docs).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((r[0], r[3], len(words(r[1]))) for r in rows)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for s in sizes:  # the largest documents decide how near a small source can come
        largest = max(len(words(r[1])) for r in rows if r[3] == s)
        assert abs(taken[s] - targets[s]) <= 2 * largest + 1
    mixed = Counter(r[0] for r in mixing.mix_documents(docs).collect())
    wanted = Counter()
    for r in found:
        wanted[r.doc_id] += r.copies
    assert mixed == +wanted


def test_targets_where_many_sources_are_full_at_one_level(spark):
    sizes = {"a": 10, "b": 20, "c": 30, "d": 1000, "e": 0, None: 5}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (1, 2, 3), 3).collect()}
    assert found == pytest.approx(brute_targets(sizes))


def brute_measures(text):
    text = text or ""
    w = words(text)
    seen, repeated = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)), set()
    for i in range(len(w) - 4):
        if seen[tuple(w[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_of_each_text(docs, rows):
    found = quality.judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == \
        Counter((r[0], *brute_measures(r[1])) for r in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = Counter(r.doc_id for r in found if r.kept)
    assert Counter(r.doc_id for r in quality.keep_good_documents(docs).collect()) == kept


def test_boilerplate_is_removed_but_copies_are_not(spark):
    menu = "Home News Sports Weather Video Radio Shop Help Contact About Terms"
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    rows = [(i, f"{own(i)}\n{menu}", "site") for i in range(40)]
    rows += [(100, f"  {menu.upper()}\nnothing else here", "site"), (101, menu, "other")]
    rows += [(200 + i, f"{own(500)}\n{own(501)}", "site") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert [i for i, r in found.items() if not r.kept] == [100]
    assert found[0].n_left == 12 and found[101].n_left == 11 and found[200].n_left == 24


def test_kept_documents_lose_their_boilerplate(spark):
    menu = "Home News Sports Weather Video Radio Shop Help Contact About Terms"
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    rows = [(i, f"{menu}\n{own(i)}\n\n  {menu.upper()}\nshort {i}", "site", 0) for i in range(40)] + [(50, f"{menu}\n{own(50)}", "other", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    good = quality.keep_good_documents(docs)
    assert good.schema == docs.schema
    found = {r.doc_id: (r.text, r.n_chars) for r in good.collect()}
    left = {i: f"{own(i)}\n\nshort {i}" for i in range(40)}
    assert found == {i: (text, len(text)) for i, text in left.items()} | {50: (rows[-1][1], 7)}


def test_depleted_pages_are_told_from_edited_copies(spark):
    words_of = lambda name, n: [f"{name}w{k}" for k in range(n)]
    menus = [[" ".join(words_of(f"menu{m}line{k}", 3 + k)) for k in range(5)] for m in range(6)]
    # Pages with one of six menus and a short line of their own, and copies of one text with a word changed in each.
    rows = [(100 * m + i, "\n".join([*menu, f"item{m}x{i} sold"]), "site") for m, menu in enumerate(menus) for i in range(20)]
    for i in range(60):
        text = [words_of(f"text{k}", 12) for k in range(6)]
        text[i % 6][i // 6] = f"changed{i}"
        rows.append((1000 + i, "\n".join(map(" ".join, text)), "site"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(1000, 1060))
    assert all(r.n_left == (72 if i >= 1000 else 2) for i, r in found.items())


@pytest.mark.parametrize("bare", [0, 60, 6000])
def test_copies_do_not_hide_boilerplate(spark, bare):
    menu = "Home News Sports Weather Video Radio Shop Help Contact About Terms"
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    articles = spark.createDataFrame([(i, f"{menu}\n{own(i)}", "site") for i in range(40)], "doc_id long, text string, source string")
    docs = articles.union(spark.range(1000, 1000 + bare).selectExpr("id", f"'{menu}'", "'site'"))
    found = quality.judge_documents(docs).groupBy(F.col("doc_id") < 1000, "kept", "n_left").count().collect()
    assert sorted(map(tuple, found)) == [(False, False, 0, bare)] * (bare > 0) + [(True, True, 12, 40)]


def brute_kept(rows):
    """Judge (doc_id, text, host) rows by the rules for hosts, one document at a time."""
    split = []
    for _, text, host in rows:
        found = [(host, tuple(words(re.sub("[A-Z]", lambda m: m[0].lower(), line)))) for line in text.split("\n")]
        split.append([(host, w) for host, w in found if w])
    marks = lambda line: {("line", *line), ("head", line[0], line[1][:4]), ("tail", line[0], line[1][-4:])}
    spread = Counter(m for found in split for m in set().union(*map(marks, found)))
    wide = {m for m, n in spread.items() if n > 10}
    places, witnesses, kins = Counter(), defaultdict(set), defaultdict(set)
    for found in split:
        own = [line for line in found if not marks(line) & wide]
        kin = frozenset(own)
        for line in {line for line in found if ("line", *line) in wide}:
            places[line] += 1
            kins[line].add(kin)
            if 2 * sum(len(w) for _, w in own) >= sum(len(w) for _, w in found):
                witnesses[line].add(kin)
    removed = {line for line, n in places.items() if len(witnesses[line]) > 10 or 2 * len(kins[line]) >= n}
    kept = {}
    for (doc_id, text, _), found in zip(rows, split, strict=True):
        left = sum(len(w) for line in found if line not in removed for w in line[1:])
        total, repeated = len(words(text)), brute_measures(text)[-1]
        kept[doc_id] = (left, total >= 10 and 100 * repeated <= 20 * total and (left == total or left >= 10))
    return kept


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kept_documents_equal_those_of_a_plain_version(spark, seed):
    rng = random.Random(seed)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [line(rng.randint(2, 14)) for _ in range(8)]
    rows = []
    for i in range(400):  # own lines are never shared by only some of two documents' lines, so any of them tells them apart
        text = rng.sample(shared, rng.randint(0, 4)) + [line(rng.randint(1, 12)) for _ in range(rng.choice([0, 0, 1, 3]))]
        rng.shuffle(text)
        rows.append((i, "\n".join(text), rng.choice(["big", "big", "big", "small", None])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_left, r.kept) for r in quality.judge_documents(docs).collect()}
    assert found == brute_kept(rows)
    assert 0 < sum(kept for _, kept in found.values()) < len(rows)


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    menu = "Home News Sports Weather Video Radio Shop Help Contact About Terms"
    pages = spark.range(12).selectExpr("id AS doc_id", f"concat('{menu}\\nitem', id) AS text", "'site' AS source")
    others = spark.range(100, 12_100).selectExpr("id AS doc_id", "concat('page ', id) AS text", "'site' AS source")
    for docs in (pages, pages.union(others)):
        found = quality.judge_documents(docs).where("doc_id < 100").collect()
        assert [r.n_left for r in found] == [1] * 12 and not any(r.kept for r in found)


def brute_phrases(text):
    lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
             if w[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_license_phrases_and_rules(spark, rows):
    made_up = [
        "Licensed under CC BY-NC 4.0.", "the MIT license, the (MIT) License; a summit license", "cc by cc-by CC BY",
        "This work is licensed under the GNU General Public License, version 3.", "Apache\nLicense", "apache licenses",
        "SPDX-License-Identifier: Apache-2.0", "x " * 500 + "mit license " * 300, "İ mit license é", "occ by", "",
        "Licensed under the Apache License, Version 2.0", "all rights reserved", "\x00mit\x00license\x00"]
    texts = [r[1] for r in rows] + made_up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_phrases(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    labels = [found[len(rows) + i].labels for i in range(len(made_up))]
    assert labels[0] == "cc-by,cc-by-nc-4.0"
    assert labels[3] == "gpl,gpl-3.0"
    assert labels[6] == "apache-2.0"
    assert labels[11] == "apache,apache-2.0"


def test_fingerprints(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fingerprints.fingerprint_documents(docs).collect()
    assert len(found) == len(rows)
    by_text = defaultdict(set)
    ordered = [r for r in rows if r[0] not in (None, 0)]
    text_of = {r[0]: r[1] or "" for r in rows}
    result = {r.doc_id: r for r in found}
    for a, b in zip(ordered, [*ordered[1:], (None, "words without an id")], strict=True):
        own, following = a[1] or "", b[1] or ""
        tail = len(own) // 4
        edited = own[:len(own) - tail] + following[:tail]
        r = result[a[0]]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        by_text[text_of[a[0]]].add(r.fingerprint)
    assert all(len(s) == 1 for s in by_text.values())


def test_fingerprints_estimate_containment(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    docs = spark.createDataFrame([(1, text("a", 8000)), (2, text("b", 8000)), (3, text("a", 400))], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert 0.7 < found[1].near_edited < 0.8  # three quarters of its shingles stay
    assert found[1].near_next == 0 and found[3].near_next == 1


def test_short_texts_are_compared_by_all_shingles(spark):
    text = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    pairs = [(text(1000 * i, 1000 * i + 5 + i % 40), text(1000 * i - 30 * (i % 9), 1000 * i + 60 + 90 * (i % 9))) for i in range(1, 100)]
    rows = [(2 * i + k, t) for i, pair in enumerate(pairs) for k, t in enumerate(pair)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[2 * i].near_next == 1 for i in range(len(pairs)))
    shingles = lambda t: {tuple(words(t)[i:i + 5]) for i in range(max(1, len(words(t)) - 4))}
    for i, (own, following) in enumerate(pairs):
        edited = own[:len(own) - len(own) // 4] + following[:len(own) // 4]
        a, b = shingles(own), shingles(edited)
        assert found[2 * i].near_edited == len(a & b) / min(len(a), len(b))


def test_sketches_keep_a_fixed_share_of_all_shingles(spark):
    """Sketches of two texts merge to that of both, and hold about an eighth of the shingles."""
    text = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    rows = [(1, text(0, 4004)), (2, text(4000, 8004)), (3, text(0, 8004))]
    found = {r.doc_id: r.fingerprint.split() for r in fingerprints.fingerprint_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found[1]) | set(found[2]) == set(found[3])
    assert 900 < len(found[3]) < 1100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for f in (sharding.shard_documents, mixing.plan_mix, mixing.mix_documents, quality.judge_documents,
              quality.keep_good_documents, licenses.scan_licenses, fingerprints.fingerprint_documents):
        assert f(docs).count() == 0
