"""Similarity joins against the comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from capflow.llm import jaccard
from capflow.llm.components import components
from tests.llm.rows import SCHEMA, corpus

WHITE = b" \t\n\x0b\x0c\r"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    groups = {}
    for (i, _), r in zip(rows, root, strict=True):
        groups.setdefault(r, []).append(i)
    smallest = {r: min((i for i in ids if i is not None), default=None) for r, ids in groups.items()}
    return Counter((i, len(s), smallest[r]) for (i, _), s, r in zip(rows, sets, root, strict=True))


def near_copies(seed):
    """Made-up texts with families of edited copies, some of them just above or below the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeXé", k=4))
    texts = []
    for _ in range(12):
        own = [word() for _ in range(rng.choice([3, 8, 40, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(own)
            for _ in range(rng.randint(0, 1 + len(own) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", " \t "]).join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_are_those_of_all_pairs(spark, seed):
    texts = near_copies(seed)
    rows = [r[:2] for r in corpus(seed, 30)] + [(1000 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect())
    assert found == brute_components(rows)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    """A made-up family: each copy changes more of the text, so the last ones link to their neighbours only."""
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    sizes, group_links = [], jaccard.group_links

    def watched(members):
        sizes.extend(r["count"] for r in members.groupBy("hub", "block").count().collect())
        return group_links(members)

    monkeypatch.setattr(jaccard, "group_links", watched)
    texts = [" ".join(f"new{k}" if k < i else f"old{k}" for k in range(150)) for i in range(0, 90, 2)]
    texts += [" ".join(f"old{k}" for k in range(150)) + f" end{i}" for i in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect())
    assert found == brute_components(rows)
    assert 8 < max(sizes) < 40


def test_tree_finds_every_link():
    texts = [t for seed in range(6) for t in near_copies(seed)]
    sets = [np.unique(np.array([hash(s) % 2**62 for s in shingle_set(t)], np.uint64)) for t in texts]
    groups = jaccard.Groups(len(sets))
    candidates = {frozenset(p) for p in jaccard.SignatureTree(sets, groups).candidates()}
    links = {frozenset((i, j)) for i in range(len(sets)) for j in range(i)
             if jaccard.linked(len(np.intersect1d(sets[i], sets[j])), len(sets[i]), len(sets[j]))}
    assert links <= candidates and len(candidates) < len(sets) ** 2 / 8
    part = jaccard.link_group(sets)
    assert all(part[a] == part[b] for a, b in links)
    assert len(set(part)) == len(set(brute_parts(len(sets), links)))


def brute_parts(n, links):
    root = list(range(n))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
    return root


def test_components_of_a_long_chain(spark):
    n = 200
    order = random.Random(5).sample(range(n), n)
    links = [(order[i], order[i + 1]) for i in range(n - 1) if i != 99] + [(3, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    for part in (order[:100], order[100:]):
        assert {found.get(i, i) for i in part} == {min(part)}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text + " more"), (9, text), (7, "else"), (8, None), (2, None), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in jaccard.drop_near_duplicates(docs).collect()) == [1, 2, 3, 7, 8]
    assert jaccard.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
