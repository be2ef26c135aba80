"""The language model: exact counts and base scores, true probabilities, right gradients, held-out accuracy."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from capflow.llm import lm
from tests.llm.rows import SCHEMA, corpus


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("held_words", [lm.HELD_WORDS, 20])
def test_counts_and_base_scores(spark, monkeypatch, held_words):
    monkeypatch.setattr(lm, "HELD_WORDS", held_words)  # with 20, most counts are joined
    rows = [(r[0], (r[1] or "")[:3000] or r[1]) for r in corpus(4)] + [(777, "ABC abc a\x1cb \x0b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = lm.score_documents(docs, F.col("doc_id") % 3 == 0).collect()
    held_out = lambda i: i is not None and i % 3 == 0
    counts = Counter(w for i, t in rows if not held_out(i) for w in tokens(t))
    total = sum(counts.values())
    whole = math.log10(total + 0.1 * (len(counts) + 1))
    wanted = sorted((i or -1, held_out(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                     sum(math.log10(counts[w] + 0.1) - whole for w in tokens(t))) for i, t in rows)
    result = sorted((r.doc_id or -1, *r[1:5], r.base_score) for r in found)
    assert [r[:5] for r in result] == [r[:5] for r in wanted]
    assert [r[5] for r in result] == pytest.approx([r[5] for r in wanted])
    assert all(r.score < 0 for r in found)


def small_vocabulary(spark, words):
    counts = spark.createDataFrame([(int(np.uint64(w).view(np.int64)), n) for w, n in words.items()], "word long, n long")
    return lm.Vocabulary(counts)


def test_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(1)
    vocabulary = small_vocabulary(spark, {int(w): int(n) for w, n in zip(
        rng.integers(1, 2**62, 3000), rng.integers(1, 500, 3000), strict=True)} | {int(lm.END): 50})
    values = lm.Model.initial(vocabulary).values
    values[0] += rng.normal(0, 0.05, values.shape[1])
    model = lm.Model(values)
    state = rng.uniform(-1, 1, (1, lm.UNITS)).astype(np.float32)
    symbols = np.arange(lm.TOP + lm.ENDINGS)
    assert np.exp(model.outputs(np.repeat(state, len(symbols), axis=0), symbols)).sum() == pytest.approx(1, abs=1e-3)
    others = vocabulary.look_up(vocabulary.words)[0] >= lm.TOP
    share = (vocabulary.n[others] + 0.1).sum() + 0.1 * lm.ENDINGS  # known words, and one unknown for each ending
    assert share == pytest.approx(vocabulary.other_mass.sum())


def test_gradients(spark, monkeypatch):
    vocabulary = small_vocabulary(spark, {int(lm.END): 9, 64: 5, 130: 4, 200: 1})
    values = lm.Model.initial(vocabulary).values.astype(np.float64)
    model, gradients = lm.Model(values), {}
    monkeypatch.setattr(model, "update", lambda name, g, at=slice(None): gradients.setdefault(name, np.zeros_like(model.p[name])).__setitem__(at, g))
    rng = np.random.default_rng(3)
    for name in ("to_class", "to_word"):
        model.p[name][:] = rng.normal(0, 0.3, model.p[name].shape)
    texts = np.array([1, 2, 1, lm.TOP + 3, 2, 2, 1, 0] * 2)
    monkeypatch.setattr(lm, "STREAMS", 1)
    model.train(texts)
    loss = lambda: -model.score(texts, np.array([0, 8, 16])).sum() / 16
    for name, at in [("inputs", (1, 3)), ("inputs", (2, 20)), ("inputs", (0, 40)), ("recurrent", (2, 5)), ("recurrent", (7, 40)),
                     ("to_class", (3, 0)), ("to_word", (0, 4, 1)), ("word_bias", (0, 0, 2)), ("class_bias", (0, lm.CLASSES + 3))]:
        kept, ends = model.p[name][at], []
        for moved in (kept + 1e-5, kept - 1e-5):
            model.p[name][at] = moved
            ends.append(loss())
        model.p[name][at] = kept
        assert gradients[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-3, abs=1e-7), (name, at)


def test_score_does_not_depend_on_the_batch(spark):
    texts = [r[1] for r in corpus(5)]
    words, firsts = lm.batch_tokens(pa.record_batch({"text": pa.array(texts)}))
    vocabulary = small_vocabulary(spark, dict(Counter(map(int, words))))
    model = lm.Model(lm.Model.initial(vocabulary).values)
    model.train(vocabulary.look_up(words)[0])
    together = model.score(vocabulary.look_up(words)[0], firsts)
    for i in (0, 7, len(texts) - 4):
        own = vocabulary.look_up(words[firsts[i]:firsts[i + 1]])[0]
        assert model.score(own, np.array([0, len(own)]))[0] == pytest.approx(together[i], rel=1e-4)


def test_learns_from_the_corpus(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = lm.score_documents(docs, F.col("doc_id") % 10 == 0).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert found.score / found.n > found.base / found.n + 0.1  # a quarter more likely for each word


def test_without_documents(spark):
    assert lm.score_documents(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    only = lm.score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, pytest.approx(0))
