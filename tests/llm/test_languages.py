"""Language identification: accuracy on held-out rows, and odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from capflow.llm.languages import identify_languages, train
from tests.llm.rows import SCHEMA, corpus

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ei", "unt", "lo"], "xc": ["ção", "mi", "est", "ar"]}


def invented(seed: int, n: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(rng.randint(3, 40))), lang)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]


def test_held_out_texts_get_their_language(spark):
    docs = spark.createDataFrame(invented(1, 600), "doc_id long, text string, lang string")
    found = identify_languages(docs, F.col("doc_id") % 4 == 2).join(docs.drop("text"), "doc_id").where("held_out").collect()
    assert len(found) == 150
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 < r.score <= 1 for r in found)


def test_unseen_words_are_scored_by_their_longest_known_ngrams(spark):
    model = train(spark.createDataFrame([(1, "aab aab", "x"), (2, "bba", "y")], "doc_id long, text string, lang string"))
    by_lang = dict(zip(model.languages, model.back_off("baab"), strict=True))
    # "aab " is the longest known n-gram of " baab ". Only x has it: half of its n-grams of that length.
    assert by_lang["x"] == pytest.approx(7 + math.log10(1 / 2)) and by_lang["y"] == 0
    assert model.back_off("ж").min() > 0  # only the blanks around it are known, in both languages


def test_odd_rows(spark):
    docs = spark.createDataFrame(corpus(4) + [(900, "12 ² _ --", "en", "a", 0, 0, "", ""), (901, "Жж", None, "a", 0, 0, "", "")], SCHEMA)
    found = identify_languages(docs, F.lit(False)).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        has_letter = any(map(str.isalpha, texts[r.doc_id] or ""))
        assert (r.lang_pred, r.score > 0) == (("en", True) if has_letter else ("und", False))
    assert identify_languages(docs.limit(0), F.lit(False)).collect() == []
    unlabelled = identify_languages(docs, F.lit(True)).collect()  # nothing to learn from
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
