"""Language identification by words first, and by ever shorter character n-grams for unseen words.

The model holds, for each language, how frequent its words and the n-grams in
its words are. A word of a text scores each language by the logarithm of its
frequency there. A word that no language knows is scored by its longest
n-grams that some language knows. The language with the highest mean wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.storage import store

UNKNOWN = "und"
#: Labelled documents that the model learns from, for each language.
SAMPLE = 2_000
#: The most frequent labels that it learns.
LANGUAGES = 100
#: Words, and n-grams of each length, that it keeps over all languages.
FEATURES = 100_000
LONGEST = 5
#: Logarithm of the frequency that stands for a word or n-gram that a language does not have.
ABSENT = -7.0
#: Unseen words whose scores a task remembers, and different words that it counts, at a time.
REMEMBERED = 500_000

LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: bytes | None) -> list[str]:
    """Runs of letters, in lower case, and of number signs such as superscripts, which `has_letter` tells apart."""
    return LETTERS.findall((text or b"").decode("utf-8", "replace").lower())


def has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


def count_words(texts: DataFrame) -> DataFrame:
    """(`lang`, `word`, `n`) of texts with a `lang`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()

        def found() -> pa.RecordBatch:
            rows = [(lang, word, n) for (lang, word), n in counts.items() if has_letter(word)]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                counts.update((lang, word) for word in letter_words(text.as_py()))
                if len(counts) > REMEMBERED:
                    yield found()
                    counts.clear()
        yield found()

    counted = texts.selectExpr("lang", "cast(text AS binary) AS text").mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def ngrams(text: Column, size: int) -> Column:
    """All runs of `size` characters of a text."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def most_frequent(counts: DataFrame, item: str, group: list[str], kept: int) -> DataFrame:
    """The `kept` most frequent items of each group with their share (`frequency`) of all of its items."""
    every = Window.partitionBy(*group)
    ranked = counts.withColumn("place", F.row_number().over(every.orderBy(F.desc("n"), item)))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    return ranked.where(F.col("place") <= kept).join(totals, group).select(
        *group, F.col(item).alias("item"), (F.col("n") / F.col("total")).alias("frequency"))


@dataclass
class LanguageModel:
    """Scores of the known items: a row of `scores` for each, a column for each of the `languages`.

    `items[0]` has the known words, `items[n]` the n-grams, each with its row.
    Scores count from that of an absent item.
    """
    languages: list[str]
    items: list[dict[str, int]]
    scores: np.ndarray

    def back_off(self, word: str) -> np.ndarray:
        """The score of an unseen word: the mean of its longest known n-grams."""
        padded = f" {word} "
        for size in range(min(LONGEST, len(padded)), 0, -1):
            known = self.items[size]
            rows = [known[gram] for i in range(len(padded) - size + 1) if (gram := padded[i:i + size]) in known]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from a sample of the rows with a `lang` and a `text`.

    About `SAMPLE` whole documents of each of the `LANGUAGES` most frequent
    labels are read. They are chosen by a hash of `doc_id`, so reruns agree.
    """
    sizes = store(labelled.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(LANGUAGES), "labels")
    languages = [row.lang for row in sizes.orderBy(F.desc("size"), "lang").collect()]
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST + 1)], np.zeros((0, 0), np.float32))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(float(SAMPLE << 30)) / F.col("size")
    words = store(count_words(labelled.join(F.broadcast(sizes), "lang").where(drawn)), "words")
    grams = F.flatten(F.array(*(ngrams(F.concat(F.lit(" "), "word", F.lit(" ")), size) for size in range(1, LONGEST + 1))))
    counted = (words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .withColumn("size", F.length("gram")))
    kept = FEATURES // len(languages)
    found = most_frequent(words, "word", ["lang"], kept).withColumn("size", F.lit(0)).unionByName(
        most_frequent(counted, "gram", ["lang", "size"], kept)).toPandas()  # at most FEATURES of each size
    items: list[dict[str, int]] = []
    rows = np.zeros(len(found), np.int64)
    for size in range(LONGEST + 1):
        own = np.flatnonzero(found["size"] == size)
        known: dict[str, int] = {}
        base = sum(map(len, items))
        rows[own] = [known.setdefault(item, base + len(known)) for item in found["item"].iloc[own]]
        items.append(known)
    scores = np.zeros((sum(map(len, items)), len(languages)), np.float32)
    column = {lang: i for i, lang in enumerate(languages)}
    scores[rows, found["lang"].map(column)] = np.maximum(np.log10(found["frequency"]) - ABSENT, 0)
    return LanguageModel(languages, items, scores)


class WordScores(dict):
    """The row of each word's scores in `table`; unseen words are scored when first met. Row 0 is for words without a letter."""
    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Go back to the words of the model."""
        self.clear()
        known = self.model.items[0]
        self.update(zip(known, range(1, len(known) + 1), strict=True))
        self.table = np.concatenate([np.zeros((1, len(self.model.languages)), np.float32), self.model.scores[:len(known)]])
        self.size = len(self.table)

    def __missing__(self, word: str) -> int:
        if not has_letter(word):
            return 0
        if self.size == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table, shape=(self.size, self.table.shape[1]))])
        self.table[self.size] = self.model.back_off(word)
        self[word] = self.size
        self.size += 1
        return self.size - 1

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language of a text and how sure it is, from 0 to 1."""
        if self.size > len(self.model.items[0]) + REMEMBERED:
            self.forget()
        rows = np.array([self[word] for word in letter_words(text)], np.int64)
        rows = rows[rows > 0]
        if not len(rows) or not self.model.languages:
            return UNKNOWN, 0.0
        means = self.table[rows].sum(axis=0, dtype=np.float64) / len(rows)
        best = int(means.argmax())
        return self.model.languages[best], float(1 / (10.0 ** (means - means[best])).sum())


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every whole text, learning from the labels of rows that are not `held_out`.

    Returns a row for each input row: `doc_id`, `held_out`, `lang_pred` and
    `score`, the share of the best language when each counts by its likelihood
    for an average word. A null or empty text, and one without letters, is
    `und` with a score of 0, and so is every text if no row has a label to learn
    from. A text whose letters no language knows gets the most frequent label.
    Repeated rows give equal rows; an empty table gives an empty one. Texts are
    read one by one, so memory follows the longest text.
    """
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(rows.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(shared.value)
        for batch in batches:
            langs, scores = zip(*(known.predict(text.as_py()) for text in batch["text"]), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    return rows.selectExpr("doc_id", "held_out", "cast(text AS binary) AS text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
