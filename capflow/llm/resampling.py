"""Importance resampling: draw the documents that look most like a target corpus, with a random element.

Both corpora are counted in hashed buckets of words or word runs. A document's
weight adds up how much likelier each of its features is in the target. Adding
Gumbel noise to the weights makes the highest sums a sample without
replacement, in which the chance of a document follows its weight.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.radix import with_places
from capflow.llm.storage import store

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WORD_BYTES = bytes.maketrans(SEPARATORS + string.ascii_uppercase.encode(), b" " * len(SEPARATORS) + string.ascii_lowercase.encode())


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of all runs of 1 to `longest` of them."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = last = list(map(crc32, words))
    for n in range(1, longest):
        last = [crc32(b" " + word, before) for word, before in zip(words[n:], last, strict=False)]
        hashes = hashes + last
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """The number of features of a whole corpus in each bucket; tasks add up their own before they are summed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.selectExpr("cast(text AS binary) AS text").mapInArrow(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source, in thousandths of a natural logarithm."""
    s_all, t_all, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log(float((t + 1) * (s_all + buckets)) / float((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for the same id and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight` (the sum of its features' gains) of each document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, len(at), int(gains[at].sum())) for n, at in (
                feature_buckets(text.as_py(), longest, len(gains)) for text in batch["text"])]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS binary) AS text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh all documents by their likeness to the `target` texts and draw `percent` of those with enough words.

    Returns a row for each document: `doc_id`, `n_words`, `n_features`,
    `weight`, `score` (weight and noise) and `rank`: 1, 2, 3, ... from the
    highest score down for the drawn ones, null for the others. Ties go to the
    smaller id.

    A null or empty text has no features and a weight of 0. Repeated rows count
    as separate documents; they have equal scores and successive ranks. A null
    id has noise of its own and comes last among equal scores. With an empty
    target, all buckets are equally likely there. An empty table gives an empty
    one. Texts are read one by one, so memory follows the longest text.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = store(weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "weights")
    fit = F.col("n_words") >= min_words
    drawn = weighed.where(fit).count() * percent // 100
    ranked = with_places(weighed.where(fit), [("score", True), ("doc_id", False)])
    return ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place").unionByName(
        weighed.where(~fit).withColumn("rank", F.lit(None).cast("long")))
