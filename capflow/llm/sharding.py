"""Reproducible shuffling into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.numbering import with_row_number

ROUNDS = 6
#: Steps after which a walk must be back among the row numbers; a walk leaves them with a chance
#: of one to the root of their number, so no table is large or small enough to need more.
MAX_WALK = 64


def permuted(number: Column, n: int, seed: int) -> Column:
    """A Feistel permutation of 0 to n-1.

    A number is split into a row and a column of a grid that is just large
    enough for n cells. Each round moves one of the two by a hash of the
    other, which can be undone, so the grid is permuted. Numbers that land on
    a cell beyond n walk on through the permutation until they are below n.
    """
    high = max(1, math.isqrt(max(n, 1) - 1) + 1)
    low = max(1, -(-n // high))

    def step(x: Column) -> Column:
        left, right = F.floor(x / F.lit(low)).cast("long"), x % low
        for i in range(ROUNDS):
            if i % 2:
                right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), F.lit(low))) % low
            else:
                left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(high))) % high
        return left * low + right

    walk = min(high * low - n, MAX_WALK)
    there = step(number)
    if walk > 0:
        there = F.aggregate(F.sequence(F.lit(1), F.lit(walk)), there, lambda x, _: F.when(x < n, x).otherwise(step(x)))
    return there


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """Deal documents out to shards in a shuffled order that any run repeats.

    Documents are numbered by a hash of id and text, the numbers are permuted,
    and the permuted number gives shard (remainder) and slot (quotient), so
    shards differ by one row at most and slots have no gaps. Returns `doc_id`,
    `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` and `slot`.
    A null text counts as empty; repeated rows get slots of their own; a null
    id is numbered like any other. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    slim = slim.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    numbered = with_row_number(slim, [], "bucket", ["doc_id", "text_crc32", "size"], "number")
    place = permuted(F.col("number"), docs.count(), seed)
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
