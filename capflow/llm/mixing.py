"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.numbering import with_row_number
from capflow.llm.storage import store
from capflow.llm.text import words

#: Size classes an octave: documents of one class differ by less than a tenth.
CLASSES = 8
#: Parts of each size class, so that a class with a third of all rows is sorted in many tasks.
PARTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """The target of each source from a table of `source` and `source_size`.

    Sources in code-point order (null last) take the weights in turn and share
    the total by weight, up to `most` times their own size. What a full source
    leaves is shared by the others, so there is one level L with targets
    min(most * size, L * weight). Sorting the sources by the level at which
    they are full gives L from running sums. The table has a row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
    full_at = most * F.col("source_size") / F.col("weight")
    by_level = ["full_at", F.col("source").asc_nulls_last()]
    fuller = Window.orderBy(*by_level).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(fuller), F.lit(0.0))
    of = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = (weighted.withColumn("full_at", full_at).withColumn("level", left / of)
              .withColumn("place", F.row_number().over(Window.orderBy(*by_level))))
    # The first source that its level does not fill sets the level for all after it.
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def row_key() -> dict[str, Column]:
    """Two hashes that together tell rows of `source`, `text_hash` and `doc_id` apart."""
    return {f"_key{i}": F.xxhash64(F.lit(i), "source", F.lit(0), "text_hash", F.lit(0), "doc_id") for i in (1, 2)}


def copies_before(number: Column, rate: Column, offset: Column) -> Column:
    """Whole copies due before the document with this number."""
    return F.floor(number * rate + offset)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    Every document of a source expects target / size copies. Within a source,
    ordered by size, these are summed up from one random offset, and a document
    is taken once for each whole number that the sum passes. Neighbours have
    near-equal sizes, so the taken words come close to the target. Returns
    `doc_id`, `text_hash`, `source`, `size`, `source_size`, `target` and
    `copies`, a row for each input row. A null text has size 0, null is a
    source of its own, and repeated rows are drawn one by one.
    """
    slim = store(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                             F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    part = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(PARTS))
    ranked = slim.withColumn("bucket", F.floor(CLASSES * F.log2(F.col("size") + 1)) * PARTS + part)
    numbered = with_row_number(ranked, ["source"], "bucket", ["size", "text_hash", "doc_id"], "number")
    targets = sources.withColumnRenamed("source", "target_source")
    rate = F.least(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)), F.lit(float(most)))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    due = copies_before(F.col("number") + 1, rate, offset) - copies_before(F.col("number"), rate, offset)
    return (numbered.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc_id", "text_hash", "source", "size", "source_size", "target", due.alias("copies")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as `plan_mix` takes it, with the columns of `docs`."""
    plan = plan_mix(docs, weights, most, seed).withColumns(row_key()).groupBy("_key1", "_key2").agg(
        F.sort_array(F.collect_list("copies")).alias("_copies"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "source", "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumns(row_key()).select("_row", "_key1", "_key2")
    # Rows alike in id, text and source are interchangeable: each takes one of their numbers of copies.
    alike = Window.partitionBy("_key1", "_key2").orderBy("_key1")
    taken = rows.join(plan, ["_key1", "_key2"]).withColumn("_n", F.get("_copies", F.row_number().over(alike) - 1))
    return taken.where("_n > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select("_row.*")
