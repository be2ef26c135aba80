"""Line deduplication with an index of levelled, sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.llm.storage import store
from capflow.llm.text import line_key, lines

MIN_CHARS = 20
MIN_DOCUMENTS = 3


class LineRuns:
    """Line hashes of all batches so far, in runs that are sorted by hash and never changed.

    Each batch adds a run to level 0. When a level has `fan_out` runs, they are
    merged into one run of the next level, so there are few runs to read and
    each row is rewritten once a level. A run has a row for each `line`:
    `n_docs`, the documents that hold it, and `keeper`, the largest id of them.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, fan_out: int = 4):
        self.spark, self.min_documents, self.fan_out = spark, min_documents, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def settled(self) -> DataFrame | None:
        """The lines that enough documents hold, each with the document that keeps it."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("n_docs") >= self.min_documents) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add a batch of distinct `doc_id` and `line`, of which no id is above those of earlier batches.

        Lines that are settled have their keeper in an earlier batch. The batch
        is merged against the runs without them, so that a line in very many
        documents takes no more space in later runs.
        """
        settled = self.settled()
        if settled is not None:
            batch = batch.join(settled.select("line").hint("merge"), "line", "left_anti")
        run = batch.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        self._put(run, 0)

    def _put(self, rows: DataFrame, level: int) -> None:
        run = store(rows.sortWithinPartitions("line"), f"line-run-{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._put(self.merged(full), level + 1)


def dropped_lines(docs: DataFrame, min_chars: int, min_documents: int, batches: int) -> DataFrame:
    """The places of the lines to drop, for each `doc_id` and `text_hash` that has any."""
    keys = F.transform(lines(F.col("text")), lambda line: line_key(line))
    long = F.transform(keys, lambda k, i: F.when(F.length(k) >= min_chars, F.struct(
        F.unhex(F.md5(k.cast("binary"))).alias("line"), i.alias("at"))))
    found = store(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              F.inline(F.filter(long, lambda x: x.isNotNull()))), "lines")

    # The index takes the documents in batches, the newest (with the largest ids) first.
    runs = LineRuns(docs.sparkSession, min_documents)
    held = found.select("doc_id", "line").distinct()
    edges = found.approxQuantile("doc_id", [i / batches for i in range(batches)], 0.01)
    cuts = sorted(set(edges[1:]), reverse=True)
    above = None
    for cut in [*cuts, None]:
        inside = F.lit(True) if cut is None else F.col("doc_id") > cut
        below = F.lit(True) if above is None else F.col("doc_id").isNull() | (F.col("doc_id") <= above)
        runs.add(held.where(inside & below))
        above = cut
    settled = store(runs.settled(), "settled-lines")
    # The largest id keeps its lines; if no document has an id, all of them do.
    drop = found.join(settled, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return drop.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                batches: int = 6) -> DataFrame:
    """Drop lines that several documents share from all of them but the one with the largest id.

    Lines are compared without surrounding white space and upper case; those
    shorter than `min_chars` code points stay. Returns the columns of `docs`
    with the remaining lines as `text` (and their length as `n_chars`, if there
    is such a column), followed by `n_lines` and `n_dropped` in a struct column
    `line_counts`. A null or empty text is one empty line. Rows with one id
    count as one document; null is the smallest id.
    """
    drops = dropped_lines(docs, min_chars, min_documents, batches).select(
        F.struct("doc_id", "text_hash").alias("_key"), "dropped")
    rows = docs.select(F.struct(*docs.columns).alias("_row"),
                       F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("_key"))
    joined = rows.join(drops, rows["_key"].eqNullSafe(drops["_key"]), "left")
    own = lines(F.col("_row.text"))
    at = F.sequence(F.lit(0), F.size(own) - 1)
    stay = F.array_except(at, F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("_row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n"))
    counts = F.struct(F.size("_lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("long").alias("n_dropped"))
    done = joined.withColumn("_lines", own).withColumn("_text", text)
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return done.select(*(changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns), counts.alias("line_counts"))
