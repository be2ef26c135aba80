"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.llm import fingerprints, jaccard, languages, licenses, linededup, lm, mixing, packing, quality, resampling, sharding, warc
from capflow.session import work_dir
from capflow.sources.tables import read_table


def default_tokenizer() -> str:
    """The tokenizer file that packing uses, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model that learns from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return lm.score_documents(read_table(spark, data_dir, "documents"), held_out)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report the capture of each page."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, "2026-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, path))
    size = warc.field(F.col("response.fields"), "Content-Length")
    return captures.select(
        warc.field(F.col("metadata.fields"), "page").cast("long").alias("page_id"), size.cast("long").alias("payload_bytes"),
        F.regexp_replace("response.payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        warc.field(F.col("metadata.fields"), "refers-to-page").cast("long").alias("refers_to"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards that differ by one row at most."""
    dealt = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and decide which ones to keep."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left")


def scan_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that all documents name."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited copy and with its successor."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def dedup_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop shared lines from all documents but the newest one with them."""
    return linededup.dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def group_similar_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect all documents that share three quarters of their word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return languages.identify_languages(read_table(spark, data_dir, "documents"), held_out)


def resample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that look like the benchmark texts."""
    drawn = resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def with_run_digests(found: DataFrame) -> DataFrame:
    """Sum up the runs that `periodic.find_runs` found: their number, the longest one, and digests of the runs and the collapsed text."""
    # Of equally long runs, the first one wins, then the one with the shorter period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
