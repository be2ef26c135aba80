"""From raw documents to training sequences.

`run` applies the stages in order. Each stage but the last returns documents
with the columns of the input; the last one returns the place of each piece of
a document in the packed sequences. Between stages, the documents are written
to the cluster's shared folder, so that a lost executor costs one stage's work
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capflow.llm import jaccard, linededup, mixing, packing, quality
from capflow.llm.queries import default_tokenizer
from capflow.llm.storage import store
from capflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that several documents share in the newest of them only."""
    return linededup.dedup_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the `documents` table in a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
