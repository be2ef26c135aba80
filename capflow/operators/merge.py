"""Keyed merges: keep the last row per key, and replace whole rows by key.

Parquet tables have no MERGE, so an upsert is an anti-join of the stored rows
against the batch keys plus the batch rows. The result is written as a new
table version (see :class:`capflow.sources.store.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def growing(side: DataFrame) -> DataFrame:
    """Mark a join side that grows with the input, so that the join shuffles both sides by their key.

    Compressed files look small enough to be sent whole to every task, by way
    of the driver, long after their rows are not.
    """
    return side.hint("merge")


def keep_last(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple wins whole.

    Implemented as ``max_by`` over a struct, an aggregate with map-side
    partial merging, so a hot key is reduced on every task before the shuffle
    instead of being gathered into one task.
    """
    cols = [c for c in df.columns]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_w")
    return df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(winner).select("_w.*")


def upsert(current: DataFrame, batch: DataFrame, keys: list[str],
           stamp: tuple[str, Column] | None = None) -> DataFrame:
    """Replace every column of the stored row for each batch key; keep the other stored rows.

    ``stamp`` sets a load-time column on the batch rows. Nothing is deleted.
    """
    if stamp is not None:
        batch = batch.withColumn(stamp[0], stamp[1])
    batch = batch.select(*current.columns)
    kept = current.join(growing(batch.select(*keys)), keys, "left_anti")
    return kept.unionByName(batch)
