"""Gapless row numbers without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_number(rows: DataFrame, group: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, ordered by `bucket`, then by `order`.

    Rows are counted for each bucket, the counts are summed up over the
    buckets before it, and only the rows of one bucket are sorted together.
    `bucket` must take a bounded number of values and spread large groups.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    starts = counts.select(*(F.col(k).alias(f"_{k}") for k in keys),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (rows.withColumn("_within", within).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_within", "_start", *(f"_{k}" for k in keys)))
