"""Global ranks of a table's rows by a distributed radix sort from the least significant digit up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.storage import store

BITS = 11
#: Rows that one task sorts at most.
BLOCK_ROWS = 1 << 20
SIGN = -(1 << 63)


def key_digits(name: str, descending: bool, low: int | None, high: int | None, nulls: int) -> list[Column]:
    """The digits of a long column between `low` and `high`, the least significant first; nulls come last."""
    digits = []
    if low is not None and high - low < 1 << 63:
        offset = F.lit(high) - F.col(name) if descending else F.col(name) - F.lit(low)
    else:  # too wide a range for a difference: as unsigned numbers, which vary in all bits
        offset = F.col(name).bitwiseXOR(F.lit(~SIGN if descending else SIGN))
    for shift in range(0, 0 if low is None else (high - low).bit_length(), BITS):
        digits.append(F.coalesce(F.shiftrightunsigned(offset, shift).bitwiseAND(F.lit((1 << BITS) - 1)), F.lit(0)).cast("int"))
    return [*digits, F.col(name).isNull().cast("int")] if nulls else digits


def first_places(counts: DataFrame) -> DataFrame:
    """The place of the first row of each (`block`, `digit`), from the number `n` of rows of each."""
    before = (Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    # At most 2 ** BITS rows are summed up in one task.
    lower = digits.select("digit", F.coalesce(F.sum("n").over(Window.orderBy("digit").rowsBetween(*before)), F.lit(0)).alias("lower"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(*before)), F.lit(0))
    return counts.select("block", "digit", earlier.alias("earlier")).join(lower, "digit").select(
        "block", "digit", (F.col("lower") + F.col("earlier")).alias("first"))


def counting_pass(rows: DataFrame, digit: Column, blocks: int, block_rows: int) -> DataFrame:
    """Move all rows to their `place` in the order of a digit; rows with equal digits keep their order."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not sum(batch.num_rows for batch in found):
            return
        table = pa.Table.from_batches(found)
        header = table["first"].is_valid()
        firsts, table = table.filter(header), table.filter(table["first"].is_null())
        if not table.num_rows:
            return
        starts = np.zeros(1 << BITS, np.int64)
        starts[firsts["digit"].to_numpy()] = firsts["first"].to_numpy()
        digits = table["digit"].to_numpy()
        order = np.lexsort((table["place"].to_numpy(), digits))
        ordered = digits[order]
        places = np.empty(len(order), np.int64)
        places[order] = starts[ordered] + np.arange(len(order)) - np.searchsorted(ordered, ordered)
        moved = table.set_column(table.column_names.index("place"), "place", pa.array(places))
        moved = moved.set_column(table.column_names.index("block"), "block", pa.array((places // block_rows).astype(np.int32)))
        yield from moved.select(columns).to_batches(max_chunksize=10_000)

    columns = rows.columns
    dealt = rows.withColumn("digit", digit)
    firsts = first_places(dealt.groupBy("block", "digit").agg(F.count("*").alias("n")))
    together = dealt.unionByName(firsts, allowMissingColumns=True)
    return together.repartitionById(blocks, "block").mapInArrow(move, rows.schema)


def with_places(rows: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Add `place`, the number of each row from 0 in the order of `keys`: long columns, each with True if it descends.

    Nulls come last in both directions. Rows with equal keys get different
    places. Each pass counts the digits of every block of rows, sums the counts
    up over all blocks, and sends each row to its place; blocks hold equally
    many rows, whatever the keys. Passes are written to the shared folder, so a
    lost executor costs a part of one pass.
    """
    # The passes use names of their own, so that any columns can come along.
    names = [f"_{i}" for i in range(len(rows.columns))]
    own = rows.toDF(*names)
    renamed = [(names[rows.columns.index(name)], descending) for name, descending in keys]
    placed = store(own.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    n, *bounds = placed.agg(F.count("*"), *(f(name) for name, _ in renamed for f in (F.min, F.max, F.count))).first()
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK_ROWS))
    block_rows = max(1, -(-n // blocks))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int"))
    digits = [digit for i, (name, descending) in reversed(list(enumerate(renamed)))
              for digit in key_digits(name, descending, *bounds[3 * i:3 * i + 2], n - bounds[3 * i + 2])]
    # With no digit at all, every row has the same key; one pass still numbers them.
    for digit in digits or [F.lit(0)]:
        placed = store(counting_pass(placed, digit, blocks, block_rows), "sorted")
    return placed.drop("block").toDF(*rows.columns, "place")
