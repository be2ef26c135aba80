"""A folder of keyed tables, each replaced whole by writing a new version.

Parquet has no in-place update, and a Spark job must never overwrite a
folder it is reading. Each write therefore goes to a fresh version folder
``<root>/<table>/v<seq>-<id>``; a commit record appended to the log table
``<root>/_commits`` then names the current version of one or more tables at
once, so several tables are published together or not at all. Readers take
the versions named by the newest record. Old versions stay until an operator
prunes them.

A table that grows by merges is split into parts by a hash of its key. A
:class:`Merge` writes only the parts that its rows fall into; the commit names
the new folders of these and the old ones of all others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "seq bigint, tables string"
#: Parts of a new split table.
PARTS = 16


@dataclass
class Merge:
    """New rows for a table that is split by a hash of ``keys``.

    ``combine`` gives the rows of the touched parts from their stored and new
    ones. ``initial`` stands in for the table while there is none.
    """
    rows: DataFrame
    keys: list[str]
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    initial: DataFrame


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"
        self._seq, self._current = self._read_log()

    def _read_log(self) -> tuple[int, dict[str, str | dict]]:
        try:
            last = self.spark.read.parquet(self._log).orderBy(F.col("seq").desc()).first()
        except AnalysisException:
            return 0, {}
        return (0, {}) if last is None else (int(last.seq), json.loads(last.tables))

    def refresh(self) -> None:
        """Re-read the log, to see commits made by other writers."""
        self._seq, self._current = self._read_log()

    def current(self) -> dict[str, str | dict]:
        """Table name -> where its current version lies."""
        return dict(self._current)

    def exists(self, table: str) -> bool:
        return table in self._current

    def read(self, table: str, parts: list[int] | None = None) -> DataFrame:
        """The rows of a table, or of the given parts of a split one."""
        return self.read_version(self._current[table], parts)

    def read_version(self, version: str | dict, parts: list[int] | None = None) -> DataFrame:
        """The rows of a version, published or not."""
        if isinstance(version, str):
            return self.spark.read.parquet(version)
        schema = StructType.fromJson(json.loads(version["schema"]))
        folders = [folder for part, folder in version["folders"].items() if parts is None or int(part) in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def path(self, table: str) -> str | dict | None:
        """Where the current version of a table lies: a folder, or for a split table its parts and their folders."""
        return self._current.get(table)

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v{self._seq + 1:010d}-{uuid.uuid4().hex[:12]}"

    def stage(self, table: str, df: DataFrame | Merge, partition_by: list[str] | None = None) -> str | dict:
        """Write a new, not yet published version of ``table``; return where it lies."""
        if isinstance(df, Merge):
            return self._stage_merge(table, df)
        folder = self._new_folder(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def _stage_merge(self, table: str, merge: Merge) -> dict:
        before = self._current.get(table)
        split = isinstance(before, dict)
        parts = before["parts"] if split else PARTS
        part = F.pmod(F.xxhash64(*merge.keys), F.lit(parts)).cast("int")
        # A table that is not split yet is written whole.
        stored = merge.initial if before is None else self.read(table)
        touched = [r.part for r in merge.rows.select(part.alias("part")).distinct().collect()] if split else []
        combined = merge.combine(self.read(table, touched) if split else stored, merge.rows)
        kept = {p: folder for p, folder in before["folders"].items() if int(p) not in touched} if split else {}
        if touched or not split:
            folder = self._new_folder(table)
            dealt = combined.withColumn("part", part)
            dealt.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
            filled = self.spark.read.schema(dealt.schema).parquet(folder).select("part").distinct().collect()
            kept |= {str(r.part): f"{folder}/part={r.part}" for r in filled}
        return {"parts": parts, "schema": combined.schema.json(), "folders": kept}

    def commit(self, versions: dict[str, str | dict]) -> None:
        """Publish staged folders together by appending one record to the log."""
        mapping = {**self._current, **versions}
        seq = self._seq + 1
        record = self.spark.createDataFrame([(seq, json.dumps(mapping, sort_keys=True))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self._log)
        self._seq, self._current = seq, mapping

    def stage_all(self, tables: dict[str, DataFrame | Merge],
                  partition_by: dict[str, list[str]] | None = None) -> dict[str, str | dict]:
        """Stage every table (as concurrent Spark jobs); return where they lie for :meth:`commit`."""
        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(self.stage, name, df, parts.get(name)) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def write(self, tables: dict[str, DataFrame | Merge], partition_by: dict[str, list[str]] | None = None) -> None:
        """Stage every table, then publish them in one commit."""
        self.commit(self.stage_all(tables, partition_by))
