"""The capture warehouse: input tables of one data folder plus the synced tables.

A :class:`Warehouse` reads the input tables by name and keeps the synced
manifest tables, staging tables, the fact and its rollups in a
:class:`TableStore` under the cluster's checkpoint folder. As long as the files
of the data folder stay the same, all jobs that one Spark application runs over
it share one store: the first one that needs a table builds it, and the others
read it.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.operators import bi
from capflow.plans import sync
from capflow.session import checkpoint_root, ensure_conf
from capflow.sources.folders import literal
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present state of a data folder: it changes with the path, size or time of any file in it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal(data_dir))
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{data_dir.rstrip('/')}:{n}:{total}".encode()).hexdigest()[:16]


def shared_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder for what the jobs of this Spark application derive from a data folder in its present state."""
    return f"{checkpoint_root(spark)}/capflow/{name}-{spark.sparkContext.applicationId}-{input_version(spark, data_dir)}"


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = ensure_conf(spark)
        self.data_dir = data_dir
        self.store = TableStore(spark, root or shared_dir(spark, data_dir, "warehouse"))
        self._staging: dict[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- manifests ------------------------------------------------------------
    def sync_manifests(self) -> DataFrame:
        """Sync every listing run once; return the final sessions table."""
        return self.synced("sessions").select(*sync.SESSION_COLUMNS)

    def synced(self, name: str) -> DataFrame:
        """A table of the manifest sync (sessions, cameras, trackers, scan_state, sync_report)."""
        if not self.store.exists("scan_state"):
            sync.sync_manifests(self.spark, self.table("manifest_files"), self.store, self.table("scan_cache"))
        return sync.synced_table(self.store, name)

    def sessions_full(self) -> DataFrame:
        return bi.sessions_full(self.synced("sessions"), self.synced("cameras"), self.synced("trackers"))

    # -- documents ------------------------------------------------------------
    def staging(self) -> dict[str, DataFrame]:
        """Staging rows of a reload from empty tables (as written by sync_documents)."""
        if self._staging is None:
            self._staging = sync.staging_batches(self.table("feed_docs"), self.table("stats_docs"),
                                                 self.table("operator_docs"))
        return self._staging

    def staging_tables(self) -> dict[str, DataFrame]:
        """The staging tables as written by a reload, with their load time; the fact then reads them too."""
        if not all(self.store.exists(name) for name in sync.STAGING_KEYS):
            sync.sync_documents(self.spark, self.table("feed_docs"), self.table("stats_docs"),
                                self.table("operator_docs"), self.store, datetime.now(timezone.utc))
        self._staging = {name: self.store.read(name) for name in sync.STAGING_KEYS}
        return self._staging

    # -- fact ---------------------------------------------------------------------
    def fact(self, one_layer: bool = False) -> DataFrame:
        """The session fact, written to the store so both rollups read one copy."""
        name = "fact_capture_sessions_one_layer" if one_layer else "fact_capture_sessions"
        if not self.store.exists(name):
            st = self.staging()
            fact = bi.fact_capture_sessions(st["feed_sessions"], st["session_stats"], st["operators"],
                                            self.sessions_full(), one_layer=one_layer)
            self.store.write({name: fact})
        return self.store.read(name)

    def rollups(self) -> dict[str, DataFrame]:
        build = {"operator_activity_daily": bi.operator_activity_daily, "rig_activity_daily": bi.rig_activity_daily}
        missing = {name: rollup(self.fact()) for name, rollup in build.items() if not self.store.exists(name)}
        if missing:
            self.store.write(missing)
        return {name: self.store.read(name) for name in build}
