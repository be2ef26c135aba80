"""One full refresh: sync manifests and documents, rebuild the fact, publish daily KPIs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from capflow.operators import bi
from capflow.plans import sync
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table


def capture_kpi_refresh(spark: SparkSession, data_dir: str, root: str, now=None) -> DataFrame:
    """Refresh the warehouse at ``root`` from the inputs in ``data_dir``.

    Manifests sync incrementally against the file state kept at ``root``, so a
    second refresh on unchanged input writes no manifest change. Returns the
    daily operator KPIs.
    """
    now = now or datetime.now(timezone.utc)
    store = TableStore(spark, root)
    sync.sync_manifests(spark, read_table(spark, data_dir, "manifest_files"), store,
                        read_table(spark, data_dir, "scan_cache"))
    sync.sync_documents(spark, *[read_table(spark, data_dir, n) for n in ("feed_docs", "stats_docs", "operator_docs")],
                        store, now)
    full = bi.sessions_full(*[sync.synced_table(store, name) for name in ("sessions", "cameras", "trackers")])
    store.write({"fact_capture_sessions": bi.fact_capture_sessions(
        store.read("feed_sessions"), store.read("session_stats"), store.read("operators"), full)})
    fact = store.read("fact_capture_sessions")
    store.write({"operator_activity_daily": bi.operator_activity_daily(fact),
                 "rig_activity_daily": bi.rig_activity_daily(fact)})
    return store.read("operator_activity_daily")
