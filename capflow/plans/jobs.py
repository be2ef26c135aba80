"""Ready-to-run jobs over one data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``: telemetry lines
(``pose_frames``, ``gripper_samples``), the telemetry root listing
(``root_entries``), listings of the manifest layers with their file state
(``manifest_files``, ``scan_cache``) and three document exports
(``feed_docs``, ``stats_docs``, ``operator_docs``). Jobs that write tables
write them under the session's checkpoint folder. Parameters have defaults
so every job can run unattended; pass them to choose otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.functions.jsontext import sanitize_json
from capflow.operators import bi, catalog, documents as docops, labor, manifest_reports, manifests, occupancy, recording, telemetry
from capflow.operators.merge import keep_last, upsert
from capflow.plans import audit, capture_fact, history, publish, refresh, restate, sync, telemetry_tables
from capflow.plans.collections import COLLECTIONS as STAGED_COLLECTIONS, merge_changes, typed_versions
from capflow.plans.warehouse import Warehouse, shared_dir
from capflow.session import ensure_conf, work_dir
from capflow.sources import listing
from capflow.sources.documents import COLLECTIONS, documents, read_documents as read_document_exports
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table, stream_path, written
from capflow.streaming import collections as collection_stream, documents as document_stream, manifests as manifest_stream

STAGING_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _now():
    return datetime.now(timezone.utc)


# -- BI model ---------------------------------------------------------------------

def sessions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).sessions_full()


def session_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return bi.session_device_counts(wh.synced("sessions"), wh.synced("cameras"), wh.synced("trackers"))


def dim_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.dim_operators(Warehouse(spark, data_dir).staging()["operators"])


def session_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Warehouse(spark, data_dir).staging()["feed_sessions"]
    return bi.with_shift(feed).select("session_id", "hour", "shift", "duration_s", "raw_hours")


def unify_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    st = Warehouse(spark, data_dir).staging()
    return bi.unify_sessions(st["feed_sessions"], st["session_stats"])


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.prefer_source(unify_sessions(spark, data_dir))


def sessions_with_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    st = Warehouse(spark, data_dir).staging()
    preferred = bi.prefer_source(bi.unify_sessions(st["feed_sessions"], st["session_stats"]))
    return bi.with_operator(preferred, bi.dim_operators(st["operators"]))


def sessions_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    st = wh.staging()
    preferred = bi.prefer_source(bi.unify_sessions(st["feed_sessions"], st["session_stats"]))
    return bi.with_manifest(preferred, wh.sessions_full()).select(
        "session_id", "source", "operator", "session_date", *bi.MANIFEST_COLUMNS)


def sync_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.sync_latency(Warehouse(spark, data_dir).sessions_full())


def fact_capture_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).fact()


def fact_capture_sessions_one_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).fact(one_layer=True)


def operator_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).rollups()["operator_activity_daily"]


def rig_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).rollups()["rig_activity_daily"]


def session_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    st = wh.staging()
    return bi.session_source_coverage(st["feed_sessions"], st["session_stats"], wh.synced("sessions"),
                                      wh.table("pose_frames"))


# -- documents ----------------------------------------------------------------------

def _all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in COLLECTIONS:
        drop = ("password",) if name == "operator_docs" else ()
        parts.append(documents(read_table(spark, data_dir, name), drop).withColumn("collection", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_document_exports(*[read_table(spark, data_dir, n) for n in COLLECTIONS])


def coerce_document_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return docops.coerce_document_values(_all_documents(spark, data_dir))


def normalize_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return docops.normalize_feed_sessions(documents(read_table(spark, data_dir, "feed_docs"), ()))


def normalize_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return docops.normalize_session_stats(documents(read_table(spark, data_dir, "stats_docs"), ()))


def normalize_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return docops.normalize_operators(documents(read_table(spark, data_dir, "operator_docs")))


def latest_per_key(spark: SparkSession, data_dir: str, collection: str = "feed_docs") -> DataFrame:
    """One row per session id of a document batch, the greatest document id winning."""
    normalize = {"feed_docs": normalize_feed_sessions, "stats_docs": normalize_session_stats}[collection]
    return keep_last(normalize(spark, data_dir), ["session_id"], [F.col("mongo_id")])


def _oid_time(oid: F.Column) -> F.Column:
    """Creation time of a document id: its first 8 hex digits as epoch seconds."""
    return F.timestamp_seconds(F.conv(F.substring(oid, 1, 8), 16, 10).cast("bigint"))


def upsert_staging(spark: SparkSession, data_dir: str, now=None, cutoff=STAGING_CUTOFF) -> DataFrame:
    """Merge each collection's batch into a staging table holding the documents before ``cutoff``.

    Writes the three staging tables; returns the feed staging table.
    """
    ensure_conf(spark)
    now = F.lit(now or _now()).cast("timestamp")
    cut = F.lit(cutoff).cast("timestamp")
    store = TableStore(spark, work_dir(spark, "staging"))
    lines = {name: read_table(spark, data_dir, name) for name in COLLECTIONS}
    full = sync.staging_batches(*lines.values())
    early = sync.staging_batches(*[df.where(_oid_time(F.col("oid")) < cut) for df in lines.values()])
    merged = {}
    for name, key in sync.STAGING_KEYS.items():
        current = early[name].withColumn("loaded_at", cut)
        merged[name] = sync.merge_staging(current, full[name], key, now)
    store.write(merged)
    return store.read("feed_sessions")


def document_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the staging columns cannot type, also written to a quarantine table next to the staging tables."""
    wh = Warehouse(spark, data_dir)
    wh.staging_tables()
    if not wh.store.exists("quarantine_document_values"):
        wh.store.write({"quarantine_document_values": docops.document_coercion_failures(_all_documents(spark, data_dir))})
    return wh.store.read("quarantine_document_values")


def sync_documents(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "staging"))
    return sync.sync_documents(spark, *[read_table(spark, data_dir, n) for n in COLLECTIONS], store, now or _now())


# -- manifest sync --------------------------------------------------------------------

def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_files")


def scan_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.scan_layers(_listing(spark, data_dir))


def changed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = listing.scan_layers(_listing(spark, data_dir))
    return listing.changed_files(listed, read_table(spark, data_dir, "scan_cache")).select(
        "layer", "path", "mtime", "cached_mtime", "reason")


def _current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.scan_layers(_listing(spark, data_dir), keep=["content", "size_bytes", "listed_at"])


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    files = listing.changed_files(_current_files(spark, data_dir), read_table(spark, data_dir, "scan_cache"))
    return manifests.read_manifests(files).select("layer", "path", "mtime", "error", "metadata_json")


def sanitize_manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _listing(spark, data_dir).dropDuplicates(["path", "listed_at"])
    return rows.select("path", "listed_at", sanitize_json(F.col("content")).alias("clean"))


def _current_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return manifests.read_manifests(_current_files(spark, data_dir))


def manifest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_sessions(_current_parsed(spark, data_dir)).drop("mtime")


def manifest_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_cameras(_current_parsed(spark, data_dir)).drop("mtime")


def manifest_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_trackers(_current_parsed(spark, data_dir)).drop("mtime")


def _run_batches(spark: SparkSession, data_dir: str):
    """Flattened winners of the earliest and of the latest listing run, each taken alone."""
    ensure_conf(spark)
    files = _listing(spark, data_dir)
    first, last = files.agg(F.min("listed_at"), F.max("listed_at")).first()

    def batch(run):
        entries = files.where(F.col("listed_at") == F.lit(run)).dropDuplicates(["path"])
        listed = listing.scan_layers(entries, keep=["content"], latest=False)
        return sync.flatten_batch(manifests.read_manifests(listed))

    return first, batch(first), last, batch(last)


def upsert_sessions(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    first, current, last, batch = _run_batches(spark, data_dir)
    stored = current.sessions.withColumn("synced_at", F.lit(first).cast("timestamp")).select(*sync.SESSION_COLUMNS)
    return upsert(stored, batch.sessions, sync.SESSION_KEYS, ("synced_at", F.lit(now or last).cast("timestamp")))


DEVICE_COLUMNS = ["layer", "session_id", "device_key", "name", "position", "serial", "model", "synced_at"]


def _as_devices(df: DataFrame, key: str) -> DataFrame:
    cols = {c: F.col(c) if c in df.columns else F.lit(None).cast("string") for c in ("name", "position", "serial", "model")}
    return df.select("layer", "session_id", F.col(key).alias("device_key"), *[v.alias(k) for k, v in cols.items()])


def upsert_devices(spark: SparkSession, data_dir: str, kind: str = "camera", now=None) -> DataFrame:
    first, current, last, batch = _run_batches(spark, data_dir)
    pick = {"camera": ("cameras", "camera_key"), "tracker": ("trackers", "tracker_key")}
    attr, key = pick[kind]
    stored = _as_devices(getattr(current, attr), key).withColumn("synced_at", F.lit(first).cast("timestamp"))
    incoming = _as_devices(getattr(batch, attr), key)
    return upsert(stored, incoming, ["layer", "session_id", "device_key"],
                  ("synced_at", F.lit(now or last).cast("timestamp"))).select(*DEVICE_COLUMNS)


def update_scan_state(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Sync the current listing for the first time and return the file state, which is written after the manifests' rows."""
    ensure_conf(spark)
    state = read_table(spark, data_dir, "scan_cache").select(*sync.STATE_COLUMNS)
    changed = manifests.read_manifests(listing.changed_files(_current_files(spark, data_dir), state))
    if now is None:
        now = _listing(spark, data_dir).agg(F.max("listed_at")).first()[0]
    store = TableStore(spark, work_dir(spark, "file-state"))
    sync.write_manifests(store, changed, F.lit(now).cast("timestamp"), {}, state)
    return store.read("scan_state")


def sync_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).sync_manifests()


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).synced("sync_report").select(*sync.REPORT_COLUMNS)


def full_manifest_load(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "full-load"))
    return sync.full_manifest_load(spark, _listing(spark, data_dir), store, now)


def manifest_read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current manifest files that cannot be used, also written to a quarantine table."""
    ensure_conf(spark)
    files = _listing(spark, data_dir)
    current = manifests.read_manifests(_current_files(spark, data_dir)).where(F.col("error").isNotNull())
    seen = (files.groupBy("path", "mtime").agg(F.min("listed_at").alias("first_listed_at"),
                                                 F.count_distinct("listed_at").alias("listings")))
    out = current.join(seen, ["path", "mtime"], "left").select(
        "layer", "path", "mtime", "error", "first_listed_at", "listings", F.col("size_bytes").alias("bytes"))
    store = TableStore(spark, work_dir(spark, "quarantine"))
    store.write({"quarantine_manifests": out})
    return store.read("quarantine_manifests")


def manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each manifest over the listing runs, and what each sync run did with it."""
    ensure_conf(spark)
    return history.manifest_history(_listing(spark, data_dir), read_table(spark, data_dir, "scan_cache"))


def layer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest fields in which the layer copies of a session differ."""
    return manifest_reports.layer_disagreements(Warehouse(spark, data_dir).synced("sessions"))


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, failures and time span of every camera and tracker serial."""
    wh = Warehouse(spark, data_dir)
    return manifest_reports.device_usage(wh.synced("sessions"), wh.synced("cameras"), wh.synced("trackers"))


def capture_kpi_refresh(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    return refresh.capture_kpi_refresh(spark, data_dir, work_dir(spark, "refresh"), now)


# -- manifest exploration ---------------------------------------------------------------

def manifest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_conf(spark)
    return catalog.manifest_catalog(read_table(spark, data_dir, "root_entries"))


def manifest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.manifest_keys(manifest_catalog(spark, data_dir))


def get_manifest(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    """One session's manifest; by default the first catalog session with a usable manifest."""
    ensure_conf(spark)
    if session_id is None:
        first = (manifest_catalog(spark, data_dir).where(F.col("metadata_json").isNotNull())
                 .orderBy(*catalog.catalog_order()).select("session_dir").first())
        session_id = first[0] if first else "session_"
    return catalog.get_manifest(spark, read_table(spark, data_dir, "root_entries"), session_id)


def search_manifests(spark: SparkSession, data_dir: str, text: str = "fold_towel") -> DataFrame:
    return catalog.search_manifests(manifest_catalog(spark, data_dir), text)


def top_manifest_matches(spark: SparkSession, data_dir: str, text: str = "cam_a", k: int = catalog.TOP_MATCHES) -> DataFrame:
    return catalog.top_manifest_matches(manifest_catalog(spark, data_dir), text, k)


def search_manifest_fields(spark: SparkSession, data_dir: str, text: str = "m3") -> DataFrame:
    return catalog.search_manifest_fields(manifest_catalog(spark, data_dir), text)


EXPORT_KEYS = ("session_id", "scenario", "failed", "video_config")


def export_manifest_fields(spark: SparkSession, data_dir: str, keys=EXPORT_KEYS, target: str | None = None) -> DataFrame:
    """Cut manifests to ``keys`` and write one JSON document per session to ``target``."""
    exported = catalog.export_manifest_fields(manifest_catalog(spark, data_dir), set(keys))
    store = TableStore(spark, work_dir(spark, "exports"))
    store.write({"manifest_fields": exported})
    result = store.read("manifest_fields")
    catalog.write_manifest_exports(result, target or work_dir(spark, "manifest-json"))
    return result


def summarize_manifest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.summarize_manifest_fields(manifest_catalog(spark, data_dir))


def flatten_manifests(spark: SparkSession, data_dir: str, max_depth: int | None = None) -> DataFrame:
    return catalog.flatten_manifests(spark, manifest_catalog(spark, data_dir), max_depth)


def discover_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    found = listing.discover_sessions(read_table(spark, data_dir, "root_entries"))
    return listing.require_rows(found, "session folder")


# -- telemetry ------------------------------------------------------------------------

def _tracker(spark, data_dir):
    return read_table(spark, data_dir, "pose_frames")


def _gripper(spark, data_dir):
    return read_table(spark, data_dir, "gripper_samples")


def _default_session(spark, data_dir) -> str:
    """The newest session id of the tracker table."""
    row = _tracker(spark, data_dir).agg(F.max("session_id")).first()
    return row[0] if row and row[0] is not None else ""


def list_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session ids of the tracker table, newest first; none while there is no such table."""
    try:
        tracker = _tracker(spark, data_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "session_id string")
    return telemetry.distinct_sessions(tracker)


def tracker_page(spark: SparkSession, data_dir: str, session_id: str | None = None, limit: int = 100,
                 offset: int = 0) -> DataFrame:
    return telemetry.tracker_page(_tracker(spark, data_dir), session_id or _default_session(spark, data_dir),
                                  limit, offset)


def tracker_pose(spark: SparkSession, data_dir: str, session_id: str | None = None, tracker_num=1,
                 limit: int = 100, offset: int = 0) -> DataFrame:
    return telemetry.tracker_pose(_tracker(spark, data_dir), session_id or _default_session(spark, data_dir),
                                  tracker_num, limit, offset)


def gripper_page(spark: SparkSession, data_dir: str, session_id: str | None = None, gripper: int = 1,
                 limit: int = 100, offset: int = 0) -> DataFrame:
    return telemetry.gripper_page(_gripper(spark, data_dir), session_id or _default_session(spark, data_dir),
                                  gripper, limit, offset)


def tracker_summary(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return telemetry.tracker_summary(_tracker(spark, data_dir), session_id)


def gripper_summary(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return telemetry.gripper_summary(_gripper(spark, data_dir), session_id)


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.session_timing(telemetry.tracker_summary(_tracker(spark, data_dir)))


def frames_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.frames_per_session(_tracker(spark, data_dir))


def tracker_mean(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return telemetry.tracker_mean(_tracker(spark, data_dir), session_id or _default_session(spark, data_dir))


def gripper_stats_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.gripper_stats_by_session(_gripper(spark, data_dir))


def telemetry_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_series(_tracker(spark, data_dir), _gripper(spark, data_dir))


def session_detail(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return telemetry.session_detail(_tracker(spark, data_dir), _gripper(spark, data_dir),
                                    session_id or _default_session(spark, data_dir))


def tracking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and lost frames and the longest dropout of each session's trackers."""
    return recording.tracking_quality(_tracker(spark, data_dir))


def frames_with_grippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracker frame with the latest reading of both grippers."""
    return recording.frames_with_grippers(_tracker(spark, data_dir), _gripper(spark, data_dir))


# -- tables on storage ------------------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, warehouse: str, loaded: DataFrame | None = None) -> DataFrame:
    return telemetry_tables.load_telemetry(spark, read_table(spark, data_dir, "root_entries"), _tracker(spark, data_dir),
                _gripper(spark, data_dir), warehouse, loaded)


def load_telemetry(spark: SparkSession, data_dir: str, loaded: DataFrame | None = None) -> DataFrame:
    """Load every listed session's telemetry into a new warehouse and report each (session, table)."""
    return _load(spark, data_dir, work_dir(spark, "telemetry"), loaded)


def bi_datasets(wh: Warehouse) -> dict[str, DataFrame]:
    """The eleven BI datasets of a warehouse, by name."""
    st = wh.staging_tables()
    rollups = wh.rollups()
    return {
        "sessions": wh.synced("sessions"), "cameras": wh.synced("cameras"), "trackers": wh.synced("trackers"),
        "sessions_full": wh.sessions_full(), "feed_sessions": st["feed_sessions"],
        "session_stats": st["session_stats"], "operators": st["operators"],
        "dim_operators": bi.dim_operators(st["operators"]), "fact_capture_sessions": wh.fact(),
        "operator_activity_daily": rollups["operator_activity_daily"],
        "rig_activity_daily": rollups["rig_activity_daily"],
    }


def _register(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Load telemetry and register it with the BI datasets in a database of the data folder's own; return both."""
    warehouse = shared_dir(spark, data_dir, "telemetry")
    database = telemetry_tables.database_of(warehouse)
    _load(spark, data_dir, warehouse)
    return database, telemetry_tables.register_tables(spark, warehouse, bi_datasets(Warehouse(spark, data_dir)), database)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the telemetry tables and the BI datasets of a data folder under stable names, in a database of its own."""
    return _register(spark, data_dir)[1]


def publish_bi_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return publish.publish(bi_datasets(Warehouse(spark, data_dir)), target or work_dir(spark, "published"))


DEFAULT_ADHOC_SQL = ("SELECT session_id, COUNT(*) AS frames, MIN(timestamp) AS start_ts, MAX(timestamp) AS end_ts "
                     "FROM tracker_positions GROUP BY session_id ORDER BY session_id DESC")


def adhoc_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL, args: dict | None = None) -> DataFrame:
    """Run a read-only statement over the telemetry tables and BI datasets of ``data_dir``.

    Each data folder has a database of its own, so statements over several of
    them never see each other's tables. The tables are loaded once.
    """
    publish.require_read_only(sql)
    session = ensure_conf(spark.newSession())
    database, _ = _register(session, data_dir)
    session.catalog.setCurrentDatabase(database)
    return publish.adhoc_query(session, sql, args)


# -- streams ------------------------------------------------------------------------------

def sync_manifests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous manifest sync over the listing table once to completion; return sessions."""
    store = TableStore(spark, work_dir(spark, "stream-manifests"))
    query = manifest_stream.sync_manifests_stream(spark, stream_path(data_dir, "manifest_files"), store,
                                                  work_dir(spark, "stream-ckpt"),
                                                  read_table(spark, data_dir, "scan_cache"), available_now=True)
    query.awaitTermination()
    return sync.synced_table(store, "sessions")


def sync_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous feed load over the feed export once to completion; return the staging table."""
    store = TableStore(spark, work_dir(spark, "stream-documents"))
    query = document_stream.sync_documents_stream(spark, stream_path(data_dir, "feed_docs"), store,
                                                  work_dir(spark, "stream-ckpt"), available_now=True)
    query.awaitTermination()
    return store.read(document_stream.TABLE)


def sync_collections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous load of all collections over their written versions once to completion.

    Returns the rows of the three staging tables in one shape.
    """
    store = TableStore(spark, work_dir(spark, "stream-collections"))
    query = collection_stream.sync_collections_stream(spark, stream_path(data_dir, "doc_changes"), store,
                                                      work_dir(spark, "stream-ckpt"), available_now=True)
    query.awaitTermination()
    types = {"duration_s": "double", "failed": "boolean", "hourly_cost": "decimal(12,4)"}
    tables = []
    for name, collection in STAGED_COLLECTIONS.items():
        table = store.read(name)
        values = [F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in types.items()]
        tables.append(table.select(F.lit(name).alias("staging_table"), F.col(collection.key).alias("row_key"),
                                   F.col(collection.document_id).alias("mongo_id"), "written_at", *values, "raw_doc"))
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def restate_daily_kpis(spark: SparkSession, data_dir: str, cutoff: datetime = STAGING_CUTOFF) -> DataFrame:
    """Publish the daily station KPIs as of ``cutoff``, then correct the days that later document versions changed."""
    ensure_conf(spark)
    changes = read_table(spark, data_dir, "doc_changes")
    before = written(restate.sessions_of(changes.where(F.col("written_at") <= F.lit(cutoff))), "sessions-before")
    after = written(restate.sessions_of(changes), "sessions-after")
    target = work_dir(spark, "daily-kpis")
    restate.publish_days(before, target)
    return restate.restate_daily_kpis(before, after, target)


def refresh_capture_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the fact and both rollups current over all listing runs and document changes; report what each run changed.

    A last run takes in the documents written after the last listing.
    """
    ensure_conf(spark)
    listing, changes = _listing(spark, data_dir), read_table(spark, data_dir, "doc_changes")
    runs = [r.run_at for r in listing.select(F.col("listed_at").alias("run_at")).distinct().orderBy("run_at").collect()]
    last_written = changes.agg(F.max("written_at")).first()[0]
    if last_written is not None and (not runs or last_written > runs[-1]):
        runs.append(last_written)
    store = TableStore(spark, work_dir(spark, "fact"))
    before = F.lit(True)
    for run in runs:
        until = F.col("written_at") <= F.lit(run)
        sync.apply_listings(store, listing.where(F.col("listed_at") == F.lit(run)), initial_state=read_table(spark, data_dir, "scan_cache"))
        merge_changes(store, changes.where(before & until), run)
        capture_fact.refresh_fact(store, run)
        before = ~until
    return store.read("fact_runs")


def reduce_telemetry_series(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """Every session's chart series in at most ``buckets`` stretches that keep all extremes."""
    return recording.reduce_telemetry_series(_tracker(spark, data_dir), _gripper(spark, data_dir), buckets)


def gripper_on_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches during which each gripper's switch stayed on."""
    return recording.gripper_on_spans(_gripper(spark, data_dir))


def station_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy, doubly used and idle time of every station and day."""
    return occupancy.station_occupancy_daily(latest_per_key(spark, data_dir))


def audit_manifest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows in which the synced manifest tables differ from a rebuild out of the latest listing."""
    wh = Warehouse(spark, data_dir)
    wh.synced("sessions")
    rebuilt = TableStore(spark, work_dir(spark, "audit"))
    sync.full_manifest_load(spark, _listing(spark, data_dir), rebuilt)
    return audit.audit_manifest_tables(wh.store, rebuilt)


def labor_cost_at_past_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and cost per operator and month, at the rates of the days of capture and at today's."""
    ensure_conf(spark)
    changes = read_table(spark, data_dir, "doc_changes")
    return labor.labor_cost_at_past_rates(restate.sessions_of(changes), typed_versions(changes, "operators"))


def atypical_demonstrations(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """How far each session's hand path strays from the typical path of its scenario."""
    return recording.atypical_demonstrations(_tracker(spark, data_dir), prefer_source(spark, data_dir), points)
