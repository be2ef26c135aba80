"""Manifest and document sync into keyed tables of a :class:`TableStore`.

Manifest sync is incremental: listings are compared with the file state, only
changed files are read, and their rows replace the stored rows by key. Data
tables are written first and the file state last, and one commit publishes
them together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.operators.documents import normalize_feed_sessions, normalize_operators, normalize_session_stats
from capflow.operators.manifests import manifest_cameras, manifest_sessions, manifest_trackers, read_manifests
from capflow.operators.merge import growing, keep_last, upsert
from capflow.session import ensure_conf
from capflow.sources.documents import documents
from capflow.sources.listing import MAX_DEPTH, changed_files, scan_layers
from capflow.sources.store import Merge, TableStore

SESSION_COLUMNS = ["layer", "session_id", "source_path", "scenario", "start_time", "end_time", "trigger_time",
                   "duration_seconds", "failed", "video_width", "video_height", "video_fps", "synced_at",
                   "metadata_json"]
SESSION_KEYS = ["layer", "session_id"]
CAMERA_COLUMNS = ["layer", "session_id", "camera_key", "name", "position", "serial", "synced_at"]
TRACKER_COLUMNS = ["layer", "session_id", "tracker_key", "serial", "model", "synced_at"]
TABLE_KEYS = {"sessions": SESSION_KEYS, "cameras": SESSION_KEYS + ["camera_key"],
              "trackers": SESSION_KEYS + ["tracker_key"]}
# The stored tables also keep the file each row came from, to rank rows of one run.
PUBLISHED_COLUMNS = {"sessions": SESSION_COLUMNS, "cameras": CAMERA_COLUMNS, "trackers": TRACKER_COLUMNS}
TOLERANCE_S = 1.0
STATE_COLUMNS = ["path", "mtime", "synced_at"]
REPORT_COLUMNS = ["listed_at", "layer", "files", "changed", "skipped", "unreadable", "sessions", "cameras",
                  "trackers"]

EMPTY_SCHEMAS = {
    "sessions": "layer string, session_id string, source_path string, scenario string, start_time timestamp, "
                "end_time timestamp, trigger_time timestamp, duration_seconds double, failed boolean, "
                "video_width int, video_height int, video_fps double, synced_at timestamp, metadata_json string, "
                "mtime double",
    "cameras": "layer string, session_id string, camera_key string, name string, position string, "
               "serial string, synced_at timestamp, source_path string, mtime double",
    "trackers": "layer string, session_id string, tracker_key string, serial string, model string, "
                "synced_at timestamp, source_path string, mtime double",
    "scan_state": "path string, mtime double, synced_at timestamp",
    "last_listed": "path string, listed_at timestamp",
    "sync_report": "listed_at timestamp, layer string, files bigint, changed bigint, skipped bigint, "
                   "unreadable bigint, sessions bigint, cameras bigint, trackers bigint",
}


def _table(store: TableStore, name: str) -> DataFrame:
    if store.exists(name):
        return store.read(name)
    return store.spark.createDataFrame([], EMPTY_SCHEMAS[name])


def _by_file(order_path: str = "source_path") -> list[Column]:
    return [F.col("mtime"), F.col(order_path)]


@dataclass
class ManifestBatch:
    """Winners of one batch of readable manifest files, keyed as the stored tables."""
    sessions: DataFrame
    cameras: DataFrame
    trackers: DataFrame


def flatten_batch(parsed: DataFrame) -> ManifestBatch:
    """Flatten readable parsed files; per key the file with the greatest (mtime, path) wins."""
    sessions = keep_last(manifest_sessions(parsed), SESSION_KEYS, _by_file())
    cameras = keep_last(manifest_cameras(parsed), SESSION_KEYS + ["camera_key"], _by_file())
    trackers = keep_last(manifest_trackers(parsed), SESSION_KEYS + ["tracker_key"], _by_file())
    return ManifestBatch(sessions, cameras, trackers)


def fold_history(history: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Decide, per path, in which listing runs the file counts as changed.

    ``history`` has one row per (path, run) with ``mtime``, ``ok`` (the
    version read cleanly) and ``cached_mtime`` (file state before the first
    run). The file state of a path only moves when a changed version reads
    cleanly, so the decision is a left fold over the path's runs in order,
    done with ``aggregate`` over its sorted history (as long as the number of
    runs, never the number of files). ``state_mtime`` is the file state that
    each run was compared with.
    """
    per_path = history.groupBy("path").agg(
        F.first("cached_mtime", ignorenulls=True).alias("cached_mtime"),
        F.array_sort(F.collect_list(F.struct("listed_at", "mtime", "ok", "version", "layer"))).alias("runs"))
    out_type = "array<struct<listed_at:timestamp,mtime:double,ok:boolean,version:bigint,layer:string,changed:boolean,state_mtime:double>>"
    init = F.struct(F.col("cached_mtime").alias("state"), F.array().cast(out_type).alias("out"))

    def step(acc, x):
        changed = acc["state"].isNull() | (F.abs(acc["state"] - x["mtime"]) > F.lit(tolerance_s))
        entry = F.struct(x["listed_at"].alias("listed_at"), x["mtime"].alias("mtime"), x["ok"].alias("ok"),
                         x["version"].alias("version"), x["layer"].alias("layer"), changed.alias("changed"),
                         acc["state"].alias("state_mtime"))
        state = F.when(changed & x["ok"], x["mtime"]).otherwise(acc["state"])
        return F.struct(state.alias("state"), F.concat(acc["out"], F.array(entry)).alias("out"))

    folded = per_path.select("path", F.aggregate("runs", init, step)["out"].alias("out"))
    return folded.select("path", F.inline("out"))


def _new_entries(store: TableStore, listing: DataFrame, state: DataFrame, max_depth: int) -> DataFrame:
    """Listing entries not applied yet, without their texts, beside the file state of their path.

    ``suspect`` marks every entry of a path that has no file state or was
    listed with another file time: only these texts need reading.
    """
    heads = scan_layers(listing.dropDuplicates(["listed_at", "path"]).drop("content"), max_depth,
                        keep=["listed_at"], latest=False)
    applied = _table(store, "last_listed").select("path", F.col("listed_at").alias("applied_at"))
    new = (heads.join(growing(applied), "path", "left")
           .where(F.col("applied_at").isNull() | (F.col("listed_at") > F.col("applied_at"))).drop("applied_at")
           .join(growing(state.select("path", F.col("mtime").alias("cached_mtime"))), "path", "left"))
    moved = F.col("cached_mtime").isNull() | (F.abs(F.col("mtime") - F.col("cached_mtime")) > TOLERANCE_S)
    suspects = new.where(moved).select("path").distinct().withColumn("suspect", F.lit(True))
    return new.join(growing(suspects), "path", "left").withColumn("suspect", F.coalesce("suspect", F.lit(False)))


def _merge(store: TableStore, table: str, rows: DataFrame, keys: list[str], order: list[str]) -> Merge:
    """New rows for a table of which the greatest by ``order`` stays for each key, whether it is stored or new."""
    stored = _table(store, table)
    return Merge(rows.select(*stored.columns), keys,
                 lambda held, new: keep_last(held.unionByName(new), keys, [F.col(c) for c in order]), stored)


def file_state(store: TableStore, initial: DataFrame | None = None) -> DataFrame:
    """The file state of the store; `initial` stands in for it until the first sync."""
    if store.exists("scan_state") or initial is None:
        return _table(store, "scan_state")
    return initial.select(*STATE_COLUMNS)


def apply_listings(store: TableStore, listing: DataFrame, max_depth: int = MAX_DEPTH,
                   initial_state: DataFrame | None = None) -> None:
    """Apply every listing entry that is newer than the last one applied for its path.

    Gives the tables that applying the listing runs one by one gives, also
    when a run arrives in parts: per key, the row from the latest run that
    changed it wins; the file state takes the last cleanly read changed
    version of each path. Texts of unchanged files are neither read nor
    parsed, and each distinct version is parsed once, however many runs list
    it. Only the parts of the tables that changed files fall into are written. Data, report and file state are published in one commit, so a crash
    leaves all of them as they were.
    """
    state = file_state(store, initial_state)
    entries = _new_entries(store, listing, state, max_depth).persist()
    versions = changes = None
    flat = {}
    try:
        first_state = {} if store.exists("scan_state") else {"scan_state": state}
        if entries.isEmpty():
            if first_state:
                store.write(first_state)
            return
        texts = (listing.select("path", "listed_at", "content")
                 .join(growing(entries.where("suspect").select("path", "listed_at", "layer")), ["path", "listed_at"])
                 .withColumn("version", F.when(F.col("content").isNotNull(), F.xxhash64("content"))))
        versions = read_manifests(texts.dropDuplicates(["path", "version"]).select("layer", "path", "version", "content"))
        versions = versions.select("path", "version", "error", "manifest").persist()
        history = (entries.where("suspect").drop("suspect")
                   .join(growing(texts.select("path", "listed_at", "version").distinct()), ["path", "listed_at"], "left")
                   .join(growing(versions.select("path", "version", F.col("error").isNull().alias("ok"))),
                         ["path", "version"], "left")
                   .withColumn("ok", F.coalesce("ok", F.lit(False))))
        changes = fold_history(history, TOLERANCE_S).where(F.col("changed")).persist()
        read = (changes.where("ok").select("layer", "path", "version", F.col("listed_at").alias("synced_at"), "mtime")
                .join(growing(versions), ["path", "version"]))
        flat = {"sessions": manifest_sessions(read), "cameras": manifest_cameras(read),
                "trackers": manifest_trackers(read)}
        # The report and the merges read these rows several times.
        flat = {name: rows.persist() for name, rows in flat.items()}
        data = {"sync_report": _report(store, entries, changes, flat)}
        after = {"last_listed": _merge(store, "last_listed", entries.select("path", "listed_at"), ["path"], ["listed_at"]), **first_state}
        if not changes.where("ok").isEmpty():
            newest = ["synced_at", "mtime", "source_path"]
            data |= {name: _merge(store, name, rows, TABLE_KEYS[name], newest) for name, rows in flat.items()}
            latest = keep_last(changes.where("ok").select("path", "mtime", F.col("listed_at").alias("synced_at")),
                               ["path"], [F.col("synced_at")])
            after["scan_state"] = Merge(latest, ["path"], lambda stored, new: upsert(stored, new, ["path"]), state)
        # The file state is written after the data that it vouches for.
        staged = store.stage_all(data)
        store.commit({**staged, **store.stage_all(after)})
    finally:
        for df in (entries, versions, changes, *flat.values()):
            if df is not None:
                df.unpersist()


def _report(store: TableStore, entries: DataFrame, changes: DataFrame, flat: dict[str, DataFrame]) -> DataFrame:
    """The sync report with the new entries counted in, one row per run and layer.

    When a run arrives in parts, their counts add up; a key that an earlier
    part of the run wrote is not counted again.
    """
    by = ["listed_at", "layer"]
    parts = [entries.groupBy(*by).agg(F.count(F.lit(1)).alias("files")),
             changes.groupBy(*by).agg(F.count(F.lit(1)).alias("changed"), F.count_if(~F.col("ok")).alias("unreadable"))]
    for name, rows in flat.items():
        key = ["synced_at", *TABLE_KEYS[name]]
        new = rows.select(*key).distinct().join(growing(_table(store, name).select(*key)), key, "left_anti")
        parts.append(new.groupBy(F.col("synced_at").alias("listed_at"), "layer").agg(F.count(F.lit(1)).alias(name)))
    out = _table(store, "sync_report")
    for part in parts:
        out = out.unionByName(part, allowMissingColumns=True)
    counts = [c for c in REPORT_COLUMNS if c not in (*by, "skipped")]
    total = out.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return total.withColumn("skipped", F.col("files") - F.col("changed")).select(*REPORT_COLUMNS)


def synced_table(store: TableStore, name: str) -> DataFrame:
    """A table of the manifest sync with its published columns; empty when nothing was synced."""
    table = _table(store, name)
    return table.select(*PUBLISHED_COLUMNS.get(name, table.columns))


def sync_manifests(spark: SparkSession, listing: DataFrame, store: TableStore,
                   scan_cache: DataFrame | None = None, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Apply every new listing entry to the store; return the final sessions table."""
    ensure_conf(spark)
    apply_listings(store, listing, max_depth, initial_state=scan_cache)
    return synced_table(store, "sessions")


def full_manifest_load(spark: SparkSession, listing: DataFrame, store: TableStore, now=None,
                       max_depth: int = MAX_DEPTH) -> DataFrame:
    """Rebuild sessions, cameras and trackers from the latest listing alone, ignoring file state.

    A fresh file state for the files read is written last.
    """
    ensure_conf(spark)
    if now is None:
        now = listing.agg(F.max("listed_at")).first()[0]
    stamp = F.lit(now).cast("timestamp")
    current = scan_layers(listing, max_depth, keep=["content"])
    write_manifests(store, read_manifests(current), stamp, {"last_listed": listing.groupBy("path").agg(F.max("listed_at").alias("listed_at"))})
    return synced_table(store, "sessions")


def write_manifests(store: TableStore, parsed: DataFrame, stamp: Column, after: dict[str, DataFrame], state: DataFrame | None = None) -> None:
    """Replace sessions, cameras and trackers by those of the parsed files, then write the file state and publish all together.

    The file state takes the file time of every file that was read cleanly;
    the rest of ``state`` stays in it. Tables in ``after`` are written with it.
    """
    batch = flatten_batch(parsed)
    tables = {"sessions": batch.sessions, "cameras": batch.cameras, "trackers": batch.trackers}
    staged = store.stage_all({name: df.withColumn("synced_at", stamp).select(*_table(store, name).columns) for name, df in tables.items()})
    read = parsed.where(F.col("error").isNull()).select("path", "mtime", stamp.alias("synced_at"))
    store.commit({**staged, **store.stage_all({"scan_state": read if state is None else upsert(state, read, ["path"]), **after})})


# -- documents -----------------------------------------------------------------

STAGING_KEYS = {"feed_sessions": "session_id", "session_stats": "session_id", "operators": "operator_id"}


def staging_batches(feed_lines: DataFrame, stats_lines: DataFrame, operator_lines: DataFrame) -> dict[str, DataFrame]:
    """Typed staging rows of the three collections, one per business key (the latest document wins)."""
    by_id = [F.col("mongo_id")]
    return {
        "feed_sessions": keep_last(normalize_feed_sessions(documents(feed_lines, ())), ["session_id"], by_id),
        "session_stats": keep_last(normalize_session_stats(documents(stats_lines, ())), ["session_id"], by_id),
        "operators": normalize_operators(documents(operator_lines)),
    }


def merge_staging(current: DataFrame | None, batch: DataFrame, key: str, now: Column) -> DataFrame:
    batch = batch.withColumn("loaded_at", now)
    if current is None:
        return batch
    return upsert(current, batch, [key])


def sync_documents(spark: SparkSession, feed_lines: DataFrame, stats_lines: DataFrame,
                   operator_lines: DataFrame, store: TableStore, now) -> DataFrame:
    """Reload the three collections into their staging tables, published together.

    Returns (staging_table, documents, rows): distinct documents read and the
    staging row count afterwards.
    """
    ensure_conf(spark)
    stamp = F.lit(now).cast("timestamp")
    batches = staging_batches(feed_lines, stats_lines, operator_lines)
    merged = {name: merge_staging(store.read(name) if store.exists(name) else None, df, STAGING_KEYS[name], stamp)
              for name, df in batches.items()}
    store.write(merged)
    counts = []
    for (name, lines) in zip(STAGING_KEYS, (feed_lines, stats_lines, operator_lines)):
        read = lines.groupBy(F.lit(name).alias("staging_table")).agg(F.count_distinct("oid").alias("documents"))
        rows = store.read(name).groupBy(F.lit(name).alias("staging_table")).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(read.join(rows, "staging_table", "full").select(
            "staging_table", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
