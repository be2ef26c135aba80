"""Incremental manifest sync against a plain-Python run-by-run simulation."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from capflow.plans import jobs, sync
from capflow.session import work_dir
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table
from capflow.streaming.manifests import sync_manifests_stream
from tests import rules as ref
from tests.conftest import data_root


def _expected(folder):
    listing = pd.read_parquet(os.path.join(folder, "manifest_files.parquet")).to_dict("records")
    cache = pd.read_parquet(os.path.join(folder, "scan_cache.parquet")).to_dict("records")
    return ref.simulate_sync(listing, cache)


def _compare(store, expected):
    sessions, cameras, trackers, state, report = expected
    got = {(r.layer, r.session_id): r.asDict() for r in store.read("sessions").collect()}
    assert set(got) == set(sessions)
    for key, want in sessions.items():
        have = got[key]
        assert have["source_path"] == want["source_path"]
        assert have["failed"] == want["failed"]
        assert have["scenario"] == want["scenario"]
        assert pd.Timestamp(have["synced_at"]).tz_localize(None) == pd.Timestamp(want["synced_at"]).tz_localize(None)
    got_c = {(r.layer, r.session_id, r.camera_key): (r.name, r.serial) for r in store.read("cameras").collect()}
    assert got_c == {k: (v["name"], v["serial"]) for k, v in cameras.items()}
    got_t = {(r.layer, r.session_id, r.tracker_key): r.model for r in store.read("trackers").collect()}
    assert got_t == {k: v["model"] for k, v in trackers.items()}
    got_state = {r.path: r.mtime for r in store.read("scan_state").collect()}
    assert got_state == {p: m for p, (m, _) in state.items()}
    got_report = {(pd.Timestamp(r.listed_at).tz_localize(None), r.layer):
                  (r.files, r.changed, r.unreadable, r.sessions, r.cameras, r.trackers)
                  for r in store.read("sync_report").collect() if r.files is not None}
    want_report = {(pd.Timestamp(k[0]).tz_localize(None), k[1]): v for k, v in report.items()}
    assert {k: v for k, v in got_report.items() if k in want_report} == want_report
    assert set(want_report) <= set(got_report)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_matches_simulation_and_rerun_writes_nothing(spark, folder):
    d = os.path.join(data_root(), folder)
    store = TableStore(spark, work_dir(spark, "test-sync"))
    listing = read_table(spark, d, "manifest_files")
    sync.sync_manifests(spark, listing, store, read_table(spark, d, "scan_cache"))
    _compare(store, _expected(d))
    def snapshot():
        return {t: sorted(map(tuple, store.read(t).collect())) for t in ("sessions", "cameras", "trackers", "scan_state")}

    before = snapshot()
    current = store.current()
    sync.sync_manifests(spark, listing, store)
    assert store.current() == current and snapshot() == before


def test_run_in_parts_and_quiet_run_equal_whole_runs(spark, sf01):
    listing, cache = read_table(spark, sf01, "manifest_files"), read_table(spark, sf01, "scan_cache")
    store = TableStore(spark, work_dir(spark, "test-parts"))
    runs = [r[0] for r in listing.select("listed_at").distinct().orderBy("listed_at").collect()]
    for run in runs:
        for part in (0, 1):
            rows = listing.where((F.col("listed_at") == F.lit(run)) & (F.crc32("path") % 2 == part))
            sync.sync_manifests(spark, rows, store, cache)
    _compare(store, _expected(sf01))
    # A later listing of files whose state is current changes no data but is reported.
    state = store.read("scan_state").select("path", F.col("mtime").alias("known"))
    quiet = (listing.where(F.col("listed_at") == F.lit(runs[-1])).join(state, "path")
             .where("mtime = known").drop("known").withColumn("listed_at", F.col("listed_at") + F.expr("interval 1 day")))
    sessions = store.path("sessions")
    sync.sync_manifests(spark, quiet, store)
    report = store.read("sync_report").where(F.col("listed_at") > F.lit(runs[-1])).collect()
    assert report and all(r.files == r.skipped > 0 and r.changed == r.sessions == 0 for r in report)
    assert store.path("sessions") == sessions


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for name in ("manifest_files", "scan_cache", "feed_docs"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.sync_manifests_stream, jobs.sync_documents_stream):
        keys = [sorted(r.session_id for r in job(spark, d).select("session_id").collect()) for d in (sf001, scratch)]
        assert keys[0] and keys[0] == keys[1]


def test_stream_with_restart_equals_batch(spark, sf01, scratch):
    listing = pd.read_parquet(os.path.join(sf01, "manifest_files.parquet"))
    source = os.path.join(scratch, "listings")
    os.makedirs(source)
    # Each listing run arrives as its own file, in run order.
    for i, (_, run) in enumerate(sorted(listing.groupby("listed_at"), key=lambda kv: kv[0])):
        run.to_parquet(os.path.join(source, f"run-{i:03d}.parquet"))
    store = TableStore(spark, work_dir(spark, "test-stream"))
    ckpt = os.path.join(scratch, "ckpt")
    cache = read_table(spark, sf01, "scan_cache")
    first = sync_manifests_stream(spark, source, store, ckpt, cache, available_now=True, max_files_per_trigger=1)
    first.awaitTermination()
    # A restart from the same checkpoint finds nothing new and changes nothing.
    before = store.current()
    again = sync_manifests_stream(spark, source, store, ckpt, cache, available_now=True, max_files_per_trigger=1)
    again.awaitTermination()
    assert store.current() == before
    # Losing the checkpoint replays every run; the store knows they are done.
    replay = sync_manifests_stream(spark, source, store, os.path.join(scratch, "ckpt-new"), cache, available_now=True)
    replay.awaitTermination()
    assert store.current() == before
    _compare(store, _expected(sf01))


def test_refresh_twice_writes_no_manifest_change(spark, sf001):
    from capflow.plans.refresh import capture_kpi_refresh
    root = work_dir(spark, "test-refresh")
    first = sorted(map(tuple, capture_kpi_refresh(spark, sf001, root).collect()))
    store = TableStore(spark, root)
    tables = {t: store.path(t) for t in ("sessions", "cameras", "trackers", "scan_state")}
    second = sorted(map(tuple, capture_kpi_refresh(spark, sf001, root).collect()))
    store.refresh()
    assert first == second
    assert {t: store.path(t) for t in tables} == tables
