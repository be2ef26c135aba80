"""The values that synced, loaded and exported tables hold, worked out in plain Python from the same inputs."""

import json
import os
from collections import Counter

import pandas as pd
import pytest

from capflow.plans import jobs
from tests import rules as ref
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def listing(folder):
    return pd.read_parquet(os.path.join(folder, "manifest_files.parquet"))


@pytest.fixture(scope="module")
def synced(folder, listing):
    cache = pd.read_parquet(os.path.join(folder, "scan_cache.parquet"))
    return ref.simulate_sync(listing.to_dict("records"), cache.to_dict("records"))


def utc(value):
    return None if value is None else pd.Timestamp(value).tz_localize(None)


def test_device_counts_and_latency(spark, folder, synced):
    sessions, cameras, trackers, *_ = synced
    count = lambda devices: Counter(key[:2] for key in devices)
    want = {key: (count(cameras)[key], count(trackers)[key]) for key in sessions}
    assert {(r.layer, r.session_id): (r.cameras_count, r.trackers_count) for r in jobs.sessions_full(spark, folder).collect()} == want

    distinct = lambda devices, session: len({key[2] for key in devices if key[1] == session})
    want = {session: (distinct(cameras, session), distinct(trackers, session)) for _, session in sessions}
    assert {r.session_id: (r.camera_count, r.tracker_count) for r in jobs.session_device_counts(spark, folder).collect()} == want

    latency = {(r.layer, r.session_id): r for r in jobs.sync_latency(spark, folder).collect()}
    assert latency.keys() == sessions.keys()
    for key, r in latency.items():
        if r.end_time is None:
            assert r.capture_to_sync_latency_min is None
        else:
            minutes = (utc(sessions[key]["synced_at"]) - utc(r.end_time)).total_seconds() / 60
            assert r.capture_to_sync_latency_min == pytest.approx(minutes)


def test_device_upserts_and_full_load(spark, folder, listing):
    runs = sorted(listing.listed_at.unique())
    first, last = (ref.simulate_sync(listing[listing.listed_at == run].to_dict("records"), []) for run in (runs[0], runs[-1]))
    for kind, at, fields in (("camera", 1, ("name", "position", "serial")), ("tracker", 2, ("serial", "model"))):
        want = {key: (utc(dev["synced_at"]), *[dev[f] for f in fields]) for key, dev in {**first[at], **last[at]}.items()}
        got = {(r.layer, r.session_id, r.device_key): (utc(r.synced_at), *[r[f] for f in fields])
               for r in jobs.upsert_devices(spark, folder, kind).collect()}
        assert got == want

    current = listing.sort_values("listed_at").drop_duplicates("path", keep="last").assign(listed_at=runs[-1])
    sessions = ref.simulate_sync(current.to_dict("records"), [])[0]
    got = {(r.layer, r.session_id): (r.source_path, r.scenario, r.failed, utc(r.synced_at)) for r in jobs.full_manifest_load(spark, folder).collect()}
    assert got == {key: (s["source_path"], s["scenario"], s["failed"], utc(runs[-1])) for key, s in sessions.items()}


def newest_documents(folder, name):
    """By session id, the greatest document id; and the ids of all documents."""
    lines = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).drop_duplicates("oid")
    newest = {}
    for oid, text in zip(lines.oid, lines.doc, strict=True):
        session = ref.truthy_id(ref.read_manifest(text)[1].get("session_id"), oid)
        newest[session] = max(newest.get(session, ""), oid)
    return newest, set(lines.oid)


def test_document_staging(spark, folder):
    feed, feed_ids = newest_documents(folder, "feed_docs")
    stats, stats_ids = newest_documents(folder, "stats_docs")
    operators = set(pd.read_parquet(os.path.join(folder, "operator_docs.parquet")).oid)
    report = {r.staging_table: (r.documents, r["rows"]) for r in jobs.sync_documents(spark, folder).collect()}
    assert report == {"feed_sessions": (len(feed_ids), len(feed)), "session_stats": (len(stats_ids), len(stats)),
                      "operators": (len(operators), len(operators))}
    staged = jobs.upsert_staging(spark, folder).collect()
    assert {r.session_id: r.mongo_id for r in staged} == feed and len(staged) == len(feed)


def test_exported_fields(spark, folder):
    catalog = {r.session_dir: json.loads(r.metadata_json) for r in jobs.manifest_catalog(spark, folder).collect() if r.metadata_json}
    got = {r.session_dir: (json.loads(r.selected_json), r.n_fields) for r in jobs.export_manifest_fields(spark, folder).collect()}
    chosen = {name: {k: v for k, v in manifest.items() if k in jobs.EXPORT_KEYS} for name, manifest in catalog.items()}
    assert got == {name: (fields, len(fields)) for name, fields in chosen.items()}


def test_session_detail(spark, folder):
    frames = pd.read_parquet(os.path.join(folder, "pose_frames.parquet"))
    samples = pd.read_parquet(os.path.join(folder, "gripper_samples.parquet"))
    session = max(frames.session_id)
    frames, samples = frames[frames.session_id == session], samples[samples.session_id == session]
    [row] = jobs.session_detail(spark, folder).collect()
    assert (row.session_id, row.frame_count) == (session, len(frames))
    assert (row.start_ts, row.end_ts) == (frames.timestamp.dropna().min(), frames.timestamp.dropna().max())
    assert row.duration_s == pytest.approx((pd.Timestamp(row.end_ts) - pd.Timestamp(row.start_ts)).total_seconds(), abs=0.051)
    groups = {None if pd.isna(k) else k: g for k, g in samples.groupby("pince_id", dropna=False)}
    assert {g.pince_id: g.nb_mesures for g in row.grippers} == {k: len(g) for k, g in groups.items()}
    for g in row.grippers:
        assert g.max_ouverture_mm == pytest.approx(groups[g.pince_id].ouverture_mm.max(), abs=0.0051)


def test_absent_tracker_table_has_no_sessions(spark, scratch):
    assert jobs.list_sessions(spark, scratch).collect() == []
