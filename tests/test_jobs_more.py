"""Pages, single-run upserts, file state and read errors, checked against plain Python."""

import os

import pandas as pd
import pytest

from capflow.plans import jobs
from tests import rules as ref
from tests.conftest import data_root


def _sort_key(v):
    return (v is None or v != v, v if v == v and v is not None else 0)


@pytest.fixture(scope="module")
def frames(sf01):
    return pd.read_parquet(os.path.join(sf01, "pose_frames.parquet"))


def test_tracker_page_order_and_clamps(spark, sf01, frames):
    sid = frames.session_id.value_counts().index[0]
    rows = frames[frames.session_id == sid]
    keys = sorted(((None if pd.isna(f) else int(f), None if pd.isna(t) else int(t))
                   for f, t in zip(rows.frame_number, rows.timestamp_ns)),
                  key=lambda k: (_sort_key(k[0]), _sort_key(k[1])))
    for limit, offset, lo, n in [(500, -3, 0, 100), (0, 0, 0, 1), (30, 50, 50, 30), (100, len(keys) - 5, len(keys) - 5, 5)]:
        page = jobs.tracker_page(spark, sf01, sid, limit, offset).collect()
        assert [(r.frame_number, r.timestamp_ns) for r in page] == keys[lo:lo + n]
    assert jobs.tracker_page(spark, sf01, "no-such-session").count() == 0
    pose = jobs.tracker_pose(spark, sf01, sid, 2, 10, 0)
    assert pose.columns == ["timestamp", "time_seconds", "frame_number", "x", "y", "z", "qw", "qx", "qy", "qz"]
    assert len(jobs.tracker_pose(spark, sf01, sid, 7, 10, 0).columns) == 26


def test_gripper_page(spark, sf01):
    samples = pd.read_parquet(os.path.join(sf01, "gripper_samples.parquet"))
    sid = samples[samples.gripper == 2].session_id.value_counts().index[0]
    rows = samples[(samples.session_id == sid) & (samples.gripper == 2)]
    keys = sorted((None if pd.isna(t) else int(t) for t in rows.t_ms), key=_sort_key)
    page = jobs.gripper_page(spark, sf01, sid, 2, 40, 10).collect()
    assert [r.t_ms for r in page] == keys[10:50]
    assert jobs.gripper_page(spark, sf01, sid, 2).columns == ["timestamp", "time_seconds", "t_ms", "pince_id", "sw",
                                                              "ouverture_mm", "angle_deg"]
    with pytest.raises(ValueError):
        jobs.gripper_page(spark, sf01, sid, 3)


def _listing(folder):
    return pd.read_parquet(os.path.join(folder, "manifest_files.parquet"))


def _located(path):
    for layer in ("inbox", "bronze", "silver", "gold"):
        prefix = f"/srv/capture/{layer}/"
        if path.startswith(prefix) and len(path[len(prefix):].split("/")) - 1 <= 8:
            return layer
    return None


def _run_winners(listing, run):
    rows = listing[listing.listed_at == run].drop_duplicates("path")
    out = {}
    for r in rows.itertuples():
        layer = _located(r.path)
        error, manifest = ref.read_manifest(r.content) if layer else ("x", None)
        if error:
            continue
        row = ref.manifest_session(layer, r.path, manifest)
        key = (layer, row["session_id"])
        if key not in out or (r.mtime, r.path) > out[key][0]:
            out[key] = ((r.mtime, r.path), row)
    return {k: v[1] for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_sessions_from_first_and_last_run(spark, folder):
    d = os.path.join(data_root(), folder)
    listing = _listing(d)
    runs = sorted(listing.listed_at.unique())
    current, batch = _run_winners(listing, runs[0]), _run_winners(listing, runs[-1])
    want = {k: (v["source_path"], pd.Timestamp(runs[0])) for k, v in current.items()}
    want.update({k: (v["source_path"], pd.Timestamp(runs[-1])) for k, v in batch.items()})
    got = {(r.layer, r.session_id): (r.source_path, pd.Timestamp(r.synced_at, tz="UTC"))
           for r in jobs.upsert_sessions(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_state_and_read_errors(spark, folder):
    d = os.path.join(data_root(), folder)
    listing = _listing(d)
    cache = pd.read_parquet(os.path.join(d, "scan_cache.parquet"))
    current = listing.sort_values("listed_at").drop_duplicates("path", keep="last")
    state = dict(zip(cache.path, cache.mtime))
    errors = {}
    for r in current.itertuples():
        if not _located(r.path):
            continue
        error, _ = ref.read_manifest(r.content)
        if error:
            same = listing[(listing.path == r.path) & (listing.mtime == r.mtime)]
            errors[r.path] = (error, same.listed_at.nunique(), r.size_bytes)
        cached = dict(zip(cache.path, cache.mtime)).get(r.path)
        if (cached is None or abs(cached - r.mtime) > 1) and not error:
            state[r.path] = r.mtime
    got = {r.path: r.mtime for r in jobs.update_scan_state(spark, d).collect()}
    assert got == state
    got_errors = {r.path: (r.error, r.listings, r.bytes) for r in jobs.manifest_read_errors(spark, d).collect()}
    assert got_errors == errors
