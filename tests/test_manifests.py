"""Manifest parsing and flattening, checked row by row against plain Python."""

import json
import os

import pandas as pd

from capflow.operators import manifests
from capflow.sources import listing
from capflow.sources.tables import read_table
from tests import rules as ref
from tests.conftest import data_root


def _current_listing(folder):
    df = pd.read_parquet(os.path.join(folder, "manifest_files.parquet"))
    df = df.sort_values("listed_at").drop_duplicates("path", keep="last")
    out = []
    for r in df.itertuples():
        for layer in listing.LAYERS:
            prefix = f"/srv/capture/{layer}/"
            if r.path.startswith(prefix):
                depth = len(r.path[len(prefix):].split("/")) - 1
                if depth <= 8:
                    out.append((layer, r.path, r.mtime, r.content))
    return out


def _check_folder(spark, folder):
    files = listing.scan_layers(read_table(spark, folder, "manifest_files"), keep=["content"])
    parsed = manifests.read_manifests(files)
    got = {r.path: r for r in parsed.select("path", "error", "metadata_json").collect()}
    expected = _current_listing(folder)
    assert set(got) == {p for _, p, _, _ in expected}
    sessions = {r.source_path: r.asDict() for r in manifests.manifest_sessions(parsed).collect()}
    cams = {}
    for r in manifests.manifest_cameras(parsed).collect():
        cams.setdefault(r.source_path, {})[r.camera_key] = (r.name, r.position, r.serial)
    for layer, path, _mtime, content in expected:
        error, manifest = ref.read_manifest(content)
        assert got[path].error == error, path
        if error:
            assert got[path].metadata_json is None
            assert path not in sessions
            continue
        assert json.loads(got[path].metadata_json) == manifest, path
        want = ref.manifest_session(layer, path, manifest)
        have = sessions[path]
        for key, value in want.items():
            h = have[key]
            if hasattr(h, "tzinfo") and h is not None and value is not None:
                h = h.replace(tzinfo=value.tzinfo)
            assert h == value, (path, key, h, value)
        want_cams = {d["key"]: (d["name"], d["position"], d["serial"])
                     for d in ref.manifest_devices(manifest, "cameras", ["name", "position", "serial"])}
        assert cams.get(path, {}) == want_cams, path


def test_manifests_match_python_rules(spark, sf01):
    _check_folder(spark, sf01)


def test_manifests_match_python_rules_on_odd_rows(spark):
    _check_folder(spark, os.path.join(data_root(), "odd"))
