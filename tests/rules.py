"""Plain-Python statements of the rules, used to check the Spark jobs row by row.

They follow the written rules directly on small inputs (Python's json module
parses the manifests and documents, as their producers did) and are never
used by the library.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timezone


def finite(literal):
    """The number that a JSON literal stands for, None if no double can hold it."""
    number = float(literal)
    return number if math.isfinite(number) else None


def read_manifest(content):
    """(error, manifest) of manifest text."""
    if content is None:
        return "unreadable", None
    try:
        value = json.loads(content, parse_constant=lambda name: None, parse_float=finite)
    except ValueError:
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True)


_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?$")


def iso_instant(text):
    if not isinstance(text, str):
        return None
    m = _ISO.match(text)
    if not m:
        return None
    d, hh, mm, ss, frac, zone = m.groups()
    frac = (frac or "")[:6].ljust(6, "0")
    zone = "+00:00" if zone in (None, "Z") else zone
    try:
        return datetime.fromisoformat(f"{d}T{hh}:{mm}:{ss or '00'}.{frac}{zone}").astimezone(timezone.utc)
    except ValueError:
        return None


def finite_number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        v = float(value)
    elif isinstance(value, str):
        v = text_double(value)
        if v is None:
            return None
    else:
        return None
    return v if math.isfinite(v) else None


_DEC = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")
_SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)


def text_double(text):
    t = text.strip()
    if _DEC.match(t) or _SPECIAL.match(t):
        return float(t)
    return None


def as_double(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        return text_double(value)
    return None


def as_int(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int, float)):
        return int(value) if math.isfinite(value) else None
    if isinstance(value, str) and re.match(r"^[+-]?\d+$", value.strip()):
        return int(value.strip())
    return None


#: Answers for every text that stands for a truth value, without case and surrounding blanks.
TRUTH = {"true": True, "1": True, "yes": True, "y": True, "false": False, "0": False, "no": False, "n": False}


def as_boolean(value):
    return TRUTH.get(str(value).strip().lower()) if isinstance(value, (str, bool)) else None


def extended_date(value):
    if isinstance(value, dict) and "$date" in value:
        inner = value["$date"]
        if isinstance(inner, str):
            return iso_instant(inner)
        if isinstance(inner, (int, float)) and not isinstance(inner, bool):
            return datetime.fromtimestamp(inner / 1000, tz=timezone.utc)
        if isinstance(inner, dict) and "$numberLong" in inner:
            return datetime.fromtimestamp(int(inner["$numberLong"]) / 1000, tz=timezone.utc)
    return None


def as_date(value):
    if isinstance(value, str):
        head = value[:10]
        if re.match(r"^\d{4}-\d{2}-\d{2}$", head):
            try:
                return date.fromisoformat(head)
            except ValueError:
                return None
        return None
    ts = extended_date(value)
    return ts.date() if ts else None


def as_timestamp(value):
    if isinstance(value, str):
        return iso_instant(value)
    return extended_date(value)


def truthy_id(value, fallback):
    return as_text(value) if value else fallback


def manifest_session(layer, path, manifest):
    video = manifest.get("video_config")
    video = video if isinstance(video, dict) else {}

    def integral(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return None
        return int(v) if float(v) == int(v) else None

    return {
        "layer": layer,
        "session_id": truthy_id(manifest.get("session_id"), path.split("/")[-2]),
        "source_path": path,
        "scenario": as_text(manifest.get("scenario")),
        "start_time": iso_instant(manifest.get("start_time")),
        "end_time": iso_instant(manifest.get("end_time")),
        "trigger_time": iso_instant(manifest.get("trigger_time")),
        "duration_seconds": finite_number(manifest.get("duration_seconds")),
        "failed": bool(manifest.get("failed", False)),
        "video_width": integral(video.get("width")),
        "video_height": integral(video.get("height")),
        "video_fps": finite_number(video.get("fps")),
    }


def manifest_devices(manifest, key, fields):
    members = manifest.get(key)
    if not isinstance(members, dict) or not all(isinstance(v, dict) for v in members.values()):
        return []
    return [dict(key=k, **{f: as_text(v.get(f)) for f in fields}) for k, v in members.items()]


def simulate_sync(listing_rows, cache_rows, layers=("inbox", "bronze", "silver", "gold"), max_depth=8):
    """Run the incremental manifest sync over listing rows (dicts) run by run.

    Returns (sessions, cameras, trackers, state, report) keyed dictionaries;
    report maps (listed_at, layer) to (files, changed, unreadable, sessions, cameras, trackers).
    """
    state = {r["path"]: (r["mtime"], r["synced_at"]) for r in cache_rows}
    sessions, cameras, trackers, report = {}, {}, {}, {}
    for run in sorted({r["listed_at"] for r in listing_rows}):
        entries = {}
        for r in listing_rows:
            if r["listed_at"] == run:
                entries.setdefault(r["path"], r)
        batch = []
        counts = {}
        for path, r in entries.items():
            layer = next((l for l in layers if path.startswith(f"/srv/capture/{l}/")), None)
            if layer is None or len(path[len(f"/srv/capture/{layer}/"):].split("/")) - 1 > max_depth:
                continue
            counts.setdefault(layer, [0, 0, 0])[0] += 1
            cached = state.get(path)
            if cached is not None and abs(cached[0] - r["mtime"]) <= 1:
                continue
            error, manifest = read_manifest(r["content"])
            counts[layer][1] += 1
            counts[layer][2] += 1 if error else 0
            batch.append((layer, path, r["mtime"], error, manifest))
        for layer, (files, changed, bad) in counts.items():
            report[(run, layer)] = (files, changed, bad, 0, 0, 0)
        if not batch:
            continue
        winners_s, winners_c, winners_t = {}, {}, {}
        for layer, path, mtime, error, manifest in batch:
            if error:
                continue
            row = manifest_session(layer, path, manifest)
            key = (layer, row["session_id"])
            if key not in winners_s or (mtime, path) > winners_s[key][0]:
                winners_s[key] = ((mtime, path), row)
            for kind, fields, out in (("cameras", ["name", "position", "serial"], winners_c),
                                      ("trackers", ["serial", "model"], winners_t)):
                for dev in manifest_devices(manifest, kind, fields):
                    dkey = key + (dev["key"],)
                    if dkey not in out or (mtime, path) > out[dkey][0]:
                        out[dkey] = ((mtime, path), dev)
        for layer in counts:
            files, changed, bad = counts[layer][:3]
            report[(run, layer)] = (files, changed, bad, sum(1 for k in winners_s if k[0] == layer),
                                    sum(1 for k in winners_c if k[0] == layer),
                                    sum(1 for k in winners_t if k[0] == layer))
        for key, (_, row) in winners_s.items():
            sessions[key] = dict(row, synced_at=run)
        for key, (_, dev) in winners_c.items():
            cameras[key] = dict(dev, synced_at=run)
        for key, (_, dev) in winners_t.items():
            trackers[key] = dict(dev, synced_at=run)
        for layer, path, mtime, error, manifest in batch:
            if not error:
                state[path] = (mtime, run)
    return sessions, cameras, trackers, state, report
