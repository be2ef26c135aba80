"""Tracking quality and grip at each frame, against plain Python over made-up lines."""

import math
import random

import pytest

from capflow.operators import recording

POSES = [f"tracker_{n}_{c}" for n in (1, 2, 3) for c in recording.POSE]


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so short that dropouts and readings cross their borders."""
    monkeypatch.setattr(recording, "BLOCK_FRAMES", 4)
    monkeypatch.setattr(recording, "BLOCK_NS", 5)


def expected_quality(lines, tracker):
    at = [POSES.index(f"tracker_{tracker}_{c}") for c in recording.POSE]
    usable = {}
    for number, values in lines:
        if number is not None:
            good = all(values[i] is not None and not math.isnan(values[i]) for i in at)
            usable[number] = usable.get(number, False) or good
    if not usable:
        return 0, 0, 0, 0, None
    span = range(min(usable), max(usable) + 1)
    longest = run = 0
    for number in span:
        run = 0 if usable.get(number) else run + 1
        longest = max(longest, run)
    lost = sum(not good for good in usable.values())
    return len(usable), len(span) - len(usable), lost, longest, (len(usable) - lost) / len(span)


def test_tracking_quality(spark, small_blocks):
    rng = random.Random(5)
    sessions = {"no-frames": [(None, [1.0] * 21)], "never-tracked": [(n, [None] * 21) for n in (3, 4, 12)]}
    for name in "abcdef":
        sessions[name] = [(rng.choice([None, *range(-10, 30)]), [rng.choice([1.0] * 40 + [None, math.nan]) for _ in POSES])
                          for _ in range(rng.randrange(1, 50))]
    rows = [(name, number, *values) for name, lines in sessions.items() for number, values in lines]
    table = spark.createDataFrame(rows, "session_id string, frame_number int, " + ", ".join(f"{c} double" for c in POSES))
    found = {(r.session_id, r.tracker): tuple(r)[2:] for r in recording.tracking_quality(table).collect()}
    assert found == {(name, n): expected_quality(lines, n) for name, lines in sessions.items() for n in (1, 2, 3)}


def test_frames_take_the_latest_reading(spark, small_blocks):
    rng = random.Random(6)
    value = lambda: rng.choice([None, math.nan, 1.0, 2.0])
    frames = [(rng.choice("ab"), i, rng.choice([None, *range(40)])) for i in range(60)] * 2
    readings = [(rng.choice("ac"), rng.choice([1, 2]), rng.choice([None, *range(5, 35)]), value(), value()) for _ in range(30)]
    positions = [c for c in recording.FRAME_COLUMNS if c.startswith("tracker")]
    tracker = spark.createDataFrame([(*f, *[0.5] * 9) for f in frames], "session_id string, frame_number int, timestamp_ns long, "
                                    + ", ".join(f"{c} double" for c in positions))
    gripper = spark.createDataFrame(readings, "session_id string, gripper int, timestamp_ns long, ouverture_mm double, angle_deg double")

    rank = lambda v: (0, 0) if v is None else (2, 0) if math.isnan(v) else (1, v)

    def latest(session, at, n):
        fitting = [r for r in readings if r[:2] == (session, n) and r[2] is not None and at is not None and r[2] <= at]
        if not fitting:
            return None, None, None
        best = max(fitting, key=lambda r: (r[2], rank(r[3]), rank(r[4])))
        return best[3], best[4], at - best[2]

    expected = [(*f, *latest(f[0], f[2], 1), *latest(f[0], f[2], 2)) for f in frames]
    found = [tuple(r)[:3] + tuple(r)[12:] for r in recording.frames_with_grippers(tracker, gripper).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_reduced_series_keep_ends_and_extremes(spark):
    rng = random.Random(9)
    nan = float("nan")
    value = lambda: rng.choice([None, nan, float(rng.randint(-3, 3))])
    frames = [(s, rng.choice([None, rng.randint(-5, 60)]), value(), value(), None) for s in ("a", "b") for _ in range(90)]
    frames += [("lone", 7, 1.0, nan, None), ("lone", 7, 2.0, None, None)]
    samples = [("a", g, rng.randint(0, 1000), value(), value()) for g in (1, 2) for _ in range(60)]
    tracker = spark.createDataFrame(frames, "session_id string, frame_number int, tracker_1_x double, tracker_1_y double, tracker_1_z double")
    gripper = spark.createDataFrame(samples, "session_id string, gripper int, t_ms long, ouverture_mm double, angle_deg double")
    lines = [(s, "tracker", x, dict(zip(recording.TRACKER_SERIES, values, strict=True))) for s, x, *values in frames]
    lines += [(s, f"gripper{g}", x, dict(zip(recording.GRIPPER_SERIES, values, strict=True))) for s, g, x, *values in samples]
    ends, points = {}, {}
    for s, source, x, _ in lines:
        if x is not None:
            lo, hi = ends.get((s, source), (x, x))
            ends[s, source] = min(lo, x), max(hi, x)
    for s, source, x, series in lines:
        for name, v in series.items():
            if x is not None and v is not None and v == v:
                lo, hi = ends[s, source]
                bucket = 0 if hi == lo else 9 if x == hi else (x - lo) * 10 // (hi - lo)
                points.setdefault((s, source, name, bucket), []).append((x, v))
    want = {key: (len(found), *min(found), *max(found), *min((v, x) for x, v in found)[::-1],
                  *(lambda best: (-best[1], best[0]))(max((v, -x) for x, v in found))) for key, found in points.items()}
    got = {tuple(r[:4]): tuple(r[4:]) for r in recording.reduce_telemetry_series(tracker, gripper, 10).collect()}
    assert got == want


def test_on_spans(spark, small_blocks):
    rng = random.Random(4)
    lines = [(s, g, rng.choice([None, *range(40)]), rng.choice(["ON", "on ", "ON", "OFF", "\toff", None, "?"]),
              rng.choice([None, float("nan"), float(rng.randint(0, 9))])) for s in "ab" for g in (1, 2) for _ in range(45)]
    want = []
    for session in "ab":
        for gripper in (1, 2):
            readings = {}
            for s, g, at, sw, opening in lines:
                state = (sw or "").strip().upper()
                if (s, g) == (session, gripper) and at is not None and state in ("ON", "OFF"):
                    on, openings = readings.get(at, (False, []))
                    keep = state == "ON" and opening is not None and not math.isnan(opening)
                    readings[at] = on or state == "ON", openings + [opening] * keep
            spans, before = [], False
            for at, (on, openings) in sorted(readings.items()):
                if on and not before:
                    spans.append([[], [], False])
                if on:
                    spans[-1][0].append(at)
                    spans[-1][1].extend(openings)
                elif spans:
                    spans[-1][2] = True
                before = on
            want += [(session, gripper, i, times[0], times[-1], len(times), min(o, default=None), max(o, default=None), off)
                     for i, (times, o, off) in enumerate(spans, 1)]
    got = recording.gripper_on_spans(spark.createDataFrame(
        lines, "session_id string, gripper int, timestamp_ns long, sw string, ouverture_mm double"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_deviation_from_the_typical_path(spark, small_blocks):
    rng = random.Random(12)
    frames = []
    for session in "abcdef":
        for _ in range(rng.choice([1, 5, 30])):
            frames.append((session, rng.choice([None, rng.randint(0, 60)]), *[rng.choice([None, float("nan")]) if rng.random() < 0.05 else rng.random()
                                                                              for _ in "xyz"]))
        frames.append(frames[-1])
    frames += [("still", 5, 1.0, 1.0, 1.0)] * 2 + [("f", 0, 0.0, 0.0, 0.0), ("f", 0, 1.0, 0.0, 0.0), ("f", 61, 1.0, 2.0, 3.0)]
    scenario = {"a": "fold", "b": "fold", "c": "fold", "d": "stack", "still": "fold"}
    points, paths = 7, {}
    for session in {f[0] for f in frames}:
        at = {}
        for s, t, *xyz in frames:
            if s == session and t is not None and all(v is not None and math.isfinite(v) for v in xyz):
                at.setdefault(t, set()).add(tuple(xyz))
        times = sorted(at)
        if len(times) > 1:
            place = {t: [sum(v) / len(v) for v in zip(*at[t], strict=True)] for t in times}
            path = []
            for i in range(points):
                t = times[0] + i * (times[-1] - times[0]) / (points - 1)
                a = max(x for x in times if x <= t + 1e-9)
                b = min((x for x in times if x > a), default=a)
                share = (t - a) / (b - a) if b > a else 0
                path.append([p + share * (q - p) - o for p, q, o in zip(place[a], place[b], place[times[0]], strict=True)])
            paths[session] = path
    want = {}
    for session, path in paths.items():
        group = [p for s, p in paths.items() if scenario.get(s) == scenario.get(session)]
        mean = [[sum(v) / len(group) for v in zip(*places, strict=True)] for places in zip(*group, strict=True)]
        apart = [sum((p - m) ** 2 for p, m in zip(a, b, strict=True)) for a, b in zip(path, mean, strict=True)]
        want[session] = (scenario.get(session), len(group), pytest.approx(math.sqrt(sum(apart) / points), abs=1e-9))
    got = recording.atypical_demonstrations(
        spark.createDataFrame(frames, "session_id string, timestamp_ns long, tracker_1_x double, tracker_1_y double, tracker_1_z double"),
        spark.createDataFrame(list(scenario.items()), "session_id string, scenario string"), points)
    assert {r.session_id: (r.scenario, r.scenario_sessions, r.deviation_m) for r in got.collect()} == want
