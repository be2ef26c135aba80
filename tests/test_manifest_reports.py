"""Manifest history, differing layer copies and device use, with hand-computed answers over made-up rows."""

from datetime import datetime

from capflow.operators.manifest_reports import device_usage, layer_disagreements
from capflow.plans.history import manifest_history

GOLD = "/srv/capture/gold/a/b/session_20260105_100000/metadata.json"
DEEP = "/srv/capture/gold/1/2/3/4/5/6/7/8/9/metadata.json"


def test_history_of_each_path(spark):
    run = [datetime(2026, 3, day) for day in range(1, 8)]
    listed = [(GOLD, run[0], 100.0, "{}"), (GOLD, run[0], 100.0, "{}"), (GOLD, run[1], 100.0, "{}"), (GOLD, run[2], 101.0, "{}"),
              (GOLD, run[3], 200.0, "{"), (GOLD, run[4], 200.0, "{"), (GOLD, run[5], 50.0, None), (GOLD, run[6], 300.0, "[]"),
              (DEEP, run[0], 1.0, "{}")]
    listing = spark.createDataFrame([(p, t, "gold", m, c) for p, t, m, c in listed],
                                    "path string, listed_at timestamp, layer string, mtime double, content string")
    state = spark.createDataFrame([(GOLD, 90.0, run[0])], "path string, mtime double, synced_at timestamp")
    found = manifest_history(listing, state).orderBy("path", "listed_at").collect()
    assert [tuple(r)[3:] for r in found] == [
        (1.0, "first", 1, "ignored", None),
        (100.0, "first", 1, "read", 90.0), (100.0, "unchanged", 1, "skipped", 100.0), (101.0, "touched", 1, "skipped", 100.0),
        (200.0, "rewritten", 2, "invalid_json", 100.0), (200.0, "unchanged", 2, "invalid_json", 100.0),
        (50.0, "restored", 3, "unreadable", 100.0), (300.0, "rewritten", 4, "not_object", 100.0)]


def test_layers_disagree_by_json_value(spark):
    rows = [("s", "silver", '{"same":{"b":[1.50,2],"a":3e1},"zero":-0.0,"big":1e20,"text":"1.0","order":[1,2],"null":null}'),
            ("s", "gold", '{"same":{"a":30,"b":[1.5,2.0]},"zero":0,"big":100000000000000000000,"text":"1","order":[2,1]}'),
            ("alone", "gold", '{"x":1}')]
    sessions = spark.createDataFrame(rows, "session_id string, layer string, metadata_json string")
    assert {tuple(r) for r in layer_disagreements(sessions).collect()} == {
        ("s", "text", "silver", '"1.0"', False), ("s", "text", "gold", '"1"', True),
        ("s", "order", "silver", "[1,2]", False), ("s", "order", "gold", "[2,1]", True),
        ("s", "null", "silver", "null", False), ("s", "null", "gold", None, True)}


def test_device_use_counts_each_session_once(spark):
    early, late = datetime(2026, 1, 5), datetime(2026, 2, 5)
    sessions = spark.createDataFrame([("gold", "s1", True, None), ("inbox", "s1", False, early), ("inbox", "s2", None, late),
                                      ("inbox", "s3", False, early)],
                                     "layer string, session_id string, failed boolean, start_time timestamp")
    cameras = spark.createDataFrame([("inbox", "s1", "C1"), ("gold", "s1", "C1"), ("inbox", "s2", "C1"), ("inbox", "s3", "C1"),
                                     ("inbox", "s1", None)], "layer string, session_id string, serial string")
    trackers = spark.createDataFrame([("inbox", "s2", "C1")], "layer string, session_id string, serial string")
    assert {tuple(r) for r in device_usage(sessions, cameras, trackers).collect()} == {
        ("camera", "C1", 3, 1, early, late), ("camera", None, 1, 1, None, None), ("tracker", "C1", 1, 0, late, late)}
