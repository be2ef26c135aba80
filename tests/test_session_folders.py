"""Loading telemetry from real session folders into registered tables."""

import os

import pytest

from capflow.plans.telemetry_tables import create_tables, load_session_folders
from capflow.session import work_dir
from capflow.sources.csv import GRIPPER_SCHEMA, TRACKER_SCHEMA

MORNING, EVENING = "session_20260301_080000", "session_20260301_200000"


def put(root, session, file, schema, times):
    os.makedirs(os.path.join(root, session), exist_ok=True)
    with open(os.path.join(root, session, file), "w") as out:
        out.write(",".join(schema.names) + "\n")
        for ns in times:
            out.write(",".join("" if n != "timestamp_ns" or ns is None else str(ns) for n in schema.names) + "\n")


def load(spark, root, warehouse):
    return {(r.session_id, r.table_name): (r.status, r.rows, r.first_ns, r.last_ns)
            for r in load_session_folders(spark, root, warehouse).collect()}


def test_each_file_is_loaded_once(spark, scratch):
    put(scratch, MORNING, "tracker_positions.csv", TRACKER_SCHEMA, [30, 10, None, 10])
    put(scratch, MORNING, "pince1_data.csv", GRIPPER_SCHEMA, [])
    put(scratch, "session_test_1", "tracker_positions.csv", TRACKER_SCHEMA, [1])
    os.makedirs(os.path.join(scratch, EVENING))
    warehouse = work_dir(spark, "test-session-folders")
    missing = ("missing", 0, None, None)
    first = {(MORNING, "tracker_positions"): ("loaded", 4, 10, 30), (MORNING, "gripper1"): ("loaded", 0, None, None),
             (MORNING, "gripper2"): missing, **{(EVENING, t): missing for t in ("tracker_positions", "gripper1", "gripper2")}}
    assert load(spark, scratch, warehouse) == first
    again = {pair: ("already_loaded" if found[0] == "loaded" else found[0], *found[1:]) for pair, found in first.items()}
    assert load(spark, scratch, warehouse) == again

    # A loaded file is never read again, even if it grows; one that arrives late is loaded.
    put(scratch, MORNING, "tracker_positions.csv", TRACKER_SCHEMA, range(9))
    put(scratch, EVENING, "pince2_data.csv", GRIPPER_SCHEMA, [5, 7])
    assert load(spark, scratch, warehouse) == again | {(EVENING, "gripper2"): ("loaded", 2, 5, 7)}

    # A catalogue that has lost its tables finds all partitions again, empty ones included.
    names = create_tables(spark, warehouse)
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")
    assert load(spark, scratch, warehouse)[MORNING, "gripper1"] == ("already_loaded", 0, None, None)
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {names['gripper2']}").collect()] == [f"session_id={EVENING}"]


def test_no_session_folder_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "session_test"))
    with pytest.raises(ValueError, match="no session folder"):
        load_session_folders(spark, scratch, work_dir(spark, "test-no-folders"))
