"""Telemetry summaries of a few made-up lines, with hand-computed answers."""

import math

import pytest
from pyspark.sql import functions as F

from capflow.operators import telemetry

FRAMES = [("s1", "2026-01-05T10:00:00.500000", 7, 1.0), ("s1", "2026-01-05T10:00:02.000000", 9, 2.5), ("s1", None, None, None),
          ("s2", "2026-01-06T00:00:00.000000", 1, 0.1234567)]
GRIPS = [("s1", 1, "pince1", 10, 5.0, 1.0), ("s1", 1, "pince1", 20, 8.126, 2.0), ("s1", 2, "1", 30, None, 3.0), ("s2", 2, None, 5, 1.0, None)]


@pytest.fixture
def frames(spark):
    rows = spark.createDataFrame(FRAMES, "session_id string, timestamp string, frame_number int, x double")
    return rows.select("*", *(F.col("x").alias(f"tracker_{n}_{c}") for n in (1, 2, 3) for c in "xyz"))


@pytest.fixture
def grips(spark):
    return spark.createDataFrame(GRIPS, "session_id string, gripper int, pince_id string, t_ms long, ouverture_mm double, angle_deg double")


def test_tracker_summaries(frames):
    found = {r.session_id: r for r in telemetry.tracker_summary(frames).collect()}
    assert found["s1"][1:7] == (3, "2026-01-05T10:00:00.500000", "2026-01-05T10:00:02.000000", 7, 9, 1.75)
    assert found["s2"].avg_t3_z == 0.123457
    assert [tuple(r) for r in telemetry.frames_per_session(frames).collect()] == [("s2", 1), ("s1", 3)]
    assert [r[0] for r in telemetry.distinct_sessions(frames).collect()] == ["s2", "s1"]
    assert tuple(telemetry.tracker_mean(frames, "s2").first()) == (0.1235, 0.1235, 0.1235, 1)
    assert tuple(telemetry.tracker_mean(frames, "none").first()) == (None, None, None, 0)
    timing = {r.session_id: r for r in telemetry.session_timing(telemetry.tracker_summary(frames)).collect()}
    assert tuple(timing["s1"])[3:] == (1.5, "10:00:00", "10:00:02")


def test_gripper_summaries(grips):
    assert {tuple(r) for r in telemetry.gripper_summary(grips).collect()} == {
        ("s1", "pince1", 2, 6.56, 8.13, 1.5), ("s1", "1", 1, None, None, 3.0), ("s2", None, 1, 1.0, 1.0, None)}
    assert [tuple(r) for r in telemetry.gripper_stats_by_session(grips).collect()] == [("s1", "pince1", 6.56, 8.13)]


def test_series_keep_exact_values(frames, grips):
    found = [tuple(r) for r in telemetry.telemetry_series(frames, grips).collect()]
    assert len(found) == 3 * len(FRAMES) + 2 * len(GRIPS)
    assert ("s2", "tracker", 1, "tracker_1_y", 0.1234567) in found and ("s1", "gripper2", 30, "angle_deg", 3.0) in found
    assert not any(v is not None and math.isnan(v) for *_, v in found)
