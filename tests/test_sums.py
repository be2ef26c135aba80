"""Summaries from stored sums equal those over the telemetry lines, load after load."""

import os

import pytest
from pyspark.sql import functions as F

from capflow.operators import sums, telemetry
from capflow.plans import telemetry_tables
from capflow.session import work_dir
from capflow.sources.tables import read_table
from tests.conftest import data_root


def same(got, want):
    rows = lambda df: sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
    assert got.columns == want.columns
    assert [pytest.approx(r, abs=0.011, nan_ok=True) if any(isinstance(v, float) for v in r) else r for r in rows(want)] == rows(got)


def test_summaries_without_reading_lines(spark):
    folder = os.path.join(data_root(), "odd")
    entries, frames, samples = (read_table(spark, folder, t) for t in ("root_entries", "pose_frames", "gripper_samples"))
    warehouse = work_dir(spark, "test-sums")
    newest = F.col("parent").endswith(max(r.name for r in entries.where("is_dir AND name LIKE 'session_2%'").collect()))
    # The newest session's files arrive after the first load.
    for listed in (entries.where(F.col("is_dir") | ~newest), entries):
        telemetry_tables.load_telemetry(spark, listed, frames, samples, warehouse)
        stored = telemetry_tables.stored_sums(spark, warehouse)
    again = telemetry_tables.stored_sums(spark, warehouse)
    assert sorted(again["tracker_sums"].inputFiles()) == sorted(stored["tracker_sums"].inputFiles())
    assert not any("tracker_positions" in file for file in stored["tracker_sums"].inputFiles())

    loaded = telemetry_tables.loaded_pairs(spark, warehouse)
    of = lambda lines, table: lines.join(loaded.where(F.col("table_name") == table).select("session_id"), "session_id", "left_semi")
    frames = of(frames, "tracker_positions")
    samples = of(samples.where("gripper = 1"), "gripper1").unionByName(of(samples.where("gripper = 2"), "gripper2"))
    tracker, gripper = stored["tracker_sums"], stored["gripper_sums"]
    same(sums.tracker_summary(tracker), telemetry.tracker_summary(frames))
    same(sums.frames_per_session(tracker), telemetry.frames_per_session(frames))
    same(sums.gripper_summary(gripper), telemetry.gripper_summary(samples))
    same(sums.gripper_stats_by_session(gripper), telemetry.gripper_stats_by_session(samples))
    for session in (frames.agg(F.max("session_id")).first()[0], "unknown"):
        same(sums.tracker_mean(tracker, session), telemetry.tracker_mean(frames, session))
