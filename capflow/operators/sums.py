"""Sums of telemetry lines that can be added up, and the session summaries that follow from them.

A load computes the sums of the new sessions once. Sums of several loads of one
session can be merged, and every summary of whole sessions is made from them
without reading a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.operators.telemetry import SUMMARY_COLUMNS, TRACKERS

POSITIONS = [f"tracker_{n}_{c}" for n in TRACKERS for c in "xyz"]
MEASURES = ["ouverture_mm", "angle_deg"]
TRACKER_KEY = ["session_id"]
GRIPPER_KEY = ["session_id", "gripper", "pince_id"]


def _sums(columns: list[str]) -> list[Column]:
    return [agg for c in columns for agg in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))]


def tracker_sums(lines: DataFrame) -> DataFrame:
    """Line count, extremes of frame number and timestamp, and position sums of each session."""
    return lines.groupBy(*TRACKER_KEY).agg(
        F.count("*").alias("lines"), F.min("frame_number").alias("first_frame"), F.max("frame_number").alias("last_frame"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), *_sums(POSITIONS))


def gripper_sums(lines: DataFrame) -> DataFrame:
    """Line count, greatest opening and sums of each session, gripper file and written gripper id."""
    return lines.groupBy(*GRIPPER_KEY).agg(F.count("*").alias("lines"), F.max("ouverture_mm").alias("max_ouverture_mm"), *_sums(MEASURES))


def merged(sums: DataFrame, key: list[str]) -> DataFrame:
    """Sums of several parts of the lines as those of all of them."""
    how = lambda c: F.min if c in ("first_frame", "start_ts") else F.max if c in ("last_frame", "end_ts", "max_ouverture_mm") else F.sum
    return sums.groupBy(*key).agg(*[how(c)(c).alias(c) for c in sums.columns if c not in key])


def _mean(column: str, digits: int) -> Column:
    return F.round(F.when(F.col(f"n_{column}") > 0, F.col(f"sum_{column}") / F.col(f"n_{column}")), digits)


def tracker_summary(sums: DataFrame) -> DataFrame:
    """As :func:`capflow.operators.telemetry.tracker_summary` over the lines of all sessions."""
    means = [_mean(f"tracker_{n}_{c}", 6).alias(f"avg_t{n}_{c}") for n in TRACKERS for c in "xyz"]
    return sums.select("*", F.col("lines").alias("frame_count"), *means).select(*SUMMARY_COLUMNS)


def frames_per_session(sums: DataFrame) -> DataFrame:
    """As :func:`capflow.operators.telemetry.frames_per_session`."""
    return sums.select("session_id", F.col("lines").alias("frames")).orderBy(F.desc("session_id"))


def tracker_mean(sums: DataFrame, session_id: str) -> DataFrame:
    """As :func:`capflow.operators.telemetry.tracker_mean`; always one row."""
    one = merged(sums.where(F.col("session_id") == F.lit(session_id)).withColumn("all", F.lit(1)).drop("session_id"), ["all"])
    row = sums.sparkSession.range(1).select(F.lit(1).alias("all")).join(one, "all", "left")
    return row.select(*[_mean(f"tracker_1_{c}", 4).alias(f"avg_{c}") for c in "xyz"], F.coalesce("lines", F.lit(0)).alias("frames"))


def gripper_summary(sums: DataFrame) -> DataFrame:
    """As :func:`capflow.operators.telemetry.gripper_summary` over the lines of all sessions."""
    pooled = merged(sums.drop("gripper"), ["session_id", "pince_id"])
    return pooled.select("session_id", "pince_id", F.col("lines").alias("nb_mesures"), _mean("ouverture_mm", 2).alias("avg_ouverture_mm"),
                         F.round("max_ouverture_mm", 2).alias("max_ouverture_mm"), _mean("angle_deg", 2).alias("avg_angle_deg"))


def gripper_stats_by_session(sums: DataFrame) -> DataFrame:
    """As :func:`capflow.operators.telemetry.gripper_stats_by_session`."""
    return sums.where("gripper = 1").select(
        "session_id", "pince_id", _mean("ouverture_mm", 2).alias("avg_ouverture"),
        F.round("max_ouverture_mm", 2).alias("max_ouverture")).orderBy(F.desc("session_id"))
