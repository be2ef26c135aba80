"""Telemetry queries over the tracker and gripper tables.

Summaries group by ``session_id`` so one job covers every session; with a
session id they filter first, which prunes partitions of a session-partitioned
table. Pages sort within one session only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.functions.coerce import parse_iso_instant

PAGE_LIMIT = 100
TRACKERS = (1, 2, 3)
POSE = ("x", "y", "z", "qw", "qx", "qy", "qz")
TRACKER_COLUMNS = (["session_id", "timestamp", "time_seconds", "timestamp_ns", "frame_number"]
                   + [f"tracker_{n}_{c}" for n in TRACKERS for c in POSE])
GRIPPER_PAGE_COLUMNS = ["timestamp", "time_seconds", "t_ms", "pince_id", "sw", "ouverture_mm", "angle_deg"]


def clamp_page(limit: int | None, offset: int | None) -> tuple[int, int]:
    """Limit clamped to 1..100, offset to at least 0."""
    limit = PAGE_LIMIT if limit is None else int(limit)
    offset = 0 if offset is None else int(offset)
    return max(1, min(PAGE_LIMIT, limit)), max(0, offset)


def _page(df: DataFrame, order: list[Column], limit: int | None, offset: int | None) -> DataFrame:
    lim, off = clamp_page(limit, offset)
    return df.orderBy(*order).offset(off).limit(lim) if off else df.orderBy(*order).limit(lim)


def tracker_page(tracker: DataFrame, session_id: str, limit: int | None = PAGE_LIMIT,
                 offset: int | None = 0) -> DataFrame:
    """One page of a session's tracker lines by frame number, then timestamp_ns (NULLs last)."""
    rows = tracker.where(F.col("session_id") == F.lit(session_id)).select(*TRACKER_COLUMNS)
    return _page(rows, [F.col("frame_number").asc_nulls_last(), F.col("timestamp_ns").asc_nulls_last()],
                 limit, offset)


def tracker_pose(tracker: DataFrame, session_id: str, tracker_num, limit: int | None = PAGE_LIMIT,
                 offset: int | None = 0) -> DataFrame:
    """A tracker page reduced to one tracker's pose as x, y, z, qw, qx, qy, qz.

    Any tracker number other than 1, 2 or 3 returns the full tracker page.
    """
    page = tracker_page(tracker, session_id, limit, offset)
    if tracker_num not in TRACKERS:
        return page
    return page.select("timestamp", "time_seconds", "frame_number",
                       *[F.col(f"tracker_{tracker_num}_{c}").alias(c) for c in POSE])


def gripper_page(gripper: DataFrame, session_id: str, gripper_num: int, limit: int | None = PAGE_LIMIT,
                 offset: int | None = 0) -> DataFrame:
    """One page of one gripper file of a session, by t_ms then timestamp_ns (NULLs last)."""
    if gripper_num not in (1, 2):
        raise ValueError(f"gripper must be 1 or 2, not {gripper_num!r}")
    rows = gripper.where((F.col("session_id") == F.lit(session_id)) & (F.col("gripper") == F.lit(gripper_num)))
    page = _page(rows, [F.col("t_ms").asc_nulls_last(), F.col("timestamp_ns").asc_nulls_last()], limit, offset)
    return page.select(*GRIPPER_PAGE_COLUMNS)


def _tracker_numeric_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("frame_count"),
        F.min("frame_number").alias("first_frame"),
        F.max("frame_number").alias("last_frame"),
        *[F.round(F.avg(f"tracker_{n}_{c}"), 6).alias(f"avg_t{n}_{c}") for n in TRACKERS for c in ("x", "y", "z")],
    ]


def _timestamp_extremes() -> list[Column]:
    return [F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts")]


SUMMARY_COLUMNS = (["session_id", "frame_count", "start_ts", "end_ts", "first_frame", "last_frame"]
                   + [f"avg_t{n}_{c}" for n in TRACKERS for c in ("x", "y", "z")])


def tracker_summary(tracker: DataFrame, session_id: str | None = None) -> DataFrame:
    """Frame count, first and last timestamp text and frame, and mean tracker positions.

    Without a session id: one row per session. With one: exactly one row,
    count 0 and NULLs for an unknown session (a global aggregate).

    Numeric measures run as a hash aggregate over the wide rows; the text
    extremes of ``timestamp`` need a sort-based aggregate, so they run over a
    two-column projection only, and the two per-session results are joined.
    """
    if session_id is None:
        numbers = tracker.groupBy("session_id").agg(*_tracker_numeric_measures())
        texts = tracker.select("session_id", "timestamp").groupBy("session_id").agg(*_timestamp_extremes())
        return numbers.join(texts, "session_id").select(*SUMMARY_COLUMNS)
    rows = tracker.where(F.col("session_id") == F.lit(session_id))
    sid = F.lit(session_id).alias("session_id")
    numbers = rows.agg(*_tracker_numeric_measures()).select(sid, "*")
    texts = rows.select("timestamp").agg(*_timestamp_extremes()).select(sid, "*")
    return numbers.join(texts, "session_id").select(*SUMMARY_COLUMNS)


def _gripper_measures(prefix: str = "") -> list[Column]:
    return [F.round(F.avg("ouverture_mm"), 2).alias(f"avg_ouverture{prefix}"),
            F.round(F.max("ouverture_mm"), 2).alias(f"max_ouverture{prefix}")]


def gripper_summary(gripper: DataFrame, session_id: str | None = None) -> DataFrame:
    """Both gripper files pooled, grouped by session and the gripper id written in each line."""
    rows = gripper if session_id is None else gripper.where(F.col("session_id") == F.lit(session_id))
    return rows.groupBy("session_id", "pince_id").agg(
        F.count(F.lit(1)).alias("nb_mesures"), *_gripper_measures("_mm"),
        F.round(F.avg("angle_deg"), 2).alias("avg_angle_deg"))


def _clock(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.substring(ts, 12, 8))


def with_timing(summary: DataFrame) -> DataFrame:
    """Add the capture duration in seconds (1 decimal) and the start and end clock times."""
    start, end = parse_iso_instant(F.col("start_ts")), parse_iso_instant(F.col("end_ts"))
    duration = F.round((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6), 1)
    return summary.withColumns({"duration_s": duration, "start_clock": _clock(F.col("start_ts")),
                                "end_clock": _clock(F.col("end_ts"))})


def session_timing(summary: DataFrame) -> DataFrame:
    return with_timing(summary).select("session_id", "start_ts", "end_ts", "duration_s", "start_clock", "end_clock")


def frames_per_session(tracker: DataFrame) -> DataFrame:
    """Tracker lines per session, newest session id first."""
    return tracker.groupBy("session_id").agg(F.count(F.lit(1)).alias("frames")).orderBy(F.col("session_id").desc())


def tracker_mean(tracker: DataFrame, session_id: str) -> DataFrame:
    """Mean tracker-1 position (4 decimals) and the frame count of one session; always one row."""
    rows = tracker.where(F.col("session_id") == F.lit(session_id))
    return rows.agg(*[F.round(F.avg(f"tracker_1_{c}"), 4).alias(f"avg_{c}") for c in ("x", "y", "z")],
                    F.count(F.lit(1)).alias("frames"))


def gripper_stats_by_session(gripper: DataFrame) -> DataFrame:
    """Mean and maximum opening of the first gripper file per session and written id, newest first."""
    return (gripper.where(F.col("gripper") == 1).groupBy("session_id", "pince_id").agg(*_gripper_measures())
            .orderBy(F.col("session_id").desc()))


def telemetry_series(tracker: DataFrame, gripper: DataFrame) -> DataFrame:
    """Long chart series: tracker-1 position by frame, gripper opening and angle by time."""
    t = tracker.select("session_id", F.lit("tracker").alias("source"), F.col("frame_number").cast("bigint").alias("x"),
                       F.explode(F.array(*[F.struct(F.lit(f"tracker_1_{c}").alias("series"),
                                                    F.col(f"tracker_1_{c}").alias("value")) for c in ("x", "y", "z")]))
                       .alias("p")).select("session_id", "source", "x", "p.series", "p.value")
    g = gripper.select("session_id", F.concat(F.lit("gripper"), F.col("gripper").cast("string")).alias("source"),
                       F.col("t_ms").alias("x"),
                       F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value"))
                                           for c in ("ouverture_mm", "angle_deg")])).alias("p")
                       ).select("session_id", "source", "x", "p.series", "p.value")
    return t.unionByName(g)


GRIPPER_SUMMARY_FIELDS = ["pince_id", "nb_mesures", "avg_ouverture_mm", "max_ouverture_mm", "avg_angle_deg"]


def session_detail(tracker: DataFrame, gripper: DataFrame, session_id: str) -> DataFrame:
    """One row for one session: tracker summary, timing and the per-gripper-id summaries."""
    summary = with_timing(tracker_summary(tracker, session_id))
    grippers = gripper_summary(gripper, session_id).groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct(*GRIPPER_SUMMARY_FIELDS))).alias("grippers"))
    return summary.join(grippers, "session_id", "left").select(
        *summary.columns, F.coalesce("grippers", F.array().cast(
            "array<struct<pince_id:string,nb_mesures:bigint,avg_ouverture_mm:double,"
            "max_ouverture_mm:double,avg_angle_deg:double>>")).alias("grippers"))


def distinct_sessions(tracker: DataFrame) -> DataFrame:
    return tracker.select("session_id").distinct().orderBy(F.col("session_id").desc())
