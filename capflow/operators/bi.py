"""The BI model: one session fact, an operator dimension and two daily rollups.

Two session feeds (session events and session statistics) are stacked, one
row per session is preferred, then operators and synced manifests are
attached. Joins fan out on purpose: a session held in k manifest layers, or
matching k operators by username, yields k fact rows, and the rollups count
them again, as the reporting tool always did. :func:`fact_capture_sessions`
with ``one_layer=True`` keeps one layer per session instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.operators.merge import growing, keep_last

FEED_SOURCE = "kafka_sessions"
STATS_SOURCE = "session_stats"
# Layers by preference when a session may keep only one of them.
LAYER_PREFERENCE = ["gold", "silver", "bronze", "inbox"]

UNIFIED_COLUMNS = ["session_id", "station_id", "operator", "scenario", "session_date", "hour", "shift",
                   "duration_s", "raw_hours", "failed", "upload_success", "upload_status", "size_gb",
                   "month", "ingested_at", "source"]
OPERATOR_COLUMNS = ["operator_id", "employee_code", "full_name", "role", "site_id", "rig_id",
                    "operator_status", "hourly_cost", "currency"]
MANIFEST_COLUMNS = ["start_time", "end_time", "trigger_time", "synced_at", "hdd_duration_seconds", "layer",
                    "source_path", "video_width", "video_height", "video_fps", "metadata_json",
                    "cameras_count", "trackers_count"]
FACT_COLUMNS = UNIFIED_COLUMNS + OPERATOR_COLUMNS + MANIFEST_COLUMNS + ["capture_to_sync_latency_min"]
DIM_OPERATOR_COLUMNS = ["operator_id", "employee_code", "full_name", "username", "role", "site_id",
                        "rig_id", "status", "hourly_cost", "currency"]


def _count_by(devices: DataFrame, name: str) -> DataFrame:
    return devices.groupBy("layer", "session_id").agg(F.count(F.lit(1)).alias(name))


def sessions_full(sessions: DataFrame, cameras: DataFrame, trackers: DataFrame) -> DataFrame:
    """Sessions with their camera and tracker counts per (layer, session_id), 0 when none.

    Devices are counted before joining, so each join sees one row per key.
    """
    out = (sessions.join(growing(_count_by(cameras, "cameras_count")), ["layer", "session_id"], "left")
           .join(growing(_count_by(trackers, "trackers_count")), ["layer", "session_id"], "left"))
    return out.select(*[c for c in sessions.columns if c != "id"],
                      F.coalesce("cameras_count", F.lit(0)).cast("bigint").alias("cameras_count"),
                      F.coalesce("trackers_count", F.lit(0)).cast("bigint").alias("trackers_count"))


def session_device_counts(sessions: DataFrame, cameras: DataFrame, trackers: DataFrame,
                          camera_key: str = "camera_key", tracker_key: str = "tracker_key") -> DataFrame:
    """Distinct camera and tracker keys per session id, all layers together."""
    ids = sessions.select("session_id").distinct()
    cams = cameras.groupBy("session_id").agg(F.count_distinct(camera_key).alias("camera_count"))
    trks = trackers.groupBy("session_id").agg(F.count_distinct(tracker_key).alias("tracker_count"))
    out = ids.join(growing(cams), "session_id", "left").join(growing(trks), "session_id", "left")
    return out.select("session_id",
                      F.coalesce("camera_count", F.lit(0)).cast("bigint").alias("camera_count"),
                      F.coalesce("tracker_count", F.lit(0)).cast("bigint").alias("tracker_count"))


def dim_operators(operators: DataFrame) -> DataFrame:
    """The operator dimension: ten descriptive columns, no secrets, raw document or load time."""
    return operators.select(*DIM_OPERATOR_COLUMNS)


def shift_of(hour: Column) -> Column:
    """Work shift of an hour: 6-13 shift_1, 14-21 shift_2, anything else (NULL too) shift_3."""
    return (F.when(hour.between(6, 13), F.lit("shift_1"))
            .when(hour.between(14, 21), F.lit("shift_2"))
            .otherwise(F.lit("shift_3")))


def with_shift(df: DataFrame) -> DataFrame:
    """Add ``shift`` from ``hour`` and ``raw_hours`` = ``duration_s`` / 3600."""
    return df.withColumns({"shift": shift_of(F.col("hour")),
                           "raw_hours": F.col("duration_s") / F.lit(3600.0)})


def unify_sessions(feed: DataFrame, stats: DataFrame) -> DataFrame:
    """Stack feed and statistics staging rows into one 16-column shape tagged by source."""
    f = with_shift(feed).select(
        "session_id", "station_id", F.col("operator_code").alias("operator"), "scenario", "session_date",
        "hour", "shift", "duration_s", "raw_hours", "failed",
        F.lit(None).cast("boolean").alias("upload_success"), "upload_status", "size_gb", "month",
        F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(FEED_SOURCE).alias("source"))
    s = with_shift(stats).select(
        "session_id", "station_id", F.col("operator_code").alias("operator"), "scenario", "session_date",
        "hour", "shift", "duration_s", "raw_hours", "failed", "upload_success",
        F.when(F.col("upload_success"), F.lit("success"))
         .when(~F.col("upload_success"), F.lit("failed")).alias("upload_status"),
        "size_gb", F.date_format("session_date", "yyyy-MM").alias("month"), "ingested_at",
        F.lit(STATS_SOURCE).alias("source"))
    return f.unionByName(s)


def prefer_source(unified: DataFrame) -> DataFrame:
    """One row per session: statistics beat events, then the latest ``ingested_at``, NULLs last."""
    order = [F.when(F.col("source") == STATS_SOURCE, 1).otherwise(0),
             F.col("ingested_at").isNotNull(), F.col("ingested_at")]
    return keep_last(unified, ["session_id"], order).select(*UNIFIED_COLUMNS)


def with_operator(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach every operator whose username equals the session's operator, ignoring case.

    Unmatched sessions keep one row with NULL operator columns. The dimension
    is small and does not grow with sessions; adaptive execution turns this
    join into a broadcast join from its measured size.
    """
    ops = dim.select(F.upper("username").alias("_user"), "operator_id", "employee_code", "full_name", "role",
                     "site_id", "rig_id", F.col("status").alias("operator_status"), "hourly_cost", "currency")
    joined = sessions.join(ops, F.upper(sessions["operator"]) == ops["_user"], "left")
    return joined.select(*sessions.columns, *OPERATOR_COLUMNS)


def with_manifest(sessions: DataFrame, full: DataFrame) -> DataFrame:
    """Attach each manifest layer holding the session id; counts stay NULL when none matches."""
    m = full.select("session_id", "start_time", "end_time", "trigger_time", "synced_at",
                    F.col("duration_seconds").alias("hdd_duration_seconds"), "layer", "source_path",
                    "video_width", "video_height", "video_fps", "metadata_json", "cameras_count",
                    "trackers_count")
    return sessions.join(growing(m), "session_id", "left").select(*sessions.columns, *MANIFEST_COLUMNS)


def sync_latency_min(synced_at: Column, end_time: Column) -> Column:
    """Minutes from capture end to sync, from the exact microsecond difference."""
    return (F.unix_micros(synced_at) - F.unix_micros(end_time)) / F.lit(60_000_000.0)


def sync_latency(full: DataFrame) -> DataFrame:
    return full.select("layer", "session_id", "end_time", "synced_at",
                       sync_latency_min(F.col("synced_at"), F.col("end_time")).alias("capture_to_sync_latency_min"))


def layer_rank(layer: Column) -> Column:
    """How strongly a layer is preferred; an unknown layer comes after all others."""
    rank = F.lit(-1)
    for i, name in enumerate(reversed(LAYER_PREFERENCE)):
        rank = F.when(layer == name, F.lit(i)).otherwise(rank)
    return rank


def one_layer_per_session(full: DataFrame) -> DataFrame:
    """Keep the sessions_full row of the first layer present in gold, silver, bronze, inbox order."""
    return keep_last(full.withColumn("_layer_rank", layer_rank(F.col("layer"))), ["session_id"],
                     [F.col("_layer_rank")]).drop("_layer_rank")


def fact_capture_sessions(feed: DataFrame, stats: DataFrame, operators: DataFrame, full: DataFrame,
                          one_layer: bool = False) -> DataFrame:
    """The 39-column capture-session fact."""
    manifests = one_layer_per_session(full) if one_layer else full
    preferred = prefer_source(unify_sessions(feed, stats))
    fact = with_manifest(with_operator(preferred, dim_operators(operators)), manifests)
    fact = fact.withColumn("capture_to_sync_latency_min", sync_latency_min(F.col("synced_at"), F.col("end_time")))
    return fact.select(*FACT_COLUMNS)


def _measures(with_cost: bool) -> list[Column]:
    hours = F.col("raw_hours")
    out = [
        F.count(F.lit(1)).alias("sessions_count"),
        F.sum(hours).alias("raw_hours"),
        F.sum(F.when(F.col("failed") == F.lit(False), hours).otherwise(F.lit(0.0))).alias("accepted_hours_proxy"),
        F.avg(F.when(F.col("failed") == F.lit(True), F.lit(1.0)).otherwise(F.lit(0.0))).alias("failed_rate"),
        F.avg(F.when((F.col("upload_success") == F.lit(True)) | (F.col("upload_status") == F.lit("success")),
                     F.lit(1.0)).otherwise(F.lit(0.0))).alias("upload_success_rate"),
    ]
    if with_cost:
        cost = F.coalesce(F.col("hourly_cost").cast("double"), F.lit(0.0))
        out.append(F.sum(hours * cost).alias("labor_cost_proxy"))
    return out


OPERATOR_DAY_KEYS = ["session_date", "operator", "full_name", "site_id", "rig_id", "hourly_cost"]
RIG_DAY_KEYS = ["session_date", "station_id"]


def operator_activity_daily(fact: DataFrame) -> DataFrame:
    """Per day and operator: sessions, raw and accepted hours, failure and upload rates, labour cost."""
    return fact.groupBy(*OPERATOR_DAY_KEYS).agg(*_measures(True))


def rig_activity_daily(fact: DataFrame) -> DataFrame:
    """Per day and station: sessions, raw and accepted hours, failure and upload rates."""
    return fact.groupBy(*RIG_DAY_KEYS).agg(*_measures(False))


def session_source_coverage(feed: DataFrame, stats: DataFrame, sessions: DataFrame,
                            tracker: DataFrame) -> DataFrame:
    """Which sources hold each session id: feed, statistics, manifest layers, telemetry frames.

    Every source contributes tagged rows to one union that is grouped once by
    session id; telemetry frames are counted per session first, so the big
    table shrinks to one row per session before the shuffle.
    """
    none_s = F.lit(None).cast("string")
    frames = tracker.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    tagged = (feed.select("session_id", F.lit(1).alias("src"), none_s.alias("layer"), F.lit(0).cast("bigint").alias("n"))
              .unionByName(stats.select("session_id", F.lit(2).alias("src"), none_s.alias("layer"),
                                        F.lit(0).cast("bigint").alias("n")))
              .unionByName(sessions.select("session_id", F.lit(3).alias("src"), "layer",
                                           F.lit(0).cast("bigint").alias("n")))
              .unionByName(frames.select("session_id", F.lit(4).alias("src"), none_s.alias("layer"), "n")))
    out = tagged.groupBy("session_id").agg(
        F.max(F.col("src") == 1).alias("in_feed"),
        F.max(F.col("src") == 2).alias("in_stats"),
        F.array_sort(F.collect_set("layer")).alias("layers"),
        F.sum("n").alias("tracker_frames"))
    return out.select("session_id", "in_feed", "in_stats", "layers",
                      F.col("tracker_frames").cast("bigint").alias("tracker_frames"),
                      (F.col("in_feed") | F.col("in_stats")).alias("in_fact"))
