"""Correcting published daily KPIs after late or edited session documents.

The KPIs of each station and day are published in a table partitioned by day.
Comparing the sessions before and after a change shows which days it touched,
and only these are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.operators import bi
from capflow.plans.collections import latest_versions, typed_versions

DAY = bi.RIG_DAY_KEYS
#: What a session adds to the KPIs of its station and day.
COUNTED = ["duration_s", "failed", "upload_success", "upload_status"]
MEASURES = {"sessions": "sessions_count", "raw_hours": "raw_hours", "accepted_hours_proxy": "accepted_hours_proxy",
            "failed_rate": "failed_rate", "upload_success_rate": "upload_success_rate"}
KPI_SCHEMA = ("session_date date, station_id string, sessions_count bigint, raw_hours double, accepted_hours_proxy double, "
              "failed_rate double, upload_success_rate double")


def sessions_of(changes: DataFrame) -> DataFrame:
    """One row per session from all written document versions, statistics before events."""
    feed, stats = (latest_versions(typed_versions(changes, table), table) for table in ("feed_sessions", "session_stats"))
    return bi.prefer_source(bi.unify_sessions(feed, stats))


def changed_station_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many sessions changed on each station day between two states: (`session_date`, `station_id`, `changed_sessions`).

    A session counts on a day if it is there in one state only, or in both with
    other figures. One that moved counts on both days.
    """
    figures = F.struct(*COUNTED)
    states = [df.select("session_id", *DAY, F.when(F.lit(is_after), figures).alias("after"),
                        F.when(F.lit(not is_after), figures).alias("before")) for is_after, df in ((False, before), (True, after))]
    sides = states[0].unionByName(states[1]).groupBy("session_id", *DAY).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return sides.where(~F.col("before").eqNullSafe(F.col("after"))).groupBy(*DAY).agg(F.count("*").alias("changed_sessions"))


def publish_days(sessions: DataFrame, target: str, days: DataFrame | None = None) -> None:
    """Write the station KPIs of all days, or of the given ones only, to a table partitioned by day.

    Days that are not given keep their files. A given day without a session
    left becomes a day without rows.
    """
    kpis = bi.rig_activity_daily(sessions)
    if days is not None:
        days = days.select(F.col("session_date").alias("day")).distinct()
        of_days = kpis.join(days, F.col("session_date").eqNullSafe(F.col("day")), "right")
        # A row without a count keeps the day's partition in the write, which replaces what the day held.
        kpis = of_days.withColumn("session_date", F.col("day")).drop("day")
    (kpis.hint("rebalance", "session_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_date").parquet(target))


def published_days(spark: SparkSession, target: str) -> DataFrame:
    """The published KPIs of all station days."""
    return spark.read.schema(KPI_SCHEMA).parquet(target).where("sessions_count IS NOT NULL")


def restate_daily_kpis(before: DataFrame, after: DataFrame, target: str) -> DataFrame:
    """Publish the days anew on which sessions changed, and report each changed station day with its KPIs in both states.

    ``before`` and ``after`` have one row per session (see `sessions_of`);
    ``target`` holds the published KPIs of ``before`` (see `publish_days`).
    """
    changed = changed_station_days(before, after)
    report = changed
    for name, state in (("before", before), ("after", after)):
        kpis = bi.rig_activity_daily(state).select(*[F.col(c).alias(f"_{c}") for c in DAY],
                                                   *[F.col(column).alias(f"{measure}_{name}") for measure, column in MEASURES.items()])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DAY]
        report = report.join(kpis, same, "left").drop(*[f"_{c}" for c in DAY])
    publish_days(after, target, changed)
    counts = {f"sessions_{name}": F.coalesce(f"sessions_{name}", F.lit(0).cast("bigint")) for name in ("before", "after")}
    return report.withColumns(counts).select(
        *DAY, "changed_sessions", *[f"{measure}_{name}" for measure in MEASURES for name in ("before", "after")])
