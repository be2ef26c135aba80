"""How long stations were in use each day, from the times at which their sessions ended and how long they took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
LONGEST_S = 86_400


def station_occupancy_daily(sessions: DataFrame) -> DataFrame:
    """Busy, doubly used and idle time per station and UTC day, from feed staging rows.

    A session occupies its station for `duration_s` up to `ts_stop`. Sessions
    without a station, with a missing or non-finite time, or with a duration of 0,
    less, or more than a day are left out. Times are added up between the moments at
    which sessions begin or end, so overlapping sessions count once as busy.
    """
    begin, end = F.round((F.col("ts_stop") - F.col("duration_s")) * 1000).cast("long"), F.round(F.col("ts_stop") * 1000).cast("long")
    finite = F.abs("ts_stop") < 1e12  # also leaves out NaN, which is greater than any number
    used = sessions.where(F.col("station_id").isNotNull() & finite & (F.col("duration_s") > 0) & (F.col("duration_s") <= LONGEST_S)).select(
        "station_id", begin.alias("begin"), end.alias("end")).where("begin < end")
    day = F.explode(F.sequence(F.floor(F.col("begin") / DAY_MS), F.floor((F.col("end") - 1) / DAY_MS)))
    parts = used.withColumn("day", day).select(
        "station_id", "day", F.greatest("begin", F.col("day") * DAY_MS).alias("begin"), F.least("end", (F.col("day") + 1) * DAY_MS).alias("end"))
    # At each moment, how many sessions begin and how many more are there than before.
    moments = parts.select("station_id", "day", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins"), F.lit(1).alias("more")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("begins"), F.lit(-1).alias("more"))))).groupBy("station_id", "day", "at").agg(
        F.sum("begins").alias("begins"), F.sum("more").alias("more"))
    in_order = Window.partitionBy("station_id", "day").orderBy("at")
    stretches = moments.select("station_id", "day", "begins", F.sum("more").over(in_order).alias("present"),
                               (F.lead("at").over(in_order) - F.col("at")).alias("ms"))
    time = lambda when: F.coalesce(F.sum(F.when(when, F.col("ms"))), F.lit(0))
    return stretches.groupBy("station_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day")).agg(
        F.sum("begins").alias("sessions"), time(F.col("present") >= 1).alias("busy_ms"), time(F.col("present") >= 2).alias("overlap_ms"),
        F.coalesce(F.max(F.when(F.col("present") == 0, F.col("ms"))), F.lit(0).cast("long")).alias("longest_idle_ms"))
