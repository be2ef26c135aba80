"""The cost of capture hours at the rates that were valid when the sessions were recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_periods(versions: DataFrame) -> DataFrame:
    """From which day (`since`) up to which (`until`, excluded) each version of an operator holds.

    Of several versions of one day the last one holds. The first version also
    holds before its day, and the last one has no end; `rate_now` is its rate.
    """
    by_day = versions.groupBy("operator_id", F.to_date("written_at").alias("day")).agg(
        F.max_by(F.struct("username", "hourly_cost"), "written_at").alias("v"))
    in_order = Window.partitionBy("operator_id").orderBy("day")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return by_day.select(
        "operator_id", "v.username", "v.hourly_cost", F.lead("day").over(in_order).alias("until"),
        F.when(F.lag("day").over(in_order).isNotNull(), F.col("day")).alias("since"),
        F.last("v.hourly_cost").over(whole).alias("rate_now"))


def labor_cost_at_past_rates(sessions: DataFrame, versions: DataFrame) -> DataFrame:
    """Hours and cost per operator and month, at the rate of each session's day (`cost_then`) and at the latest one (`cost_now`).

    ``sessions`` has one row per session, ``versions`` every written version of
    the operators' rows. A session belongs to the operators whose version of its
    day has its operator's name, in any case; without a day, the latest version
    counts. Missing hours and rates cost nothing.
    """
    day = F.col("session_date")
    holds = F.when(day.isNull(), F.col("until").isNull()).otherwise(
        (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("until").isNull() | (day < F.col("until"))))
    matched = sessions.select("session_date", "operator", "raw_hours").join(
        rate_periods(versions), F.upper("operator") == F.upper("username")).where(holds)
    cost = lambda rate: F.sum(F.coalesce(F.col("raw_hours") * F.col(rate).cast("double"), F.lit(0.0)))
    return matched.groupBy("operator_id", F.date_format("session_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("sessions"), F.sum("raw_hours").alias("raw_hours"), cost("hourly_cost").alias("cost_then"),
        cost("rate_now").alias("cost_now"), F.array_sort(F.collect_set("hourly_cost")).alias("rates"))
