"""Reports over the synced manifest tables: differing layer copies, and the use of each device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.functions.jsontext import with_plain_numbers
from capflow.operators.bi import layer_rank, one_layer_per_session
from capflow.operators.merge import growing


def layer_disagreements(sessions: DataFrame) -> DataFrame:
    """Top-level manifest fields that are not the same JSON value in all layers holding a session.

    One row per session, differing field and layer; ``value_json`` is NULL
    where the layer lacks the field, and ``kept`` marks the preferred copy.
    """
    members = F.try_variant_get(F.try_parse_json("metadata_json"), "$", "map<string,variant>")
    # Printing a variant sorts the keys of objects, so equal values have equal texts.
    fields = F.transform_values(members, lambda _, value: with_plain_numbers(F.to_json(value)))
    copy = F.struct(layer_rank(F.col("layer")).alias("rank"), "layer")
    copies = sessions.select("session_id", copy.alias("copy"), fields.alias("fields"))
    # A session has at most one row per layer.
    held = copies.groupBy("session_id").agg(
        F.collect_list(F.struct("copy", "fields")).alias("copies"), F.max("copy").alias("best")).where(F.size("copies") > 1)
    names = F.array_distinct(F.flatten(F.transform("copies", lambda c: F.coalesce(F.map_keys(c["fields"]), F.array()))))
    values = F.transform("copies", lambda c: F.struct(
        c["copy"]["layer"].alias("layer"), F.try_element_at(c["fields"], F.col("field")).alias("value_json"),
        (c["copy"] == F.col("best")).alias("kept")))
    each = held.select("session_id", "copies", "best", F.explode(names).alias("field")).select(
        "session_id", "field", values.alias("values"))
    differing = each.where(F.size(F.array_distinct(F.transform("values", lambda v: v["value_json"]))) > 1)
    return differing.select("session_id", "field", F.inline("values"))


def device_usage(sessions: DataFrame, cameras: DataFrame, trackers: DataFrame) -> DataFrame:
    """Per camera or tracker serial: sessions that used it, how many failed, first and last start.

    Each session counts once, with the failure flag and start time of its
    preferred layer. Devices without a serial share one row per kind.
    """
    used = (cameras.select(F.lit("camera").alias("kind"), "serial", "session_id")
            .unionByName(trackers.select(F.lit("tracker").alias("kind"), "serial", "session_id")).distinct())
    facts = one_layer_per_session(sessions.select("layer", "session_id", "failed", "start_time"))
    return used.join(growing(facts), "session_id", "left").groupBy("kind", "serial").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("failed").alias("failed_sessions"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))
