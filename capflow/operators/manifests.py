"""Session manifests: parse, sanitize and flatten ``metadata.json`` documents.

A manifest is a free-form JSON object with a few known keys (session id,
scenario, times, duration, failure flag, video settings) and two keyed device
objects (``cameras``, ``trackers``). Parsing keeps bad files as rows with an
error code so that nothing aborts a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.functions.coerce import parse_iso_instant, text_to_double
from capflow.functions.jsontext import (as_text, field, json_kind, with_parsed_json,
                                        sanitize_json, truthy, try_cast, with_kinds)

# Error codes of a manifest that cannot be used.
UNREADABLE = "unreadable"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"


def read_manifests(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse each file's content once: adds ``manifest`` (variant), ``error`` and ``metadata_json``.

    NaN and infinite literals become null before parsing; valid JSON that is
    not an object gives ``not_object``; unparsable text ``invalid_json``;
    missing text ``unreadable``.
    """
    content = F.col(content_col)
    parsed = with_parsed_json(files, sanitize_json(content), "_value", "_ok")
    parsed = parsed.withColumn("_kind", json_kind(F.col("_value")))
    error = (F.when(content.isNull(), F.lit(UNREADABLE))
             .when(~F.col("_ok"), F.lit(INVALID_JSON))
             .when(F.col("_kind") != "object", F.lit(NOT_OBJECT)))
    return (parsed.withColumn("error", error)
            .withColumn("manifest", F.when(F.col("error").isNull(), F.col("_value")))
            .withColumn("metadata_json", F.to_json("manifest"))
            .drop("_value", "_ok", "_kind"))


def parent_folder(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -2)


def _finite_number(value: Column, kind: Column) -> Column:
    """Finite numbers, or text holding a finite number; else NULL."""
    d = (F.when(kind == "number", F.try_variant_get(value, "$", "double"))
         .when(kind == "string", text_to_double(F.try_variant_get(value, "$", "string"))))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _integral(value: Column, kind: Column) -> Column:
    d = F.when(kind == "number", F.try_variant_get(value, "$", "double"))
    return F.when(d == F.floor(d), try_cast(d, "int"))


def _instant(value: Column, kind: Column) -> Column:
    return parse_iso_instant(F.when(kind == "string", F.try_variant_get(value, "$", "string")))


def manifest_id(sid: Column, kind: Column, fallback: Column) -> Column:
    """The manifest's session id: a non-empty string as is, other truthy values as
    JSON text, else ``fallback``."""
    return F.when(truthy(sid, kind), as_text(sid, kind)).otherwise(fallback)


# Manifest keys read into session rows, by JSON path.
_SESSION_FIELDS = {
    "sid": "$.session_id", "scenario": "$.scenario", "start_time": "$.start_time",
    "end_time": "$.end_time", "trigger_time": "$.trigger_time",
    "duration_seconds": "$.duration_seconds", "failed": "$.failed",
    "width": "$.video_config.width", "height": "$.video_config.height", "fps": "$.video_config.fps",
}


# Columns of the input files carried through to flattened rows when present:
# the file time, and the listing run a replay of several runs came from.
CARRIED = ("mtime", "synced_at")


def _carried(df: DataFrame) -> list[str]:
    return [c for c in CARRIED if c in df.columns]


def _extract(parsed: DataFrame, fields: dict[str, str], keep: list[str]) -> DataFrame:
    """Pull variant fields out of ``manifest`` and compute each one's JSON kind once."""
    extra = _carried(parsed)
    staged = parsed.where(F.col("manifest").isNotNull()).select(
        *keep, *extra, *[field(F.col("manifest"), path).alias(name) for name, path in fields.items()])
    return with_kinds(staged, list(fields))


def manifest_sessions(parsed: DataFrame) -> DataFrame:
    """One typed session row per readable manifest (``layer``, ``path``, ``manifest``)."""
    st = _extract(parsed, _SESSION_FIELDS, ["layer", "path", "manifest"])

    def v(n: str) -> Column:
        return F.col(n)

    def k(n: str) -> Column:
        return F.col(f"k_{n}")

    return st.select(
        "layer",
        manifest_id(v("sid"), k("sid"), parent_folder(F.col("path"))).alias("session_id"),
        F.col("path").alias("source_path"),
        as_text(v("scenario"), k("scenario")).alias("scenario"),
        _instant(v("start_time"), k("start_time")).alias("start_time"),
        _instant(v("end_time"), k("end_time")).alias("end_time"),
        _instant(v("trigger_time"), k("trigger_time")).alias("trigger_time"),
        _finite_number(v("duration_seconds"), k("duration_seconds")).alias("duration_seconds"),
        truthy(v("failed"), k("failed")).alias("failed"),
        _integral(v("width"), k("width")).alias("video_width"),
        _integral(v("height"), k("height")).alias("video_height"),
        _finite_number(v("fps"), k("fps")).alias("video_fps"),
        F.to_json("manifest").alias("metadata_json"),
        *_carried(parsed),
    )


def _devices(parsed: DataFrame, key: str, key_col: str, fields: list[str]) -> DataFrame:
    st = _extract(parsed, {"sid": "$.session_id", "devices": f"$.{key}"}, ["layer", "path"])
    # Typed as an object of objects: the cast fails (NULL) when any entry is a
    # non-object, and a JSON null entry is caught by comparing sizes.
    typed = F.when(F.col("k_devices") == "object",
                   F.try_variant_get(F.col("devices"), "$", "map<string,map<string,variant>>"))
    complete = F.size(F.array_compact(F.map_values(typed))) == F.size(typed)
    extra = _carried(parsed)
    base = st.select(
        "layer",
        manifest_id(F.col("sid"), F.col("k_sid"), parent_folder(F.col("path"))).alias("session_id"),
        F.col("path").alias("source_path"), *extra,
        F.when(complete, typed).alias("_members"))
    exploded = base.select("*", F.explode("_members").alias(key_col, "_device")).drop("_members")
    exploded = with_kinds(exploded.select("*", *[F.col("_device")[f].alias(f"_f_{f}") for f in fields]),
                          [f"_f_{f}" for f in fields])
    return exploded.select(
        "source_path", "layer", "session_id", key_col,
        *[as_text(F.col(f"_f_{f}"), F.col(f"k__f_{f}")).alias(f) for f in fields], *extra)


def manifest_cameras(parsed: DataFrame) -> DataFrame:
    """One row per camera entry of each readable manifest whose ``cameras`` is an object of objects."""
    return _devices(parsed, "cameras", "camera_key", ["name", "position", "serial"])


def manifest_trackers(parsed: DataFrame) -> DataFrame:
    """One row per tracker entry of each readable manifest whose ``trackers`` is an object of objects."""
    return _devices(parsed, "trackers", "tracker_key", ["serial", "model"])
