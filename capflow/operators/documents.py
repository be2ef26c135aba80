"""Typed staging rows from the three document collections.

Every collection value is typed leniently (see :mod:`capflow.functions.coerce`):
a value that cannot be typed becomes NULL, and
:func:`document_coercion_failures` lists those values for their owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.functions import coerce
from capflow.functions.jsontext import as_object_map, as_text, json_kind, truthy, try_cast, with_kinds


def _stage(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Pull top-level keys out of ``body`` as variant columns and compute their kinds once."""
    staged = docs.select("*", *[F.col("body")[k].alias(f"v_{k}") for k in keys])
    return with_kinds(staged, [f"v_{k}" for k in keys])


def _version(docs: DataFrame) -> list[str]:
    """The columns that tell versions of a document apart; they stay behind the typed ones."""
    return [c for c in docs.columns if c not in ("oid", "body")]


def _v(key: str) -> Column:
    return F.col(f"v_{key}")


def _k(key: str) -> Column:
    return F.col(f"k_v_{key}")


def _text(key: str) -> Column:
    return as_text(_v(key), _k(key))


def _session_id() -> Column:
    return F.when(truthy(_v("session_id"), _k("session_id")), _text("session_id")).otherwise(F.col("oid"))


def _hour() -> Column:
    return try_cast(coerce.as_int(_v("hour"), _k("hour")), "int")


def normalize_feed_sessions(docs: DataFrame) -> DataFrame:
    """Session-event documents (oid, body) as 14 typed columns; id falls back to the document id."""
    st = _stage(docs, ["session_id", "station_id", "operator", "scenario", "ts_stop", "duration_s",
                       "failed", "upload_status", "size_gb", "date", "hour", "month"])
    return st.select(
        _session_id().alias("session_id"),
        F.col("oid").alias("mongo_id"),
        _text("station_id").alias("station_id"),
        _text("operator").alias("operator_code"),
        _text("scenario").alias("scenario"),
        coerce.as_double(_v("ts_stop"), _k("ts_stop")).alias("ts_stop"),
        coerce.as_double(_v("duration_s"), _k("duration_s")).alias("duration_s"),
        coerce.as_boolean(_v("failed"), _k("failed")).alias("failed"),
        _text("upload_status").alias("upload_status"),
        coerce.as_double(_v("size_gb"), _k("size_gb")).alias("size_gb"),
        coerce.as_date(_v("date"), _k("date")).alias("session_date"),
        _hour().alias("hour"),
        _text("month").alias("month"),
        F.to_json("body").alias("raw_doc"),
        *_version(docs),
    )


def normalize_session_stats(docs: DataFrame) -> DataFrame:
    """Session-statistics documents as 13 typed columns with upload success and ingestion time."""
    st = _stage(docs, ["session_id", "station_id", "operator", "scenario", "duration_s", "size_gb",
                       "failed", "upload_success", "date", "hour", "ingested_at"])
    return st.select(
        _session_id().alias("session_id"),
        F.col("oid").alias("mongo_id"),
        _text("station_id").alias("station_id"),
        _text("operator").alias("operator_code"),
        _text("scenario").alias("scenario"),
        coerce.as_double(_v("duration_s"), _k("duration_s")).alias("duration_s"),
        coerce.as_double(_v("size_gb"), _k("size_gb")).alias("size_gb"),
        coerce.as_boolean(_v("failed"), _k("failed")).alias("failed"),
        coerce.as_boolean(_v("upload_success"), _k("upload_success")).alias("upload_success"),
        coerce.as_date(_v("date"), _k("date")).alias("session_date"),
        _hour().alias("hour"),
        coerce.as_timestamp(_v("ingested_at"), _k("ingested_at")).alias("ingested_at"),
        F.to_json("body").alias("raw_doc"),
        *_version(docs),
    )


_OPERATOR_TEXT = ["employee_code", "full_name", "username", "role", "site_id", "rig_id", "status"]


def normalize_operators(docs: DataFrame) -> DataFrame:
    """Operator documents as one row each; the cost profile becomes an exact decimal and a currency.

    The body must already be free of the password key (see
    :func:`capflow.sources.documents.documents`).
    """
    st = _stage(docs, _OPERATOR_TEXT + ["cost_profile"])
    profile = as_object_map(_v("cost_profile"), _k("cost_profile"))
    st = with_kinds(st.select("*", profile.getItem("hourly_cost").alias("cost"),
                              profile.getItem("currency").alias("currency_v")), ["cost", "currency_v"])
    return st.select(
        F.col("oid").alias("operator_id"),
        *[_text(k).alias(k) for k in _OPERATOR_TEXT],
        coerce.as_decimal(F.col("cost"), F.col("k_cost")).alias("hourly_cost"),
        as_text(F.col("currency_v"), F.col("k_currency_v")).alias("currency"),
        F.to_json("body").alias("raw_doc"),
        *_version(docs),
    )


def coerce_document_values(docs: DataFrame) -> DataFrame:
    """Every top-level value of (collection, oid, body) typed five ways."""
    exploded = with_kinds(docs.select("collection", "oid", F.explode("body").alias("field", "value")), ["value"])
    v, k = F.col("value"), F.col("k_value")
    return exploded.select(
        "collection", "oid", "field",
        F.when(k != "null", F.to_json(v)).alias("value_json"),
        coerce.as_double(v, k).alias("as_double"),
        coerce.as_int(v, k).alias("as_int"),
        coerce.as_boolean(v, k).alias("as_boolean"),
        coerce.as_date(v, k).alias("as_date"),
        coerce.as_timestamp(v, k).alias("as_timestamp"),
    )


# Staging fields per collection and the kind each is typed as.
STAGING_KINDS = {
    "feed_docs": [("ts_stop", "double"), ("duration_s", "double"), ("size_gb", "double"),
                  ("failed", "boolean"), ("date", "date"), ("hour", "int")],
    "stats_docs": [("duration_s", "double"), ("size_gb", "double"), ("failed", "boolean"),
                   ("upload_success", "boolean"), ("date", "date"), ("hour", "int"),
                   ("ingested_at", "timestamp")],
    "operator_docs": [("cost_profile.hourly_cost", "decimal")],
}


def document_coercion_failures(docs: DataFrame) -> DataFrame:
    """Values present and not null that their staging column cannot type.

    Input rows are (collection, oid, body). One output row per failing
    (collection, oid, field), with the value as compact JSON. Each kind is
    checked in its own narrow projection, so only the rule for that kind runs.
    """
    parts = []
    for collection, fields in STAGING_KINDS.items():
        rows = docs.where(F.col("collection") == collection)
        for name, kind in fields:
            top, _, rest = name.partition(".")
            value = F.col("body")[top]
            if rest:
                value = F.when(json_kind(value) == "object", F.try_variant_get(value, f"$.{rest}", "variant"))
            checked = with_kinds(rows.select("collection", "oid", value.alias("value")), ["value"])
            v, k = F.col("value"), F.col("k_value")
            parts.append(checked.where(v.isNotNull() & (k != "null") & coerce.COERCERS[kind](v, k).isNull())
                         .select("collection", "oid", F.lit(name).alias("field"), F.lit(kind).alias("kind"),
                                 F.to_json(v).alias("value_json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
