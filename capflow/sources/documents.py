"""Document-collection exports: one JSON document per line, keyed by its ``_id``.

An export may repeat a line; lines with the same id are the same document.
Documents use extended JSON (``{"$oid": ...}``, ``{"$date": ...}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.functions.jsontext import sanitize_json, with_parsed_json

# Collections and the export table holding each one.
COLLECTIONS = ("feed_docs", "stats_docs", "operator_docs")
# Keys that hold secrets and are dropped as soon as a document is read.
SECRET_KEYS = ("password",)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines export as (oid, doc); the id is taken from ``_id``."""
    lines = spark.read.text(path).withColumnRenamed("value", "doc")
    parsed = with_parsed_json(lines, sanitize_json(F.col("doc")), "_body", "_ok")
    body = F.col("_body")
    oid = F.coalesce(F.try_variant_get(body, "$._id['$oid']", "string"),
                     F.try_variant_get(body, "$._id", "string"))
    return parsed.select(oid.alias("oid"), "doc").where(F.col("oid").isNotNull())


def documents(exports: DataFrame, drop_keys: tuple[str, ...] = SECRET_KEYS, version: tuple[str, ...] = ()) -> DataFrame:
    """Distinct documents of one export: (oid, body map<string,variant>).

    Repeated lines of one document are the same document, so each oid is
    kept once, or once for each value of the ``version`` columns, which stay;
    the shuffle on them is the only one. Secret keys are removed from the body
    before anything else sees it.
    """
    deduped = with_parsed_json(exports.dropDuplicates(["oid", *version]), sanitize_json(F.col("doc")), "_value", "_ok")
    body = F.try_variant_get(F.col("_value"), "$", "map<string,variant>")
    if drop_keys:
        secrets = F.array(*[F.lit(k) for k in drop_keys])
        body = F.map_filter(body, lambda k, v: ~F.array_contains(secrets, k))
    return deduped.select("oid", body.alias("body"), *version)


def read_documents(feed: DataFrame, stats: DataFrame, operators: DataFrame) -> DataFrame:
    """All three collections, one row per (collection, oid) with the document as JSON text.

    ``n_keys`` counts distinct top-level keys; operators lose their password.
    """
    parts = []
    for name, df in zip(COLLECTIONS, (feed, stats, operators)):
        docs = documents(df, SECRET_KEYS if name == "operator_docs" else ())
        parts.append(docs.select(F.lit(name).alias("collection"), "oid",
                                 F.to_json("body").alias("doc"),
                                 F.size("body").cast("int").alias("n_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
