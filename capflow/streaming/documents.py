"""Continuous load of session-event documents into the feed staging table.

Each micro-batch is normalised and merged by session id; a stored row is
replaced only by a document with a greater id, so late or replayed documents
give the same table whatever their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from capflow.operators.documents import normalize_feed_sessions
from capflow.operators.merge import keep_last
from capflow.session import ensure_conf
from capflow.sources.documents import documents
from capflow.sources.store import TableStore

TABLE = "feed_sessions"
EXPORT_SCHEMA = "oid string, doc string"


def merge_feed_batch(store: TableStore, lines: DataFrame) -> None:
    """Merge one batch of export lines into the feed staging table by session id."""
    batch = normalize_feed_sessions(documents(lines, ())).withColumn("loaded_at", F.current_timestamp())
    if store.exists(TABLE):
        stored = store.read(TABLE)
        candidates = stored.withColumn("_stored", F.lit(1)).unionByName(batch.withColumn("_stored", F.lit(0)))
    else:
        candidates = batch.withColumn("_stored", F.lit(0))
    # Greatest document id wins; on a tie (a replayed document) the stored row stays.
    merged = keep_last(candidates, ["session_id"], [F.col("mongo_id"), F.col("_stored")]).drop("_stored")
    store.write({TABLE: merged})


def sync_documents_stream(spark: SparkSession, export_path: str, store: TableStore, checkpoint: str,
                          processing_time: str | None = "60 seconds", available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading export files (oid, doc) found under ``export_path`` as they arrive."""
    ensure_conf(spark)
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(export_path).writeStream
              .foreachBatch(lambda df, _batch_id: merge_feed_batch(store, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
