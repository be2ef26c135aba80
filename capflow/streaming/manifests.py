"""Continuous manifest sync over listing rows as they arrive.

``foreachBatch`` applies every micro-batch with
:func:`capflow.plans.sync.apply_listings`, exactly as the batch sync does. A
listing run may arrive in any number of files and micro-batches. The store
records the last run applied for each path together with the data, so a
replayed micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from capflow.plans import sync
from capflow.session import ensure_conf
from capflow.sources.store import TableStore

LISTING_SCHEMA = ("path string, listed_at timestamp, layer string, mtime double, size_bytes bigint, "
                  "content string")


def sync_manifests_stream(spark: SparkSession, listing_path: str, store: TableStore, checkpoint: str,
                          scan_cache: DataFrame | None = None, processing_time: str | None = "60 seconds",
                          available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous sync of listings found under ``listing_path`` (Parquet files).

    Triggers every ``processing_time``, or once over everything available with
    ``available_now``. Restart with the same ``checkpoint`` and store to resume.
    """
    ensure_conf(spark)
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(listing_path)
    writer = (stream.writeStream.foreachBatch(lambda df, _batch_id: sync.apply_listings(store, df, initial_state=scan_cache))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
