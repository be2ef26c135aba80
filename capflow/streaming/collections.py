"""Continuous load of all three document collections as their documents are written and edited."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from capflow.plans.collections import CHANGE_SCHEMA, merge_changes
from capflow.session import ensure_conf
from capflow.sources.store import TableStore


def sync_collections_stream(spark: SparkSession, changes_path: str, store: TableStore, checkpoint: str,
                            processing_time: str | None = "60 seconds", available_now: bool = False,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging files of written document versions (oid, written_at, collection, doc) as they arrive.

    Each micro-batch is published to all three staging tables or to none.
    Restart with the same ``checkpoint`` and store to resume; a batch that is
    repeated after a crash changes nothing.
    """
    ensure_conf(spark)
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(changes_path).writeStream
              .foreachBatch(lambda df, _batch_id: merge_changes(store, df)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
