"""Staging tables of the document collections from every written version of their documents.

Versions may come in any order and more than once. For each key, the greatest
document id wins, then the latest version, and the winner is taken whole.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.operators.documents import normalize_feed_sessions, normalize_operators, normalize_session_stats
from capflow.operators.merge import keep_last
from capflow.sources.documents import SECRET_KEYS, documents
from capflow.sources.store import Merge, TableStore

CHANGE_SCHEMA = "oid string, written_at timestamp, collection string, doc string"


class Collection(NamedTuple):
    """How the documents of a collection are typed, which column holds their id, and what identifies a staging row."""
    name: str
    normalize: Callable[[DataFrame], DataFrame]
    secrets: tuple[str, ...]
    document_id: str
    key: str


#: By staging table.
COLLECTIONS = {
    "feed_sessions": Collection("kafka_sessions", normalize_feed_sessions, (), "mongo_id", "session_id"),
    "session_stats": Collection("session_stats", normalize_session_stats, (), "mongo_id", "session_id"),
    "operators": Collection("operators", normalize_operators, SECRET_KEYS, "operator_id", "operator_id"),
}


def typed_versions(changes: DataFrame, table: str) -> DataFrame:
    """The typed versions of the documents that belong in a staging table, with `written_at`."""
    collection = COLLECTIONS[table]
    return collection.normalize(documents(changes.where(F.col("collection") == collection.name), collection.secrets, ("written_at",)))


def latest_versions(versions: DataFrame, table: str, *then: Column) -> DataFrame:
    """The version that stands for each key."""
    collection = COLLECTIONS[table]
    return keep_last(versions, [collection.key], [F.col(collection.document_id), F.col("written_at"), *then])


def merge_changes(store: TableStore, changes: DataFrame, now: datetime | None = None) -> None:
    """Merge written versions into the three staging tables and publish these together.

    Rows that change take ``now``, by default the time of the merge, as load time.

    A stored row stays unless a version beats it, so versions that were merged
    before change nothing, its load time included. Only the parts of the tables
    that the versions' keys fall into are written.
    """
    loaded_at = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")

    def merge(table: str) -> Merge:
        rows = typed_versions(changes, table).withColumns({"loaded_at": loaded_at, "_stored": F.lit(0)})

        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            return latest_versions(stored.withColumn("_stored", F.lit(1)).unionByName(new), table, F.col("_stored")).drop("_stored")

        empty = rows.drop("_stored").limit(0)
        return Merge(rows, [COLLECTIONS[table].key], combine, empty)

    store.write({table: merge(table) for table in COLLECTIONS})
