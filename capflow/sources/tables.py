"""Read the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capflow.session import work_dir

# Input tables: telemetry lines, the telemetry root listing, manifest
# listings of the storage layers with their file state, and the three
# document-collection exports.
INPUT_TABLES = (
    "pose_frames", "gripper_samples", "root_entries", "manifest_files",
    "scan_cache", "feed_docs", "stats_docs", "operator_docs",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as they are now, written to the shared folder, so that they are computed once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_path(data_dir: str, name: str) -> str:
    """The path of a table for a file stream, whether it is stored as one file or as a folder of files.

    File streams accept a single file only through a pattern.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
