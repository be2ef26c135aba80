"""Per-session telemetry CSV files, read by position with a fixed schema.

Files have one header line, comma separators and no quoting; empty fields
and numbers that do not parse are NULL, ``NaN`` stays NaN. The schema is
always given, never inferred, and ``session_id`` is the name of the folder
holding each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capflow.session import ensure_conf

POSE = ("x", "y", "z", "qw", "qx", "qy", "qz")
TRACKER_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType()), T.StructField("time_seconds", T.DoubleType()),
     T.StructField("timestamp_ns", T.LongType()), T.StructField("frame_number", T.IntegerType())]
    + [T.StructField(f"tracker_{n}_{c}", T.DoubleType()) for n in (1, 2, 3) for c in POSE])
GRIPPER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("time_seconds", T.DoubleType()),
    T.StructField("timestamp_ns", T.LongType()), T.StructField("t_ms", T.LongType()),
    T.StructField("pince_id", T.StringType()), T.StructField("sw", T.StringType()),
    T.StructField("ouverture_mm", T.DoubleType()), T.StructField("angle_deg", T.DoubleType())])
TRACKER_FILE = "tracker_positions.csv"
GRIPPER_FILE_GLOB = "pince[12]_data.csv"


def _reader(spark: SparkSession, schema: T.StructType):
    return (ensure_conf(spark).read.schema(schema).option("header", "true").option("enforceSchema", "true")
            .option("sep", ",").option("quote", "").option("mode", "PERMISSIVE"))


def _folder(path_col: str = "_metadata.file_path"):
    return F.element_at(F.split(F.col(path_col), "/"), -2)


def read_tracker_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The tracker files at these paths: session_id + 25 columns."""
    return _reader(spark, TRACKER_SCHEMA).csv(paths).select(_folder().alias("session_id"), *TRACKER_SCHEMA.names)


def read_gripper_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The gripper files at these paths: session_id, gripper (1 or 2) + 8 columns."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return _reader(spark, GRIPPER_SCHEMA).csv(paths).select(
        _folder().alias("session_id"), F.regexp_extract(name, r"^pince([12])_data\.csv$", 1).cast("int").alias("gripper"),
        *GRIPPER_SCHEMA.names)


def read_tracker_csv(spark: SparkSession, root: str) -> DataFrame:
    """All ``<root>/<session>/tracker_positions.csv`` files."""
    return read_tracker_files(spark, f"{root.rstrip('/')}/*/{TRACKER_FILE}")


def read_gripper_csv(spark: SparkSession, root: str) -> DataFrame:
    """Both gripper files of every session."""
    return read_gripper_files(spark, f"{root.rstrip('/')}/*/{GRIPPER_FILE_GLOB}")
