"""Telemetry tables partitioned by session: load, register and list.

Each session folder holds one tracker file and up to two gripper files. A load
writes every new (session, table) pair once, as one partition that is
registered in the catalogue with it; the registered partitions are the record
of what was loaded, and are never written again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.operators import sums
from capflow.session import work_dir
from capflow.sources.csv import GRIPPER_SCHEMA, TRACKER_SCHEMA, read_gripper_files, read_tracker_files
from capflow.sources.folders import entries as folder_entries
from capflow.sources.folders import full_path, literal, make_folder
from capflow.sources.listing import SESSION_DIR_PATTERN, discover_sessions, require_rows
from capflow.sources.store import Merge, TableStore
from capflow.sources.tables import written

TELEMETRY_FILES = {"tracker_positions": "tracker_positions.csv", "gripper1": "pince1_data.csv",
                   "gripper2": "pince2_data.csv"}
TABLE_SCHEMAS = {"tracker_positions": TRACKER_SCHEMA, "gripper1": GRIPPER_SCHEMA, "gripper2": GRIPPER_SCHEMA}
PAIRS = "session_id string, table_name string"
#: Sessions whose files are read, or whose partitions are named, in one go.
SESSIONS_PER_STEP = 5_000


def database_of(location: str) -> str:
    """The name of the catalogue database for the tables of one folder."""
    return f"capture_{hashlib.sha256(location.rstrip('/').encode()).hexdigest()[:16]}"


def create_tables(spark: SparkSession, warehouse: str, database: str | None = None) -> dict[str, str]:
    """Register the telemetry tables of ``warehouse`` where they are missing; return their full names.

    ``database`` defaults to one of the warehouse's own. A new registration
    takes in the partitions that lie in the folder already.
    """
    database = database or database_of(warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {}
    for table, schema in TABLE_SCHEMAS.items():
        names[table] = f"`{database}`.`{table}`"
        if not spark.catalog.tableExists(f"{database}.{table}"):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            folder = f"{warehouse.rstrip('/')}/{table}"
            make_folder(spark, folder)
            location = folder.replace("'", "\\'")
            spark.sql(f"CREATE TABLE {names[table]} ({columns}, session_id string) USING parquet "
                      f"PARTITIONED BY (session_id) LOCATION '{location}'")
            spark.catalog.recoverPartitions(f"{database}.{table}")
    return names


def registered_sessions(spark: SparkSession, name: str) -> DataFrame:
    """The sessions that have a partition in a registered table."""
    return spark.sql(f"SHOW PARTITIONS {name}").select(F.substring("partition", len("session_id=") + 1, 1 << 30).alias("session_id"))


def loaded_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The (session_id, table_name) pairs present in the telemetry tables of ``warehouse``."""
    return reduce(DataFrame.unionByName, (
        registered_sessions(spark, name).withColumn("table_name", F.lit(table))
        for table, name in create_tables(spark, warehouse).items()))


def add_sessions(spark: SparkSession, warehouse: str, table: str, rows: DataFrame, sessions: Iterable[str]) -> None:
    """Write the rows of new sessions to a telemetry table and register a partition for each, also for those without rows.

    A partition that a failed load left behind without registering it is
    replaced, so repeating a load never doubles rows.
    """
    # Rebalance (not repartition) by session: adaptive execution splits
    # a hot session over several tasks and files instead of one.
    (rows.select(*TABLE_SCHEMAS[table].names, "session_id").hint("rebalance", "session_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("session_id").parquet(f"{warehouse.rstrip('/')}/{table}"))
    name = create_tables(spark, warehouse)[table]
    for batch in batched(sessions, SESSIONS_PER_STEP):
        partitions = " ".join(f"PARTITION (session_id='{session}')" for session in batch)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def stored_sums(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The sums of all loaded sessions, `tracker_sums` and `gripper_sums` (see :mod:`capflow.operators.sums`).

    Sessions loaded since the last call are summed up first; lines summed up
    before are not read again.
    """
    names, store = create_tables(spark, warehouse), TableStore(spark, f"{warehouse.rstrip('/')}/_sums")
    loaded = written(loaded_pairs(spark, warehouse), "loaded-pairs")
    done = store.read("summed") if store.exists("summed") else loaded.limit(0)
    new = written(loaded.join(done, ["session_id", "table_name"], "left_anti"), "new-pairs")
    if new.isEmpty() and store.exists("summed"):
        return {table: store.read(table) for table in ("tracker_sums", "gripper_sums")}

    def lines(table: str) -> DataFrame:
        return spark.table(names[table]).join(new.where(F.col("table_name") == table).select("session_id"), "session_id", "left_semi")

    grippers = lines("gripper1").withColumn("gripper", F.lit(1)).unionByName(lines("gripper2").withColumn("gripper", F.lit(2)))
    fresh = {"tracker_sums": sums.tracker_sums(lines("tracker_positions")), "gripper_sums": sums.gripper_sums(grippers), "summed": new}
    # Each session and file is summed up once, so new rows stand beside the stored ones.
    store.write({table: Merge(rows, ["session_id"], DataFrame.unionByName, rows.limit(0)) for table, rows in fresh.items()})
    return {table: store.read(table) for table in ("tracker_sums", "gripper_sums")}


def table_lines(tracker_lines: DataFrame, gripper_lines: DataFrame) -> dict[str, DataFrame]:
    """The lines of each telemetry table, with their session id."""
    return {"tracker_positions": tracker_lines, "gripper1": gripper_lines.where("gripper = 1"),
            "gripper2": gripper_lines.where("gripper = 2")}


def load_telemetry(spark: SparkSession, entries: DataFrame, tracker_lines: DataFrame, gripper_lines: DataFrame,
                   warehouse: str, loaded: DataFrame | None = None, root: str = "/data/sessions") -> DataFrame:
    """Add new (session, table) pairs to the three registered tables of ``warehouse``; report each pair.

    ``loaded`` holds the (session_id, table_name) pairs loaded before, by
    default those that have a partition. Status is loaded, already_loaded or
    missing; rows counts the lines written.
    """
    sessions = require_rows(discover_sessions(entries, root), "session folder")
    names = create_tables(spark, warehouse)
    if loaded is None:
        loaded = loaded_pairs(spark, warehouse)
    files = spark.createDataFrame([(v, k) for k, v in TELEMETRY_FILES.items()], "name string, table_name string")
    listed = entries.where(~F.col("is_dir")).join(F.broadcast(files), "name").where(
        F.col("parent").startswith(root.rstrip("/") + "/")).select(
        F.substring("parent", len(root.rstrip("/")) + 2, 1 << 30).alias("session_id"), "table_name", F.lit(True).alias("listed"))
    pairs = sessions.select("session_id", F.explode(F.array(*[F.lit(t) for t in TELEMETRY_FILES])).alias("table_name"))
    # Decide every pair before the first write changes what "loaded" means.
    plan = written(pairs.join(listed, ["session_id", "table_name"], "left").join(
        loaded.select("session_id", "table_name").distinct().withColumn("before", F.lit(True)), ["session_id", "table_name"], "left")
        .select("session_id", "table_name", F.when(F.col("before"), "already_loaded").when(F.col("listed"), "loaded")
                .otherwise("missing").alias("status")), "load-plan")
    counts = []
    for table, lines in table_lines(tracker_lines, gripper_lines).items():
        new = plan.where((F.col("table_name") == table) & (F.col("status") == "loaded")).select("session_id")
        if not new.isEmpty():
            add_sessions(spark, warehouse, table, lines.join(new, "session_id", "left_semi"), (r.session_id for r in new.toLocalIterator()))
            counts.append(spark.table(names[table]).join(new, "session_id", "left_semi").groupBy("session_id").agg(
                F.count("*").alias("rows")).withColumn("table_name", F.lit(table)))
    held = reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], PAIRS + ", rows bigint")
    return plan.join(held, ["session_id", "table_name"], "left").select(
        "session_id", "table_name", "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def load_session_folders(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load the telemetry files of all session folders right under ``root``; report what each table then holds.

    Only files of pairs without a partition are read. Returns a row for each
    session folder and table: ``status`` (loaded, already_loaded, or missing
    when the folder lacks the file), and ``rows``, ``first_ns`` and ``last_ns``
    as read back from the registered table.
    """
    root = full_path(spark, root)
    sessions = [(name,) for name, is_folder in folder_entries(spark, root)
                if is_folder and re.fullmatch(SESSION_DIR_PATTERN, name)]
    if not sessions:
        raise ValueError(f"no session folder found in {root}")
    names = create_tables(spark, warehouse)
    found, before = spark.createDataFrame(sessions, "session_id string"), loaded_pairs(spark, warehouse)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", f"{{{','.join(TELEMETRY_FILES.values())}}}").load(literal(root)).select(
        F.substring("path", len(root) + 2, 1 << 30).alias("file"))
    file_of = F.create_map(*[F.lit(x) for pair in TELEMETRY_FILES.items() for x in pair])
    pairs = found.withColumn("table_name", F.explode(F.map_keys(file_of))).withColumn(
        "file", F.concat_ws("/", "session_id", file_of[F.col("table_name")]))
    plan = written(pairs.join(listed.withColumn("listed", F.lit(True)), "file", "left").join(
        before.withColumn("before", F.lit(True)), ["session_id", "table_name"], "left").select(
        "session_id", "table_name", "file", F.when(F.col("before"), "already_loaded").when(F.col("listed"), "loaded")
        .otherwise("missing").alias("status")), "load-plan")
    held = []
    for table, name in names.items():
        read = read_tracker_files if table == "tracker_positions" else read_gripper_files
        new = plan.where((F.col("table_name") == table) & (F.col("status") == "loaded")).select("session_id", "file")
        for batch in batched(new.toLocalIterator(), SESSIONS_PER_STEP):
            add_sessions(spark, warehouse, table, read(spark, [literal(f"{root}/{row.file}") for row in batch]), (row.session_id for row in batch))
        held.append(spark.table(name).groupBy("session_id").agg(
            F.count("*").alias("rows"), F.min("timestamp_ns").alias("first_ns"), F.max("timestamp_ns").alias("last_ns"))
            .withColumn("table_name", F.lit(table)))
    return plan.join(reduce(DataFrame.unionByName, held), ["session_id", "table_name"], "left").select(
        "session_id", "table_name", "status", F.coalesce("rows", F.lit(0)).alias("rows"), "first_ns", "last_ns")


def register_tables(spark: SparkSession, warehouse: str, datasets: dict[str, DataFrame], database: str | None = None) -> DataFrame:
    """Expose the telemetry tables and the BI datasets by name in one database, creating missing names only.

    ``database`` defaults to the current one. Returns (name, kind, partitions): partitions counts the
    distinct sessions of a telemetry table, NULL for BI datasets.
    """
    database = database or spark.catalog.currentDatabase()
    names = create_tables(spark, warehouse, database)
    for name in names:
        # Loads through another registration of the same folder add partitions that this one does not know yet.
        spark.catalog.recoverPartitions(f"{database}.{name}")
    for name, df in datasets.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            df.write.option("path", work_dir(spark, name)).saveAsTable(f"{database}.{name}")
    counts = [spark.table(full).agg(F.count_distinct("session_id").alias("partitions")).select(
        F.lit(name).alias("name"), F.lit("telemetry").alias("kind"), "partitions") for name, full in names.items()]
    bi = spark.createDataFrame([(name, "bi", None) for name in datasets], "name string, kind string, partitions bigint")
    return reduce(DataFrame.unionByName, [*counts, bi])
