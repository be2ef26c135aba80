"""Folder trees of capture files: listed without opening a file, and read file by file.

Listings come from Spark's file source, which opens no file unless its content
is asked for.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.session import work_dir
from capflow.sources.listing import LAYERS, MANIFEST_NAME

#: Files named in one read: the driver holds the names of two reads at most.
FILES_PER_READ = 10_000
TREE_SCHEMA = "file string, mtime double, size_bytes bigint"


def _file_system(spark: SparkSession, folder: str):
    """The Hadoop file system of a folder and the folder's full path in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def full_path(spark: SparkSession, folder: str) -> str:
    """A folder as it begins the paths of the files that Spark lists in it."""
    return _file_system(spark, folder)[1].toString().rstrip("/")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Make a folder and those above it where they are missing."""
    fs, path = _file_system(spark, folder)
    fs.mkdirs(path)


def entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """The names right in a folder, each with whether it is a folder."""
    fs, path = _file_system(spark, folder)
    for status in fs.listStatus(path):
        yield status.getPath().getName(), status.isDirectory()


def literal(path: str) -> str:
    """A path in which the signs of file patterns stand for themselves."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_tree(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All files called `name` in a folder tree, as rows of Spark's file source."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", literal(name))
            .load(literal(folder)))


def list_tree(spark: SparkSession, folder: str, name: str) -> list[DataFrame]:
    """List the files called `name` in a folder tree, leaving out folders that cannot be listed.

    Spark lists the whole tree at once, in parallel. Only if that fails are the
    folders in it listed one by one, down to the one at fault.
    """
    try:
        return [read_tree(spark, folder, name).select(
            F.col("path").alias("file"), (F.unix_micros("modificationTime") / F.lit(1e6)).alias("mtime"), F.col("length").alias("size_bytes"))]
    except (Py4JJavaError, PySparkException):
        try:
            inside = list(entries(spark, folder))
        except (Py4JJavaError, PySparkException):
            warnings.warn(f"left out, as it cannot be listed: {folder}", stacklevel=2)
            return []
        return [part for entry, is_folder in inside if is_folder or entry == name
                for part in list_tree(spark, f"{folder}/{entry}", name)]


def list_layers(spark: SparkSession, mount: str, layer_roots: dict[str, str] | None = None) -> DataFrame:
    """The manifest files of all storage layers: (`path`, `file`, `mtime`, `size_bytes`).

    `mount` is the folder under which the layers' roots lie; `path` is the path
    from there on, `file` the whole one.
    """
    mount = full_path(spark, mount)
    roots = layer_roots or {name: f"/srv/capture/{name}" for name in LAYERS}
    # The layers are listed at the same time, as each takes one small Spark job after another.
    with ThreadPoolExecutor(max_workers=len(roots)) as pool:
        parts = [part for found in pool.map(lambda root: list_tree(spark, mount + root, MANIFEST_NAME), roots.values()) for part in found]
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], TREE_SCHEMA)
    return found.withColumn("path", F.substring("file", len(mount) + 1, 1 << 30))


def read_texts(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """The contents of the named files: (`file`, `content`), null unless it is UTF-8 text.

    A file that cannot be read, or is gone, gives no row. The contents are
    written to the shared folder in parts, so that any number of files can be
    read.
    """
    path = work_dir(spark, "texts")
    spark.createDataFrame([], "file string, content string").write.parquet(path)
    with ThreadPoolExecutor(max_workers=1) as pool:
        written = None
        for batch in batched(files, FILES_PER_READ):
            # The files are named, so folders need no search for partition columns.
            found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true").load([literal(file) for file in batch]))
            texts = found.select(F.col("path").alias("file"), F.try_validate_utf8(F.col("content").cast("string")).alias("content"))
            # While one part is written, the next is looked up.
            if written:
                written.result()
            written = pool.submit(texts.write.mode("append").parquet, path)
        if written:
            written.result()
    return spark.read.parquet(path)
