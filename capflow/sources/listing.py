"""File listings: storage-layer manifests and the telemetry root.

A listing is a DataFrame of paths with modification times, as produced by a
file-system crawl or by Spark's ``binaryFile`` source (see
:func:`list_files`). Nothing here reads file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capflow.operators.merge import growing

# The storage layers, each a root folder holding session manifests.
LAYERS = ("inbox", "bronze", "silver", "gold")
MANIFEST_NAME = "metadata.json"
# Deepest folder level below a layer root that is crawled (root is 0).
MAX_DEPTH = 8
# Strict session folder name: session_YYYYMMDD_HHMMSS.
SESSION_DIR_PATTERN = r"^session_[0-9]{8}_[0-9]{6}$"


def list_files(spark: SparkSession, root: str, glob: str = MANIFEST_NAME) -> DataFrame:
    """List files under ``root`` with Spark: (path, mtime in epoch seconds, size_bytes)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"),
                        (F.unix_micros("modificationTime") / F.lit(1e6)).alias("mtime"),
                        F.col("length").alias("size_bytes"))


def current_listing(listing: DataFrame) -> DataFrame:
    """Per path, its entry from the latest listing run; repeated entries count once."""
    w = Window.partitionBy("path").orderBy(F.col("listed_at").desc())
    return (listing.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def layer_depth(layer_roots: dict[str, str] | None = None):
    """(layer, depth) of a manifest path: the layer whose root holds it, and the
    number of folder names between that root and the file."""
    roots = layer_roots or {name: f"/srv/capture/{name}" for name in LAYERS}
    path = F.col("path")
    layer = F.lit(None).cast("string")
    rel = F.lit(None).cast("string")
    for name, root in roots.items():
        prefix = root.rstrip("/") + "/"
        hit = path.startswith(prefix)
        layer = F.when(hit, F.lit(name)).otherwise(layer)
        rel = F.when(hit, F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(rel)
    depth = F.size(F.split(rel, "/")) - 1
    return layer, depth


def scan_layers(listing: DataFrame, max_depth: int = MAX_DEPTH,
                layer_roots: dict[str, str] | None = None, keep: list[str] | None = None,
                latest: bool = True) -> DataFrame:
    """Manifest files of the current listing down to ``max_depth``: (layer, path, mtime, depth).

    ``keep`` names extra listing columns to carry along (such as ``content``).
    With ``latest`` each path keeps only its entry from the latest listing run.
    """
    layer, depth = layer_depth(layer_roots)
    current = current_listing(listing) if latest and "listed_at" in listing.columns else listing
    return (current.select(layer.alias("layer"), "path", "mtime", depth.cast("int").alias("depth"), *(keep or []))
            .where(F.col("layer").isNotNull() & (F.col("depth") <= max_depth)
                   & F.col("path").endswith("/" + MANIFEST_NAME)))


def changed_files(listed: DataFrame, state: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Listed files that are new, or whose mtime moved by more than ``tolerance_s`` either way.

    ``reason`` is ``new`` or ``changed``; ``cached_mtime`` is the state's mtime.
    The state is joined on ``path``; paths only in the state give nothing.
    """
    cached = state.select("path", F.col("mtime").alias("cached_mtime"))
    joined = listed.join(growing(cached), "path", "left")
    diff = F.abs(F.col("cached_mtime") - F.col("mtime"))
    return (joined.where(F.col("cached_mtime").isNull() | (diff > F.lit(tolerance_s)))
            .withColumn("reason", F.when(F.col("cached_mtime").isNull(), "new").otherwise("changed")))


def discover_sessions(entries: DataFrame, root: str = "/data/sessions") -> DataFrame:
    """Session folders directly under ``root`` with a strict session_YYYYMMDD_HHMMSS name, sorted."""
    return (entries.where(F.col("is_dir") & (F.col("parent") == root)
                          & F.col("name").rlike(SESSION_DIR_PATTERN))
            .select(F.col("name").alias("session_id")).distinct().orderBy("session_id"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty; return it otherwise (one bounded probe, no full count)."""
    if not df.take(1):
        raise ValueError(f"no {what} found")
    return df


# Reference SQL over the input tables, stating what the listing jobs return.
DISCOVER_SESSIONS_SQL = """
SELECT DISTINCT name AS session_id FROM root_entries
WHERE is_dir AND parent = '/data/sessions' AND regexp_full_match(name, 'session_[0-9]{8}_[0-9]{6}')
ORDER BY session_id
"""

SCAN_LAYERS_SQL = """
WITH current AS (
  SELECT * FROM manifest_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC) = 1
), located AS (
  SELECT l.layer AS layer, c.path, c.mtime,
         len(string_split(substr(c.path, length('/srv/capture/' || l.layer || '/') + 1), '/')) - 1 AS depth
  FROM current c JOIN (VALUES ('inbox'), ('bronze'), ('silver'), ('gold')) AS l(layer)
    ON starts_with(c.path, '/srv/capture/' || l.layer || '/')
)
SELECT layer, path, mtime, CAST(depth AS INTEGER) AS depth FROM located
WHERE depth <= 8 AND ends_with(path, '/metadata.json')
"""

CHANGED_MANIFESTS_SQL = """
WITH current AS (
  SELECT * FROM manifest_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC) = 1
), listed AS (
  SELECT l.layer AS layer, c.path, c.mtime,
         len(string_split(substr(c.path, length('/srv/capture/' || l.layer || '/') + 1), '/')) - 1 AS depth
  FROM current c JOIN (VALUES ('inbox'), ('bronze'), ('silver'), ('gold')) AS l(layer)
    ON starts_with(c.path, '/srv/capture/' || l.layer || '/')
)
SELECT s.layer, s.path, s.mtime, c.mtime AS cached_mtime,
       CASE WHEN c.mtime IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM listed s LEFT JOIN scan_cache c ON s.path = c.path
WHERE s.depth <= 8 AND ends_with(s.path, '/metadata.json') AND (c.mtime IS NULL OR abs(c.mtime - s.mtime) > 1)
"""
