"""The history of manifest files over the listing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capflow.operators.manifests import UNREADABLE, read_manifests
from capflow.plans.sync import TOLERANCE_S, fold_history
from capflow.sources.listing import MAX_DEPTH, scan_layers


def _outcomes(rows: DataFrame, state: DataFrame, max_depth: int) -> DataFrame:
    """What the sync did with each listed file that it looks at, and the file state it compared with."""
    listed = scan_layers(rows, max_depth, keep=["listed_at", "content"], latest=False).withColumn(
        "version", F.when(F.col("content").isNotNull(), F.xxhash64("content")))
    texts = listed.where(F.col("version").isNotNull()).dropDuplicates(["path", "version"])
    errors = read_manifests(texts.select("path", "version", "content")).select(
        "path", "version", F.coalesce("error", F.lit("read")).alias("result"))
    runs = (listed.drop("content").join(state.select("path", F.col("mtime").alias("cached_mtime")), "path", "left")
            .join(errors, ["path", "version"], "left").withColumn("ok", F.coalesce(F.col("result") == "read", F.lit(False))))
    result = F.when(~F.col("changed"), "skipped").otherwise(F.coalesce("result", F.lit(UNREADABLE)))
    return (fold_history(runs, TOLERANCE_S).join(errors, ["path", "version"], "left")
            .select("path", "listed_at", result.alias("outcome"), "state_mtime"))


def manifest_history(listing: DataFrame, state: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per path and listing run: how the file changed since the run before, and what the sync did.

    ``change`` is first, unchanged, touched (moved within the sync's
    tolerance), rewritten or restored (an older file time); the last two start
    a new ``version``. ``outcome`` is ignored (not a file the sync looks at),
    skipped, read or an error code.
    """
    rows = listing.dropDuplicates(["path", "listed_at"])
    by_run = Window.partitionBy("path").orderBy("listed_at")
    moved = F.col("mtime") - F.lag("mtime").over(by_run)
    change = (F.when(F.col("moved").isNull(), "first").when(F.col("moved") == 0, "unchanged")
              .when(F.abs("moved") <= TOLERANCE_S, "touched").when(F.col("moved") > 0, "rewritten").otherwise("restored"))
    new = F.sum(F.col("change").isin("first", "rewritten", "restored").cast("int")).over(by_run)
    changes = (rows.select("path", "listed_at", "layer", "mtime").withColumn("moved", moved)
               .withColumn("change", change).withColumn("version", new.cast("int")))
    return changes.join(_outcomes(rows, state, max_depth), ["path", "listed_at"], "left").select(
        "path", "listed_at", "layer", "mtime", "change", "version",
        F.coalesce("outcome", F.lit("ignored")).alias("outcome"), "state_mtime")
