"""Publishing BI datasets and answering read-only ad-hoc SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Statements a reporting user may run: the text must start with one of these.
READ_ONLY_PREFIXES = ("SELECT", "SHOW", "DESCRIBE", "EXPLAIN")
# Names that must never reach a published dataset.
SECRET_COLUMNS = ("password",)


def publish(datasets: dict[str, DataFrame], target: str, jdbc: dict | None = None) -> DataFrame:
    """Replace each dataset whole at ``target/<name>`` (Parquet) or in a JDBC database.

    ``jdbc`` holds ``url`` and connection ``properties``; rows are sent in
    batches of 500. Returns (dataset, rows) as written.
    """
    spark = next(iter(datasets.values())).sparkSession
    counts = []
    for name, df in datasets.items():
        leaked = [c for c in df.columns if c.lower() in SECRET_COLUMNS]
        if leaked:
            raise ValueError(f"dataset {name} carries secret columns {leaked}")
        if jdbc:
            (df.write.mode("overwrite").option("batchsize", 500)
             .jdbc(jdbc["url"], name, properties=jdbc.get("properties", {})))
            written = spark.read.jdbc(jdbc["url"], name, properties=jdbc.get("properties", {}))
        else:
            path = f"{target.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
        counts.append(written.groupBy(F.lit(name).alias("dataset")).agg(F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def is_read_only(sql: str | None) -> bool:
    """True when the text starts with SELECT, SHOW, DESCRIBE or EXPLAIN (after blanks)."""
    text = (sql or "").lstrip()
    match = re.match(r"[A-Za-z]+", text)
    return bool(match) and match.group(0).upper() in READ_ONLY_PREFIXES


def require_read_only(sql: str | None) -> None:
    """Refuse an empty text or a statement that is not read-only.

    The check is on the leading keyword only: it is a guard against
    accidental writes, not a sandbox.
    """
    if not (sql or "").strip():
        raise ValueError("empty query")
    if not is_read_only(sql):
        raise ValueError("only SELECT, SHOW, DESCRIBE and EXPLAIN statements are allowed")


def adhoc_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's read-only statement over the registered tables; refuse anything else.

    Values belong in ``args`` (named parameters), never pasted into the text.
    """
    require_read_only(sql)
    return spark.sql(sql, args or None)
