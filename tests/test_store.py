"""Tables of a store that are split by key: merges write only what they touch."""

from pyspark.sql import functions as F

from capflow.operators.merge import upsert
from capflow.session import ensure_conf, work_dir
from capflow.sources.store import PARTS, Merge, TableStore


def put(store, rows):
    df = store.spark.createDataFrame(rows, "key string, value int")
    store.write({"t": Merge(df, ["key"], lambda stored, new: upsert(stored, new, ["key"]), df.limit(0))})


def test_merge_writes_touched_parts_only(spark):
    store = TableStore(spark, work_dir(spark, "test-store"))
    put(store, [])
    assert store.read("t").collect() == [] and store.read("t").columns == ["key", "value"]
    put(store, [(f"k{i}", 0) for i in range(200)] + [(None, 5)])
    before = store.path("t")["folders"]
    assert len(before) == PARTS
    put(store, [("k7", 1), ("new", 2)])
    after = store.path("t")["folders"]
    assert 1 <= sum(after[part] != before[part] for part in before) <= 2
    again = TableStore(spark, store.root)  # as another session reads it
    rows = {r.key: r.value for r in again.read("t").collect()}
    assert rows == {**{f"k{i}": 0 for i in range(200)}, None: 5, "k7": 1, "new": 2}


def test_merge_splits_a_whole_table(spark):
    store = TableStore(spark, work_dir(spark, "test-store-whole"))
    store.write({"t": spark.range(50).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("value"))})
    put(store, [("3", 1)])
    assert store.read("t").count() == 50 and store.read("t").where("value = 1").first().key == "3"


def test_kept_rows_take_partitions_by_size(spark):
    ensure_conf(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count().persist()
    try:
        assert counts.count() == 10
        assert counts.rdd.getNumPartitions() == 1
    finally:
        counts.unpersist()
