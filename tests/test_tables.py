"""Telemetry loading, registration, publishing, ad-hoc SQL and the continuous feed load."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from capflow.operators.merge import keep_last
from capflow.plans import jobs
from capflow.plans.publish import adhoc_query, is_read_only, publish
from capflow.plans.telemetry_tables import load_telemetry, loaded_pairs, register_tables
from capflow.session import work_dir
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table
from capflow.streaming.documents import sync_documents_stream


def _load(spark, d, warehouse, loaded=None):
    return load_telemetry(spark, read_table(spark, d, "root_entries"), read_table(spark, d, "pose_frames"),
                          read_table(spark, d, "gripper_samples"), warehouse, loaded).collect()


def test_load_is_incremental_and_complete(spark, sf01):
    warehouse = work_dir(spark, "test-load")
    first = _load(spark, sf01, warehouse)
    entries = pd.read_parquet(os.path.join(sf01, "root_entries.parquet"))
    frames = pd.read_parquet(os.path.join(sf01, "pose_frames.parquet"))
    sessions = sorted(n for n, p, d in zip(entries.name, entries.parent, entries.is_dir)
                      if d and p == "/data/sessions" and pd.Series([n]).str.fullmatch(r"session_\d{8}_\d{6}").iloc[0])
    assert sorted({r.session_id for r in first}) == sessions
    for r in first:
        if r.table_name == "tracker_positions" and r.status == "loaded":
            assert r.rows == int((frames.session_id == r.session_id).sum())
    loaded_tracker = spark.read.parquet(f"{warehouse}/tracker_positions")
    want = int(frames.session_id.isin([r.session_id for r in first if r.table_name == "tracker_positions"
                                       and r.status == "loaded"]).sum())
    assert loaded_tracker.count() == want
    second = _load(spark, sf01, warehouse, loaded_pairs(spark, warehouse))
    assert not [r for r in second if r.status == "loaded"]
    assert spark.read.parquet(f"{warehouse}/tracker_positions").count() == want


def test_no_session_folder_fails(spark, sf01):
    empty = read_table(spark, sf01, "root_entries").where(F.lit(False))
    with pytest.raises(ValueError):
        load_telemetry(spark, empty, read_table(spark, sf01, "pose_frames"), read_table(spark, sf01, "gripper_samples"),
                       work_dir(spark, "test-empty"))


def test_register_twice_and_query(spark, sf001):
    warehouse = work_dir(spark, "test-register")
    _load(spark, sf001, warehouse)
    datasets = {"dim_operators": jobs.dim_operators(spark, sf001)}
    first = sorted(map(tuple, register_tables(spark, warehouse, datasets).collect()))
    second = sorted(map(tuple, register_tables(spark, warehouse, datasets).collect()))
    assert first == second and ("dim_operators", "bi", None) in first
    out = adhoc_query(spark, "SELECT COUNT(*) AS n FROM tracker_positions WHERE session_id = :sid",
                      {"sid": "nope"}).collect()
    assert out[0].n == 0
    for bad in ["", "   ", "WITH x AS (SELECT 1) SELECT * FROM x", "DROP TABLE tracker_positions",
                "-- note\nSELECT 1", "INSERT INTO t VALUES (1)"]:
        assert not is_read_only(bad)
        with pytest.raises(ValueError):
            adhoc_query(spark, bad)
    assert is_read_only("  select 1") and is_read_only("SHOW TABLES") and is_read_only("describe x")


def test_publish_replaces_and_refuses_secrets(spark, sf001):
    target = work_dir(spark, "test-publish")
    ds = {"dim_operators": jobs.dim_operators(spark, sf001)}
    a = publish(ds, target).collect()
    b = publish(ds, target).collect()
    assert a == b and a[0].rows == ds["dim_operators"].count()
    # A made-up secret column that publishing must refuse.
    with pytest.raises(ValueError):
        publish({"bad": spark.createDataFrame([("x",)], "password string")}, target)


def test_feed_stream_is_order_independent(spark, sf01, scratch):
    feed = pd.read_parquet(os.path.join(sf01, "feed_docs.parquet"))
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    # Lines arrive shuffled in three files, with one file repeated.
    shuffled = feed.sample(frac=1.0, random_state=7)
    for i, part in enumerate([shuffled.iloc[::3], shuffled.iloc[1::3], shuffled.iloc[2::3], shuffled.iloc[::3]]):
        part.to_parquet(os.path.join(source, f"part-{i}.parquet"))
    store = TableStore(spark, work_dir(spark, "test-feed"))
    q = sync_documents_stream(spark, source, store, os.path.join(scratch, "ckpt"), available_now=True,
                              max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.session_id: r.mongo_id for r in store.read("feed_sessions").collect()}
    want = keep_last(jobs.normalize_feed_sessions(spark, sf01), ["session_id"], [F.col("mongo_id")])
    assert got == {r.session_id: r.mongo_id for r in want.collect()}
