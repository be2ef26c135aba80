"""Staging tables from document versions in any order, and the daily KPIs that later versions correct."""

import json
import os
import random
from datetime import date, datetime, timedelta

from capflow.plans.collections import CHANGE_SCHEMA, COLLECTIONS, merge_changes
from capflow.plans.restate import publish_days, published_days, restate_daily_kpis, sessions_of
from capflow.session import work_dir
from capflow.sources.store import TableStore
from capflow.streaming.collections import sync_collections_stream

START = datetime(2026, 3, 1)


def versions(seed: int, n: int = 150) -> list[tuple]:
    """Made-up document versions: edits that change or drop the session id, and repeated lines."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        collection = rng.choice(["kafka_sessions", "session_stats", "operators"])
        oid = f"{rng.randrange(12):024x}"
        doc = {"_id": {"$oid": oid}, "duration_s": i, "failed": rng.choice([True, False, None]), "password": f"secret-{i}",
               "cost_profile": {"hourly_cost": f"{i}.5"}, "session_id": rng.choice([None, "", f"s{rng.randrange(8)}"])}
        rows.append((oid, START + timedelta(minutes=i), collection, json.dumps(doc)))
    return rows + rng.sample(rows, n // 5)


def staged(rows: list[tuple]) -> dict:
    """By staging table and key, the figure of the winning version, worked out row by row."""
    table_of = {collection.name: table for table, collection in COLLECTIONS.items()}
    best: dict = {}
    for oid, written_at, collection, text in rows:
        doc = json.loads(text)
        key = oid if collection == "operators" else doc["session_id"] or oid
        place = (table_of[collection], key)
        best[place] = max(best.get(place, ("",)), (oid, written_at, doc["duration_s"]))
    return best


def stored(store: TableStore) -> dict:
    found = {}
    for table, collection in COLLECTIONS.items():
        for r in store.read(table).collect():
            doc = json.loads(r.raw_doc)
            assert table != "operators" or "password" not in doc
            found[table, r[collection.key]] = (r[collection.document_id], r.written_at, doc["duration_s"])
            if table == "operators":
                assert r.hourly_cost == doc["duration_s"] + 0.5
            else:
                assert (r.duration_s, r.failed) == (doc["duration_s"], doc["failed"])
    return found


def test_stream_in_any_order_with_restart_and_replay(spark, scratch):
    rows = versions(1)
    want = staged(rows)
    random.Random(2).shuffle(rows)
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    store = TableStore(spark, work_dir(spark, "test-collections"))
    for part in (rows[::2], rows[1::2]):  # the query stops between the two and goes on from its checkpoint
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sync_collections_stream(spark, source, store, checkpoint, available_now=True).awaitTermination()
    assert stored(store) == want
    loaded = {table: sorted(map(repr, store.read(table).collect())) for table in COLLECTIONS}
    merge_changes(store, spark.createDataFrame(rows[:50], CHANGE_SCHEMA))  # a repeated batch
    assert {table: sorted(map(repr, store.read(table).collect())) for table in COLLECTIONS} == loaded


def event(session, minute, day, station="st-1", duration=3600, **more):
    """A made-up session event, written at a minute after the start."""
    doc = {"session_id": session, "date": day, "station_id": station, "duration_s": duration, "failed": False} | more
    return (f"{int(session[1:]):024x}", START + timedelta(minutes=minute), "kafka_sessions", json.dumps(doc))


def files(target):
    return {folder: sorted(os.listdir(os.path.join(target, folder))) for folder in os.listdir(target) if "=" in folder}


def test_restates_only_changed_days(spark, scratch):
    early = [event("s1", 0, "2026-03-01"), event("s2", 0, "2026-03-01", "st-2"), event("s3", 0, "2026-03-02"),
             event("s4", 0, "2026-03-03"), event("s5", 0, None), event("s6", 0, "2026-03-05"), event("s7", 0, "2026-03-06")]
    late = [event("s1", 5, "2026-03-01", duration=7200),  # another duration
            event("s4", 5, "2026-03-04"),                 # moved to another day, the only session of the old one
            event("s5", 5, None, failed=True),            # on an unknown day
            event("s6", 5, "2026-03-05", scenario="x"),   # nothing that counts
            event("s8", 5, "2026-03-02", None)]           # a new session without a station
    before, after = (sessions_of(spark.createDataFrame(rows, CHANGE_SCHEMA)) for rows in (early, early + late))
    target = os.path.join(scratch, "kpis")
    publish_days(before, target)
    old = files(target)
    report = {(r.session_date, r.station_id): r for r in restate_daily_kpis(before, after, target).collect()}
    day = lambda d: date(2026, 3, d)
    assert {key: (r.changed_sessions, r.sessions_before, r.sessions_after) for key, r in report.items()} == {
        (day(1), "st-1"): (1, 1, 1), (day(3), "st-1"): (1, 1, 0), (day(4), "st-1"): (1, 0, 1), (None, "st-1"): (1, 1, 1),
        (day(2), None): (1, 0, 1)}
    first = report[day(1), "st-1"]
    assert (first.raw_hours_before, first.raw_hours_after) == (1, 2)
    assert (report[None, "st-1"].failed_rate_before, report[None, "st-1"].failed_rate_after) == (0, 1)
    assert report[day(3), "st-1"].raw_hours_after is None

    new = files(target)
    assert {folder for folder in old if old[folder] != new[folder]} == {
        "session_date=2026-03-01", "session_date=2026-03-02", "session_date=2026-03-03", "session_date=__HIVE_DEFAULT_PARTITION__"}
    whole = os.path.join(scratch, "whole")
    publish_days(after, whole)
    as_rows = lambda path: sorted(map(repr, published_days(spark, path).collect()))
    assert as_rows(target) == as_rows(whole)
