"""BI model rules on small hand-built rows, and the rollups against a pandas recomputation."""

import math
from datetime import date, datetime
from decimal import Decimal

from capflow.operators import bi
from capflow.plans.warehouse import Warehouse

FEED = ("session_id string, mongo_id string, station_id string, operator_code string, scenario string, "
        "ts_stop double, duration_s double, failed boolean, upload_status string, size_gb double, "
        "session_date date, hour int, month string, raw_doc string")
STATS = ("session_id string, mongo_id string, station_id string, operator_code string, scenario string, "
         "duration_s double, size_gb double, failed boolean, upload_success boolean, session_date date, "
         "hour int, ingested_at timestamp, raw_doc string")
OPS = ("operator_id string, employee_code string, full_name string, username string, role string, site_id string, "
       "rig_id string, status string, hourly_cost decimal(12,4), currency string, raw_doc string")
FULL = ("layer string, session_id string, source_path string, scenario string, start_time timestamp, "
        "end_time timestamp, trigger_time timestamp, duration_seconds double, failed boolean, video_width int, "
        "video_height int, video_fps double, synced_at timestamp, metadata_json string, cameras_count bigint, "
        "trackers_count bigint")
DAY = date(2026, 2, 1)


def feed_row(sid, operator="op1", duration=3600.0, failed=False, hour=8, status="success"):
    return (sid, "m" + sid, "st-1", operator, "pick", None, duration, failed, status, 1.0, DAY, hour, "2026-02", "{}")


def test_shift_boundaries(spark):
    hours = [5, 6, 13, 14, 21, 22, None]
    rows = [feed_row(f"s{i}", hour=h) for i, h in enumerate(hours)]
    out = {r.session_id: r.shift for r in bi.with_shift(spark.createDataFrame(rows, FEED)).collect()}
    assert [out[f"s{i}"] for i in range(len(hours))] == ["shift_3", "shift_1", "shift_1", "shift_2", "shift_2",
                                                          "shift_3", "shift_3"]


def test_statistics_row_wins_whole(spark):
    feed = spark.createDataFrame([feed_row("s1", duration=100.0)], FEED)
    stats = spark.createDataFrame([("s1", "n1", "st-1", "op1", "pick", None, 1.0, False, True, DAY, 8,
                                    datetime(2026, 2, 1, 9), "{}")], STATS)
    out = bi.prefer_source(bi.unify_sessions(feed, stats)).collect()
    assert len(out) == 1 and out[0].source == "session_stats" and out[0].duration_s is None
    assert out[0].upload_status == "success" and out[0].month == "2026-02"


def test_operator_match_ignores_case_but_not_blanks(spark):
    sessions = bi.prefer_source(bi.unify_sessions(spark.createDataFrame(
        [feed_row("s1", "OP1"), feed_row("s2", "op1 "), feed_row("s3", None)], FEED),
        spark.createDataFrame([], STATS)))
    ops = spark.createDataFrame([("o1", "E1", "A", "op1", "r", "site", "rig", "active", Decimal("20"), "EUR", "{}"),
                                 ("o2", "E2", "B", "Op1", "r", "site", "rig", "active", None, "EUR", "{}")], OPS)
    out = bi.with_operator(sessions, bi.dim_operators(ops)).collect()
    matched = sorted((r.session_id, r.operator_id) for r in out)
    assert matched == [("s1", "o1"), ("s1", "o2"), ("s2", None), ("s3", None)]


def _full(spark, rows):
    return spark.createDataFrame([(layer, sid, f"/{layer}/{sid}", None, None, None, None, None, None, None, None,
                                   None, datetime(2026, 3, 1), "{}", 2, 1) for layer, sid in rows], FULL)


def test_layers_fan_out_and_one_layer_keeps_the_best(spark):
    feed = spark.createDataFrame([feed_row("s1"), feed_row("s2")], FEED)
    stats = spark.createDataFrame([], STATS)
    ops = spark.createDataFrame([], OPS)
    full = _full(spark, [("bronze", "s1"), ("silver", "s1"), ("gold", "s2"), ("inbox", "s2")])
    fact = bi.fact_capture_sessions(feed, stats, ops, full)
    assert sorted((r.session_id, r.layer) for r in fact.collect()) == [
        ("s1", "bronze"), ("s1", "silver"), ("s2", "gold"), ("s2", "inbox")]
    assert len(fact.columns) == 39 and fact.columns == bi.FACT_COLUMNS
    one = bi.fact_capture_sessions(feed, stats, ops, full, one_layer=True)
    assert sorted((r.session_id, r.layer) for r in one.collect()) == [("s1", "silver"), ("s2", "gold")]
    unmatched = bi.fact_capture_sessions(spark.createDataFrame([feed_row("s9")], FEED), stats, ops, full).collect()
    assert unmatched[0].cameras_count is None and unmatched[0].capture_to_sync_latency_min is None


def test_daily_measures(spark):
    feed = spark.createDataFrame([feed_row("a", duration=3600.0, failed=False, status="success"),
                                  feed_row("b", duration=1800.0, failed=True, status="failed"),
                                  feed_row("c", duration=1800.0, failed=None, status="pending")], FEED)
    ops = spark.createDataFrame([("o1", "E1", "A", "op1", "r", "site", "rig", "active", Decimal("20"), "EUR", "{}")],
                                OPS)
    fact = bi.fact_capture_sessions(feed, spark.createDataFrame([], STATS), ops, _full(spark, []))
    row = bi.operator_activity_daily(fact).collect()[0]
    assert row.sessions_count == 3 and row.raw_hours == 2.0 and row.accepted_hours_proxy == 1.0
    assert math.isclose(row.failed_rate, 1 / 3) and math.isclose(row.upload_success_rate, 1 / 3)
    assert row.labor_cost_proxy == 40.0
    rig = bi.rig_activity_daily(fact).collect()[0]
    assert rig.station_id == "st-1" and rig.sessions_count == 3


def test_rollups_match_pandas(spark, sf01):
    wh = Warehouse(spark, sf01)
    fact = wh.fact().toPandas()
    rollups = wh.rollups()
    got = {tuple(r[k] for k in bi.OPERATOR_DAY_KEYS): r for r in rollups["operator_activity_daily"].collect()}
    keys = bi.OPERATOR_DAY_KEYS
    fact["_k"] = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is None else v for v in row)
                  for row in fact[keys].itertuples(index=False)]
    assert len(got) == fact["_k"].nunique()
    for key, grp in fact.groupby("_k", dropna=False):
        row = got[tuple(None if isinstance(v, float) and math.isnan(v) else v for v in key)]
        hours = [None if h is None or (isinstance(h, float) and math.isnan(h)) else h for h in grp["raw_hours"]]
        assert row.sessions_count == len(grp)
        present = [h for h in hours if h is not None]
        assert (row.raw_hours is None) == (not present)
        if present:
            assert math.isclose(row.raw_hours, sum(present), rel_tol=1e-9)
        failed = [f is True for f in grp["failed"]]
        assert math.isclose(row.failed_rate, sum(failed) / len(grp))


def test_source_coverage_matches_python(spark, sf01):
    import os

    import pandas as pd
    wh = Warehouse(spark, sf01)
    st = wh.staging()
    got = {r.session_id: (r.in_feed, r.in_stats, tuple(r.layers), r.tracker_frames, r.in_fact) for r in
           bi.session_source_coverage(st["feed_sessions"], st["session_stats"], wh.synced("sessions"),
                                      wh.table("pose_frames")).collect()}
    feed = {r.session_id for r in st["feed_sessions"].collect()}
    stats = {r.session_id for r in st["session_stats"].collect()}
    layers = {}
    for r in wh.synced("sessions").collect():
        layers.setdefault(r.session_id, set()).add(r.layer)
    frames = pd.read_parquet(os.path.join(sf01, "pose_frames.parquet")).session_id.value_counts().to_dict()
    ids = feed | stats | set(layers) | set(frames)
    assert got == {i: (i in feed, i in stats, tuple(sorted(layers.get(i, ()))), frames.get(i, 0),
                       i in feed or i in stats) for i in ids}
