"""Station occupancy and the audit of manifest tables, with hand-computed answers."""

from datetime import date

from capflow.operators.occupancy import station_occupancy_daily

DAY = 86_400


def test_overlaps_count_once_and_days_are_split(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 100.0, 60.0), ("a", 120.0, 60.0),    # 40-100 and 60-120 s of the first day
            ("a", 150.0, 30.0), ("a", 500.0, 50.0),    # touches the one before; then idle from 150 to 450 s
            ("a", DAY + 10.0, 20.0),                   # over midnight
            ("b", 0.5, 1.0),                           # half of it before 1970
            ("c", 10.0, 0.0), ("c", 10.0, -1.0), ("c", 9e5, DAY + 1.0), ("c", nan, 1.0), ("c", 1.0, nan), ("c", inf, 1.0), ("c", None, 1.0),
            (None, 10.0, 5.0)]
    found = station_occupancy_daily(spark.createDataFrame(rows, "station_id string, ts_stop double, duration_s double"))
    assert {(r.station_id, r.day): tuple(r[2:]) for r in found.collect()} == {
        ("a", date(1970, 1, 1)): (5, 110_000 + 50_000 + 10_000, 40_000, (DAY - 10 - 500) * 1000),
        ("a", date(1970, 1, 2)): (1, 10_000, 0, 0),
        ("b", date(1969, 12, 31)): (1, 500, 0, 0), ("b", date(1970, 1, 1)): (1, 500, 0, 0)}
