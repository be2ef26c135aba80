"""Labour cost at past rates, with hand-computed answers."""

from datetime import date, datetime
from decimal import Decimal

from capflow.operators.labor import labor_cost_at_past_rates


def test_each_day_has_its_rate(spark):
    version = lambda oid, day, hour, name, rate: (oid, datetime(2026, 3, day, hour), name, None if rate is None else Decimal(rate))
    versions = spark.createDataFrame(
        [version("o1", 5, 8, "Ann", "10"), version("o1", 9, 8, "Ann", "11"), version("o1", 9, 20, "ann", "12"), version("o1", 20, 1, "bob", "99"),
         version("o2", 1, 1, "BOB", None)], "operator_id string, written_at timestamp, username string, hourly_cost decimal(12,4)")
    session = lambda day, name, hours: (day and date(2026, 3, day), name, hours)
    sessions = spark.createDataFrame(
        [session(1, "ANN", 1.0), session(8, "ann", 2.0), session(9, "ann", 3.0), session(19, "ann", None),  # 10, 10, 12, 12
         session(20, "ann", 4.0),                                                                           # by then o1 was bob
         session(21, "Bob", 1.0), session(None, "bob", 5.0), session(2, "bob", 1.0)],
        "session_date date, operator string, raw_hours double")
    found = {(r.operator_id, r.month): (r.sessions, r.raw_hours, r.cost_then, r.cost_now, list(map(int, r.rates)))
             for r in labor_cost_at_past_rates(sessions, versions).collect()}
    assert found == {("o1", "2026-03"): (5, 7.0, 1 * 10 + 2 * 10 + 3 * 12 + 99, 7 * 99, [10, 12, 99]), ("o1", None): (1, 5.0, 495, 495, [99]),
                     ("o2", "2026-03"): (2, 2.0, 0, 0, []), ("o2", None): (1, 5.0, 0, 0, [])}
