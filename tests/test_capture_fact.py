"""The session fact kept current run by run, compared with a full rebuild after each run."""

import json
import os

from pyspark.sql import functions as F

from capflow.operators import bi
from capflow.plans import capture_fact, sync
from capflow.plans.collections import merge_changes
from capflow.session import work_dir
from capflow.sources.store import TableStore
from capflow.sources.tables import read_table


def as_value(name, value):
    if name == "metadata_json" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return round(value, 9) if isinstance(value, float) else value


def by_key(df, keys):
    rows = [{name: as_value(name, value) for name, value in r.asDict().items()} for r in df.collect()]
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def rebuilt(store):
    full = bi.sessions_full(*[sync.synced_table(store, t) for t in ("sessions", "cameras", "trackers")])
    return bi.fact_capture_sessions(*[store.read(t) for t in ("feed_sessions", "session_stats", "operators")], full)


def test_refresh_equals_rebuild_and_counts_changes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    listing, changes, cache = (read_table(spark, folder, t) for t in ("manifest_files", "doc_changes", "scan_cache"))
    first, *_, last = [r[0] for r in listing.select("listed_at").distinct().orderBy("listed_at").collect()]
    store = TableStore(spark, work_dir(spark, "test-fact"))
    before = {}
    for run, written in ((first, F.col("written_at") <= F.lit("2026-03-01")), (last, F.lit(True))):
        sync.apply_listings(store, listing.where(F.col("listed_at") == F.lit(run)), initial_state=cache)
        merge_changes(store, changes.where(written), run)
        report = {r.run_at: r for r in capture_fact.refresh_fact(store, run).collect()}[run]
        fact = store.read("fact_capture_sessions")
        after = by_key(fact, capture_fact.FACT_KEYS)
        assert after == by_key(rebuilt(store), capture_fact.FACT_KEYS)
        for name, (keys, rollup) in capture_fact.ROLLUPS.items():
            assert by_key(store.read(name), keys) == by_key(rollup(fact), keys)
        changed = [key for key in before.keys() & after.keys() if before[key] != after[key]]
        added, removed = after.keys() - before.keys(), before.keys() - after.keys()
        assert (report.fact_rows, report.added, report.removed, report.changed) == (len(after), len(added), len(removed), len(changed))
        rows = [after[k] for k in added] + [before[k] for k in removed] + [side[k] for k in changed for side in (before, after)]
        assert report.operator_groups == len({tuple(r[k] for k in bi.OPERATOR_DAY_KEYS) for r in rows})
        assert report.rig_groups == len({tuple(r[k] for k in bi.RIG_DAY_KEYS) for r in rows})
        before = after
    current = store.current()
    capture_fact.refresh_fact(store, last)  # a repeated run
    assert store.current() == current
