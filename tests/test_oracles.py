"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from capflow.plans import jobs
from capflow.sources import listing
from capflow.sources.tables import INPUT_TABLES
from tests.conftest import data_root

CASES = {
    "discover_sessions": (jobs.discover_sessions, listing.DISCOVER_SESSIONS_SQL),
    "scan_layers": (jobs.scan_layers, listing.SCAN_LAYERS_SQL),
    "changed_manifests": (jobs.changed_manifests, listing.CHANGED_MANIFESTS_SQL),
}


def duck(folder, sql):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 1)
    return v


def _close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) or math.isnan(y):
                if not (math.isnan(x) and math.isnan(y)):
                    return False
            elif abs(x - y) > 1e-6 * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    d = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    got = [tuple(r) for r in fn(spark, d).collect()]
    want = duck(d, sql)
    assert len(got) == len(want)
    def key(r):
        return tuple((v is None, str(_norm(v))) for v in r)

    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert _close(a, b), (a, b)
