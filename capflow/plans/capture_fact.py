"""Keeping the session fact and its daily rollups current by what changed.

After each sync, the sessions whose manifests, documents or operators changed
get their fact rows computed anew. The difference to the stored rows names the
rollup groups that need computing anew. Everything else stays as it is stored.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.operators import bi
from capflow.plans import sync
from capflow.sources.store import Merge, TableStore
from capflow.sources.tables import written

FACT_KEYS = ["session_id", "operator_id", "layer"]
ROLLUPS = {"operator_activity_daily": (bi.OPERATOR_DAY_KEYS, bi.operator_activity_daily),
           "rig_activity_daily": (bi.RIG_DAY_KEYS, bi.rig_activity_daily)}
RUN_SCHEMA = ("run_at timestamp, fact_rows bigint, added bigint, removed bigint, changed bigint, operator_groups bigint, "
              "rig_groups bigint")


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows that have one of the given keys (or, with `left_anti`, none); NULLs are equal."""
    named = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns], how)


def touched_sessions(store: TableStore, fact: DataFrame, since: datetime | None) -> DataFrame:
    """The ids of the sessions whose fact rows may have changed with what was loaded after ``since``."""
    newer = lambda table, at: table if since is None else table.where(F.col(at) > F.lit(since))
    sessions = {name: store.read(name) for name in ("feed_sessions", "session_stats")}
    changed = [newer(table, "loaded_at").select("session_id") for table in sessions.values()]
    changed += [newer(sync.synced_table(store, name), "synced_at").select("session_id") for name in sync.TABLE_KEYS]
    # A changed operator touches the sessions that matched it so far and those that match it now.
    operators = newer(store.read("operators"), "loaded_at")
    changed.append(fact.join(operators.select("operator_id").distinct(), "operator_id", "left_semi").select("session_id"))
    names = operators.select(F.upper("username").alias("name")).distinct()
    changed += [table.join(names, F.upper("operator_code") == F.col("name"), "left_semi").select("session_id") for table in sessions.values()]
    return reduce(DataFrame.union, changed).distinct()


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The fact rows that were added, removed or changed: `before` and `after`, each a row or NULL."""
    row = F.struct(*bi.FACT_COLUMNS)
    sides = before.select(*FACT_KEYS, row.alias("before")).unionByName(after.select(*FACT_KEYS, row.alias("after")), allowMissingColumns=True)
    paired = sides.groupBy(*FACT_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return paired.where(~F.col("before").eqNullSafe(F.col("after"))).select("before", "after")


def refresh_fact(store: TableStore, run_at: datetime) -> DataFrame:
    """Bring the fact and both rollups up to date with the synced tables, and log what changed; return the log.

    The store must hold the tables of the manifest sync and of the document
    collections. A run that is not later than the last one changes nothing. Fact,
    rollups and log are published in one commit, so a crash only repeats work.
    """
    spark = store.spark
    runs = store.read("fact_runs") if store.exists("fact_runs") else spark.createDataFrame([], RUN_SCHEMA)
    last = runs.agg(F.max("run_at")).first()[0]
    if last is not None and run_at <= last:
        return runs
    full = bi.sessions_full(*[sync.synced_table(store, name) for name in ("sessions", "cameras", "trackers")])
    operators = store.read("operators")
    staged = [store.read(name) for name in ("feed_sessions", "session_stats")]
    fact = store.read("fact_capture_sessions") if store.exists("fact_capture_sessions") else bi.fact_capture_sessions(
        *staged, operators, full).limit(0)

    sessions = written(touched_sessions(store, fact, last), "touched-sessions")
    of = lambda table: table.join(sessions, "session_id", "left_semi")
    new = written(bi.fact_capture_sessions(*map(of, staged), operators, of(full)), "fact-rows")
    changes = written(differences(of(fact), new), "fact-changes")
    changed_ids = changes.select(F.coalesce("before.session_id", "after.session_id").alias("session_id")).distinct()
    replaced = new.join(changed_ids, "session_id", "left_semi")

    def exchange(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return stored.join(changed_ids, "session_id", "left_anti").unionByName(rows)

    staged_fact = store.stage("fact_capture_sessions", Merge(replaced, ["session_id"], exchange, fact))
    counts = {"fact_rows": store.read_version(staged_fact).count()}
    counts |= changes.agg(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("after").isNull()).alias("removed"),
        F.count_if(F.col("before").isNotNull() & F.col("after").isNotNull()).alias("changed")).first().asDict()
    rollups = {}
    for (name, (keys, rollup)), column in zip(ROLLUPS.items(), ("operator_groups", "rig_groups"), strict=True):
        sides = [changes.where(F.col(side).isNotNull()).select(*[F.col(side)[c].alias(c) for c in keys]) for side in ("before", "after")]
        groups = written(sides[0].unionByName(sides[1]).distinct(), "touched-groups")
        counts[column] = groups.count()
        rows = rollup(matching(store.read_version(staged_fact), groups))
        stored = store.read(name) if store.exists(name) else rows.limit(0)
        # A group without sessions left has no new row, so the groups themselves say which parts to write.
        rollups[name] = Merge(
            matching(groups, rows.select(*keys), "left_anti").unionByName(rows, allowMissingColumns=True).select(*rows.columns), keys,
            lambda held, fresh, groups=groups: matching(held, groups, "left_anti").unionByName(fresh.where("sessions_count IS NOT NULL")), stored)
    versions = {"fact_capture_sessions": staged_fact, **store.stage_all(rollups)}
    log = spark.createDataFrame([(run_at, *[counts[f.name] for f in runs.schema[1:]])], RUN_SCHEMA)
    versions["fact_runs"] = store.stage("fact_runs", runs.unionByName(log).coalesce(1))
    store.commit(versions)
    return store.read("fact_runs")
