"""Queries over whole recordings: how complete the tracking is, and the grip at each frame.

Both need frames in order within a session, and one session may hold a large
share of all lines. Sessions are therefore cut into blocks that are worked on
separately; only a short summary of each block is put in order per session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.functions.coerce import trim_ws
from capflow.operators.telemetry import POSE, TRACKERS

GRIPPERS = (1, 2)
#: Frame numbers in a block.
BLOCK_FRAMES = 50_000
#: Nanoseconds in a block: ten minutes.
BLOCK_NS = 600 * 10**9


def _tracked(n: int) -> Column:
    """Whether a line has all seven values of a tracker."""
    present = [F.col(f"tracker_{n}_{c}").isNotNull() & ~F.isnan(f"tracker_{n}_{c}") for c in POSE]
    return reduce(lambda a, b: a & b, present)


def tracking_quality(tracker: DataFrame) -> DataFrame:
    """Missing frames, lost frames and the longest dropout per session and tracker.

    A dropout is a run of frame numbers that no line has or whose lines all
    lack the tracker, so it is what lies between two usable frames, or between
    a usable frame and the start or end of the recording.
    """
    # A line without frame number keeps its session in the result, but is no frame.
    frames = (tracker.groupBy("session_id", F.col("frame_number").cast("bigint").alias("frame"))
              .agg(*[F.max(_tracked(n)).alias(f"ok{n}") for n in TRACKERS])
              .withColumn("block", F.floor(F.col("frame") / BLOCK_FRAMES)))
    in_block = Window.partitionBy("session_id", "block").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    usable = {n: F.when(F.col(f"ok{n}"), F.col("frame")) for n in TRACKERS}
    gaps = frames.withColumns({f"gap{n}": usable[n] - F.last(usable[n], ignorenulls=True).over(in_block) - 1
                               for n in TRACKERS})
    measures = [m for n in TRACKERS for m in (
        F.count(usable[n]).alias(f"usable{n}"), F.min(usable[n]).alias(f"first{n}"), F.max(usable[n]).alias(f"last{n}"),
        F.max(f"gap{n}").alias(f"gap{n}"))]
    blocks = gaps.groupBy("session_id", "block").agg(
        F.count("frame").alias("frames"), F.min("frame").alias("start"), F.max("frame").alias("end"), *measures)
    each = blocks.select("session_id", "block", "frames", "start", "end", F.inline(F.array(*[F.struct(
        F.lit(n).alias("tracker"), *[F.col(f"{c}{n}").alias(c) for c in ("usable", "first", "last", "gap")])
        for n in TRACKERS])))
    before = Window.partitionBy("session_id", "tracker").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    between = F.col("first") - F.last("last", ignorenulls=True).over(before) - 1
    total = each.withColumn("gap", F.greatest("gap", between)).groupBy("session_id", "tracker").agg(
        F.sum("frames").alias("frames"), F.sum("usable").alias("usable"), F.max("gap").alias("gap"),
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"), F.max("last").alias("last"))
    span = F.coalesce(F.col("end") - F.col("start") + 1, F.lit(0))
    edges = F.greatest("gap", F.col("first") - F.col("start"), F.col("end") - F.col("last"))
    return total.select(
        "session_id", "tracker", "frames", (span - F.col("frames")).alias("missing_frames"),
        (F.col("frames") - F.col("usable")).alias("lost_frames"),
        F.when(F.col("usable") == 0, span).otherwise(edges).alias("longest_dropout"),
        F.when(span > 0, F.col("usable") / span).alias("usable_share"))


FRAME_COLUMNS = ["session_id", "frame_number", "timestamp_ns", *(f"tracker_{n}_{c}" for n in TRACKERS for c in "xyz")]


def frames_with_grippers(tracker: DataFrame, gripper: DataFrame) -> DataFrame:
    """Every tracker line with the latest reading of each gripper at or before its time.

    A reading is taken whole, with its nulls. Among readings of one time, the
    greatest opening wins, then the greatest angle. Readings are compared as
    (time, opening, angle), so the latest one is a running maximum.
    """
    reading = F.struct(F.col("timestamp_ns").alias("at"), "ouverture_mm", "angle_deg")
    block = F.floor(F.col("timestamp_ns") / BLOCK_NS).alias("block")
    readings = gripper.where(F.col("timestamp_ns").isNotNull()).select(
        "session_id", block, F.col("timestamp_ns").alias("at"), F.lit(False).alias("is_frame"),
        *[F.when(F.col("gripper") == n, reading).alias(f"g{n}") for n in GRIPPERS])
    frames = tracker.select(*FRAME_COLUMNS)
    timed = frames.where(F.col("timestamp_ns").isNotNull()).select(
        "session_id", block, F.col("timestamp_ns").alias("at"), F.lit(True).alias("is_frame"),
        F.struct(*FRAME_COLUMNS).alias("frame"))
    events = readings.unionByName(timed, allowMissingColumns=True)

    # What each block inherits: the latest readings of all blocks before it.
    before = Window.partitionBy("session_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (events.groupBy("session_id", "block").agg(*[F.max(f"g{n}").alias(f"g{n}") for n in GRIPPERS])
                 .select("session_id", "block", *[F.max(f"g{n}").over(before).alias(f"old{n}") for n in GRIPPERS]))
    so_far = (Window.partitionBy("session_id", "block").orderBy("at", "is_frame")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = (events.join(inherited, ["session_id", "block"])
              .withColumns({f"g{n}": F.coalesce(F.max(f"g{n}").over(so_far), F.col(f"old{n}")) for n in GRIPPERS})
              .where("is_frame").select("frame.*", "g1", "g2"))
    found = latest.unionByName(frames.where(F.col("timestamp_ns").isNull()), allowMissingColumns=True)
    return found.select(*FRAME_COLUMNS, *[c for n in GRIPPERS for c in (
        F.col(f"g{n}.ouverture_mm").alias(f"gripper{n}_ouverture_mm"), F.col(f"g{n}.angle_deg").alias(f"gripper{n}_angle_deg"),
        (F.col("timestamp_ns") - F.col(f"g{n}.at")).alias(f"gripper{n}_age_ns"))])


def gripper_on_spans(gripper: DataFrame) -> DataFrame:
    """The stretches during which each gripper's switch stayed on, numbered by time, with their range of opening.

    Lines of one time are one reading, which is on if any of them is. Gaps in
    time do not end a span; only a reading that is off does.
    """
    key = ["session_id", "gripper"]
    state = F.upper(trim_ws(F.col("sw")))
    opening = F.when((state == "ON") & ~F.isnan("ouverture_mm"), F.col("ouverture_mm"))
    readings = gripper.where(F.col("timestamp_ns").isNotNull() & state.isin("ON", "OFF")).groupBy(*key, F.col("timestamp_ns").alias("at")).agg(
        F.max(state == "ON").alias("on"), F.min(opening).alias("lo"), F.max(opening).alias("hi")).withColumn("block", F.floor(F.col("at") / BLOCK_NS))
    in_block = Window.partitionBy(*key, "block").orderBy("at")
    begins = F.col("on") & ~F.coalesce(F.lag("on").over(in_block), F.lit(False))
    begun = readings.withColumn("begins", begins).withColumn("span", F.sum(F.col("begins").cast("long")).over(in_block))

    # A block that begins while the switch is on goes on with the last span of the block before.
    by_block = Window.partitionBy(*key).orderBy("block")
    edges = begun.groupBy(*key, "block").agg(F.min_by("on", "at").alias("first"), F.max_by("on", "at").alias("last"), F.max("span").alias("spans"))
    linked = edges.withColumn("goes_on", (F.col("first") & F.coalesce(F.lag("last").over(by_block), F.lit(False))).cast("long"))
    total = F.sum(F.col("spans") - F.col("goes_on")).over(by_block)
    shift = linked.select(*key, "block", (total - F.col("spans")).alias("shift"))
    spans = begun.join(shift, [*key, "block"]).groupBy(*key, (F.col("span") + F.col("shift")).cast("int").alias("span"))
    on = lambda value: F.when(F.col("on"), value)
    return spans.agg(
        F.min(on(F.col("at"))).alias("start_ns"), F.max(on(F.col("at"))).alias("end_ns"), F.count_if("on").alias("readings"),
        F.min("lo").alias("min_ouverture_mm"), F.max("hi").alias("max_ouverture_mm"), F.max(~F.col("on")).alias("switched_off")
    ).where("span > 0")


def hand_paths(tracker: DataFrame, points: int) -> DataFrame:
    """Each session's path of tracker 1 at evenly spaced instants: (`session_id`, `instant`, `x`, `y`, `z`), from the origin on.

    Between two positions, the path is straight. Positions of one time count as
    the mean of the different ones. Sessions with one time only have no path.
    """
    axes = {c: F.col(f"tracker_1_{c}") for c in "xyz"}
    valid = F.col("timestamp_ns").isNotNull()
    for value in axes.values():
        valid &= F.abs(value) < float("inf")  # neither missing, infinite nor NaN, which is greater than all numbers
    places = tracker.where(valid).select("session_id", F.col("timestamp_ns").alias("at"), *[v.alias(c) for c, v in axes.items()]).distinct()
    places = places.groupBy("session_id", "at").agg(*[F.avg(c).alias(c) for c in "xyz"]).withColumn("block", F.floor(F.col("at") / BLOCK_NS))
    place = F.struct("at", *"xyz")
    # The last position of a block is followed by the first one of the next.
    next_block = F.lead("first").over(Window.partitionBy("session_id").orderBy("block"))
    ends = Window.partitionBy("session_id")
    blocks = places.groupBy("session_id", "block").agg(F.min(place).alias("first"), F.max("at").alias("last")).select(
        "session_id", "block", next_block.alias("follows"), F.min("first.at").over(ends).alias("begin"), F.max("last").over(ends).alias("end"),
        F.min("first").over(ends).alias("origin")).where("begin < end")
    after = F.lead(place).over(Window.partitionBy("session_id", "block").orderBy("at"))
    steps = places.withColumn("after", after).join(blocks, ["session_id", "block"]).withColumn("after", F.coalesce("after", "follows"))
    # A step holds the instants from its own time up to the next position's; the last position holds the last instant.
    span = F.col("end") - F.col("begin")
    first_at = lambda at: F.ceil((at - F.col("begin")).cast("decimal(20,0)") * (points - 1) / span)
    last = F.when(F.col("after").isNull(), F.lit(points - 1)).otherwise(first_at(F.col("after.at")) - 1)
    held = F.when(first_at(F.col("at")) <= last, F.sequence(first_at(F.col("at")).cast("int"), last.cast("int")))
    instants = steps.withColumn("instant", F.explode(held))
    share = (F.col("instant") * span / (points - 1) - (F.col("at") - F.col("begin"))) / (F.col("after.at") - F.col("at"))
    return instants.withColumn("share", F.coalesce(share, F.lit(0.0))).select("session_id", "instant", *[
        (F.col(c) + F.coalesce(F.col("share") * (F.col(f"after.{c}") - F.col(c)), F.lit(0.0)) - F.col(f"origin.{c}")).alias(c) for c in "xyz"])


def atypical_demonstrations(tracker: DataFrame, scenarios: DataFrame, points: int = 100) -> DataFrame:
    """How far each session's hand path strays from the mean path of its scenario, in metres.

    ``scenarios`` has one row (`session_id`, `scenario`) per known session;
    sessions without one share the scenario NULL.
    """
    paths = hand_paths(tracker, points).join(scenarios.select("session_id", "scenario"), "session_id", "left")
    typical = paths.groupBy(F.col("scenario").alias("of"), F.col("instant").alias("then")).agg(
        F.count("*").alias("scenario_sessions"), *[F.avg(c).alias(f"mean_{c}") for c in "xyz"])
    apart = sum(((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    return paths.join(typical, F.col("scenario").eqNullSafe(F.col("of")) & (F.col("instant") == F.col("then"))).groupBy(
        "session_id", "scenario").agg(F.max("scenario_sessions").alias("scenario_sessions"), F.sqrt(F.avg(apart)).alias("deviation_m"))


#: The chart series of tracker lines and of gripper lines.
TRACKER_SERIES = [f"tracker_1_{c}" for c in "xyz"]
GRIPPER_SERIES = ["ouverture_mm", "angle_deg"]


def _reduce(lines: DataFrame, series: list[str], buckets: int) -> DataFrame:
    """The buckets of (`session_id`, `source`, `x`) lines with one column for each series.

    All series are summed up side by side, so each line is read once. Partial
    sums are made before the shuffle, which spreads a long recording over tasks.
    """
    key = ["session_id", "source"]
    lines = lines.where(F.col("x").isNotNull())
    ends = lines.groupBy(*key).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    place = F.when(F.col("hi") == F.col("lo"), 0).when(F.col("x") == F.col("hi"), buckets - 1).otherwise(
        F.expr(f"(x - lo) * {buckets} div (hi - lo)")).cast("int")
    measures = []
    for name in series:
        value = F.when(~F.isnan(name), F.col(name))
        at = lambda *parts, value=value: F.when(value.isNotNull(), F.struct(*parts))
        measures.append(F.struct(
            F.lit(name).alias("series"), F.count(value).alias("points"),
            F.min(at(F.col("x").alias("x"), value.alias("value"))).alias("first"), F.max(at(F.col("x").alias("x"), value.alias("value"))).alias("last"),
            F.min(at(value.alias("value"), F.col("x").alias("x"))).alias("min"), F.max(at(value.alias("value"), (-F.col("x")).alias("x"))).alias("max")
        ).alias(name))
    summed = lines.join(ends, key).groupBy(*key, place.alias("bucket")).agg(*measures)
    return summed.select(*key, "bucket", F.inline(F.array(*series))).where("points > 0")


def reduce_telemetry_series(tracker: DataFrame, gripper: DataFrame, buckets: int = 100) -> DataFrame:
    """Every session's chart series in at most ``buckets`` stretches of equal width, each with its ends and extremes.

    A chart of these points shows the same outline as one of all lines. Missing
    values and NaN are left out; of equal extremes, the first is given.
    """
    frames = tracker.select("session_id", F.lit("tracker").alias("source"), F.col("frame_number").cast("bigint").alias("x"), *TRACKER_SERIES)
    samples = gripper.select("session_id", F.concat(F.lit("gripper"), F.col("gripper").cast("string")).alias("source"),
                             F.col("t_ms").alias("x"), *[F.col(c).cast("double").alias(c) for c in GRIPPER_SERIES])
    return _reduce(frames, TRACKER_SERIES, buckets).unionByName(_reduce(samples, GRIPPER_SERIES, buckets)).select(
        "session_id", "source", "series", "bucket", "points", F.col("first.x").alias("first_x"), F.col("first.value").alias("first_value"),
        F.col("last.x").alias("last_x"), F.col("last.value").alias("last_value"), F.col("min.x").alias("min_x"),
        F.col("min.value").alias("min_value"), (-F.col("max.x")).alias("max_x"), F.col("max.value").alias("max_value"))
