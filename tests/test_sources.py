"""File-system sources: manifest listing with binaryFile and JSON-lines document exports."""

import os

from capflow.sources.csv import read_gripper_csv
from capflow.sources.documents import documents, read_export_lines
from capflow.sources.folders import read_tree
from capflow.sources.listing import list_files, scan_layers


def test_listing_finds_manifests_down_to_depth_eight(spark, scratch):
    roots = {layer: os.path.join(scratch, layer) for layer in ("inbox", "gold")}
    shallow = os.path.join(roots["gold"], "site", "2026-02", "session_20260222_175519")
    deep = os.path.join(roots["inbox"], *"abcdefg", "session_20260222_180000")
    deeper = os.path.join(roots["inbox"], *"abcdefgh", "session_20260222_190000")
    for folder in (shallow, deep, deeper):
        os.makedirs(folder)
        with open(os.path.join(folder, "metadata.json"), "w") as f:
            f.write('{"session_id": "x"}')
    with open(os.path.join(shallow, "notes.txt"), "w") as f:
        f.write("not a manifest")
    listed = None
    for layer, root in roots.items():
        part = list_files(spark, root)
        listed = part if listed is None else listed.unionByName(part)
    rows = {r.path: (r.layer, r.depth) for r in scan_layers(listed, layer_roots=roots).collect()}
    assert rows == {os.path.join(shallow, "metadata.json"): ("gold", 3),
                    os.path.join(deep, "metadata.json"): ("inbox", 8)}


def test_export_lines_keep_their_id(spark, scratch):
    path = os.path.join(scratch, "feed.jsonl")
    # Made-up export lines: extended-JSON ids, a repeated line, and a plain id.
    lines = ['{"_id": {"$oid": "0000000a0000000000000001"}, "session_id": "s1", "hour": 7}',
             '{"_id": {"$oid": "0000000a0000000000000001"}, "session_id": "s1", "hour": 7}',
             '{"_id": "plain-id", "session_id": "s2", "hour": NaN}']
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    exports = read_export_lines(spark, path)
    assert sorted(r.oid for r in exports.collect()) == ["0000000a0000000000000001", "0000000a0000000000000001",
                                                        "plain-id"]
    docs = {r.oid: r.body for r in documents(exports, ()).collect()}
    assert set(docs) == {"0000000a0000000000000001", "plain-id"}


def listing_tasks(spark, name, read):
    """The most tasks that any stage of `read` has."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        read()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(name) for stage in status.getJobInfo(job).stageIds]
    return max(status.getStageInfo(stage).numTasks for stage in stages)


def test_many_small_folders_are_listed_by_few_tasks(spark, scratch):
    for n in range(150):
        folder = os.path.join(scratch, f"session_20260222_{n:06d}")
        os.makedirs(folder)
        for name in ("metadata.json", "pince1_data.csv"):
            with open(os.path.join(folder, name), "w") as f:
                f.write("header\n")
    assert 1 < listing_tasks(spark, "manifests", lambda: read_tree(spark, scratch, "metadata.json")) < 150
    assert 1 < listing_tasks(spark, "grippers", lambda: read_gripper_csv(spark, scratch)) < 150
