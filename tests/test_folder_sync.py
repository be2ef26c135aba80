"""The manifest sync from real folders: what it reads, skips, retries and leaves alone."""

import json
import os
from datetime import datetime, timezone

import pytest
from capflow.session import work_dir
from capflow.sources import folders
from capflow.sources.store import TableStore

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def put(mount, path, text, mtime, readable=True):
    """Write a file; an unreadable one gets a checksum that its content does not meet."""
    file = os.path.join(mount, path.lstrip("/"))
    os.makedirs(os.path.dirname(file), exist_ok=True)
    with open(file, "wb") as out:
        out.write(text if isinstance(text, bytes) else text.encode())
    os.utime(file, (mtime, mtime))
    if not readable:
        with open(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"), "wb") as out:
            out.write(b"crc\0\0\0\2\0" + b"\1\2\3\4" * (1 + len(text) // 512))


def manifest(session, **more):
    return json.dumps({"session_id": session, **more})


@pytest.fixture
def layers(spark, scratch):
    inbox, gold = "/srv/capture/inbox/rig 1", "/srv/capture/gold"
    put(scratch, f"{inbox}/session_a/metadata.json", manifest("a", cameras={"0": {"name": "left"}}), 1000)
    put(scratch, f"{inbox}/session_b[1]/metadata.json", manifest("b"), 1000, readable=False)
    put(scratch, f"{inbox}/session_c/metadata.json", '{"session_id": "c"', 1000)
    put(scratch, f"{inbox}/session_d/metadata.json", b'{"session_id": "\xff"}', 1000)
    put(scratch, f"{inbox}/session_a/notes.json", manifest("notes"), 1000)
    put(scratch, f"{gold}/1/2/3/4/5/6/7/8/metadata.json", manifest("deep"), 1000)
    put(scratch, f"{gold}/1/2/3/4/5/6/7/8/9/metadata.json", manifest("too deep"), 1000)
    put(scratch, f"{gold}/known/metadata.json", manifest("known"), 1000, readable=False)
    # The cached time of this one is within a second of the file's, so the file must stay shut.
    cache = spark.createDataFrame([(f"{gold}/known/metadata.json", 1000.7, NOON)], "path string, mtime double, synced_at timestamp")
    return scratch, cache, TableStore(spark, work_dir(spark, "test-folders"))


def rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=repr)


def test_leaves_out_folders_that_cannot_be_listed(spark, layers, monkeypatch):
    mount, cache, store = layers
    read, entries = folders.read_tree, folders.entries

    def failing(folder, whole_tree):
        if folder.endswith("session_a") or whole_tree and folder.endswith(("inbox", "rig 1")):
            raise folders.PySparkException("no access")

    monkeypatch.setattr(folders, "read_tree", lambda s, folder, name: failing(folder, True) or read(s, folder, name))
    monkeypatch.setattr(folders, "entries", lambda s, folder: failing(folder, False) or entries(s, folder))
    with pytest.warns(UserWarning, match="session_a"):
        listed = folders.list_layers(spark, mount).collect()
    assert sorted(r.path.split("/")[-2] for r in listed) == ["8", "9", "known", "session_b[1]", "session_c", "session_d"]


def test_small_files_share_tasks(spark, scratch):
    for n in range(400):
        put(scratch, f"/srv/capture/gold/{n}/metadata.json", manifest(str(n)), 1000)
    listed = folders.list_layers(spark, scratch)
    assert listed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert listed.count() == 400


def test_reads_texts_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(folders, "FILES_PER_READ", 3)
    # Made-up names: some look like those of partition folders.
    files = [f"{name}/metadata.json" for name in ("a=1", "b=2", "c", "d e", "f[1]", "g", "h")]
    for file in files:
        put(scratch, file, file, 1000)
    found = folders.read_texts(spark, (f"file:{scratch}/{file}" for file in files))
    assert sorted(r.content for r in found.collect()) == sorted(files)
