"""Similarity join on word shingles: every pair of documents above a Jaccard threshold, as groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.components import components
from capflow.llm.hashing import chunks, mixed, shingles, text_words
from capflow.llm.storage import store

SHINGLE = 5
PERCENT = 75
#: Documents are compared if they agree on all ROWS lowest hashes of one of BANDS bands. At a similarity of 0.75,
#: two documents agree on none with a chance of (1 - 0.75 ** 3) ** 40, less than one in a billion.
BANDS, ROWS = 40, 3
SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: Children of a tree node, bits of a bitmap for each shingle, and node pairs that are tested at once.
FAN_OUT, BITS_PER_ITEM, FRONTIER = 8, 8, 1 << 14
#: Documents that are compared with all others of a group before its tree is walked.
PIVOTS = 8
#: Documents of a group that one task compares, on average; larger groups are dealt out to blocks of this size.
BLOCK = 1000


def sketch_documents(docs: DataFrame) -> DataFrame:
    """For each document its number of distinct shingles, two sums that identify the set, and its band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, starts in chunks(batch["text"]):
                found, firsts = shingles(*text_words(data, starts), SHINGLE)
                n = len(starts) - 1
                some = np.flatnonzero(np.diff(firsts))
                sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
                for i in some:
                    own = np.unique(found[firsts[i]:firsts[i + 1]])
                    sizes[i], sums[0, i], sums[1, i] = len(own), own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)
                bands = np.zeros((len(some), BANDS), np.uint64)
                for k, seed in enumerate(SEEDS if len(some) else ()):
                    lowest = np.minimum.reduceat((found ^ (seed >> np.uint64(1))) * seed, firsts[some])
                    bands[:, k // ROWS] = mixed(bands[:, k // ROWS] + lowest + np.uint64(k))
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
                rows = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_hash"], pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.view(np.int64).ravel()))],
                    ["doc_id", "text_hash", "n_shingles", "sum1", "sum2", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, sum1 long, sum2 long, bands array<long>")


class Groups:
    """Which items of a group are known to be connected; the root of each part is its lowest item."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, items: np.ndarray) -> None:
        parts = np.unique(self.of[items])
        if len(parts) > 1:
            self.of[np.isin(self.of, parts)] = parts[0]


def linked(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with this overlap are similar enough."""
    return 100 * overlap >= PERCENT * (a + b - overlap)


class SignatureTree:
    """A hierarchy over shingle sets: each node has the united bitmap and the size range of the sets below it."""

    def __init__(self, sets: list[np.ndarray], groups: Groups):
        sizes = np.array([len(s) for s in sets])
        words = max(1, int(BITS_PER_ITEM * np.median(sizes)) // 64)
        bitmaps = np.zeros((len(sets), words), np.uint64)
        for i, s in enumerate(sets):
            bit = s % np.uint64(64 * words)
            np.bitwise_or.at(bitmaps[i], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        # Sets with the same lowest hash are likely to be similar, so they become neighbours.
        self.order = np.lexsort((sizes, np.array([s[0] for s in sets])))
        bitmaps, sizes, part = bitmaps[self.order], sizes[self.order], groups.of[self.order]
        clashes = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, clashes, part, part)]
        while len(bitmaps) > 1:
            bitmaps, low, high, clashes, first, last = self.levels[-1]
            at = np.arange(0, len(bitmaps), FAN_OUT)
            bitmaps = np.bitwise_or.reduceat(bitmaps, at, axis=0)
            self.levels.append((bitmaps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(clashes, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any set below node a can be similar to one below node b, and the two are not yet connected."""
        bitmaps, low, high, clashes, first, last = self.levels[level]
        known = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
        # Shingles in common have a bit in common; those that share a bit with another one of their set add to these.
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64) + np.minimum(clashes[a], clashes[b])
        most = np.minimum(common, np.minimum(high[a], high[b]))
        # Of the sizes in range, those nearest to the overlap are the most similar.
        return ~known & linked(most, np.maximum(low[a], most), np.maximum(low[b], most))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Pairs of sets that the bitmaps and sizes do not rule out, walking the tree against itself."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > FRONTIER:
                stack += [(level, a[i:i + FRONTIER], b[i:i + FRONTIER]) for i in range(0, len(a), FRONTIER)]
                continue
            keep = self.may_link(level, a, b)
            a, b = a[keep], b[keep]
            if level == 0:
                yield from zip(self.order[a], self.order[b], strict=True)
                continue
            below = np.arange(FAN_OUT)
            a, b = (x.ravel() for x in np.broadcast_arrays(
                (a[:, None] * FAN_OUT + below)[:, :, None], (b[:, None] * FAN_OUT + below)[:, None, :]))
            n = len(self.levels[level - 1][0])
            inside = (a <= b if level > 1 else a < b) & (a < n) & (b < n)
            if inside.any():
                stack.append((level - 1, a[inside], b[inside]))


def link_group(sets: list[np.ndarray], known: np.ndarray | None = None) -> np.ndarray:
    """For each of a group of shingle sets the first one that it is connected to by similar pairs.

    The sets that `known` marks are connected already.
    """
    groups, sizes = Groups(len(sets)), np.array([len(s) for s in sets])
    if known is not None and known.any():
        groups.join(np.flatnonzero(known))
    items, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    done = np.zeros(len(sets), bool)
    for _ in range(min(PIVOTS, len(sets))):
        # The next one outside the largest part: near copies soon form one part, and pairs within it need no check.
        largest = np.bincount(groups.of).argmax()
        open_items = np.flatnonzero(~done & (groups.of != largest))
        if not len(open_items):
            return groups.of
        pivot = open_items[0]
        own = sets[pivot]
        at = np.minimum(np.searchsorted(own, items), len(own) - 1)
        overlap = np.add.reduceat(own[at] == items, starts, dtype=np.int64)
        groups.join(np.flatnonzero(linked(overlap, sizes, sizes[pivot])))
        done[pivot] = True
    return _finish(sets, sizes, groups)


def _finish(sets: list[np.ndarray], sizes: np.ndarray, groups: Groups) -> np.ndarray:
    """Check the remaining pairs, which the tree narrows down, one by one."""
    if (groups.of == groups.of[0]).all():
        return groups.of
    for a, b in SignatureTree(sets, groups).candidates():
        if groups.of[a] != groups.of[b]:
            overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if linked(overlap, sizes[a], sizes[b]):
                groups.join(np.array([a, b]))
    return groups.of


def group_links(members: DataFrame) -> DataFrame:
    """Links that connect the similar documents of each block.

    `members` has `hub`, `block`, `node`, `known` (connected to the hub already) and `text`.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, known, sets = None, [], [], []

        def found() -> Iterator[pa.RecordBatch]:
            if len(nodes) > 1:
                linked_before = np.array(known)
                first = link_group(sets, linked_before)
                own = np.array(nodes)
                linked_to = np.flatnonzero((first != np.arange(len(first))) & ~linked_before)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(linked_to), block[0])), pa.array(own[linked_to]), pa.array(own[first[linked_to]])],
                    ["hub", "a", "b"])

        for batch in batches:
            for at, data, starts in chunks(batch["text"]):
                words, firsts = shingles(*text_words(data, starts), SHINGLE)
                rows = batch.slice(at, len(starts) - 1)
                columns = (rows[c].to_pylist() for c in ("hub", "block", "node", "known"))
                for i, (hub, of, node, before) in enumerate(zip(*columns, strict=True)):
                    if (hub, of) != block:
                        yield from found()
                        block, nodes, known, sets = (hub, of), [], [], []
                    nodes.append(node)
                    known.append(before)
                    sets.append(np.unique(words[firsts[i]:firsts[i + 1]]))
        yield from found()

    # Known documents come first, so that the others link to one of them; the hub is the lowest node.
    dealt = members.select("hub", "block", "node", "known", "text").repartition("hub", "block").sortWithinPartitions(
        "hub", "block", F.desc("known"), "node")
    return dealt.mapInArrow(link, "hub long, a long, b long")


def numbers(n: Column) -> Column:
    """The numbers from 0 to below n, which is 1 at least."""
    return F.sequence(F.lit(0).cast("long"), n - 1)


def block_count(rows: DataFrame, name: str) -> DataFrame:
    """For each hub the number of blocks that its rows fill."""
    return rows.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias(name))


def hub_blocks(groups: DataFrame) -> DataFrame:
    """Deal the members of each hub out to `block`s, of `blocks` in all; the hub itself is in each of them."""
    counted = groups.join(block_count(groups, "blocks").where("blocks > 1"), "hub", "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    return counted.withColumn("known", F.lit(False)).withColumn(
        "block", F.explode(F.when(F.col("node") == F.col("hub"), numbers(F.col("blocks"))).otherwise(own)))


def crossed_blocks(dealt: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of blocks of the groups with several: documents not yet linked to their hub meet all others there.

    `dealt` is the result of `hub_blocks`, and `links` has what was found in its blocks.
    """
    linked = links.where("b = hub").select("hub", F.col("a").alias("node"), F.lit(True).alias("linked")).distinct()
    own_block = (F.col("node") != F.col("hub")) | (F.col("block") == 0)
    state = (dealt.where("blocks > 1").where(own_block).drop("known").join(linked, ["hub", "node"], "left")
             .withColumn("known", F.col("linked").isNotNull() | (F.col("node") == F.col("hub"))).drop("linked"))
    crossed = state.join(block_count(state.where("not known"), "sides"), "hub")
    cell = lambda block, side: block * F.col("sides") + side
    among_all = F.transform(numbers(F.col("sides")), lambda side: cell(F.col("block"), side))
    unlinked = F.transform(numbers(F.col("blocks")), lambda block: cell(block, F.pmod(F.xxhash64("node", F.lit(1)), "sides")))
    cells = F.when(F.col("known"), among_all).otherwise(F.array_distinct(F.concat(among_all, unlinked)))
    return crossed.withColumn("block", F.explode(cells))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Connect documents of which the sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Documents with equal sets count as one. Those that agree on a band of
    lowest hashes meet in a group, around the first document of the band; there
    a signature tree rules out most pairs, and the rest are compared exactly.
    Large groups are dealt out to blocks, each with the group's first document;
    those that do not link to it there are compared with all other blocks.
    Returns a row for each input row: `doc_id`, `text_hash`, `n_shingles` and
    `component_id`, the smallest id that links lead to. Texts shorter than a
    shingle count as one; null texts and texts without words link with nothing.
    Rows with a null id take part, and have a null component only among themselves.
    """
    sketches = store(sketch_documents(docs).withColumn("row", F.monotonically_increasing_id()), "sketches")
    sets = store(sketches.where("n_shingles > 0").groupBy("sum1", "sum2", "n_shingles").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("smallest")), "sets")
    posted = (sketches.join(sets.select("node"), F.col("row") == F.col("node"))
              .select("node", F.posexplode("bands").alias("band", "hash"))
              .select("node", F.xxhash64("band", "hash").alias("key")))
    hubs = posted.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    meets = posted.join(hubs, "key").select("hub", "node").distinct()
    named = store(meets.join(sketches.select(F.col("row").alias("node"), "doc_id", "text_hash"), "node"), "groups")
    key = lambda: F.struct("doc_id", "text_hash")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").select(key().alias("of"), "text")
    # The groups grow with the documents, so they are never broadcast.
    with_texts = lambda rows: texts.join(
        rows.select(key().alias("is"), "hub", "block", "node", "known").hint("merge"), F.col("is").eqNullSafe(F.col("of")))
    dealt = hub_blocks(named)
    links = store(group_links(with_texts(dealt)), "block-links")
    crossed = store(crossed_blocks(dealt, links), "crossed-blocks")
    if not crossed.isEmpty():
        links = links.unionByName(group_links(with_texts(crossed)))
    roots = components(links)
    joined = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_set = joined.join(smallest, "root").select("sum1", "sum2", "n_shingles", "component_id")
    return (sketches.join(of_set, ["sum1", "sum2", "n_shingles"], "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of similar ones, with all columns of `docs`.

    Documents that link with nothing stay, and so do repeated rows of the one that is kept.
    """
    found = similar_documents(docs)
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.struct("doc_id", "text_hash").alias("_dropped")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("_key"))
    return rows.join(dropped, F.col("_key").eqNullSafe(F.col("_dropped")), "left_anti").select("_row.*")
