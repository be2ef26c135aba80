"""Packing tokenised documents into sequences of bounded length, best fit first."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capflow.llm.storage import store

LENGTH = 2048
#: A bin with less room than this is emitted at once.
NEARLY_FULL = 16
#: Bins that a task of a merging round takes as items.
ROUND_ITEMS = 200_000
#: Bytes of text that are tokenised together; a longer document is on its own.
TEXT_BYTES = 8_000_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ChunkTokenizer:
    """Token ids of texts, with the ids of each chunk between ASCII white space looked up once.

    This needs a tokenizer that splits at white space and drops it. At most
    `most` chunks are remembered.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("one \n two") != ids("one") + ids("two"):
            raise ValueError(f"{path} keeps white space; only tokenizers that drop it are supported")
        self.lower = ids("ABC Word") == ids("abc word")

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null has none. Only distinct chunks are handled one by one."""
        texts = pc.fill_null(texts, "")
        if self.lower:  # The names of special tokens keep their case.
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [chunk for chunk in distinct if chunk not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = distinct
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for chunk, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[chunk] = np.array(found.ids, dtype="<u4").tobytes()

        by_chunk = [self.known[chunk] for chunk in distinct]
        pool = np.frombuffer(b"".join(by_chunk), dtype="<u4")
        sizes = np.array([len(found) // 4 for found in by_chunk], dtype=np.int64)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Each id of a chunk lies as far from the chunk's start in the pool as in the text.
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = pool[np.repeat(shift, lengths) + np.arange(ends[-1])]
        for start, end in pairwise(ends[split.offsets.to_numpy()]):
            yield ids[start:end]


@lru_cache(maxsize=1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """One for all tasks of a Python worker, which thereby share what they have looked up."""
    return ChunkTokenizer(path)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Pack items into bins of `room`, the largest first, each into the fullest bin that can take it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    open_rooms = 0  # bit r is set if a bin has r left
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
            bins[at].append(item)
        else:
            left, at = room, len(bins)
            bins.append([item])
        by_room[left - size].append(at)
        open_rooms |= 1 << (left - size)
    return bins


def by_text_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `TEXT_BYTES` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    run = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """The pieces of each document: its ids, then the end id, cut only beyond `length`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_tokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4")
        for batch in (part for b in batches if b.num_rows for part in by_text_size(b)):
            rows = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), chunks.ids(batch["text"]), strict=True):
                ids = np.concatenate([found, end])
                rows += [(doc_id, k, at, len(part := ids[at:at + length]), zlib.crc32(part.tobytes()))
                         for k, at in enumerate(range(0, len(ids), length))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack_round(items: DataFrame, length: int) -> DataFrame:
    """Best-fit the items of each partition into bins; `done` marks nearly full ones."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not sum(b.num_rows for b in found):
            return
        table = pa.Table.from_batches(found)
        sizes, members = table["size"].to_pylist(), table["members"].combine_chunks()
        bins = best_fit(sizes, length)
        order = pa.array([i for b in bins for i in b], pa.int64())
        taken = members.take(order)
        inner = np.concatenate([[0], np.cumsum(np.diff(taken.offsets.to_numpy()))])
        ends = np.concatenate([[0], np.cumsum([len(b) for b in bins])])
        merged = pa.ListArray.from_arrays(pa.array(inner[ends], pa.int32()), taken.flatten())
        filled = [sum(sizes[i] for i in b) for b in bins]
        yield from pa.table({"size": pa.array(filled, pa.int64()), "members": merged.cast(items_type), "done": [f > length - NEARLY_FULL for f in filled]}
                            ).to_batches(max_chunksize=10_000)

    items_type = pa.list_(pa.struct([("piece_id", pa.int64()), ("length", pa.int64())]))
    return items.select("size", "members").mapInArrow(
        pack, "size long, members array<struct<piece_id:long,length:long>>, done boolean")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `length`.

    Each partition packs its pieces by best fit. Nearly full bins are emitted;
    the others are items of the next round, in which fewer and fewer tasks pack
    them together, until one task's worth is left or a round gains nothing.
    Returns a row for each piece: `doc_id`, `piece`, `start` (ids before it),
    `length`, `ids_crc32`, `sequence_id` and `offset` in its sequence. A null
    or empty text has the end id alone; repeated rows are packed one by one.
    """
    pieces = store(tokenised_pieces(docs, tokenizer, length, end_id)
                   .withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    member = F.array(F.struct("piece_id", "length"))
    items, finished = pieces.select(F.col("length").alias("size"), member.alias("members")), []
    left = tasks = None
    while True:
        packed = store(pack_round(items, length), "bins")
        finished.append(packed.where("done"))
        rest = packed.where("not done")
        before, left = left, rest.count()
        # The one task of the last round, or rounds that no longer find partners, leave bins that stay as they are.
        if left == 0 or tasks == 1 or before and left > 0.98 * before:
            finished.append(rest)
            break
        tasks = -(-left // ROUND_ITEMS)
        items = rest.repartition(tasks, F.xxhash64(F.get("members", 0)["piece_id"]))
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.unionByName(more)
    placed = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members").select(
        "sequence_id", F.posexplode("members").alias("at", "member"), "members")
    offset = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda s, m: s + m["length"])
    placed = placed.select("sequence_id", offset.alias("offset"), F.col("member.piece_id").alias("piece_id"))
    return pieces.join(placed, "piece_id").drop("piece_id")
