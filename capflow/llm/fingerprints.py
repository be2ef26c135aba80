"""Document fingerprints: the word-shingle hashes below a fixed threshold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.text import lower_ascii, window_hashes, words

SHINGLE = 5
#: A hash is kept if its highest bits are 0: one in 2 ** SCALE_BITS.
SCALE_BITS = 3
#: A sketch with fewer hashes than this is too small for an estimate. All shingles are compared instead.
SMALL_SKETCH = 32
QUANTILES = 128
#: Rows that a range of successive documents should hold.
RANGE_ROWS = 10_000


def sketch(shingles: Column, hashes: Column) -> Column:
    """The kept shingle hashes of a text in order, each once.

    A text shorter than a shingle counts as one shingle. If no hash is below
    the threshold, the lowest one stands for the text, so that only texts
    without words have an empty sketch. Sketches merge by union.
    """
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    # Without the sign bit, the order of the hashes is the order of their highest bits.
    each = F.transform(F.when(F.size(shingles) > 0, shingles).otherwise(whole), lambda h: F.shiftrightunsigned(h, 1))
    low = F.filter(each, lambda h: h < 2 ** (63 - SCALE_BITS))
    lowest = F.filter(F.array(F.array_min(each)), lambda h: h.isNotNull())
    return F.array_sort(F.array_distinct(F.when(F.size(low) > 0, low).otherwise(lowest)))


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text, of which words count without upper case."""
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w))


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of a text column."""
    hashed = df.withColumn("_hashes", word_hashes(F.col(text)))
    return (hashed.withColumn("_shingles", window_hashes(F.col("_hashes"), SHINGLE))
            .withColumn(name, sketch(F.col("_shingles"), F.col("_hashes"))).drop("_hashes", "_shingles"))


def containment(a: Column, b: Column) -> Column:
    """The share of the smaller set's hashes that the other set has too; 1 for two empty ones."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]], sketches: dict[str, str]) -> DataFrame:
    """Add the containment of pairs of text columns, given by the name of the new column.

    It is estimated from the texts' sketches. Where one of these is small, it
    is counted from all shingles of both texts.
    """
    small = {name: F.least(*(F.size(sketches[text]) for text in pair)) < SMALL_SKETCH for name, pair in pairs.items()}
    for i, text in enumerate(sketches):
        needed = reduce(Column.__or__, (small[name] for name, pair in pairs.items() if text in pair))
        df = df.withColumn(f"_words{i}", F.when(needed, word_hashes(F.col(text))))
        windows = window_hashes(F.col(f"_words{i}"), SHINGLE)
        whole = F.when(F.size(f"_words{i}") > 0, F.array(F.xxhash64(f"_words{i}"))).otherwise(F.array().cast("array<bigint>"))
        df = df.withColumn(f"_all{i}", F.when(needed, F.array_distinct(F.when(F.size(f"_words{i}") >= SHINGLE, windows).otherwise(whole))))
    place = {text: f"_all{i}" for i, text in enumerate(sketches)}
    for name, (a, b) in pairs.items():
        exact = containment(F.col(place[a]), F.col(place[b]))
        df = df.withColumn(name, F.when(small[name], exact).otherwise(containment(F.col(sketches[a]), F.col(sketches[b]))))
    return df


def as_text(sketch_column: Column) -> Column:
    """A sketch as one string of hexadecimal numbers."""
    return F.array_join(F.transform(sketch_column, lambda h: F.lower(F.hex(h))), " ")


def order_range(rows: DataFrame, order: str) -> Column:
    """A number for ranges of a numeric column that ascends with it and holds some thousand rows each.

    The column is cut at its quantiles, and each part into pieces of equal
    width. There are at most QUANTILES * QUANTILES ranges.
    """
    edges = rows.approxQuantile(order, [i / QUANTILES for i in range(QUANTILES + 1)], 0.1 / QUANTILES)
    edges = sorted(set(edges))
    if len(edges) < 2:
        return F.lit(0).cast("long")
    pieces = min(QUANTILES, 1 + rows.count() // (RANGE_ROWS * QUANTILES))
    above = F.size(F.filter(F.array(*map(F.lit, edges)), lambda c: c <= F.col(order)))
    part = F.least(F.greatest(above, F.lit(1)), F.lit(len(edges) - 1))
    low, high = (F.get(F.array(*map(F.lit, edges)), part - k) for k in (1, 0))
    piece = F.floor((F.col(order) - low) / (high - low) * pieces)
    piece = F.least(F.greatest(piece, F.lit(0)), F.lit(pieces - 1))
    return F.coalesce(part * pieces + piece, F.lit(0)).cast("long")


def with_next(rows: DataFrame, order: str, tie: str, column: str, name: str) -> DataFrame:
    """Add the `column` of the next row in ascending order; the last row gets that of the first.

    A range's first row is also sent to the range before it, so that every row
    meets its successor there and no row is shuffled twice.
    """
    ranged = rows.withColumn("_range", order_range(rows, order))
    place = F.struct(F.col(order).isNotNull().alias("there"), F.col(order).alias("order"), F.col(tie).alias("tie"))
    firsts = ranged.groupBy("_range").agg(F.min(place).alias("_first"))
    ahead = Window.orderBy("_range")
    # One row for each range: the place of its first row, and the range before it (for the first range, the last).
    before = F.coalesce(F.lag("_range").over(ahead), F.max("_range").over(Window.partitionBy()))
    guests = firsts.select(F.col("_range").alias("_of"), "_first", before.alias("_before"))
    first = place.eqNullSafe(F.col("_first"))
    sent = F.when(first, F.array(F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest")),
                                 F.struct(F.col("_before").alias("to"), F.lit(1).alias("guest"))))
    dealt = (ranged.join(F.broadcast(guests), F.col("_range") == F.col("_of"))
             .withColumn("_sent", F.explode(F.coalesce(sent, F.array(
                 F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest")))))))
    order_in = Window.partitionBy("_sent.to").orderBy("_sent.guest", place)
    return (dealt.withColumn(name, F.lead(column).over(order_in)).where("_sent.guest = 0")
            .drop("_sent", "_range", "_of", "_first", "_before"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it that ends like the next document begins.

    In the edited text, the last quarter of the code points gives way to as
    many (or all) from the start of the next document by id. Returns `doc_id`,
    `n_chars`, `edited_sha256`, both fingerprints as text, and the likeness of
    the document to its edited text and to the next document: the share of the
    smaller text's shingles that the other one has. A null text
    counts as empty, null ids come first, and rows with one id follow each
    other in the order of their text's hash. A single document is its own next.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = with_sketch(rows, "text", "own").withColumn("both", F.struct("text", "own"))
    following = with_next(rows, "doc_id", "tie", "both", "next")
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next.text", F.lit(1), tail))
    texts = with_sketch(following.withColumns({"n_chars": n.cast("long"), "edited": edited}), "edited", "changed")
    likened = with_likeness(texts, {"near_edited": ("text", "edited"), "near_next": ("text", "next.text")},
                            {"text": "own", "edited": "changed", "next.text": "next.own"})
    return likened.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        "near_edited", "near_next")
