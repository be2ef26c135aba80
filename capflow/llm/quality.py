"""Quality rules: rules for each text, and boilerplate lines found across the documents of a host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import store
from capflow.llm.text import SPACES, line_key, lines, window_hashes, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate if more documents of a host than this have it beside texts of their own, however large the host is.
MAX_DOCUMENTS = 10
#: Pages with little text of their own look like edited copies of one text. Lines in more than MAX_DOCUMENTS such pages
#: are boilerplate if at least this share of the pages have different lines of their own. Copies are left to deduplication.
MIN_UNRELATED = 0.5
#: A line that starts or ends with as many words of a widespread line is an edited copy of it, not a text of its own.
END_WORDS = 4


def with_repeated_words(df: DataFrame, windows: str, name: str) -> DataFrame:
    """Add the number of words in windows that occur twice or more, given the hashes of all windows of a text in order.

    Each step is a column of its own, so that it is computed once for each row.
    """
    hashes = F.col(windows)
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    df = df.withColumn("_placed", F.when(F.size(hashes) > F.size(F.array_distinct(hashes)), placed))
    after = F.slice("_placed", F.lit(2), F.size("_placed") - 1)
    # Neighbours in hash order with the same hash are repeats: both of their places count.
    pairs = F.zip_with("_placed", after, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    at = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    df = df.withColumn("_at", F.when(F.col("_placed").isNotNull(), at))
    # Each window adds its words up to the start of the next repeated one.
    following = F.concat(F.slice("_at", F.lit(2), F.size("_at") - 1), F.array(F.lit(2**31 - 1)))
    covered = F.zip_with("_at", following, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn(name, F.when(F.col("_at").isNotNull(), total).otherwise(F.lit(0).cast("long"))).drop("_placed", "_at")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of each text and `base_failed` to a table with a `text` column.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
    `n_repeat_words`. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    plain = reduce(lambda t, symbol: F.replace(t, F.lit(symbol), F.lit("")), SYMBOLS, text)
    hashed = (docs.withColumn("_words", words(text)).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
              .withColumn("_windows", window_hashes(F.col("_hashes"), WINDOW)).withColumn("_worded", worded))
    measured = with_repeated_words(hashed, "_windows", "n_repeat_words").withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(plain)).cast("long"),
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
    }).drop("_words", "_hashes", "_windows", "_worded")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)


def line_hashes(text: Column, host: Column) -> Column:
    """The lines of a text that have words: their hashes, number of words and places.

    `line`, `head` and `tail` are hashes of the host with the line, its first
    and its last words. A null host is a host of its own.
    """
    split = F.transform(F.transform(lines(text), line_key), lambda key, i: F.struct(
        F.xxhash64(host, F.lit(0), key).alias("line"), words(key).alias("words"), i.alias("at")))
    worded = F.filter(split, lambda x: F.size(x["words"]) > 0)
    last = lambda x: F.slice(x["words"], F.greatest(F.size(x["words"]) - END_WORDS + 1, F.lit(1)), END_WORDS)
    return F.transform(worded, lambda x: F.struct(
        x["line"].alias("line"), F.size(x["words"]).alias("n"), x["at"].alias("at"),
        F.xxhash64(host, F.lit(1), F.slice(x["words"], 1, END_WORDS)).alias("head"),
        F.xxhash64(host, F.lit(2), last(x)).alias("tail")))


def boilerplate(measured: DataFrame) -> DataFrame:
    """The hashes of boilerplate lines, from documents with a `row` number, `n_words` and the `lines` of `line_hashes`.

    Documents are told apart by the lowest hash (`kin`) of the lines that are
    their own: neither widespread nor edited copies of widespread lines. All
    documents without such a line count as copies of one text. Where own lines
    hold at least half of the words, a document is an independent witness: it
    counts whatever number of copies the host has.
    """
    hashes = F.array_distinct(F.flatten(F.transform("lines", lambda x: F.array(x["line"], x["head"], x["tail"]))))
    # Both small tables are stored first, so that a join with them can be split where one line is in very many documents.
    wide = store(measured.select(F.explode(hashes).alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where(
        F.col("n") > MAX_DOCUMENTS).select("hash"), "widespread")
    each = measured.select("row", F.explode("lines").alias("x")).select(
        "row", "x.line", "x.n", "x.at", F.explode(F.array("x.line", "x.head", "x.tail")).alias("hash"))
    known = each.join(wide, "hash").groupBy("row").agg(
        F.collect_set(F.struct("line", "n", "at")).alias("known"),
        F.collect_set(F.when(F.col("line") == F.col("hash"), F.col("line"))).alias("shared"))
    kin = F.array_min(F.array_except(F.transform("lines", lambda x: x["line"]), F.transform("known", lambda x: x["line"])))
    n_known = F.aggregate("known", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    told = measured.select("row", "n_words", "lines").join(known, "row").select(
        "shared", kin.alias("kin"), (2 * n_known <= F.col("n_words")).alias("witness"))
    by_kin = told.select("kin", "witness", F.explode("shared").alias("line")).groupBy("line", "kin").agg(
        F.count("*").alias("n"), F.max("witness").alias("witness"))
    found = by_kin.groupBy("line").agg(
        F.sum("n").alias("n"), F.count("*").alias("unrelated"), F.count_if("witness").alias("witnesses"))
    widespread = (F.col("witnesses") > MAX_DOCUMENTS) | (F.col("unrelated") >= MIN_UNRELATED * F.col("n"))
    return store(found.where(widespread).select("line"), "boilerplate")


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and decide which ones to keep.

    Lines are compared without surrounding white space and upper case. A line
    is removed in the documents of a host if it is boilerplate there. A
    document is rejected if it fails the rules for single texts, or if such
    removals leave it fewer than ten words. Returns a row for each input row:
    `doc_id`, the measures of `text_measures`, `n_left` (words after removal),
    `kept`, `removed` (the places of the removed lines, null if there are none),
    and `row_key`, a hash of id, host and text. A null host is a host of its
    own; repeated rows count as separate documents.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit(0), F.col("host"), F.lit(0), F.col("text"))
    slim = text_measures(docs.select("doc_id", F.col(host).alias("host"), "text"))
    measured = store(slim.withColumns({
        "lines": line_hashes(F.col("text"), F.col("host")), "row_key": key, "row": F.monotonically_increasing_id(),
    }).drop("text"), "quality")

    each = measured.select("row", F.explode("lines").alias("x")).select("row", "x.line", "x.n", "x.at")
    removed = each.join(boilerplate(measured), "line").groupBy("row").agg(
        F.sum("n").alias("n_removed"), F.collect_list("at").alias("removed"))
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    depleted = (left < MIN_WORDS) & F.col("n_removed").isNotNull()
    return (measured.join(removed, "row", "left")
            .withColumns({"n_left": left, "kept": ~F.col("base_failed") & ~depleted})
            .drop("row", "lines", "host", "n_removed"))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that `judge_documents` keeps, without the lines that are boilerplate on their host.

    Returns the columns of `docs`; `n_chars`, if there is such a column, is the
    length of the remaining text where lines were removed.
    """
    judged = judge_documents(docs, host).where(~F.col("kept") | F.col("removed").isNotNull())
    # Rows with one key are equal in id, host and text, so they are judged alike.
    changes = judged.select("row_key", "kept", "removed").dropDuplicates(["row_key"])
    key = F.xxhash64(F.col("_row.doc_id"), F.lit(0), F.col(f"_row.{host}"), F.lit(0), F.col("_row.text"))
    rows = docs.select(F.struct(*docs.columns).alias("_row")).withColumn("row_key", key)
    good = rows.join(changes, "row_key", "left").where(F.coalesce("kept", F.lit(True)))
    stay = F.filter(lines(F.col("_row.text")), lambda line, i: ~F.array_contains("removed", i))
    good = good.withColumn("_text", F.when(F.col("removed").isNotNull(), F.array_join(stay, "\n")))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text")}
    return good.select(*(
        (F.coalesce(changed[c.name].cast(c.dataType), F.col("_row")[c.name]) if c.name in changed else F.col("_row")[c.name])
        .alias(c.name) for c in docs.schema))
