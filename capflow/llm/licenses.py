"""License scan: ordered signature rules over the words of a text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.license_rules import gates, rules
from capflow.llm.text import lower_ascii

#: Everything but letters, digits and other scripts separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that mark a license family wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Confidence of a family phrase that no rule names more exactly.
PHRASE_CONFIDENCE = 0.5


def normalised(text: Column) -> Column:
    """The words of a text in lower case, with one space before and after each."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), GAP, " ")), F.lit(" "))


def places(text: Column, pattern: Column) -> Column:
    """Start and end of each match of a pattern, from the lengths of the matches and of what lies between them."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    sizes = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    return F.aggregate(
        sizes, F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("all")),
        lambda s, x: F.struct(
            (s["end"] + x["gap"] + x["match"]).alias("end"),
            F.concat(s["all"], F.array(F.struct((s["end"] + x["gap"]).alias("start"),
                                                (s["end"] + x["gap"] + x["match"]).alias("end")))).alias("all")))["all"]


def whole_words(pattern: str) -> str:
    """A pattern that starts and ends where words of a normalised text do."""
    return f"(?<= )(?:{pattern})(?= )"


def detections(text: Column) -> Column:
    """Every place where a rule matches a normalised text.

    Only rules of which the text holds the keyword are tried. Places come in
    the order of their starts, longer ones first, then surer ones.
    """
    literal = lambda r: F.struct(
        F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
        F.lit(whole_words(r.pattern)).alias("pattern"), F.lit(r.confidence).alias("confidence"))
    table = F.array(*(F.struct(F.lit(gate).alias("gate"), F.array(*map(literal, behind)).alias("rules"))
                      for gate, behind in gates(rules()).items()))
    opened = F.filter(table, lambda g: F.contains(text, g["gate"]))
    tried = F.flatten(F.transform(opened, lambda g: F.filter(g["rules"], lambda r: F.contains(text, r["keyword"]))))
    found = F.transform(tried, lambda r: F.transform(places(text, r["pattern"]), lambda at: F.struct(
        at["start"].alias("start"), (-at["end"]).alias("before_end"), r["priority"].alias("priority"),
        r["label"].alias("label"), r["confidence"].alias("confidence"))))
    return F.array_sort(F.flatten(found))


def standing(found: Column) -> Column:
    """The detections that no other one suppresses, from all in the order of `detections`.

    A detection falls to one that contains it and is longer, or is as long and
    has a higher priority (a lower number, then the first label). In this
    order, that is one that ends no later than an earlier one.
    """
    kept = F.array().cast("array<struct<label:string,confidence:double>>")
    return F.aggregate(found, F.struct(F.lit(0).alias("end"), kept.alias("kept")), lambda s, d: F.when(
        -d["before_end"] > s["end"], F.struct((-d["before_end"]).alias("end"), F.concat(
            s["kept"], F.array(F.struct(d["label"].alias("label"), d["confidence"].alias("confidence")))).alias("kept")),
    ).otherwise(s))["kept"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases and the licenses that each text names.

    Returns `doc_id`, `n_words`, `n_base` (places of the family phrases),
    `first_word` and `last_word` (where the first and the last of them start,
    counted from 0), `base_labels` (their families), `labels` (with the
    licenses of the rules) and `score` (confidence of the surest detection, 0
    without any). Null and empty texts have no words and no labels; repeated
    rows give repeated results.
    """
    phrase = whole_words("|".join(PHRASES))
    n_words = lambda c: F.length(c) - F.length(F.translate(c, " ", ""))
    text = F.col("words")
    some_phrase = reduce(Column.__or__, (F.contains(text, F.lit(p)) for p in PHRASES))
    scanned = (docs.select("doc_id", normalised(F.col("text")).alias("words"))
               .withColumn("phrases", F.when(some_phrase, F.regexp_extract_all("words", F.lit(phrase), F.lit(0)))
                           .otherwise(F.array().cast("array<string>")))
               .withColumn("found", detections(text)))
    gaps = F.split("words", phrase, -1)
    some = F.size("phrases") > 0
    families = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.transform(F.array_distinct("phrases"), lambda p: F.element_at(families, p))
    standing_now = standing(F.col("found"))
    count = F.when(F.col("words") == "  ", 0).otherwise(n_words(text) - 1).cast("long")
    # Before a phrase lies a space more than words.
    first = F.when(some, n_words(F.element_at(gaps, 1)) - 1)
    last = F.when(some, count - n_words(F.element_at(gaps, -1)) - n_words(F.element_at("phrases", -1)))
    named = F.concat(base, F.transform("standing", lambda d: d["label"]))
    best = F.array_max(F.transform("standing", lambda d: d["confidence"]))
    return scanned.withColumn("standing", standing_now).select(
        "doc_id", count.alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        first.cast("long").alias("first_word"), last.cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("labels"),
        F.coalesce(F.greatest(best, F.when(some, F.lit(PHRASE_CONFIDENCE))), F.lit(0.0)).alias("score"))
