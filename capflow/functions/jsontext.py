"""JSON text and variant helpers, all as built-in Spark expressions.

Manifests and documents are free-form JSON written by several tools. Python's
``json`` module, which produced and consumed them, accepts ``NaN`` and
``Infinity`` literals, keeps the last of duplicate keys and rejects a leading
byte-order mark or trailing text. Spark's variant parser keeps the last
duplicate key (``spark.sql.variant.allowDuplicateKeys``) and rejects the
mark, but it refuses non-finite literals, turns overflowing literals into an
infinite double and ignores trailing text. The helpers below close those gaps
in the JVM, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of JSON text: a string (or an unclosed one up to the end), a
# literal that may be non-finite, a run of other characters, or one character
# of a broken text. No part backtracks, so long texts need no deep stack.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+(?:"|$)|-?Infinity|NaN|-?[0-9][0-9.eE+\-]*+|[^"NI0-9\-]++|.'
# Texts without a match need no cleaning: only a large exponent or a very long number can overflow.
_SUSPICIOUS = r"NaN|Infinity|[0-9.][eE]\+?[0-9]{2}|[0-9]{300}"


def sanitize_json(text: Column) -> Column:
    """Replace NaN, ±Infinity and number literals beyond the double range outside strings by ``null``."""
    def finite(token: Column) -> Column:
        number = token.rlike("^-?[0-9]") & (F.abs(token.try_cast("double")) == F.lit(float("inf")))
        return F.when(token.isin("NaN", "Infinity", "-Infinity") | F.coalesce(number, F.lit(False)), F.lit("null")).otherwise(token)

    clean = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), finite), "")
    return F.when(text.rlike(_SUSPICIOUS), clean).otherwise(text)


def with_plain_numbers(text: Column) -> Column:
    """JSON text in which equal numbers are written alike: in their shortest form, with an exponent only below 1e-6 and from 1e21 on."""
    def plain(token: Column) -> Column:
        value = token.try_cast("double")
        size = F.abs(value)
        exact = F.when(size >= 1, token.try_cast("decimal(38,16)").cast("string")).otherwise(token.try_cast("decimal(38,37)").cast("string"))
        short = F.regexp_replace(F.replace(F.replace(token, F.lit(".0E"), F.lit("E")), F.lit("E-"), F.lit("e-")), "E", "e+")
        written = F.when(~token.contains("E"), token).when((size >= 1e-6) & (size < 1e21), exact).otherwise(short)
        closed = F.regexp_replace(F.regexp_replace(written, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return F.when(token.rlike("^-?[0-9]"), F.when(value == 0, F.lit("0")).otherwise(closed)).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), plain), "")


def with_parsed_json(df: DataFrame, clean: Column, value_col: str, ok_col: str) -> DataFrame:
    """Parse sanitized text holding exactly one JSON value, once per row.

    Adds ``value_col`` (the value as a variant, NULL when the text is not
    one JSON value) and ``ok_col``. The text is parsed inside ``[text,"mark"]``
    with a random mark, so that trailing text after the value breaks the parse
    instead of being ignored. The parse runs inside a generator, which the optimizer does not
    inline into later filters and projections, so each row is parsed once
    however often its value is used.
    """
    mark = uuid.uuid4().hex
    w = F.try_parse_json(F.concat(F.lit("["), clean, F.lit(f',"{mark}"]')))
    parsed = df.select("*", F.inline(F.array(F.struct(w.alias("_wrapped")))))
    wrapped = F.col("_wrapped")
    ok = (wrapped.isNotNull()
          & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(mark))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return (parsed.withColumn(ok_col, F.coalesce(ok, F.lit(False)))
            .withColumn(value_col, F.when(F.col(ok_col), F.try_variant_get(wrapped, "$[0]", "variant")))
            .drop("_wrapped"))


def try_cast(value: Column, to: str) -> Column:
    """Cast that gives NULL instead of an error."""
    return value.try_cast(to)


def field(value: Column | str, path: str) -> Column:
    """The value at a JSON path as a variant; NULL when absent."""
    return F.try_variant_get(value, path, "variant")


def with_kinds(df, names: list[str]):
    """Add ``k_<name>``, the JSON kind of variant column ``<name>``, computed once per value."""
    return df.withColumns({f"k_{n}": json_kind(F.col(n)) for n in names})


def json_kind(value: Column) -> Column:
    """JSON type of a variant: null, boolean, number, string, array or object.

    SQL NULL (an absent key) gives SQL NULL.
    """
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", "null")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "STRING", "string")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .otherwise("number"))


def as_text(value: Column, kind: Column | None = None) -> Column:
    """Strings unchanged, other non-null JSON values as compact JSON, null or absent as NULL."""
    kind = json_kind(value) if kind is None else kind
    return (F.when(kind == "string", F.try_variant_get(value, "$", "string"))
            .when(kind.isNotNull() & (kind != "null"), F.to_json(value)))


def as_object_map(value: Column, kind: Column | None = None) -> Column:
    """The members of a JSON object as ``map<string,variant>``; NULL for non-objects."""
    kind = json_kind(value) if kind is None else kind
    return F.when(kind == "object", F.try_variant_get(value, "$", "map<string,variant>"))


def truthy(value: Column, kind: Column | None = None) -> Column:
    """Python truthiness of a JSON value; absent and null are false."""
    kind = json_kind(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
            .when(kind == "number", F.try_variant_get(value, "$", "double") != F.lit(0.0))
            .when(kind == "string", F.length(text) > 0)
            .when(kind == "array", F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
            .when(kind == "object", F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0)
            .otherwise(F.lit(False)))
