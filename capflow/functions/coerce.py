"""Lenient typing of JSON values: NULL instead of an error.

The rules follow the documents' producers: numbers, numeric text and booleans
become doubles; integers truncate toward zero but integer text must be all
digits; only a small word list counts as boolean text, and numbers never do;
dates take the first ten characters of text; timestamps accept ISO-8601 text
and extended-JSON ``{"$date": ...}`` values. Every rule works on a variant
value, because the outcome depends on the JSON type, not just the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capflow.functions.jsontext import try_cast, field, json_kind

# White space trimmed from text before typing it (Unicode spaces included).
_WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_SPECIAL_TEXT = r"^(?i)([+-]?)(nan|inf|infinity)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Text accepted as true and as false, after trimming and lower-casing.
TRUE_WORDS = ["true", "1", "yes", "y"]
FALSE_WORDS = ["false", "0", "no", "n"]
# ISO-8601 date-time: date, T or space, hh:mm, optional seconds and fraction,
# optional Z or +hh:mm / -hh:mm zone (none means UTC).
_ISO_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
                r"(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_ws(text: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, F.lit(f"^{_WS}+|{_WS}+$"), F.lit(""))


def _kind(value: Column, kind: Column | None) -> Column:
    return json_kind(value) if kind is None else kind


def _string(value: Column, kind: Column | None = None) -> Column:
    return F.when(_kind(value, kind) == "string", F.try_variant_get(value, "$", "string"))


def text_to_double(text: Column) -> Column:
    """Decimal text (sign, fraction, exponent) or nan/inf/infinity in any case; else NULL."""
    t = trim_ws(text)
    special = F.regexp_extract(t, _SPECIAL_TEXT, 2)
    sign = F.regexp_extract(t, _SPECIAL_TEXT, 1)
    return (F.when(t.rlike(_DECIMAL_TEXT), try_cast(t, "double"))
            .when(F.lower(special) == "nan", F.lit(float("nan")))
            .when(special != "", F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))


def as_double(value: Column, kind: Column | None = None) -> Column:
    kind = _kind(value, kind)
    return (F.when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "double"))
            .when(kind == "string", text_to_double(F.try_variant_get(value, "$", "string"))))


def as_int(value: Column, kind: Column | None = None) -> Column:
    """Numbers truncated toward zero, booleans as 1/0, digit text; else NULL (bigint)."""
    kind = _kind(value, kind)
    text = trim_ws(F.try_variant_get(value, "$", "string"))
    return (F.when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "bigint"))
            .when((kind == "string") & text.rlike(_INTEGER_TEXT), try_cast(text, "bigint")))


def as_boolean(value: Column, kind: Column | None = None) -> Column:
    kind = _kind(value, kind)
    word = F.lower(trim_ws(F.try_variant_get(value, "$", "string")))
    return (F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
            .when((kind == "string") & word.isin(*TRUE_WORDS), F.lit(True))
            .when((kind == "string") & word.isin(*FALSE_WORDS), F.lit(False)))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text as a timestamp; no zone means UTC; invalid dates give NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_INSTANT, i)

    matched = text.rlike(_ISO_INSTANT)
    seconds = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    fraction = F.rpad(F.substring(part(5), 1, 6), 6, "0")
    zone = F.when(part(6).isin("", "Z"), F.lit("+00:00")).otherwise(part(6))
    normal = F.concat(part(1), F.lit("T"), part(2), F.lit(":"), part(3), F.lit(":"), seconds,
                      F.lit("."), fraction, zone)
    return F.when(matched, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


# Epoch milliseconds of the years 1 to 9999.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def extended_date(value: Column, kind: Column | None = None) -> Column:
    """The instant of an extended-JSON ``{"$date": ...}`` value, else NULL.

    ``$date`` may hold ISO text, epoch milliseconds, or ``{"$numberLong": "..."}``.
    """
    inner = field(value, "$['$date']")
    inner_kind = json_kind(inner)
    millis = (F.when(inner_kind == "number", F.try_variant_get(inner, "$", "bigint"))
              .when(inner_kind == "object",
                    try_cast(F.try_variant_get(inner, "$['$numberLong']", "string"), "bigint")))
    return (F.when(_kind(value, kind) != "object", F.lit(None).cast("timestamp"))
            .when(inner_kind == "string", parse_iso_instant(F.try_variant_get(inner, "$", "string")))
            .when(millis.between(*MILLIS_RANGE), F.timestamp_millis(millis)))


def as_date(value: Column, kind: Column | None = None) -> Column:
    """First 10 characters of text as yyyy-MM-dd, or the UTC date of a ``$date`` value."""
    head = F.substring(_string(value, kind), 1, 10)
    return (F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))
            .otherwise(F.to_date(extended_date(value, kind))))


def as_timestamp(value: Column, kind: Column | None = None) -> Column:
    """``$date`` values and ISO-8601 text as an instant; else NULL."""
    return F.coalesce(parse_iso_instant(_string(value, kind)), extended_date(value, kind))


def as_decimal(value: Column, kind: Column | None = None, precision: int = 12, scale: int = 4) -> Column:
    """Numbers or decimal text as an exact decimal, rounded half away from zero; else NULL."""
    kind = _kind(value, kind)
    text = trim_ws(F.try_variant_get(value, "$", "string"))
    target = f"decimal({precision},{scale})"
    return (F.when(kind == "number", try_cast(F.try_variant_get(value, "$", "decimal(38,18)"), target))
            .when((kind == "string") & text.rlike(_DECIMAL_TEXT), try_cast(text, target)))


# Coercion by kind name, for reports over many fields at once.
COERCERS = {
    "double": as_double,
    "int": as_int,
    "boolean": as_boolean,
    "date": as_date,
    "timestamp": as_timestamp,
    "decimal": as_decimal,
}
