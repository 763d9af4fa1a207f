"""Strict JSON parsing built on Spark's variant type, which, unlike ``from_json``, never coerces a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    str_to_map,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from txrisk.functions.reuse import with_pushdown_barrier

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Maps the three-letter prefix of each Spark scalar type to its JSON type name.
SCALAR_TYPES = "STR:string,DEC:number,BIG:number,DOU:number,BOO:boolean,VOI:null"

# Match all text up to and including the next unpaired surrogate escape.
SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
SURROGATE_PAIR = r"u[dD][89abAB]..\\u[dD][c-fC-F].."
UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\{SURROGATE_PAIR}|\\(?!{SURROGATE}).)*+)\\{SURROGATE}"
)


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into a variant column; null unless it is exactly one JSON value. The last duplicate key is kept.

    The parser stops after the first value and ignores trailing text. To detect this, the text is parsed as the first
    element of an array that ends with the text's SHA-256 digest. The text cannot feasibly contain its own digest, so
    the digest is the second element only if the text is a single complete value.
    """
    df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    digest = col("_digest")
    parsed_array = col("_sealed")
    wrapped = concat(
        lit("["), _replace_lone_surrogates(text), lit(',"'), digest, lit('"]')
    )
    df = with_pushdown_barrier(
        df.withColumn("_digest", sha2(text, 256)), "_sealed", try_parse_json(wrapped)
    )
    is_single_value = get_json_field(parsed_array, 1, kind="string") == digest
    return df.withColumn(
        name, when(is_single_value, get_json_field(parsed_array, 0))
    ).drop("_digest", "_sealed")


def get_json_field(value: Column, *path: str | int, kind: str = "variant") -> Column:
    """Extract the field at ``path`` (keys and array indices) as ``kind``; null if it is missing or cannot be cast.

    When extracted as a variant, JSON ``null`` is distinct from SQL null.
    """

    def format_segment(segment: str | int) -> str:
        quote = "" if isinstance(segment, int) else "'" if '"' in segment else '"'
        return f"[{quote}{segment}{quote}]"

    return try_variant_get(value, "$" + "".join(map(format_segment, path)), kind)


def entries(value: Column) -> Column:
    """Convert a JSON object to a map of keys to variant values; null for any other type."""
    return get_json_field(value, kind="map<string,variant>")


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value.

    ``schema_of_variant`` is only evaluated on scalars because it overflows the stack on deeply nested values.
    """
    scalar_type = try_element_at(
        str_to_map(lit(SCALAR_TYPES)), substring(schema_of_variant(value), 1, 3)
    )
    return (
        when(entries(value).isNotNull(), "object")
        .when(get_json_field(value, kind="array<variant>").isNotNull(), "array")
        .otherwise(scalar_type)
    )


def number(value: Column) -> Column:
    """Cast a JSON number to the nearest double; null for any other type, including numeric strings."""
    return when(json_type(value) == "number", value.try_cast("double"))


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogates with U+FFFD. Spark would otherwise store such keys identically and fail on read."""
    has_escape = text.contains("\\")
    return when(
        has_escape, regexp_replace(text, UP_TO_LONE_SURROGATE, r"$1\\ufffd")
    ).otherwise(text)
