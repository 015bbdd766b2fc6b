"""Strict JSON parsing.

Spark's JSON parser is permissive: it ignores trailing content, returns partial results for malformed input and coerces
numbers to strings. Loads from a schemaless store must detect these cases. Fields are therefore declared as ``variant``,
which preserves their JSON type, and read with the typed accessors below, which return null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    regexp_substr,
    rlike,
    schema_of_variant,
    timestamp_add,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

# Without this setting, a duplicate key in an object fails the whole document, not just the field that contains it.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_OR_NULL_PATTERN = (
    r'(?:"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|null)'
    + _WHITESPACE_PATTERN
)
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_OR_NULL_PATTERN}(?:,{_WHITESPACE_PATTERN}{_STRING_OR_NULL_PATTERN})*+)?\]{_WHITESPACE_PATTERN}\z"

_LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse a string as exactly one complete JSON value of the given type, or return null.

    The input is wrapped in an envelope between two sentinel keys derived from its hash. The parsed map has exactly
    those keys only if the parser consumed the entire input and nothing beyond it.
    """
    sentinel_keys = [concat(lit(prefix), xxhash64(text)) for prefix in ("begin", "end")]
    envelope = concat(
        lit('{"sealed":{"'),
        sentinel_keys[0],
        lit('":'),
        text,
        lit(',"'),
        sentinel_keys[1],
        lit('":null}}'),
    )
    parsed = from_json(
        envelope,
        f"sealed map<string, {data_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        array(parsed),
        lambda record: isnull(record.damage)
        & (map_keys(record.sealed) == array(sentinel_keys)),
    )
    return map_values(get(valid, 0).sealed)[0]


def parse_json_string_array(text: Column | str) -> Column:
    """Parse a string as exactly one JSON array of strings and nulls, or return null."""
    return when(
        rlike(text, lit(_STRING_ARRAY_PATTERN)), from_json(text, "array<string>")
    )


def _cast_variant_if_type(
    value: Column | str, type_pattern: str, data_type: str
) -> Column:
    return when(
        schema_of_variant(value).rlike(f"^(?:{type_pattern})"),
        try_variant_get(value, "$", data_type),
    )


def json_text(value: Column | str) -> Column:
    """Extract a JSON string."""
    return _cast_variant_if_type(value, "STRING", "string")


def json_int(value: Column | str) -> Column:
    """Extract a JSON integer that fits in 32 bits. Decimals such as 2020.0 return null."""
    return _cast_variant_if_type(value, "BIGINT", "int")


def json_number(value: Column | str) -> Column:
    """Extract any JSON number as a double."""
    return _cast_variant_if_type(value, "BIGINT|DECIMAL|DOUBLE", "double")


def json_boolean(value: Column | str) -> Column:
    """Extract a JSON boolean."""
    return _cast_variant_if_type(value, "BOOLEAN", "boolean")


def variant_to_string_array(value: Column | str) -> Column:
    """Cast a JSON array to an array of strings, preserving null elements."""
    return _cast_variant_if_type(value, "ARRAY", "array<string>")


def json_strings(value: Column | str) -> Column:
    """Extract a JSON array that contains only strings and nulls."""
    return _cast_variant_if_type(value, "ARRAY<(?:STRING|VOID)>", "array<string>")


def get_variant_field(value: Column | str, name: str) -> Column:
    """Extract a field of a JSON object as a variant."""
    return try_variant_get(value, f"$['{name}']", "variant")


def parse_iso_timestamp_utc(text: Column | str) -> Column:
    """Parse ISO 8601 to a UTC ``timestamp_ntz``, regardless of the session time zone. A missing offset means UTC."""
    with_offset = regexp_replace(text, rf"\A({_LOCAL_TIME_PATTERN})\z", "$1Z")
    instant = regexp_substr(
        with_offset, lit(rf"\A{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z")
    ).try_cast("timestamp_ltz")
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
