"""Typed accessors for parsed JSON (``variant``) values. A type mismatch returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# Matches valid JSON from the previous match through the next unquoted number that is not a plain integer.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_UP_TO_NEXT_FRACTION = rf'\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)([0-9.eE+-]++)'
# U+FFFF is a Unicode noncharacter, so it can serve as a sentinel for numbers encoded as strings.
_NUMBER_TAG = "\uffff"


def parse_json_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string."""
    text = value.cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_TAG), text
    )


def parse_json_integer(value: Column) -> Column:
    """Parse a JSON integer or digit-only string as ``bigint``, returning null on overflow."""
    json_type = schema_of_variant(value)
    return when(json_type == "BIGINT", value.try_cast("bigint")).when(
        json_type == "STRING", parse_digits(value.cast("string"))
    )


def parse_digits(text: Column) -> Column:
    """Parse a digit-only string as ``bigint``, returning null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def is_json_object(value: Column | str, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<>").isNotNull()


def get_json_array(value: Column | str, path: str = "$") -> Column:
    """Return the array at ``path``. A bare object is wrapped, since XML gateways unwrap single-element arrays."""
    return coalesce(
        try_variant_get(value, path, "array<variant>"),
        when(
            is_json_object(value, path), array(try_variant_get(value, path, "variant"))
        ),
    )


def preserve_number_literals(raw_json: Column, parsed_json: Column) -> Column:
    """Return a parsed document whose numbers keep their original formatting when read with `json_text`.

    Parsing normalizes ``12.50`` to 12.5 and ``1e3`` to 1000.0. Valid JSON that may contain such
    numbers is reparsed with those numbers wrapped in tagged strings.
    """
    tagged_json = regexp_replace(raw_json, _UP_TO_NEXT_FRACTION, f'$1"{_NUMBER_TAG}$2"')
    needs_reparse = raw_json.rlike(r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])")
    return when(needs_reparse, try_parse_json(tagged_json)).otherwise(parsed_json)


def json_text(value: Column) -> Column:
    """Convert a value to text. Strings are unescaped, arrays and objects become compact JSON, null stays null."""
    return regexp_replace(
        value.cast("string"), rf'\A{_NUMBER_TAG}|"{_NUMBER_TAG}([0-9.eE+-]+)"', "$1"
    )


def json_string_or_number(value: Column) -> Column:
    """Return `json_text` for strings and numbers, and null for booleans, arrays and objects."""
    return when(
        schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"),
        json_text(value),
    )
