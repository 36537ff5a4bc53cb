"""Strict JSON parsing built on ``from_json`` and the variant type."""

from __future__ import annotations

import secrets

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

_NUMBER_MARKER = secrets.token_hex(8)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"

# Variant types accepted for each column type, as LIKE patterns.
_VARIANT_TYPES = {
    StringType: "'STRING'",
    BooleanType: "'BOOLEAN'",
    LongType: "'BIGINT'",
    DoubleType: "'BIGINT', 'DECIMAL%', 'DOUBLE'",
    StructType: "'OBJECT%'",
}


def parse_strict_json_sql(text: str, data_type: str) -> str:
    """Return SQL that parses ``text`` as ``data_type``, giving null unless it is exactly one well-formed JSON value.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text in an envelope forces the
    parser to consume all of it to reach a sentinel key. The key is random so that the input cannot spoof it.
    """
    envelope = (
        f"""concat('{{"items":{{"value":', {text}, ',"{_NUMBER_MARKER}":null}}}}')"""
    )
    parsed = f"from_json({envelope}, 'items MAP<STRING, {data_type}>, damage STRING', {_STRICT_JSON_OPTIONS})"
    is_valid = f"found.damage IS NULL AND map_keys(found.items) = array('value', '{_NUMBER_MARKER}')"
    return f"transform(array({parsed}), found -> IF({is_valid}, found.items['value'], NULL))[0]"


def quote_numbers_sql(json: str) -> str:
    """Return SQL that rewrites each JSON number as a marker-prefixed string to preserve its formatting.

    Parsing would otherwise normalise 1.50 to 1.5. Malformed input stays malformed.
    """
    return rf"""regexp_replace({json}, r'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?!\s*+:)', '$1"{_NUMBER_MARKER}$2"')"""


def restore_numbers_sql(text: str) -> str:
    """Return SQL that restores the original number literals in a value parsed from ``quote_numbers_sql`` output."""
    return f"""IF(contains({text}, '{_NUMBER_MARKER}'), regexp_replace({text}, '^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"', '$1'), {text})"""


def first_json_char_sql(text: str) -> str:
    """Return SQL for the first non-whitespace character of JSON text."""
    return rf"left(trim(LEADING ' \t\r\n' FROM {text}), 1)"


def variant_to_text_sql(value: str) -> str:
    """Return SQL that casts a variant to text: strings are unchanged, objects become null and the rest become JSON."""
    return (
        f"IF(schema_of_variant({value}) LIKE 'OBJECT%', NULL, CAST({value} AS STRING))"
    )


def add_comma_spaces_sql(json: str) -> str:
    """Return SQL that adds a space after each comma in compact JSON, except inside strings."""
    return (
        rf"""regexp_replace({json}, r'\G((?:{_STRING_PATTERN}|[^",]++)*+),', '$1, ')"""
    )


def variant_to_type_sql(value: str, data_type: DataType) -> str:
    """Return SQL that converts a variant to ``data_type`` without coercion. Mismatched JSON types become null."""
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({value} AS ARRAY<VARIANT>), item -> {variant_to_type_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{field.name}', "
            + variant_to_type_sql(
                f"variant_get({value}, '$.{field.name}')", field.dataType
            )
            for field in data_type
        )
        converted = f"named_struct({', '.join(field_exprs)})"
    else:
        converted = f"try_cast({value} AS {data_type.simpleString()})"
    return f"IF(schema_of_variant({value}) LIKE ANY ({_VARIANT_TYPES[type(data_type)]}), {converted}, NULL)"


def json_type_sql(value: str) -> str:
    """Return SQL for the JSON type of a variant: object, array, string, boolean, null or number."""
    return (
        f"CASE substring_index(schema_of_variant({value}), '<', 1) WHEN 'OBJECT' THEN 'object' "
        "WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
        "WHEN 'VOID' THEN 'null' ELSE 'number' END"
    )
