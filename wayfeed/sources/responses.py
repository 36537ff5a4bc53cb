"""Parse raw API responses into one row per record.

A response is valid if its status is 200 and its entire body is a JSON array of objects or a single object.
Fields are read as strings or variants, so a value of an unexpected type does not affect other values.
Parsed responses omit the body; ``keep`` lists additional columns or SQL expressions to retain.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.functions.json_values import (
    first_json_char_sql,
    quote_numbers_sql,
    add_comma_spaces_sql,
    variant_to_text_sql,
    variant_to_type_sql,
    parse_strict_json_sql,
    restore_numbers_sql,
)
from wayfeed.operators.shape import with_computed_columns
from wayfeed.schemas import ARRIVAL_KEYS, DISRUPTION_KEYS

# Without this setting, a duplicate key anywhere in a variant makes the entire body fail to parse.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def record_type(variant_keys: Iterable[str], string_keys: Iterable[str] = ()) -> str:
    """Return the DDL struct type for reading only the given JSON keys. Key matching is exact and case-sensitive."""
    fields = [
        *(f"`{key}`: VARIANT" for key in variant_keys),
        *(f"`{key}`: STRING" for key in string_keys),
    ]
    return f"STRUCT<{', '.join(fields)}>"


def parse_payloads(
    responses: DataFrame, record_ddl: str, body_sql: str = "body"
) -> DataFrame:
    """Add ``records`` (an array of ``record_ddl``) for valid responses and a ``problem`` code for invalid ones."""
    responses.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    all_parsed = "forall(parsed, record -> record IS NOT NULL)"
    problem_sql = (
        "CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status != 200 THEN 'error_status' "
        f"WHEN body IS NULL THEN 'no_body' WHEN {all_parsed} IS NOT TRUE THEN 'malformed_body' END"
    )
    return with_computed_columns(
        responses,
        parsed=f"IF(http_status = 200, {_records_sql(record_ddl, body_sql)}, NULL)",
    ).select(
        *responses.columns,
        *alias_columns(records=f"IF({all_parsed}, parsed, NULL)", problem=problem_sql),
    )


def parse_road_responses(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse responses into ``records`` with the nine disruption fields. Array points are formatted as ``[a, b]``."""
    string_keys = [key for key in DISRUPTION_KEYS if key != "point"]
    payloads_df = parse_payloads(
        responses, record_type(["point"], string_keys), quote_numbers_sql("body")
    )
    array_text_sql = add_comma_spaces_sql("to_json(record.point)")
    point_sql = f"IF(schema_of_variant(record.point) LIKE 'ARRAY%', {array_text_sql}, {variant_to_text_sql('record.point')})"
    restored_record_sql = struct_sql(
        f"{restore_numbers_sql(f'record.{key}')} AS {key}" for key in DISRUPTION_KEYS
    )
    parsed_df = _project_record_fields(
        payloads_df, DISRUPTION_KEYS, {"point": point_sql}, keep
    )
    return parsed_df.withColumn(
        "records", expr(f"transform(records, record -> {restored_record_sql})")
    )


def parse_arrival_responses(
    responses: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse responses into ``records`` with the seven prediction fields. A non-integer ``timeToStation`` becomes null."""
    string_keys = [key for key in ARRIVAL_KEYS if key != "timeToStation"]
    payloads_df = parse_payloads(responses, record_type(["timeToStation"], string_keys))
    return _project_record_fields(
        payloads_df,
        ARRIVAL_KEYS,
        {"timeToStation": variant_to_type_sql("record.timeToStation", LongType())},
        keep,
    )


def explode_variant_records(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, with the full record in the variant column ``record``."""
    all_objects = "forall(records, record -> try_cast(record AS STRUCT<>) IS NOT NULL)"
    return parse_payloads(responses, "VARIANT").selectExpr(
        "response_id",
        "snapshot_ts",
        f"explode(IF({all_objects}, records, NULL)) AS record",
    )


def explode_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, with ``response_id`` and ``snapshot_ts``."""
    return parsed_df.selectExpr("response_id", "snapshot_ts", "inline(records)")


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their HTTP status and ``problem`` code."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "response_id", "snapshot_ts", "http_status", "problem"
    )


def _records_sql(record_ddl: str, body_sql: str = "body") -> str:
    object_sql = parse_strict_json_sql(body_sql, record_ddl)
    array_sql = parse_strict_json_sql(body_sql, f"ARRAY<{record_ddl}>")
    return f"IF({first_json_char_sql('body')} = '{{', array({object_sql}), {array_sql})"


def _project_record_fields(
    payloads_df: DataFrame,
    keys: Sequence[str],
    computed_fields: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Project records to ``keys``. Keys not in ``computed_fields`` are strings, with JSON objects set to null.

    When read as a string, an object is indistinguishable from a string that starts with a brace. Only the
    rare responses that contain either are re-parsed as variants to determine the actual type.
    """
    string_keys = [key for key in keys if key not in computed_fields]
    starts_with_brace = " OR ".join(
        f"startswith(record.{key}, '{{')" for key in string_keys
    )
    variants_sql = f"IF(exists(records, record -> {starts_with_brace}), {_records_sql(record_type(string_keys))}, NULL)"
    string_template = (
        "IF(schema_of_variant(variants[place].{0}) LIKE 'OBJECT%', NULL, record.{0})"
    )
    record_sql = struct_sql(
        f"{computed_fields.get(key, string_template.format(key))} AS {key}"
        for key in keys
    )
    return with_computed_columns(payloads_df, variants=variants_sql).select(
        "response_id",
        "snapshot_ts",
        "http_status",
        "problem",
        *map(expr, keep),
        *alias_columns(records=f"transform(records, (record, place) -> {record_sql})"),
    )
