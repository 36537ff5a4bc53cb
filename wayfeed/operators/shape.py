"""Projections that normalize feed records to a fixed schema despite schema drift."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from wayfeed.functions import alias_columns, quoted


def with_computed_columns(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays are not exploded.

    JSON keys are case-sensitive (``id`` vs. ``ID``) but Spark columns are not, so colliding names get
    underscores appended.
    """
    while any(isinstance(field.dataType, StructType) for field in df.schema):
        projections, names = [], []
        for index, field in enumerate(df.schema):
            is_struct = isinstance(field.dataType, StructType)
            projections.append(f"_{index}.*" if is_struct else f"_{index}")
            names += (
                [field.name + sep + child_name for child_name in field.dataType.names]
                if is_struct
                else [field.name]
            )
        df = (
            df.toDF(*(f"_{index}" for index in range(len(projections))))
            .select(*projections)
            .toDF(*names)
        )

    unique_names: dict[str, str] = {}
    for name in df.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return df.toDF(*unique_names.values())


def conform_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast to ``schema``, filling missing columns with null and dropping extra ones.

    Nested values are serialized as JSON when the target type is string.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = {field.name: field.dataType for field in df.schema}

    def source_sql(field: StructField) -> str:
        if field.name not in source_types:
            return "NULL"
        is_nested = isinstance(
            source_types[field.name], (ArrayType, MapType, StructType)
        )
        return (
            f"to_json({quoted(field.name)})"
            if is_nested and field.dataType == StringType()
            else quoted(field.name)
        )

    return df.selectExpr(
        *(
            f"CAST({source_sql(field)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in target_schema
        )
    )


def select_existing(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select the requested columns that exist in ``df``, preserving its column order."""
    return df.selectExpr(*(quoted(name) for name in df.columns if name in columns))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add default values for columns missing from ``df``. As with a SQL default, explicit nulls are preserved."""
    return df.select(
        "*",
        *alias_columns(
            **{
                name: value
                for name, value in defaults.items()
                if name not in df.columns
            }
        ),
    )


def empty_to_null(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace empty strings with null, matching CSV bulk load behaviour."""
    return df.withColumns(
        {name: expr(f"nullif({quoted(name)}, '')") for name in columns}
    )


def with_prefix(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Prefix all column names except those in ``keep``, to disambiguate the two sides of a join."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))
