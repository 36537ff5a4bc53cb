"""Database-style primary key and length constraint checks for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import lookup_join, materialize


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table. The table is left unchanged."""


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null (``missing``) and duplicate (``repeated``) keys with their ``row_count``."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(row_count="count(*)"))
        .filter(f"{has_null_key} OR row_count > 1")
        .select(
            *keys,
            *alias_columns(violation=f"IF({has_null_key}, 'missing', 'repeated')"),
            "row_count",
        )
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ConstraintError`` unless ``keys`` are non-null and unique."""
    if violations := find_key_violations(df, keys).take(3):
        raise ConstraintError(
            f"({', '.join(keys)}) is not a key: {[row.asDict() for row in violations]}"
        )


def length_violations(
    df: DataFrame, limits: Mapping[str, int], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row, with ``passthrough_cols``, per value that exceeds its length limit, ignoring trailing spaces."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {limit} AS max_length, length(rtrim({name})) AS value_length, "
        f"{name} AS bad_value)"
        for name, limit in limits.items()
    )
    invalid_df = df.filter(" OR ".join(build_length_rules(limits).values()))
    return invalid_df.selectExpr(
        *passthrough_cols, f"inline(array({structs_sql}))"
    ).filter("value_length > max_length")


def build_length_rules(limits: Mapping[str, int]) -> dict[str, str]:
    """Build a rejection reason and SQL predicate per limit. Byte length is checked first because it is cheap."""
    return {
        f"{name}_too_long": f"(octet_length({name}) > {limit} AND length(rtrim({name})) > {limit})"
        for name, limit in limits.items()
    }


def truncate_padding(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Truncate values to their limit when the excess is only trailing spaces, as ``VARCHAR(n)`` does."""
    truncate_template = (
        "IF(octet_length({0}) > {1} AND length(rtrim({0})) <= {1}, left({0}, {1}), {0})"
    )
    return df.withColumns(
        {
            name: expr(truncate_template.format(name, limit))
            for name, limit in limits.items()
        }
    )


def reasons(rules: Mapping[str, str]) -> Column:
    """Return a ``reasons`` array column with the names of the rules whose SQL predicate is true."""
    reasons_sql = ", ".join(
        f"IF({predicate}, '{reason}', NULL)" for reason, predicate in rules.items()
    )
    return expr(f"array_compact(array({reasons_sql})) AS reasons")


def split_by_rules(
    df: DataFrame, rules: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, which match no rule, and rejected rows with their ``reasons``."""
    is_invalid = " OR ".join(rules.values())
    return df.filter(f"({is_invalid}) IS NOT TRUE"), df.filter(is_invalid).select(
        "*", reasons(rules)
    )


def split_by_length_limits(
    df: DataFrame, key: str, limits: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows within the limits after truncating padding, and rejected rows with their ``reasons``.

    If truncation makes distinct keys collide, the shortest is kept. Only keys at or above the length limit can
    collide, so only those rows are shuffled.
    """
    within_limits_df, too_long_df = split_by_rules(df, build_length_rules(limits))
    may_collide = f"length({key}) >= {limits[key]}"
    has_shorter_key = f"length({key}) > min(length({key})) OVER (PARTITION BY left({key}, {limits[key]}))"
    shortest_df, collisions_df = split_by_rules(
        within_limits_df.filter(may_collide).withColumn(
            "_loses", expr(has_shorter_key)
        ),
        {f"{key}_collides": "_loses"},
    )
    valid_df = within_limits_df.filter(f"({may_collide}) IS NOT TRUE").union(
        shortest_df.drop("_loses")
    )
    return truncate_padding(valid_df, limits), too_long_df.union(
        collisions_df.drop("_loses")
    )


def split_loads(
    df: DataFrame, load_cols: Sequence[str], key: str, limits: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of all valid loads, and one row with ``reasons`` per rejected load.

    A load is a batch of rows identified by ``load_cols``. Any null key, duplicate key or length
    violation rejects the entire load. Validation shuffles only keys and flags.
    """
    truncated_df = truncate_padding(df, limits)
    rules = {
        f"missing_{key}": f"{key} IS NULL",
        f"repeated_{key}": f"{key} IS NOT NULL AND count(*) > 1",
        **{
            reason: f"bool_or({predicate})"
            for reason, predicate in build_length_rules(limits).items()
        },
    }
    violations = (
        truncated_df.groupBy(*load_cols, key)
        .agg(*alias_columns(**rules))
        .filter(" OR ".join(rules))
    )
    rejected_loads = materialize(
        violations.groupBy(*load_cols).agg(
            reasons({reason: f"bool_or({reason})" for reason in rules})
        )
    )
    return (
        lookup_join(
            truncated_df, rejected_loads.select(*load_cols), load_cols, "left_anti"
        ),
        rejected_loads.df,
    )
