"""Joins that broadcast a side if its measured size is small enough, and otherwise salt hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wayfeed.functions import alias_columns, quoted, unique_column_name
from wayfeed.session import checkpoint

BROADCAST_BYTES = ("spark.wayfeed.broadcastBytes", 32 * 1024 * 1024)
ROWS_PER_SALT = ("spark.wayfeed.rowsPerSalt", 50_000)
ROWS_PER_TASK = ("spark.wayfeed.rowsPerTask", 1_000_000)

SALT_COLUMN = "_share"

# Cap the number of salted keys to bound the size of their broadcast. Any other key is joined unsalted
# and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 200


def _get_int_conf(df: DataFrame, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(df.sparkSession.conf.get(key, str(default)))


@dataclass(frozen=True)
class MaterializedFrame:
    """A checkpointed DataFrame with the statistics collected while writing it. Sizes are in bytes."""

    df: DataFrame
    rows: int
    size: int
    column_sizes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.size <= _get_int_conf(self.df, BROADCAST_BYTES)

    def broadcast_if_small(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Use when the other join side has no hot keys."""
        return broadcast(self.df) if self.is_small else self.df

    def derived(self, df: DataFrame, growth: int = 1) -> MaterializedFrame:
        """Wrap a projection that is at most ``growth`` times as large, using the scaled statistics as upper bounds."""
        return replace(
            self,
            df=df,
            rows=self.rows * growth,
            size=self.size * growth,
            column_sizes={},
        )

    def select(self, *columns: str) -> MaterializedFrame:
        """Select ``columns`` and reduce the size estimate, which may bring it within the broadcast threshold."""
        dropped_bytes = sum(
            size for name, size in self.column_sizes.items() if name not in columns
        )
        return replace(
            self.derived(self.df.select(*columns)), size=self.size - dropped_bytes
        )

    def renamed(self, *names: str) -> MaterializedFrame:
        """Rename all columns by position."""
        return self.derived(self.df.toDF(*names))


def _size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return f"16L + 3L * coalesce(octet_length(to_json({quoted(field.name)})), 0)"
    return "8L"


def materialize(df: DataFrame | MaterializedFrame, **metrics: str) -> MaterializedFrame:
    """Checkpoint ``df`` and collect its row count, size and any additional ``metrics`` in the same pass."""
    if isinstance(df, MaterializedFrame):
        return df
    size_exprs = {
        f"_size_{index}": f"coalesce(sum({_size_sql(field)}), 0)"
        for index, field in enumerate(df.schema)
    }
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *alias_columns(_rows="count(*)", **size_exprs, **metrics)
        )
    )
    stats = dict(observation.get)
    row_count = stats.pop("_rows")
    column_sizes = dict(zip(df.columns, map(stats.pop, size_exprs), strict=True))
    return MaterializedFrame(
        checkpointed_df,
        row_count,
        8 * row_count + sum(column_sizes.values()),
        column_sizes,
        stats,
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup`` (inner, left, semi or anti).

    If ``lookup`` is too large to broadcast, ``df`` is scanned twice, so checkpoint expensive inputs first.
    """
    lookup = materialize(lookup)
    if lookup.is_small:
        return df.join(broadcast(lookup.df), list(keys), how)
    return salted_join(df, lookup.df, keys, how)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``left_df`` across tasks in proportion to its row count.

    Inner joins also salt the hot keys of ``right_df``, so a key that is hot on both sides spans a grid of tasks.
    """
    left_df, right_df, salted_keys = _salt_hot_keys(
        left_df, right_df, list(keys), "_row_salt"
    )
    if how == "inner":
        right_df, left_df, salted_keys = _salt_hot_keys(
            right_df, left_df, salted_keys, "_table_salt"
        )
    return left_df.join(right_df, salted_keys, how).drop(*salted_keys[len(keys) :])


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions for ``df`` from its row count.

    Spark sizes partitions by compressed bytes, which underestimates the memory needed for repetitive rows.
    """
    return max(
        math.ceil(df.count() / _get_int_conf(df, ROWS_PER_TASK)),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def grouped_lookup_join(
    df: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    group: Sequence[str],
    together: Sequence[str],
) -> DataFrame:
    """Run an inner ``lookup_join`` that shares a single shuffle with the aggregation that follows it.

    ``group`` is a subset of ``keys``, which must be non-null. Rows with equal ``group`` and ``together`` values get
    the same ``SALT_COLUMN``, which the aggregation must group by. A hot group is spread over many salt values.
    All ``lookup`` rows for a key are collected into one list.
    """
    if lookup.is_small:
        return lookup_join(df, lookup, keys).withColumn(
            SALT_COLUMN, lit(0).cast("long")
        )
    match_col = unique_column_name("_match", df)
    lookup_entries = lookup.df.select(
        *keys, struct(*lookup.df.drop(*keys).columns).alias(match_col)
    )
    salted_df, lookup_entries, salted_group = _salt_hot_keys(
        df, lookup_entries, list(group), "_salt", together
    )
    # Unlike a join, a window does not reshuffle rows that are partitioned by a subset of its keys.
    matches = collect_list(match_col).over(Window.partitionBy(SALT_COLUMN, *keys))
    return (
        salted_df.unionByName(lookup_entries, allowMissingColumns=True)
        .select(*df.columns, match_col, xxhash64(*salted_group).alias(SALT_COLUMN))
        .repartition(estimate_num_partitions(df), SALT_COLUMN)
        .withColumn(match_col, when(isnull(match_col), matches))
        .select(*df.columns, SALT_COLUMN, inline(match_col))
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    salt_col: str,
    together: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``skewed_df`` and replicate them in ``other_df``. Return both sides and the join keys.

    Hot keys are detected by sampling, which does not affect the join result. The salt is a hash of the
    row and its input partition id, which spreads even identical rows and is stable across task retries.
    If ``together`` is given, only those columns are hashed, so rows with equal values stay co-located.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, skewed_df, other_df)
        for name in ("_key", "_salts", salt_col)
    )
    key_hash = xxhash64(*map(quoted, keys)).alias(hash_col)
    rows_per_salt = _get_int_conf(skewed_df, ROWS_PER_SALT)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    hot_keys = materialize(
        skewed_df.select(key_hash)
        .sample(sample_fraction, seed=0)
        .groupBy(hash_col)
        .agg(
            expr(f"int(ceil(count(*) / {sample_fraction * rows_per_salt}))").alias(
                num_salts_col
            )
        )
        .filter(f"{num_salts_col} > 1")
        .orderBy(desc(num_salts_col), hash_col)
        .limit(MAX_HOT_KEYS)
    )
    if not hot_keys.rows:
        return skewed_df, other_df, keys

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            broadcast(hot_keys.df), hash_col, "left"
        )
        return joined_df.withColumn(salt_col, expr(salt_sql)).drop(
            hash_col, num_salts_col
        )

    hashable_cols = [
        quoted(name)
        for name, dtype in skewed_df.dtypes
        if not re.search(r"\bmap<|\bvariant\b", dtype)
    ]
    salt_inputs = (
        map(quoted, together) if together else ["spark_partition_id()", *hashable_cols]
    )
    row_salt_sql = (
        f"int(pmod(xxhash64({', '.join(salt_inputs)}), coalesce({num_salts_col}, 1)))"
    )
    all_salts_sql = f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))"
    return (
        add_salt(skewed_df, row_salt_sql),
        add_salt(other_df, all_salts_sql),
        [*keys, salt_col],
    )
