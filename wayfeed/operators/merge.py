"""Join-based upserts: update matched rows, insert new rows, and leave the rest unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize

KEY_BUCKETS = 65_536


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    first_seen: Sequence[str] = (),
    first_order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest record per key by ``order_cols``, taking the ``first_seen`` columns from the earliest.

    The result matches a series of upserts, so a whole backlog can be merged at once. Partial aggregation
    means each task emits one row per key, regardless of skew. Input that has already been
    merged needs separate ``first_order_cols`` to identify the earliest record.
    """
    latest_cols = [
        name for name in df.columns if name not in keys and name not in first_seen
    ]
    agg_exprs = {
        "_last": f"max_by({struct_sql(latest_cols)}, {struct_sql(order_cols)})"
    }
    if first_seen:
        agg_exprs["_first"] = (
            f"min_by({struct_sql(first_seen)}, {struct_sql(first_order_cols or order_cols)})"
        )
    prefixes = dict.fromkeys(latest_cols, "_last.") | dict.fromkeys(
        first_seen, "_first."
    )
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(**agg_exprs))
        .selectExpr(*(prefixes.get(name, "") + name for name in df.columns))
    )


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows with a non-null ``key``. Only the keys and rows with duplicate keys are shuffled."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").drop("count")
    )
    unique_df, duplicates_df = (
        lookup_join(df, duplicate_keys, [key], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct()).select(*df.columns)


def upsert_full(
    target: DataFrame, source: DataFrame | MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, overwriting all columns, even with nulls. Keys must be unique.

    If the source keys are small enough to broadcast, the target is scanned without a shuffle.
    """
    source = materialize(source)
    return _replace_by_key(target, source, keys, source.df)


def upsert_partial(
    target: DataFrame,
    source: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert new rows in full and overwrite only ``update_cols`` in matched rows, even with nulls."""
    source = materialize(source)
    preserved_cols = [name for name in target.columns if name not in update_cols]
    matched_df = target.join(
        source.select(*keys).broadcast_if_small(), list(keys), "left_semi"
    )
    merged_df = source.df.join(
        matched_df.select(*keys, *alias_columns(_old=struct_sql(preserved_cols))),
        list(keys),
        "left",
    ).withColumns(
        {
            name: expr(f"IF(_old IS NULL, {name}, _old.{name})")
            for name in preserved_cols
        }
    )
    return _replace_by_key(target, source, keys, merged_df)


def _replace_by_key(
    target: DataFrame,
    source: MaterializedFrame,
    keys: Sequence[str],
    upserts_df: DataFrame,
) -> DataFrame:
    unmatched_df = target.join(
        source.select(*keys).broadcast_if_small(), list(keys), "left_anti"
    )
    return unmatched_df.selectExpr(*target.columns).union(
        upserts_df.selectExpr(*target.columns)
    )


def assign_surrogate_keys(df: DataFrame, natural_key: str, after: int = 0) -> DataFrame:
    """Add a unique ``surrogate_key`` greater than ``after``.

    Rows are numbered within each hash bucket with a stride of ``KEY_BUCKETS``, which avoids a global
    sort and is deterministic across task retries. Like a database sequence, this leaves gaps.
    """
    bucket_sql = f"pmod(xxhash64({natural_key}), {KEY_BUCKETS})"
    row_index_sql = f"bigint(row_number() OVER (PARTITION BY {bucket_sql} ORDER BY {natural_key}) - 1)"
    return df.withColumn(
        "surrogate_key",
        expr(f"{after + 1}L + {row_index_sql} * {KEY_BUCKETS} + {bucket_sql}"),
    )
