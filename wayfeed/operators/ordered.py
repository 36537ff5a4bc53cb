"""Running aggregates, adjacent-row values and exact quantiles for keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from wayfeed.functions import alias_columns
from wayfeed.operators.shape import union_batches
from wayfeed.session import checkpoint

_FRAMES = {
    "so_far": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


class RunningAggregate(NamedTuple):
    """A window aggregate of ``value`` over a key's rows: through the current row, strictly before it, or all rows."""

    function: Literal["sum", "min", "max"]
    value: str
    frame: Literal["so_far", "before", "all"] = "so_far"


def over(keys: Sequence[str], order: str, frame: str | None = None) -> str:
    """Build the SQL ``OVER`` clause for a window."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return (
        f"OVER ({partition_clause}ORDER BY {order} {_FRAMES[frame] if frame else ''})"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slab: str | None,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per key, sorted by ``order``, which must be unique within each key.

    ``slab`` defines range buckets as a non-decreasing function of ``order``, such as a timestamp's date. Each
    bucket is sorted independently, with a leading offset row that holds the aggregates of the preceding buckets.
    If ``slab`` is None, each key is one window partition; use that only when the rows per key are bounded.
    """
    direction = "DESC" if descending else "ASC"
    if slab is None:
        window_exprs = {
            name: f"{aggregate.function}({aggregate.value}) {over(keys, f'{order} {direction}', aggregate.frame)}"
            for name, aggregate in aggregates.items()
        }
        return df.select("*", *alias_columns(**window_exprs))

    def build_offset_sql(name: str, aggregate: RunningAggregate) -> str:
        frame = "all" if aggregate.frame == "all" else "before"
        return f"{aggregate.function}({name}) {over(keys, f'_slab {direction}', frame)}"

    def build_bucket_window_sql(name: str, aggregate: RunningAggregate) -> str:
        function, frame = (
            ("first", "so_far")
            if aggregate.frame == "all"
            else (aggregate.function, aggregate.frame)
        )
        return f"{function}({name}) {over([*keys, '_slab'], f'_is_data, {order} {direction}', frame)}"

    value_exprs = {name: aggregate.value for name, aggregate in aggregates.items()}
    bucketed_df = checkpoint(df).select(
        "*", *alias_columns(_slab=slab, _is_data="true", **value_exprs)
    )
    bucket_aggregates = bucketed_df.groupBy(*keys, "_slab").agg(
        *alias_columns(
            **{name: f"{aggregates[name].function}({name})" for name in aggregates}
        )
    )
    bucket_offsets = bucket_aggregates.select(
        *keys,
        "_slab",
        *alias_columns(
            _is_data="false",
            **{name: build_offset_sql(name, aggregates[name]) for name in aggregates},
        ),
    )
    return (
        union_batches(bucketed_df, bucket_offsets)
        .select(
            *df.columns,
            "_is_data",
            *alias_columns(
                **{
                    name: build_bucket_window_sql(name, aggregates[name])
                    for name in aggregates
                }
            ),
        )
        .filter("_is_data")
        .drop("_is_data")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1. Spark pushes the limit below the shuffle."""
    return df.selectExpr("*", f"row_number() {over(keys, order)} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    slab: str | None = None,
) -> DataFrame:
    """Return ``samples``, ``mean``, ``nulls`` and linearly interpolated quantiles of ``value_col`` per key.

    Values are aggregated into a histogram before ranking, so each key needs one row per distinct value. If the
    cardinality is unbounded, pass a ``slab`` expression as in ``with_running_aggregates``.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        *alias_columns(_weight=f"count({value_col})", _rows="count(*)")
    )
    ranked_df = with_running_aggregates(
        histogram,
        keys,
        value_col,
        slab,
        _rank=RunningAggregate("sum", "_weight"),
        _all=RunningAggregate("sum", "_weight", "all"),
    )

    def build_quantile_sql(quantile: float) -> str:
        lower, upper = (
            f"min(IF(_rank > {round_func}({quantile}D * (_all - 1)), {value_col}, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({quantile}D * (max(_all) - 1) % 1)"

    return ranked_df.groupBy(*keys).agg(
        *alias_columns(
            samples="sum(_weight)",
            mean=f"sum({value_col} * _weight) / sum(_weight)",
            nulls="sum(_rows - _weight)",
        ),
        *alias_columns(
            **{
                name: build_quantile_sql(quantile)
                for name, quantile in quantiles.items()
            }
        ),
    )
