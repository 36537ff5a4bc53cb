"""Spatiotemporal self-join whose cost scales with the size of its output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfeed.functions import alias_columns
from wayfeed.functions.times import EPOCH
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.shape import with_prefix
from wayfeed.operators.spatial import (
    MAX_CELLS_IN_REACH,
    choose_cell_side_m,
    with_cell,
    explode_neighbour_cells,
    within,
)

CROWDED_CELL_ROWS = 1000

# Time bucket widths range from ten minutes to millennia, growing by this factor at each level.
_SLOTS_PER_PERIOD = 8
_SLOT_WIDTHS = (
    f"array({', '.join(f'{600 * _SLOTS_PER_PERIOD**level}L' for level in range(10))})"
)


def find_overlapping_neighbours(rows: DataFrame, metres: float) -> DataFrame:
    """Return each pair of nearby ``(id, longitude, latitude, start_at, end_at)`` rows that overlap in time, once.

    Two periods overlap if the later start falls within the other period. The result has the columns of
    the row that starts later, those of the other prefixed with ``near_``, and ``distance_m``.

    Rows are joined on grid cell. Skewed cells are also split into time buckets: a period maps to a few
    buckets of a width suited to its duration, and a start time maps to one bucket of every width. At a
    location with a long history, rows are therefore only compared with others that are close in time.
    """
    side_m = choose_cell_side_m(metres)
    materialized = materialize(rows)
    starts = with_cell(materialized.df, side_m)
    periods = explode_neighbour_cells(materialized.df, side_m, metres)
    skewed_cells = materialize(
        starts.groupBy("cell")
        .agg(*alias_columns(crowd="count(*)"))
        .filter(f"crowd > {CROWDED_CELL_ROWS}")
    )
    if skewed_cells.rows:
        join_keys = ["cell", "width", "slot"]
        starts = _with_start_buckets(
            lookup_join(starts, skewed_cells, ["cell"], "left")
        )
        periods = with_prefix(
            _explode_period_buckets(
                lookup_join(periods, skewed_cells, ["cell"], "left")
            ),
            "near_",
            join_keys,
        )
    else:
        join_keys = ["cell"]
        periods = materialized.derived(
            with_prefix(periods, "near_", join_keys), MAX_CELLS_IN_REACH
        )
    overlap_condition = "start_at < near_end_at AND (near_start_at < start_at OR near_start_at = start_at AND near_id < id)"
    return within(
        lookup_join(starts, periods, join_keys)
        .filter(overlap_condition)
        .drop(*join_keys),
        metres,
    )


def _time_bucket_sql(time: str) -> str:
    return f"coalesce(floor(bigint({time} - {EPOCH}) / width), 0)"


def _with_start_buckets(rows: DataFrame) -> DataFrame:
    with_widths = rows.selectExpr(
        "* EXCEPT (crowd)",
        f"explode_outer(IF(crowd IS NULL, NULL, {_SLOT_WIDTHS})) AS width",
    )
    return with_widths.selectExpr(
        "*", f"{_time_bucket_sql('start_at')} AS slot"
    ).fillna(0, ["width"])


def _explode_period_buckets(rows: DataFrame) -> DataFrame:
    bucket_width = f"array_min(filter({_SLOT_WIDTHS}, w -> w * {_SLOTS_PER_PERIOD} >= bigint(end_at - start_at)))"
    with_widths = rows.selectExpr(
        "* EXCEPT (crowd)", f"IF(crowd IS NULL, NULL, {bucket_width}) AS width"
    )
    buckets = f"sequence({_time_bucket_sql('start_at')}, {_time_bucket_sql('end_at')})"
    return with_widths.selectExpr("*", f"explode({buckets}) AS slot").fillna(
        0, ["width"]
    )
