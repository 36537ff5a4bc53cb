"""Distance joins implemented as equi-joins on grid cells.

The grid uses cubes in earth-centred Cartesian coordinates rather than degrees. Cells therefore have
the same size everywhere, and neither the poles nor the antimeridian needs special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfeed.functions import alias_columns
from wayfeed.functions.positions import EARTH_RADIUS_M, distance_m
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.shape import with_prefix

# Earth-centred Cartesian coordinates, in metres.
AXES = {
    "x": f"{EARTH_RADIUS_M}D * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_M}D * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_M}D * sin(radians(latitude))",
}

# A cell's three indices are packed into 21 bits each, which is enough for sides of at least this length.
MIN_SIDE_M = 8.0
# A search radius of less than half a cell side intersects at most two cells along each axis.
MAX_CELLS_IN_REACH = 8
_ROUNDING_TOLERANCE_M = 0.001


def choose_cell_side_m(radius_m: float) -> float:
    """Choose the cell side for a join within ``radius_m``, balancing row replication against false candidates."""
    return max(3.0 * radius_m, MIN_SIDE_M)


def _cell_sql(x: str, y: str, z: str) -> str:
    return f"shiftleft({x}, 42) + shiftleft({y}, 21) + {z}"


def _validate_cell_side(side_m: float) -> None:
    if side_m < MIN_SIDE_M:
        raise ValueError(
            f"Grid cells must be at least {MIN_SIDE_M} metres wide, not {side_m}"
        )


def with_cell(df: DataFrame, side_m: float, output_col: str = "cell") -> DataFrame:
    """Add the id of the grid cell containing each row's ``longitude`` and ``latitude``."""
    _validate_cell_side(side_m)
    return df.select(
        "*",
        *alias_columns(
            **{
                output_col: _cell_sql(
                    *(f"floor({coord} / {side_m}D)" for coord in AXES.values())
                )
            }
        ),
    )


def explode_neighbour_cells(df: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    """Replicate each row for every ``cell`` that may contain a position within ``radius_m`` of it."""
    _validate_cell_side(side_m)
    padded_radius_m = radius_m + _ROUNDING_TOLERANCE_M
    expanded = df.select(
        "*", *alias_columns(**{f"_{axis}": coord for axis, coord in AXES.items()})
    )
    for axis in AXES:
        indices = f"sequence(floor((_{axis} - {padded_radius_m}D) / {side_m}D), floor((_{axis} + {padded_radius_m}D) / {side_m}D))"
        expanded = expanded.selectExpr("*", f"explode({indices}) AS _index_{axis}")
    return expanded.selectExpr(
        *df.columns, _cell_sql(*(f"_index_{axis}" for axis in AXES)) + " AS cell"
    )


def within(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Add ``distance_m`` between each pair's own and ``near_`` positions, and keep the pairs within ``radius_m``."""
    distance = distance_m("longitude", "latitude", "near_longitude", "near_latitude")
    return pairs.withColumn("distance_m", distance).filter(f"distance_m <= {radius_m}D")


def distance_join(
    points: DataFrame, places: DataFrame | MaterializedFrame, radius_m: float
) -> DataFrame:
    """Join each point to every place at most ``radius_m`` away, returning each pair once.

    Both sides must have ``longitude`` and ``latitude``. The result has the point's columns, the place's
    columns prefixed with ``near_``, and ``distance_m``. Places are replicated, so they should be the
    smaller side; cells that are skewed on either side are salted.
    """
    side_m = choose_cell_side_m(radius_m)
    places = materialize(places)
    place_cells = with_prefix(
        explode_neighbour_cells(places.df, side_m, radius_m), "near_", keep=["cell"]
    )
    candidates = lookup_join(
        with_cell(points, side_m),
        places.derived(place_cells, MAX_CELLS_IN_REACH),
        ["cell"],
    )
    return within(candidates.drop("cell"), radius_m)
