"""Coordinate parsing for the feed's ``point`` field, and distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wayfeed.functions import raise_if_unparsed_sql

EARTH_RADIUS_M = 6_371_008.8

# Ranges are validated on the string, so the bounds are exact for any number of decimal places.
_LONGITUDE_PATTERN = r"-?0*(?:180(?:\.0+)?|(?:1[0-7]\d|\d?\d)(?:\.\d+)?)"
_LATITUDE_PATTERN = r"-?0*(?:90(?:\.0+)?|[0-8]?\d(?:\.\d+)?)"
_POSITION_PATTERN = rf"^ *\[ *({_LONGITUDE_PATTERN}) *, *({_LATITUDE_PATTERN}) *\] *\z"
_NUMBER_PATTERN = r"^ *([-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?) *\z"


def position(point: str = "point", data_type: str = "DOUBLE") -> dict[str, Column]:
    """Parse ``[longitude,latitude]`` into ``longitude`` and ``latitude``. Both are null unless both are in range.

    With a decimal ``data_type``, values are rounded half away from zero.
    """
    return {
        axis: expr(
            f"try_cast(regexp_extract({point}, r'{_POSITION_PATTERN}', {group}) AS {data_type})"
        )
        for axis, group in (("longitude", 1), ("latitude", 2))
    }


def distance_m(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> Column:
    """Return the great-circle (haversine) distance in metres between two positions given in degrees."""
    haversine = (
        f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2) + cos(radians({latitude_a}))"
        f" * cos(radians({latitude_b})) * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    )
    return expr(f"{2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def remove_brackets_sql(point: str) -> str:
    """Return SQL that removes all square brackets."""
    return f"translate({point}, '[]', '')"


def trim_brackets_sql(point: str) -> str:
    """Return SQL that trims leading and trailing square brackets."""
    return f"btrim({point}, '[]')"


def point_part_sql(text: str, index: int) -> str:
    """Return SQL for the comma-separated field at a 1-based index, or an empty string if it is out of range."""
    return f"split_part({text}, ',', {index})"


def parse_coordinate_sql(text: str, strict: bool = False) -> str:
    """Return SQL that parses a decimal number, ignoring surrounding spaces.

    Invalid input becomes null, or raises if ``strict`` is set.
    """
    parsed = f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1) AS DOUBLE)"
    return raise_if_unparsed_sql(parsed, text, "coordinate") if strict else parsed
