"""Search the fact table by start time, category and location.

These tables use their physical layout in place of a database index. Partitioning on a coarse value enables
partition pruning, and sorting within partitions lets Parquet min/max statistics skip most remaining data.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wayfeed.functions import alias_columns
from wayfeed.functions.positions import EARTH_RADIUS_M, distance_m
from wayfeed.functions.times import as_utc
from wayfeed.operators.shape import with_defaults
from wayfeed.plans.fact import build_fact_columns
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import get_input_fingerprint, read_input
from wayfeed.sources.table import Table

CATEGORY_BUCKETS = 16
CELLS_PER_DEGREE = 4
_CELLS_PER_ROW = 10_000
_LABELS = ("disruption_id", "category", "severity_level")
_STORED = (
    *_LABELS,
    "severity_score",
    "corridor_name",
    "longitude",
    "latitude",
    "start_at",
    "end_at",
)


@dataclass(frozen=True)
class Layout:
    """The partition column (``folder``), its SQL expression (``filing``) and the sort order for one query pattern."""

    table: str
    folder: str
    filing: str
    order: tuple[str, ...]

    def filed(self, facts: DataFrame) -> DataFrame:
        """Add the partition column if it is missing. Stored tables already have it."""
        return with_defaults(facts, {self.folder: expr(self.filing)})

    def stored(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Return the facts for ``data_dir`` in this layout, writing them to ``out_dir`` only if missing or stale."""
        table = Table(
            spark,
            f"{resolve_output_dir(spark, self.table, out_dir)}/{self.table}",
            partition_by=self.folder,
        )
        fingerprint = get_input_fingerprint(spark, data_dir, "road_disruptions")
        if table.version().source != fingerprint:
            facts = self.filed(
                build_fact_columns(
                    read_input(spark, data_dir, "road_disruptions")
                ).select(*_STORED)
            )
            # Include the id in the sort key so that a hot key can be split across tasks.
            sort_columns = [self.folder, *map(expr, self.order), "disruption_id"]
            table.replace(
                facts.repartitionByRange(*sort_columns).sortWithinPartitions(
                    *sort_columns
                ),
                source=fingerprint,
            )
        return table.read()


BY_START = Layout(
    "facts_by_start",
    "start_month",
    "trunc(date_from_unix_date(int(floor(unix_seconds(start_at) / 86400))), 'month')",
    ("start_at",),
)
# Partition by hash bucket because categories are free text and unsafe as directory names.
BY_CATEGORY = Layout(
    "facts_by_category",
    "category_bucket",
    f"crc32(category) % {CATEGORY_BUCKETS}",
    ("category",),
)
# Within a grid cell, sort by latitude band (about 1 km each), then from west to east.
BY_PLACE = Layout(
    "facts_by_place",
    "map_cell",
    f"floor((latitude + 90) * {CELLS_PER_DEGREE}) * {_CELLS_PER_ROW} + floor((longitude + 180) * {CELLS_PER_DEGREE})",
    ("floor(latitude * 100)", "longitude"),
)


class BoundingBox(NamedTuple):
    """A bounding box in degrees with inclusive bounds. If ``west`` exceeds ``east``, it crosses the antimeridian."""

    west: float
    south: float
    east: float
    north: float

    @classmethod
    def around(cls, longitude: float, latitude: float, metres: float) -> BoundingBox:
        """Return a bounding box containing every position within ``metres`` of a centre point."""
        angle = (metres + 1) / EARTH_RADIUS_M
        south = latitude - math.degrees(angle)
        north = latitude + math.degrees(angle)
        if south <= -90 or north >= 90:
            return cls(-180, max(south, -90), 180, min(north, 90))
        half_width = math.degrees(
            math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(latitude))))
        )
        west, east = (
            (longitude + sign * half_width + 180) % 360 - 180 for sign in (-1, 1)
        )
        return cls(west, south, east, north)


def filter_start_range(facts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return facts that start at or after ``start`` and before ``end``. Naive datetimes are treated as UTC."""
    start, end = as_utc(start), as_utc(end)
    partition_filter = col(BY_START.folder).between(
        start.date().replace(day=1), end.date()
    )
    return BY_START.filed(facts).filter(
        partition_filter & (col("start_at") >= start) & (col("start_at") < end)
    )


def filter_category(facts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return facts whose category exactly matches one of ``categories``."""
    buckets = [
        zlib.crc32(category.encode()) % CATEGORY_BUCKETS for category in categories
    ]
    candidates = BY_CATEGORY.filed(facts).filter(col(BY_CATEGORY.folder).isin(buckets))
    return candidates.filter(col("category").isin(list(categories)))


def filter_box(facts: DataFrame, box: BoundingBox) -> DataFrame:
    """Return facts inside a bounding box."""

    def bound_sql(degrees: float, rounding: str) -> str:
        # Cast bounds to the column type so the predicate is pushed down to the Parquet scan.
        return f"CAST({Decimal(str(degrees)).quantize(Decimal('0.000001'), rounding)} AS DECIMAL(9, 6))"

    west = bound_sql(box.west, ROUND_CEILING)
    south = bound_sql(box.south, ROUND_CEILING)
    east = bound_sql(box.east, ROUND_FLOOR)
    north = bound_sql(box.north, ROUND_FLOOR)
    first_row, last_row = (
        math.floor((degrees + 90) * CELLS_PER_DEGREE)
        for degrees in (box.south, box.north)
    )
    first_col, last_col = (
        math.floor((degrees + 180) * CELLS_PER_DEGREE)
        for degrees in (box.west, box.east)
    )
    logical_op = "AND" if box.west <= box.east else "OR"
    grid_col = f"{BY_PLACE.folder} % {_CELLS_PER_ROW}"
    return BY_PLACE.filed(facts).filter(
        f"{BY_PLACE.folder} BETWEEN {first_row * _CELLS_PER_ROW} AND {(last_row + 1) * _CELLS_PER_ROW - 1} "
        f"AND ({grid_col} >= {first_col} {logical_op} {grid_col} <= {last_col}) "
        f"AND latitude BETWEEN {south} AND {north} AND (longitude >= {west} {logical_op} longitude <= {east})"
    )


def filter_radius(
    facts: DataFrame, longitude: float, latitude: float, metres: float
) -> DataFrame:
    """Return facts within ``metres`` of a centre point, with the great-circle distance as ``distance_m``."""
    distance = distance_m(
        f"{float(longitude)}D",
        f"{float(latitude)}D",
        "double(longitude)",
        "double(latitude)",
    )
    candidates = filter_box(facts, BoundingBox.around(longitude, latitude, metres))
    return candidates.select("*", *alias_columns(distance_m=distance)).filter(
        col("distance_m") <= metres
    )


def fact_start_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = datetime(2026, 2, 1),
    end: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Store facts partitioned by start month and return those that start within a time range."""
    facts = BY_START.stored(spark, data_dir, out_dir)
    return filter_start_range(facts, start, end).select(*_LABELS, "start_at", "end_at")


def fact_category_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    categories: Sequence[str] = ("Crashes", "Stalled vehicles"),
) -> DataFrame:
    """Store facts partitioned by category hash and return those in ``categories`` with score, corridor and start time."""
    facts = BY_CATEGORY.stored(spark, data_dir, out_dir)
    return filter_category(facts, categories).select(
        *_LABELS, "severity_score", "corridor_name", "start_at"
    )


def fact_box_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box: Sequence[float] = (-0.25, 51.495, 0.01, 51.7),
) -> DataFrame:
    """Store facts partitioned by grid cell and return those inside a (west, south, east, north) bounding box."""
    return filter_box(
        BY_PLACE.stored(spark, data_dir, out_dir), BoundingBox(*box)
    ).select(*_LABELS, "longitude", "latitude")


def fact_radius_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    longitude: float = 0.05,
    latitude: float = 51.52,
    metres: float = 5000.0,
) -> DataFrame:
    """Store facts partitioned by grid cell and return those within ``metres`` of a centre point."""
    matches = filter_radius(
        BY_PLACE.stored(spark, data_dir, out_dir), longitude, latitude, metres
    )
    return matches.select(*_LABELS, "longitude", "latitude", "distance_m")
