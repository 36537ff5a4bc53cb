"""Cluster historical disruption locations into zones for positioning response crews."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.plans.prepared import POSITION, with_positions
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

Centre = tuple[float, float]

# Grid cell size for the initial clustering, about 200 metres.
CELL_DEGREES = 0.002
# A centre has converged when its distance to the zone's mean is at most this fraction of the zone's radius.
CONVERGENCE_RATIO = 0.015
_CONVERGENCE_DEGREES = 1e-7
_INIT_MAX_ITERATIONS = 20


def cluster_into_zones(
    silver_df: DataFrame, out_dir: str, zones: int = 12
) -> DataFrame:
    """Return each geolocated disruption with its k-means zone and centre. Write the centres to ``<out_dir>/centres``.

    Distance is planar, with longitudes scaled by the cosine of the mean latitude. Most iterations run
    on weighted grid cells; only the final few, which refine the centres to convergence, scan all disruptions.
    """
    positions = materialize(
        with_positions(silver_df).select("id", *POSITION),
        mean_latitude="coalesce(avg(latitude), 0)",
    )
    longitude_scale = math.cos(math.radians(positions.metrics["mean_latitude"]))
    points = positions.df.select(
        "*", *alias_columns(x=f"longitude * {longitude_scale}D", y="latitude")
    )
    centres = (
        _refine_centres(points, _fit_initial_centres(points, zones), zones)
        if positions.rows
        else [(0.0, 0.0)]
    )
    assignments = _assign_nearest_centre(points, centres).selectExpr(
        "id",
        *POSITION,
        "zone + 1 AS zone_no",
        f"centre_x / {longitude_scale}D AS centre_longitude",
        "centre_y AS centre_latitude",
    )
    summary = assignments.groupBy("zone_no", "centre_longitude", "centre_latitude").agg(
        *alias_columns(disruptions="count(*)")
    )
    Table(silver_df.sparkSession, f"{out_dir}/centres").replace(summary)
    return assignments


def _fit_initial_centres(points: DataFrame, zones: int) -> list[Centre]:
    cells = materialize(
        points.groupBy(
            *alias_columns(
                column=f"floor(x / {CELL_DEGREES})", row=f"floor(y / {CELL_DEGREES})"
            )
        ).agg(*alias_columns(features="array(avg(x), avg(y))", weight="count(*)"))
    )
    if cells.rows <= zones:
        return [tuple(cell.features) for cell in cells.df.collect()]
    k_means = KMeans(
        k=max(zones, 2), weightCol="weight", maxIter=_INIT_MAX_ITERATIONS, seed=1
    )
    model = k_means.fit(cells.df.withColumn("features", array_to_vector("features")))
    return [(float(x), float(y)) for x, y in model.clusterCenters()[:zones]]


def _refine_centres(
    points: DataFrame, centres: list[Centre], zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm to convergence, reseeding empty zones as long as another zone can be split."""
    agg_exprs = alias_columns(
        x="avg(x)",
        y="avg(y)",
        radius="sqrt(avg(squared_distance))",
        is_divisible="min(x) < max(x) OR min(y) < max(y)",
        farthest_x="max_by(x, squared_distance)",
        farthest_y="max_by(y, squared_distance)",
    )
    while True:
        zone_stats = sorted(
            _assign_nearest_centre(points, centres)
            .groupBy("zone")
            .agg(*agg_exprs)
            .collect()
        )
        new_centres = [(zone.x, zone.y) for zone in zone_stats]
        splittable_zones = [zone for zone in zone_stats if zone.is_divisible]
        if len(zone_stats) < zones and splittable_zones:
            widest_zones = sorted(splittable_zones, key=lambda zone: -zone.radius)[
                : zones - len(zone_stats)
            ]
            new_centres += [(zone.farthest_x, zone.farthest_y) for zone in widest_zones]
        elif len(zone_stats) == len(centres) and all(
            math.dist(old, new)
            <= CONVERGENCE_RATIO * zone.radius + _CONVERGENCE_DEGREES
            for old, new, zone in zip(centres, new_centres, zone_stats, strict=True)
        ):
            return centres
        centres = new_centres


def _assign_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the index of each point's nearest centre as ``zone``, plus its coordinates and ``squared_distance``."""
    distances_sql = ", ".join(
        f"(x - ({x}D)) * (x - ({x}D)) + (y - ({y}D)) * (y - ({y}D))" for x, y in centres
    )
    xs, ys = (
        ", ".join(f"{value}D" for value in axis) for axis in zip(*centres, strict=True)
    )
    return (
        points.selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr("*", "array_min(distances) AS squared_distance")
        .selectExpr(
            "* EXCEPT (distances)",
            "int(array_position(distances, squared_distance)) - 1 AS zone",
        )
        .selectExpr(
            "*", f"array({xs})[zone] AS centre_x", f"array({ys})[zone] AS centre_y"
        )
    )


def response_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zones: int = 12
) -> DataFrame:
    """Cluster historical disruption locations into response zones."""
    silver_df = read_input(spark, data_dir, "road_disruptions")
    return cluster_into_zones(
        silver_df, resolve_output_dir(spark, "response_zones", out_dir), zones
    )
