"""Spatial analysis of disruptions: heatmaps, hotspot clusters and spatiotemporal overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import severity_score
from wayfeed.functions.times import hours_between
from wayfeed.operators.density import find_density_clusters
from wayfeed.operators.overlap import find_overlapping_neighbours
from wayfeed.plans.prepared import POSITION, with_periods, with_positions
from wayfeed.sources.inputs import read_input

CELLS_PER_DEGREE = (10, 100, 1000)
_FINEST_DECIMALS = 3


def build_heatmap(silver: DataFrame) -> DataFrame:
    """Compute the disruption count, total severity and most frequent category per grid cell and zoom level.

    Cells are assigned with decimal arithmetic to avoid floating-point errors at cell boundaries.
    Coarser levels are rolled up from the finest.
    """
    max_resolution = 10**_FINEST_DECIMALS
    fine_cells = {
        f"fine_{axis}": f"int(floor({axis}, {_FINEST_DECIMALS}) * {max_resolution})"
        for axis in POSITION
    }
    cell_x, cell_y = (
        f"int(floor({column} * cells_per_degree / {max_resolution}))"
        for column in fine_cells
    )
    sums = alias_columns(disruptions="sum(disruptions)", total_score="sum(total_score)")
    return (
        with_positions(silver, "DECIMAL(38, 35)")
        .groupBy("category", *alias_columns(**fine_cells))
        .agg(
            *alias_columns(
                disruptions="count(*)", total_score=F.sum(severity_score(unrated=0))
            )
        )
        .selectExpr("*", f"explode(array{CELLS_PER_DEGREE}) AS cells_per_degree")
        .groupBy(
            "cells_per_degree", *alias_columns(cell_x=cell_x, cell_y=cell_y), "category"
        )
        .agg(*sums)
        .withColumn(
            "standing",
            expr("IF(category IS NULL, NULL, struct(-disruptions, category))"),
        )
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(*sums, *alias_columns(top_category="min(standing).category"))
    )


def find_clashes(silver: DataFrame, metres: float = 200.0) -> DataFrame:
    """Find all pairs of disruptions at most ``metres`` apart whose active periods overlap."""
    disruptions = with_periods(with_positions(silver)).select(
        "id", *POSITION, "start_at", "end_at"
    )
    return find_overlapping_neighbours(disruptions, metres).select(
        *alias_columns(id_a="least(id, near_id)", id_b="greatest(id, near_id)"),
        "distance_m",
        *alias_columns(
            overlap_hours=hours_between("start_at", "least(end_at, near_end_at)")
        ),
    )


def find_hotspots(
    silver: DataFrame, metres: float = 100.0, min_disruptions: int = 5
) -> DataFrame:
    """Assign DBSCAN roles and clusters to geolocated disruptions. Core points need ``min_disruptions`` within ``metres``."""
    return find_density_clusters(
        with_positions(silver).select("id", *POSITION), metres, min_disruptions
    )


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disruptions into grid cells at three zoom levels."""
    return build_heatmap(read_input(spark, data_dir, "road_disruptions"))


def clashing_disruptions(
    spark: SparkSession, data_dir: str, metres: float = 200.0
) -> DataFrame:
    """Find pairs of nearby disruptions that are active at the same time."""
    return find_clashes(read_input(spark, data_dir, "road_disruptions"), metres)


def hotspot_clusters(
    spark: SparkSession, data_dir: str, metres: float = 100.0, min_disruptions: int = 5
) -> DataFrame:
    """Find disruption hotspots as density-based clusters of arbitrary shape."""
    return find_hotspots(
        read_input(spark, data_dir, "road_disruptions"), metres, min_disruptions
    )
