"""Data quality checks on ingested records: keys, lengths, values and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from wayfeed.functions import alias_columns
from wayfeed.functions.positions import position
from wayfeed.functions.times import parse_local_time
from wayfeed.operators import constraints
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.shape import union_batches, with_computed_columns, empty_to_null
from wayfeed.plans.prepared import POSITION, filter_located_stops
from wayfeed.plans.silver import Backlog
from wayfeed.schemas import (
    DISRUPTION_FIELDS,
    FACT_MAX_LENGTHS,
    FILE_LOAD_KEY,
    SILVER_MAX_LENGTHS,
    VALUE_FIELDS,
)
from wayfeed.session import checkpoint
from wayfeed.sources.inputs import read_input, read_inputs

_TARGET_LIMITS = {"silver": SILVER_MAX_LENGTHS, "fact": FACT_MAX_LENGTHS}
_TIME_FIELDS = ("startdatetime", "enddatetime", "lastmoddatetime")


def find_load_key_violations(snapshots: DataFrame) -> DataFrame:
    """Find missing and duplicate ids per load, counting their distinct rows as ``variants``.

    Keys are counted first so that the text columns are shuffled only for violating rows.
    """
    keys = [*FILE_LOAD_KEY, "id"]
    null_safe_id = expr("coalesce(id, '')")
    violations = constraints.find_key_violations(
        empty_to_null(snapshots, ["id"]), keys
    ).withColumn("id", null_safe_id)
    return (
        lookup_join(snapshots.withColumn("id", null_safe_id), violations, keys)
        .select(*keys, "violation", "row_count", *VALUE_FIELDS)
        .distinct()
        .groupBy(
            *FILE_LOAD_KEY,
            *alias_columns(id="nullif(id, '')"),
            "violation",
            "row_count",
        )
        .agg(*alias_columns(variants="count(*)"))
    )


def find_length_violations(snapshots: DataFrame) -> DataFrame:
    """Return one row per record, ``target`` table and column where the value exceeds the length limit."""
    violations = (
        constraints.length_violations(
            snapshots.withColumn("target", lit(target)), limits, ["record_id", "target"]
        )
        for target, limits in _TARGET_LIMITS.items()
    )
    return union_batches(*violations).distinct()


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Profile nulls, padding, cardinality and parse failures per snapshot and field, checking each distinct value once."""
    value_counts = (
        snapshots.unpivot(
            ["snapshot_ts"], list(DISRUPTION_FIELDS), "column_name", "value"
        )
        .groupBy("snapshot_ts", "column_name", "value")
        .agg(*alias_columns(copies="count(*)"))
    )
    column = col("column_name")
    is_unparseable = when(
        column.isin(*_TIME_FIELDS), parse_local_time("value").isNull()
    ).when(column == "point", position("value")["longitude"].isNull())
    return (
        value_counts.withColumn("unreadable", is_unparseable)
        .groupBy("snapshot_ts", "column_name")
        .agg(
            *alias_columns(
                row_count="sum(copies)",
                null_count="sum(IF(value IS NULL, copies, 0))",
                empty_count="sum(IF(value = '', copies, 0))",
                padded_count="sum(IF(startswith(value, ' ') OR endswith(value, ' '), copies, 0))",
                distinct_count="count(value)",
                max_length="max(length(value))",
                unreadable_count="sum(IF(value != '' AND unreadable, copies, 0))",
            )
        )
    )


def rejected_loads(snapshots: DataFrame) -> DataFrame:
    """Return each rejected load with its ``reasons``, row count and number of lost ids.

    An id counts as lost if no accepted load contains it in the same snapshot or a later one.
    """
    backlog = Backlog(snapshots, FILE_LOAD_KEY)
    records = constraints.truncate_padding(
        empty_to_null(snapshots, ["id"]), SILVER_MAX_LENGTHS
    )
    rejected_id_counts = (
        lookup_join(records, backlog.rejected, FILE_LOAD_KEY)
        .groupBy(
            *FILE_LOAD_KEY, *alias_columns(reasons="array_join(reasons, ',')"), "id"
        )
        .agg(*alias_columns(row_count="count(*)"))
    )
    last_accepted = backlog.accepted.groupBy("id").agg(
        *alias_columns(accepted_ts="max(snapshot_ts)")
    )
    is_lost = "id IS NOT NULL AND (accepted_ts >= snapshot_ts) IS NOT TRUE"
    return (
        lookup_join(checkpoint(rejected_id_counts), last_accepted, ["id"], "left")
        .groupBy(*FILE_LOAD_KEY, "reasons")
        .agg(
            *alias_columns(row_count="sum(row_count)", lost_ids=f"count_if({is_lost})")
        )
    )


def find_invalid_positions(silver: DataFrame, stops: DataFrame) -> DataFrame:
    """Find disruptions whose point is malformed or outside the service area, with the ``fault`` and any correction.

    The service area consists of the 0.1-degree grid cells that contain a stop, plus their neighbours. A point is
    corrected only if removing stray brackets, swapping the axes, or both, places it inside that area.
    """
    cell_id_template = "floor({0} * 10) * 10000 + floor({1} * 10)"
    neighbour_offsets = ", ".join(
        str(dx * 10000 + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    service_area = materialize(
        filter_located_stops(stops)
        .selectExpr(
            f"{cell_id_template.format(*POSITION)} AS square",
            f"explode(array({neighbour_offsets})) AS step",
        )
        .selectExpr("square + step AS square", "true AS is_inside")
        .distinct()
    )
    normalized = with_computed_columns(
        silver.filter("point != ''"),
        tidied="concat('[', translate(point, '[]', ''), ']')",
    )
    points = with_computed_columns(
        normalized,
        is_readable=position()["longitude"].isNotNull(),
        **position("tidied"),
    ).select(
        "*",
        *alias_columns(
            written=cell_id_template.format(*POSITION),
            swapped=cell_id_template.format(*reversed(POSITION)),
        ),
    )
    for axis_order in ("written", "swapped"):
        points = lookup_join(
            points,
            service_area.renamed(axis_order, f"fits_{axis_order}"),
            [axis_order],
            "left",
        )
    fault = (
        "CASE WHEN longitude IS NULL THEN 'unreadable' WHEN fits_written THEN 'stray_brackets' "
        "WHEN fits_swapped THEN 'swapped_axes' ELSE 'outside_area' END"
    )
    correction_template = (
        "CASE WHEN fits_written THEN {0} WHEN fits_swapped THEN {1} END"
    )
    return points.filter("NOT (is_readable AND fits_written IS TRUE)").select(
        "id",
        "point",
        *alias_columns(
            fault=fault,
            longitude=correction_template.format(*POSITION),
            latitude=correction_template.format(*reversed(POSITION)),
        ),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and duplicate ids that would abort each load."""
    return find_load_key_violations(read_input(spark, data_dir, "disruption_snapshots"))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingested values that exceed the length limits of the silver or fact table."""
    return find_length_violations(read_input(spark, data_dir, "disruption_snapshots"))


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every ingested snapshot."""
    return profile_fields(read_input(spark, data_dir, "disruption_snapshots"))


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected loads with their reasons and the number of ids not recovered by a later load."""
    return rejected_loads(read_input(spark, data_dir, "disruption_snapshots"))


def misplaced_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that the spatial jobs drop or misplace, and suggest a correction where it is unambiguous."""
    return find_invalid_positions(
        *read_inputs(spark, data_dir, "road_disruptions", "bus_stops")
    )
