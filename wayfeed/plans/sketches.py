"""Approximate aggregates over all bus predictions, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns
from wayfeed.operators.shape import union_batches
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def fleet_sketches(arrivals: DataFrame) -> DataFrame:
    """Return the prediction count and a HyperLogLog ``sketch`` of vehicle ids per line and day."""
    return (
        arrivals.filter("lineid != '' AND vehicleid != ''")
        .groupBy(
            "lineid", *alias_columns(service_date="date(snapshot_ts)"), "vehicleid"
        )
        .agg(*alias_columns(predictions="count(*)"))
        .groupBy("lineid", "service_date")
        .agg(
            *alias_columns(
                predictions="sum(predictions)",
                sketch=f"hll_sketch_agg(vehicleid, {SKETCH_BITS})",
            )
        )
    )


def estimate_fleet_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per line and day, per line, per day and overall. Null keys mark totals."""
    return sketches.cube("lineid", "service_date").agg(
        *alias_columns(
            predictions="sum(predictions)",
            vehicles="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def estimate_arrival_quantiles(arrivals: DataFrame) -> DataFrame:
    """Estimate quantiles of predicted seconds to arrival, per line and network-wide (null ``lineid``)."""
    quantiles_sql = f"percentile_approx(timetostation, array{tuple(QUANTILES.values())}, {RANK_ACCURACY})"
    aggregates = alias_columns(predictions="count(*)", estimates=quantiles_sql)
    valid_arrivals = arrivals.filter("lineid != '' AND timetostation >= 0")
    # A rollup would sort every row twice, whereas a separate global aggregate needs no sort.
    return union_batches(
        valid_arrivals.groupBy("lineid").agg(*aggregates),
        valid_arrivals.agg(*aggregates),
    ).selectExpr(
        "lineid",
        "predictions",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def approx_fleet_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a vehicle sketch per line and day, then merge the sketches to estimate distinct vehicle counts."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, 'approx_fleet_counts', out_dir)}/fleet_sketches",
    )
    table.replace(fleet_sketches(read_input(spark, data_dir, "arrival_snapshots")))
    return estimate_fleet_counts(table.read())


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of predicted seconds to arrival."""
    return estimate_arrival_quantiles(read_input(spark, data_dir, "arrival_snapshots"))
