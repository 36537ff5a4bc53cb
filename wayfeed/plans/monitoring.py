"""Feed monitoring: API response health, schema drift and file delivery gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wayfeed.functions import alias_columns
from wayfeed.functions.json_values import json_type_sql
from wayfeed.functions.times import seconds_between, timestamp_literal
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import union_batches
from wayfeed.plans.prepared import build_snapshot_calendar
from wayfeed.schemas import FEED_TABLES
from wayfeed.session import checkpoint
from wayfeed.sources.inputs import read_input
from wayfeed.sources.responses import (
    explode_variant_records,
    parse_payloads,
    record_type,
)

LATE_AFTER = "INTERVAL 1 HOUR"


def summarize_response_health(responses: DataFrame) -> DataFrame:
    """Aggregate API call outcomes, retries and record counts by day."""
    # Parsing with no fields still validates the whole body and counts its records.
    parsed = parse_payloads(responses, record_type([]))
    return parsed.groupBy(*alias_columns(service_date="date(snapshot_ts)")).agg(
        *alias_columns(
            calls="count(*)",
            retries="count_if(attempt > 1)",
            unanswered="count_if(problem = 'no_answer')",
            throttled="count_if(http_status = 429)",
            other_errors="count_if(problem = 'error_status' AND http_status != 429)",
            unreadable="count_if(problem IN ('no_body', 'malformed_body'))",
            empty="count_if(records IS NOT NULL AND size(records) = 0)",
            usable_share="count(records) / count(*)",
            records="sum(IF(records IS NULL, 0, size(records)))",
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records by snapshot, field path and JSON type, flagging new path and type combinations.

    Records are grouped by schema hash (``shape``). Only one sample per schema is traversed, one
    nesting level at a time, with no depth limit.
    """
    current_level = checkpoint(
        explode_variant_records(responses)
        .groupBy(
            "snapshot_ts", *alias_columns(shape="sha2(schema_of_variant(record), 256)")
        )
        .agg(
            *alias_columns(
                records="count(*)",
                value="first(record)",
                field_path="CAST(NULL AS STRING)",
            )
        )
    )
    snapshot_totals = materialize(
        current_level.groupBy("snapshot_ts").agg(
            *alias_columns(all_records="sum(records)")
        ),
        first="min(snapshot_ts)",
    )
    fields_by_level = []
    while True:
        members = materialize(
            _explode_object_members(current_level),
            objects="count_if(json_type = 'object')",
        )
        fields_by_level.append(members.df.drop("value"))
        if not members.metrics["objects"]:
            break
        current_level = members.df.filter("json_type = 'object'")

    grouped_fields = (
        union_batches(*fields_by_level)
        .distinct()
        .groupBy("snapshot_ts", "field_path", "json_type")
    )
    is_new = (
        "snapshot_ts = min(snapshot_ts) OVER (PARTITION BY field_path, json_type) "
        f"AND snapshot_ts > {timestamp_literal(snapshot_totals.metrics['first'])}"
    )
    return lookup_join(
        grouped_fields.agg(*alias_columns(records="sum(records)")),
        snapshot_totals,
        ["snapshot_ts"],
    ).selectExpr(
        "* EXCEPT (all_records)",
        "records / all_records AS share",
        f"{is_new} AS is_new",
    )


def _explode_object_members(objects: DataFrame) -> DataFrame:
    """Explode each object in ``value`` into one row per key, setting non-object values to null."""
    return (
        objects.selectExpr(
            "*", "explode(CAST(value AS MAP<STRING, VARIANT>)) AS (key, member)"
        )
        .withColumn("json_type", expr(json_type_sql("member")))
        .select(
            "snapshot_ts",
            "shape",
            "records",
            "json_type",
            *alias_columns(
                field_path="concat_ws('.', field_path, key)",
                value="IF(json_type = 'object', member, NULL)",
            ),
        )
    )


def find_delivery_gaps(snapshots: DataFrame) -> DataFrame:
    """Find snapshots where an area's file is ``missing``, ``overtaken`` (landed after a newer one) or ``late``.

    Missing files are derived from gaps between an area's deliveries to avoid cross joining areas and snapshots.
    """
    deliveries = checkpoint(
        snapshots.groupBy("area_id", "snapshot_ts").agg(
            *alias_columns(
                landing="max(landed_at)", records="count(DISTINCT record_id)"
            )
        )
    )
    calendar = materialize(
        build_snapshot_calendar(deliveries).select("snapshot_ts", "countdown")
    )
    newest_first_window = over(["area_id"], "countdown")
    sequenced_deliveries = lookup_join(deliveries, calendar, ["snapshot_ts"]).select(
        "*",
        *alias_columns(
            newer=f"lag(countdown, 1, 0) {newest_first_window}",
            is_oldest=f"lead(countdown) {newest_first_window} IS NULL",
            newer_landing=f"min(landing) {over(['area_id'], 'countdown', 'before')}",
        ),
    )
    is_late = f"landing - snapshot_ts > {LATE_AFTER}"
    status = f"CASE WHEN newer_landing < landing THEN 'overtaken' WHEN {is_late} THEN 'late' END"
    delivery_statuses = sequenced_deliveries.select(
        "area_id",
        "snapshot_ts",
        *alias_columns(
            status=status,
            delay_seconds=seconds_between("snapshot_ts", "landing").cast("double"),
        ),
        "records",
    )
    missing_ranks = f"array_remove(sequence(newer + 1, IF(is_oldest, {calendar.rows}, countdown)), countdown)"
    missing = lookup_join(
        sequenced_deliveries.selectExpr(
            "area_id", f"explode({missing_ranks}) AS countdown"
        ),
        calendar,
        ["countdown"],
    )
    return union_batches(
        delivery_statuses.filter("status IS NOT NULL"),
        missing.selectExpr(
            "area_id", "snapshot_ts", "'missing' AS status", "0L AS records"
        ),
    )


def feed_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, throttling, errors and unusable responses per feed and day."""
    return union_batches(
        *(
            summarize_response_health(read_input(spark, data_dir, table)).select(
                *alias_columns(feed=lit(feed)), "*"
            )
            for feed, table in FEED_TABLES.items()
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the road feed's schema to detect new fields, renames and type changes."""
    return detect_schema_drift(read_input(spark, data_dir, "road_responses"))


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, late and out-of-order files per area and snapshot."""
    return find_delivery_gaps(read_input(spark, data_dir, "disruption_snapshots"))
