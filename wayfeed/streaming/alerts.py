"""Streaming alerts for operators: disruption severity increases and bus stops near serious disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.functions.labels import severity_score
from wayfeed.operators.joins import materialize
from wayfeed.operators.merge import get_latest_records
from wayfeed.operators.spatial import distance_join
from wayfeed.plans.history import SNAPSHOT_WINDOW
from wayfeed.plans.prepared import POSITION, filter_located_stops, with_positions
from wayfeed.session import resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.merging import KeySet, MergeTable
from wayfeed.streaming.runner import run_streaming_job

ALERT_SCHEMA = (
    "id STRING, batch_id BIGINT, alerts ARRAY<STRUCT<snapshot_ts: TIMESTAMP_NTZ, previous_ts: TIMESTAMP_NTZ, "
    "from_severity: STRING, to_severity: STRING, location: STRING>>"
)
WARNING_SCHEMA = "id STRING, stop_id BIGINT, first_warned TIMESTAMP_NTZ, last_warned TIMESTAMP_NTZ, min_distance_m DOUBLE"


def detect_severity_increases(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots with a higher severity than the ID's previous scored one. Expects one row per ID and poll."""
    return (
        snapshots_df.withColumn("score", severity_score())
        .filter("score IS NOT NULL")
        .select(
            "*",
            *alias_columns(
                previous=f"lag(struct(snapshot_ts, severity, score)) {SNAPSHOT_WINDOW}"
            ),
        )
        .filter("score > previous.score")
        .select(
            "id",
            "snapshot_ts",
            *alias_columns(
                previous_ts="previous.snapshot_ts",
                from_severity="previous.severity",
                to_severity="severity",
            ),
            "location",
        )
    )


class SeverityAlerts:
    """Maintains an alert for each increase in a disruption's severity.

    A late record can add, update or retract an alert, so all snapshots are retained and alerts are recomputed
    for the IDs in each micro-batch. Alerts are stored as one array per ID, and the latest batch takes precedence.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._listings = MergeTable(
            spark,
            f"{out_dir}/listings",
            "id",
            lambda df: get_latest_records(df, ["id", "snapshot_ts"], ["record_id"]),
        )
        self._alerts = MergeTable(
            spark,
            f"{out_dir}/alerts",
            "id",
            lambda df: get_latest_records(df, ["id"], ["batch_id"]),
        ).start_empty(ALERT_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of disruption snapshots."""
        if self._alerts.table.has_batch(batch_id):
            return
        snapshots_df = batch_df.filter("id IS NOT NULL").select(
            "id", "snapshot_ts", "record_id", "severity", "location"
        )
        affected_keys, _ = run_concurrently(
            self._alerts.table.spark,
            lambda: KeySet(snapshots_df.select("id").distinct(), "id"),
            lambda: self._listings.merge(snapshots_df, batch_id),
        )
        alerts_df = detect_severity_increases(self._listings.read_keys(affected_keys))
        alerts_by_id_df = alerts_df.groupBy("id").agg(
            *alias_columns(alerts=f"collect_list({struct_sql(alerts_df.columns[1:])})")
        )
        batch_keys_df = affected_keys.rows.select(
            "id", *alias_columns(batch_id=f"{batch_id}L")
        )
        self._alerts.merge(batch_keys_df.join(alerts_by_id_df, "id", "left"), batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read().selectExpr("id", "inline(alerts)")


class StopWarnings:
    """Maintains one warning per serious disruption and stop within ``metres`` of it. Warnings are never retracted."""

    def __init__(self, stops: DataFrame, out_dir: str, metres: float = 250.0) -> None:
        self._stops = materialize(
            filter_located_stops(stops).select("stop_id", *POSITION)
        )
        self._metres = metres
        self._warnings = MergeTable(
            stops.sparkSession, f"{out_dir}/warnings", "id", self._combine
        )
        self._warnings.start_empty(WARNING_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of disruption snapshots, joining each distinct (id, point) to the stops only once."""
        locations_df = (
            batch_df.filter("id IS NOT NULL AND severity = 'Serious'")
            .groupBy("id", "point")
            .agg(
                *alias_columns(
                    first_warned="min(snapshot_ts)", last_warned="max(snapshot_ts)"
                )
            )
        )
        warnings_df = distance_join(
            with_positions(locations_df), self._stops, self._metres
        ).selectExpr(
            "id",
            "near_stop_id AS stop_id",
            "first_warned",
            "last_warned",
            "distance_m AS min_distance_m",
        )
        self._warnings.merge(warnings_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current warnings."""
        return self._warnings.read()

    @staticmethod
    def _combine(warnings_df: DataFrame) -> DataFrame:
        return warnings_df.groupBy("id", "stop_id").agg(
            *alias_columns(
                first_warned="min(first_warned)",
                last_warned="max(last_warned)",
                min_distance_m="min(min_distance_m)",
            )
        )


def stream_severity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream disruption snapshots and maintain a table of severity increase alerts."""
    out_dir = resolve_output_dir(spark, "stream_severity_alerts", out_dir)
    return run_streaming_job(
        spark,
        data_dir,
        "disruption_snapshots",
        lambda: SeverityAlerts(spark, out_dir),
        out_dir,
        every,
    )


def stream_stop_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream disruption snapshots and match serious disruptions to nearby bus stops."""
    out_dir = resolve_output_dir(spark, "stream_stop_warnings", out_dir)
    stops_df = read_input(spark, data_dir, "bus_stops")
    return run_streaming_job(
        spark,
        data_dir,
        "disruption_snapshots",
        lambda: StopWarnings(stops_df, out_dir),
        out_dir,
        every,
    )
