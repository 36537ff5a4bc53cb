"""Streaming jobs for bus predictions: ingestion, 15-minute window aggregation and vehicle tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wayfeed.functions import alias_columns
from wayfeed.functions.times import EPOCH
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.shape import union_batches
from wayfeed.plans.journeys import NEXT_STOP
from wayfeed.plans.prepared import DUE_AT, PLAUSIBLE_SECONDS, filter_complete_arrivals
from wayfeed.schemas import ARRIVAL_FIELDS
from wayfeed.session import checkpoint, resolve_output_dir, run_concurrently
from wayfeed.sources.merging import MergeTable
from wayfeed.sources.responses import (
    parse_arrival_responses,
    unusable_responses,
    explode_valid_records,
)
from wayfeed.sources.table import Table, build_range_predicate
from wayfeed.streaming.runner import run_streaming_job

WINDOW_MINUTES = 15
MAX_LATENESS = "INTERVAL 1 HOUR"

LANDED_SCHEMA = (
    "response_id BIGINT, snapshot_ts TIMESTAMP_NTZ, vehicleid STRING, stationname STRING, lineid STRING, "
    "linename STRING, direction STRING, timetostation BIGINT, towards STRING, expected_at TIMESTAMP_NTZ, "
    "snapshot_date DATE"
)
WINDOW_SCHEMA = "lineid STRING, window_start TIMESTAMP_NTZ, predictions BIGINT, due_soon BIGINT, seconds BIGINT"
POSITION_SCHEMA = (
    "vehicleid STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, timetostation BIGINT, lineid STRING, "
    "direction STRING, stationname STRING"
)


class ArrivalLanding:
    """Writes each response's deduplicated predictions to an append-only table partitioned by date."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._predictions = Table(
            spark, f"{out_dir}/predictions", partition_by="snapshot_date"
        ).ensure(LANDED_SCHEMA)
        self._unusable = Table(spark, f"{out_dir}/unusable_responses")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of raw responses. Each response is one row, so its duplicates never span batches."""
        parsed_df = checkpoint(parse_arrival_responses(batch_df))
        predictions_df = (
            explode_valid_records(parsed_df)
            .toDF("response_id", "snapshot_ts", *ARRIVAL_FIELDS)
            .distinct()
            .withColumn("expected_at", expr(f"IF({PLAUSIBLE_SECONDS}, {DUE_AT}, NULL)"))
            .withColumn("snapshot_date", expr("date(snapshot_ts)"))
        )
        run_concurrently(
            self._predictions.spark,
            lambda: self._predictions.append(predictions_df, batch_id),
            lambda: self._unusable.append(unusable_responses(parsed_df), batch_id),
        )

    def read(self) -> DataFrame:
        """Return all predictions ingested so far."""
        return self._predictions.read().drop("snapshot_date")


class ArrivalWindows:
    """Aggregates predictions per line and 15-minute window, excluding duplicates and rows beyond ``MAX_LATENESS``.

    Lateness is based on each row's ingestion time rather than a watermark, so batch order does not
    matter. Counted rows are partitioned by date and sorted by timestamp, and each batch scans only the
    rows in its own windows for deduplication.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, due_soon_seconds: int = 120
    ) -> None:
        self._due_soon_seconds = due_soon_seconds
        self._windows = MergeTable(
            spark, f"{out_dir}/windows", "lineid", self._combine
        ).start_empty(WINDOW_SCHEMA)
        self._counted = Table(
            spark,
            f"{out_dir}/counted",
            partition_by="snapshot_date",
            sort_by="snapshot_ts",
        )
        self._too_late = Table(spark, f"{out_dir}/late_rows")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of predictions."""
        is_late = f"landed_at - snapshot_ts > {MAX_LATENESS}"
        run_concurrently(
            self._counted.spark,
            lambda: self._count(
                batch_df.filter(
                    f"lineid != '' AND {PLAUSIBLE_SECONDS} AND NOT {is_late}"
                ),
                batch_id,
            ),
            lambda: self._too_late.append(batch_df.filter(is_late), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current window aggregates."""
        return self._windows.read().selectExpr(
            "* EXCEPT (seconds)", "seconds / predictions AS avg_seconds"
        )

    def _count(self, predictions_df: DataFrame, batch_id: int) -> None:
        """Persist unseen predictions, then merge the rows persisted for this batch into the window aggregates."""
        if not self._counted.has_batch(batch_id):
            self._counted.append(self._uncounted(predictions_df), batch_id)
        window_start_minutes = f"hour(snapshot_ts) * 60 + minute(snapshot_ts) DIV {WINDOW_MINUTES} * {WINDOW_MINUTES}"
        increments_df = self._counted.read_last_write().select(
            "lineid",
            *alias_columns(
                window_start=f"CAST(snapshot_date AS TIMESTAMP_NTZ) + ({window_start_minutes}) * INTERVAL 1 MINUTE",
                predictions="1L",
                due_soon=f"bigint(timetostation <= {self._due_soon_seconds})",
                seconds="timetostation",
            ),
        )
        self._windows.merge(increments_df, batch_id)

    def _uncounted(self, predictions_df: DataFrame) -> DataFrame:
        predictions_df = predictions_df.selectExpr(
            "snapshot_ts", *ARRIVAL_FIELDS, "date(snapshot_ts) AS snapshot_date"
        )
        if not self._counted.exists():
            return predictions_df.distinct()
        join_keys = ["snapshot_date", "snapshot_ts", "lineid"]
        batch_polls = materialize(predictions_df.select(*join_keys).distinct())
        window_index_sql = f"bigint(snapshot_ts - {EPOCH}) DIV {60 * WINDOW_MINUTES}"
        date_pruned_df = self._counted.read().filter(
            build_range_predicate(batch_polls.df, "snapshot_date", "snapshot_date")
        )
        time_pruned_df = date_pruned_df.filter(
            build_range_predicate(
                batch_polls.df, "snapshot_ts", window_index_sql, "snapshot_date"
            )
        )
        counted_df = lookup_join(
            time_pruned_df, batch_polls, join_keys, "left_semi"
        ).withColumn("is_counted", lit(True))
        return (
            union_batches(predictions_df, counted_df)
            .groupBy(*predictions_df.columns)
            .agg(*alias_columns(is_new="count(is_counted) = 0"))
            .filter("is_new")
            .drop("is_new")
        )

    @staticmethod
    def _combine(windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy("lineid", "window_start").agg(
            *alias_columns(
                predictions="sum(predictions)",
                due_soon="sum(due_soon)",
                seconds="sum(seconds)",
            )
        )


class VehiclePositions:
    """Tracks each vehicle's line and next stop as of its latest poll. Vehicle state never expires."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._positions = MergeTable(
            spark, f"{out_dir}/positions", "vehicleid", self._combine
        )
        self._positions.start_empty(POSITION_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of predictions."""
        positions_df = filter_complete_arrivals(batch_df).selectExpr(
            "vehicleid",
            "snapshot_ts AS first_seen",
            "snapshot_ts AS last_seen",
            f"inline(array({NEXT_STOP}))",
        )
        self._positions.merge(positions_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current vehicle positions."""
        return self._positions.read().selectExpr(
            "* EXCEPT (timetostation, stationname)",
            "stationname AS next_station",
            "last_seen + timetostation * INTERVAL 1 SECOND AS expected_at",
        )

    @staticmethod
    def _combine(positions_df: DataFrame) -> DataFrame:
        latest_next_stop_sql = (
            f"min(struct({EPOCH} - last_seen AS age, {NEXT_STOP} AS stop)).stop"
        )
        return (
            positions_df.groupBy("vehicleid")
            .agg(
                *alias_columns(
                    first_seen="min(first_seen)",
                    last_seen="max(last_seen)",
                    stop=latest_next_stop_sql,
                )
            )
            .select("vehicleid", "first_seen", "last_seen", "stop.*")
        )


def stream_arrivals_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse a stream of raw arrival responses into a table of predictions with expected arrival times."""
    out_dir = resolve_output_dir(spark, "stream_arrivals_landing", out_dir)
    return run_streaming_job(
        spark,
        data_dir,
        "arrival_responses",
        lambda: ArrivalLanding(spark, out_dir),
        out_dir,
        every,
    )


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate a stream of bus predictions per line and 15-minute window."""
    out_dir = resolve_output_dir(spark, "stream_arrival_windows", out_dir)
    return run_streaming_job(
        spark,
        data_dir,
        "arrival_snapshots",
        lambda: ArrivalWindows(spark, out_dir),
        out_dir,
        every,
    )


def stream_vehicle_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's latest known line and next stop from a stream of predictions."""
    out_dir = resolve_output_dir(spark, "stream_vehicle_positions", out_dir)
    return run_streaming_job(
        spark,
        data_dir,
        "arrival_snapshots",
        lambda: VehiclePositions(spark, out_dir),
        out_dir,
        every,
    )
