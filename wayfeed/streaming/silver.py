"""Streaming upserts of road disruption records into the silver table, with incremental gold updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.operators.constraints import (
    truncate_padding,
    build_length_rules,
    split_by_rules,
)
from wayfeed.operators.shape import empty_to_null
from wayfeed.plans.gold import (
    GOLD_SOURCE_COLUMNS,
    compute_gold_measures,
    compute_gold_totals,
    sum_totals,
)
from wayfeed.schemas import (
    DISRUPTION_FIELDS,
    FEED_ORDER,
    SILVER_COLUMNS,
    SILVER_MAX_LENGTHS,
)
from wayfeed.session import resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import in_feed_order, open_silver_table, read_input
from wayfeed.sources.merging import KeySet
from wayfeed.sources.table import Table
from wayfeed.streaming.runner import run_streaming_job

_REJECTION_RULES = {
    "missing_id": "id IS NULL",
    **build_length_rules(SILVER_MAX_LENGTHS),
}
_TOTAL_COLUMNS = ("disruptions", "seconds")
# A null feed position sorts before that of any incoming record.
_NULL_FEED_POSITION_SQL = (
    "CAST(NULL AS STRUCT<snapshot_ts: TIMESTAMP_NTZ, record_id: BIGINT>)"
)


class StreamingSilver:
    """Silver table maintained by streaming upserts with row-level validation.

    Each row tracks the feed positions of its ``newest`` and ``oldest`` values, so a late-arriving record
    is merged in feed order instead of overwriting a newer one.
    """

    def __init__(self, initial: DataFrame, out_dir: str, partial: bool = False) -> None:
        self.spark = initial.sparkSession
        self._places = ("newest", "oldest") if partial else ("newest",)
        self.rejected = Table(self.spark, f"{out_dir}/rejected_rows")
        self.rows = open_silver_table(self.spark, out_dir).start_with(
            initial.select(
                *SILVER_COLUMNS,
                *alias_columns(**dict.fromkeys(self._places, _NULL_FEED_POSITION_SQL)),
            )
        )

    def judge(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch into valid records in the silver schema and invalid records with rejection reasons."""
        valid_df, invalid_df = split_by_rules(
            truncate_padding(
                empty_to_null(batch_df, DISRUPTION_FIELDS), SILVER_MAX_LENGTHS
            ),
            _REJECTION_RULES,
        )
        position_exprs = dict.fromkeys(self._places, struct_sql(FEED_ORDER))
        return (
            valid_df.select(
                *DISRUPTION_FIELDS,
                *alias_columns(extracted_at="snapshot_ts", **position_exprs),
            ),
            invalid_df,
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's valid records and append the invalid ones to the rejected rows table."""
        valid_df, invalid_df = self.judge(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.rows.merge(valid_df, batch_id),
            lambda: self.rejected.append(invalid_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current silver table."""
        return self.rows.read().select(*SILVER_COLUMNS)


class StreamingGold:
    """Daily statistics maintained incrementally from full upserts into the silver table.

    Each batch subtracts replaced rows from their groups and adds the new versions, so the full silver table
    is aggregated only once, at initialisation. Gold has one row per day and label pair, and stores exact
    totals alongside the measures.
    """

    def __init__(self, initial: DataFrame, out_dir: str) -> None:
        self.silver = StreamingSilver(initial, out_dir)
        self._gold = Table(initial.sparkSession, f"{out_dir}/gold")
        if not self._gold.exists():
            self._publish(compute_gold_totals(self.silver.read()))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update gold before silver, so a retried batch can still read the rows it replaces."""
        valid_df, invalid_df = self.silver.judge(batch_df)
        incoming_keys = KeySet(in_feed_order(valid_df), "id")
        existing_df = self.silver.rows.read_keys(incoming_keys)
        run_concurrently(
            self.silver.spark,
            lambda: self._apply(
                _compute_gold_deltas(existing_df, incoming_keys.rows), batch_id
            ),
            lambda: self.silver.rejected.append(invalid_df, batch_id),
        )
        self.silver.rows.merge(incoming_keys.rows, batch_id)

    def read(self) -> DataFrame:
        """Return the current daily statistics, excluding empty groups."""
        return self._gold.read().drop(*_TOTAL_COLUMNS)

    def _apply(self, deltas_df: DataFrame, batch_id: int) -> None:
        if not self._gold.has_batch(batch_id):
            self._publish(
                sum_totals(
                    deltas_df.union(self._gold.read().select(*deltas_df.columns))
                ),
                batch_id,
            )

    def _publish(self, totals_df: DataFrame, batch_id: int | None = None) -> None:
        self._gold.replace(
            compute_gold_measures(totals_df.filter("disruptions > 0"), _TOTAL_COLUMNS),
            batch_id=batch_id,
        )


def _compute_gold_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    row_sql = struct_sql(GOLD_SOURCE_COLUMNS)
    upserts_df = (
        incoming_df.selectExpr("id", f"{row_sql} AS new", "newest AS new_place")
        .join(
            existing_df.selectExpr("id", f"{row_sql} AS old", "newest AS old_place"),
            "id",
            "left",
        )
        .filter("old_place IS NULL OR old_place < new_place")
    )
    signed_rows_sql = "inline(array(struct(new AS moved, 1 AS sign), struct(old AS moved, -1 AS sign)))"
    return compute_gold_totals(
        upserts_df.selectExpr(signed_rows_sql).select("moved.*", "sign"), "sign"
    )


def stream_upsert_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming snapshots into the silver table, overwriting every field with the latest record."""
    out_dir = resolve_output_dir(spark, "stream_upsert_full", out_dir)
    initial_df = read_input(spark, data_dir, "road_disruptions")
    return run_streaming_job(
        spark,
        data_dir,
        "disruption_snapshots",
        lambda: StreamingSilver(initial_df, out_dir),
        out_dir,
        every,
    )


def stream_upsert_partial(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming snapshots, preserving each disruption's times and point from its earliest record."""
    out_dir = resolve_output_dir(spark, "stream_upsert_partial", out_dir)
    initial_df = read_input(spark, data_dir, "road_disruptions")
    return run_streaming_job(
        spark,
        data_dir,
        "disruption_snapshots",
        lambda: StreamingSilver(initial_df, out_dir, partial=True),
        out_dir,
        every,
    )


def stream_daily_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the daily statistics as snapshots arrive, moving corrected disruptions between groups."""
    out_dir = resolve_output_dir(spark, "stream_daily_stats", out_dir)
    initial_df = read_input(spark, data_dir, "road_disruptions")
    return run_streaming_job(
        spark,
        data_dir,
        "disruption_snapshots",
        lambda: StreamingGold(initial_df, out_dir),
        out_dir,
        every,
    )
