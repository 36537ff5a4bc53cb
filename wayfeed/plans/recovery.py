"""Recover valid records from loads that were rejected in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.operators.constraints import (
    truncate_padding,
    build_length_rules,
    split_by_rules,
)
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.merge import get_latest_records, upsert_full
from wayfeed.operators.shape import empty_to_null
from wayfeed.plans.silver import Backlog, accumulated_table, replay_backlog
from wayfeed.schemas import (
    DISRUPTION_FIELDS,
    FEED_ORDER,
    FILE_LOAD_KEY,
    SILVER_MAX_LENGTHS,
)
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.inputs import read_inputs
from wayfeed.sources.table import Table

_REJECTION_RULES = {
    "missing_id": "id IS NULL",
    **build_length_rules(SILVER_MAX_LENGTHS),
    "conflicting_records": "conflicts",
}


def recover_rejected(
    snapshots: DataFrame, initial: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert the latest valid record per id from rejected loads into silver, unless a newer record exists.

    If the table does not exist, it is first built from ``initial`` and the accepted loads. A record is valid if it has
    an id, meets the length limits, and matches every other record with that id in its load. Invalid records are
    quarantined in ``<out_dir>/rejected_rows/recovery``.
    Returns the recovered rows with their ``action``. Rows merged by an earlier recovery are not merged again.
    """
    spark = snapshots.sparkSession
    backlog = Backlog(snapshots, FILE_LOAD_KEY)
    silver = accumulated_table(spark, out_dir)
    recovery_log = Table(spark, f"{out_dir}/recovered")
    if silver.exists():
        backlog.set_rejected_aside(out_dir)
    else:
        replay_backlog(backlog, initial, out_dir)
    valid, invalid = _validate_records(
        lookup_join(
            snapshots,
            backlog.rejected_table(out_dir).read().drop("reasons"),
            FILE_LOAD_KEY,
        )
    )
    Table(spark, f"{out_dir}/rejected_rows/recovery").append_new(
        invalid, [*FILE_LOAD_KEY, "record_id"]
    )

    loaded_timestamps = backlog.accepted.select("id", "snapshot_ts", "landed_at")
    loaded_timestamps = loaded_timestamps.union(
        initial.select("id", "extracted_at", "extracted_at")
    )
    watermarks = loaded_timestamps.groupBy("id").agg(
        *alias_columns(known_until="max(snapshot_ts)", stamped_until="max(landed_at)")
    )
    recovered = checkpoint(
        get_latest_records(
            valid.select(*DISRUPTION_FIELDS, *FEED_ORDER), ["id"], FEED_ORDER
        )
        .join(watermarks, "id", "left")
        .filter("known_until IS NULL OR snapshot_ts > known_until")
    )
    # A stored row with a later timestamp than these inputs came from a newer load and must not be overwritten.
    pending_upserts = materialize(
        recovered.join(
            recovery_log.ensure("id STRING, snapshot_ts TIMESTAMP_NTZ").read(),
            ["id", "snapshot_ts"],
            "left_anti",
        )
        .join(silver.read().selectExpr("id", "extracted_at AS stored_at"), "id", "left")
        .filter(
            "stored_at IS NULL OR stored_at <= greatest(stamped_until, snapshot_ts)"
        )
        .selectExpr(*DISRUPTION_FIELDS, "snapshot_ts AS extracted_at")
    )
    if pending_upserts.rows:
        silver.replace(upsert_full(silver.read_or(initial), pending_upserts, ["id"]))
        recovery_log.append(
            pending_upserts.df.selectExpr("id", "extracted_at AS snapshot_ts")
        )
    return recovered.selectExpr(
        *DISRUPTION_FIELDS,
        "snapshot_ts",
        "nvl2(known_until, 'update', 'insert') AS action",
    )


def _validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    normalized = checkpoint(
        truncate_padding(empty_to_null(records, DISRUPTION_FIELDS), SILVER_MAX_LENGTHS)
    )
    keys = [*FILE_LOAD_KEY, "id"]
    fields = struct_sql(DISRUPTION_FIELDS)
    conflicts = (
        normalized.groupBy(*keys)
        .agg(*alias_columns(conflicts=f"min({fields}) != max({fields})"))
        .filter("conflicts")
    )
    valid, invalid = split_by_rules(
        lookup_join(normalized, conflicts, keys, "left"), _REJECTION_RULES
    )
    return valid, invalid.drop("conflicts")


def rejected_load_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from rejected loads, skipping conflicting records and preserving newer rows."""
    tables = read_inputs(spark, data_dir, "disruption_snapshots", "road_disruptions")
    return recover_rejected(
        *tables, resolve_output_dir(spark, "rejected_load_recovery", out_dir)
    )
