"""The fact table: one typed, geolocated row per disruption, with a stable surrogate key."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wayfeed.functions import alias_columns
from wayfeed.functions.labels import corridor_name, severity_score
from wayfeed.functions.positions import position
from wayfeed.functions.times import audit_timestamp, parse_instant
from wayfeed.operators.constraints import (
    truncate_padding,
    build_length_rules,
    validate_primary_key,
    split_by_length_limits,
    split_by_rules,
)
from wayfeed.operators.joins import materialize
from wayfeed.operators.merge import (
    assign_surrogate_keys,
    get_latest_records,
    upsert_partial,
)
from wayfeed.operators.shape import conform_columns, with_defaults
from wayfeed.plans.prepared import max_subquery
from wayfeed.schemas import (
    CORRIDOR_MAX_LENGTHS,
    DISRUPTION_FIELDS,
    FACT_MAX_LENGTHS,
    FACT_SCHEMA,
    FEED_ORDER,
)
from wayfeed.session import checkpoint, resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

_IMMUTABLE_COLUMNS = ("disruption_id", "surrogate_key", "inserted_at")


def build_fact_columns(disruptions: DataFrame) -> DataFrame:
    """Derive fact columns from the source fields, with times as instants and coordinates in the correct axis order."""
    return with_defaults(disruptions, {"corridor_name": corridor_name()}).select(
        *alias_columns(disruption_id="id"),
        "category",
        *alias_columns(
            severity_level="severity",
            severity_score=severity_score(),
            location_name="location",
        ),
        "corridor_name",
        "comments",
        *alias_columns(**position("point", "DECIMAL(9, 6)")),
        *alias_columns(
            geom="IF(longitude IS NULL, NULL, struct(double(longitude) AS lon, double(latitude) AS lat))",
            start_at=parse_instant("startdatetime"),
            end_at=parse_instant("enddatetime"),
            updated_at=parse_instant("lastmoddatetime"),
        ),
    )


def upsert_facts(
    existing: DataFrame | None, disruptions: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Upsert disruptions into the facts. Existing rows keep their key and ``inserted_at``; new rows get higher keys."""
    max_key = (
        0 if existing is None else existing.agg(F.max("surrogate_key")).first()[0] or 0
    )
    defaults = {"inserted_at": audit_timestamp(run_at), "is_active": lit(True)}
    incoming = with_defaults(build_fact_columns(disruptions), defaults)
    incoming = conform_columns(
        assign_surrogate_keys(incoming, "disruption_id", max_key), FACT_SCHEMA
    )
    if existing is None:
        return incoming
    update_columns = [
        name for name in incoming.columns if name not in _IMMUTABLE_COLUMNS
    ]
    return upsert_partial(existing, incoming, ["disruption_id"], update_columns)


def with_active_flag(facts: DataFrame, active_records: DataFrame) -> DataFrame:
    """Set ``is_active`` to whether the ``id`` is in ``active_records``; many disruptions overrun their announced end."""
    active_ids = materialize(
        active_records.selectExpr("id AS disruption_id", "true AS listed").distinct()
    )
    flagged = facts.join(active_ids.broadcast_if_small(), "disruption_id", "left")
    return flagged.withColumn("is_active", expr("listed IS NOT NULL")).select(
        *facts.columns
    )


def load_facts(
    disruptions: DataFrame,
    out_dir: str,
    run_at: datetime | None = None,
    max_lengths: Mapping[str, int] = FACT_MAX_LENGTHS | CORRIDOR_MAX_LENGTHS,
    active_records: DataFrame | None = None,
) -> DataFrame:
    """Merge disruptions into ``<out_dir>/fact``, creating it if needed, and return the table.

    Rows that exceed ``max_lengths`` go to ``<out_dir>/rejected_rows/fact``, as do rows whose id collides with a
    shorter id once its padding is truncated. The new table is published only if ``surrogate_key`` and
    ``disruption_id`` are each non-null and unique.
    """
    spark = disruptions.sparkSession
    table = Table(spark, f"{out_dir}/fact")
    records = disruptions.select(
        *DISRUPTION_FIELDS, *alias_columns(corridor_name=corridor_name())
    )
    valid_df, rejected_df = split_by_length_limits(records, "id", max_lengths)
    facts = upsert_facts(table.read() if table.exists() else None, valid_df, run_at)
    if active_records is not None:
        facts = with_active_flag(facts, active_records)

    def validate_keys(staged_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: validate_primary_key(staged_df, ["surrogate_key"]),
            lambda: validate_primary_key(staged_df, ["disruption_id"]),
        )

    run_concurrently(
        spark,
        lambda: table.replace(facts, check=validate_keys),
        lambda: Table(spark, f"{out_dir}/rejected_rows/fact").append_new(
            rejected_df, ["id", "reasons"]
        ),
    )
    return table.read()


def merge_snapshots(
    initial_silver: DataFrame,
    snapshots: DataFrame,
    out_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Merge each disruption's latest record into the fact table, and return every row with its merge ``action``.

    If the table does not exist, it is first loaded from ``initial_silver``. A disruption is active if it
    appears in the latest snapshot.
    """
    table = Table(initial_silver.sparkSession, f"{out_dir}/fact")
    records = truncate_padding(
        snapshots.filter("id IS NOT NULL"), FACT_MAX_LENGTHS
    ).select(*DISRUPTION_FIELDS, *FEED_ORDER)
    latest_records, previous_facts = run_concurrently(
        initial_silver.sparkSession,
        lambda: checkpoint(get_latest_records(records, ["id"], FEED_ORDER)),
        lambda: (
            table.read()
            if table.exists()
            else load_facts(initial_silver, out_dir, run_at, FACT_MAX_LENGTHS)
        ),
    )
    active_records = latest_records.filter(
        col("snapshot_ts") == max_subquery(snapshots, "snapshot_ts")
    )
    facts = load_facts(
        latest_records, out_dir, run_at, FACT_MAX_LENGTHS, active_records
    )

    previous_keys = previous_facts.selectExpr(
        "disruption_id", "surrogate_key AS previous_key"
    )
    merged_ids = split_by_rules(latest_records, build_length_rules(FACT_MAX_LENGTHS))[
        0
    ].selectExpr("id AS disruption_id", "true AS merged")
    action_sql = "CASE WHEN previous_key IS NULL THEN 'inserted' WHEN merged THEN 'updated' ELSE 'kept' END"
    return (
        facts.join(previous_keys, "disruption_id", "left")
        .join(merged_ids, "disruption_id", "left")
        .select(
            "disruption_id",
            "surrogate_key",
            "previous_key",
            *alias_columns(action=action_sql),
            "category",
            "severity_level",
            "severity_score",
            "start_at",
            "end_at",
            "is_active",
        )
    )


def fact_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Build the typed geospatial fact table from the silver table."""
    silver = read_input(spark, data_dir, "road_disruptions")
    return load_facts(
        silver, resolve_output_dir(spark, "fact_table_load", out_dir), run_at
    )


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Merge new snapshots into the fact table, preserving surrogate keys and flagging rows still in the feed."""
    return merge_snapshots(
        read_input(spark, data_dir, "road_disruptions"),
        read_input(spark, data_dir, "disruption_snapshots"),
        resolve_output_dir(spark, "fact_incremental_merge", out_dir),
        run_at,
    )
