"""Keep gold in sync with a changing silver table: nightly refreshes and pruning of stale groups."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wayfeed.functions import alias_columns
from wayfeed.functions.times import timestamp_literal
from wayfeed.operators.constraints import ConstraintError, split_by_rules
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.merge import get_latest_records, upsert_full
from wayfeed.operators.ordered import RunningAggregate, over, with_running_aggregates
from wayfeed.operators.shape import union_batches
from wayfeed.plans.gold import (
    GOLD_SOURCE_COLUMNS,
    GOLD_REJECTION_RULES,
    compute_gold_measures,
    compute_gold_totals,
    compute_contributions,
    mean_hours_sql,
    apply_sign,
    sum_totals,
    upsert_daily_stats,
)
from wayfeed.plans.prepared import with_clock_times
from wayfeed.plans.silver import Backlog
from wayfeed.schemas import FEED_ORDER, FILE_LOAD_KEY, GOLD_KEY, GOLD_SCHEMA
from wayfeed.session import checkpoint, resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

_NEXT_NIGHTLY_RUN = "CAST(date(landed_at) + 1 AS TIMESTAMP_NTZ)"


def catch_up_gold(
    initial_silver: DataFrame,
    snapshots: DataFrame,
    out_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Backfill all nightly runs up to ``run_at`` in one batch. A run is due at the end of each day on which files landed.

    Silver starts from ``initial_silver``, which must not already include these files, and accepted loads are
    applied in landing order. The result is the same as running ``refresh_gold`` every night, but is computed
    incrementally: each row version is added to its group when first seen and subtracted when superseded.

    Silver as of the last processed night is saved to ``<out_dir>/nightly_silver``, so later calls read only files
    that have landed since. Gold is left unchanged if it already reflects the last due run or a later one.
    """
    spark = initial_silver.sparkSession
    gold = Table(spark, f"{out_dir}/gold").ensure(GOLD_SCHEMA)
    silver_state = Table(spark, f"{out_dir}/nightly_silver")
    if watermark := silver_state.version().source:
        initial_silver, snapshots = silver_state.read(), snapshots.filter(
            col("landed_at") >= lit(watermark).cast("timestamp_ntz")
        )
    schedule, backlog = run_concurrently(
        spark,
        lambda: _build_run_schedule(snapshots, run_at),
        lambda: Backlog(snapshots, FILE_LOAD_KEY),
    )
    if (
        schedule.rows
        and gold.read()
        .filter(f"last_updated >= {timestamp_literal(schedule.metrics['last'])}")
        .isEmpty()
    ):
        versions = checkpoint(
            _build_nightly_versions(initial_silver, backlog, schedule)
        )
        valid_df, rejected_df = split_by_rules(versions, GOLD_REJECTION_RULES)
        run_concurrently(
            spark,
            lambda: upsert_daily_stats(
                _compute_latest_stats(valid_df, schedule), out_dir
            ),
            lambda: Table(spark, f"{out_dir}/unfit_rows").replace(
                rejected_df.select(*GOLD_SOURCE_COLUMNS, "night", "reasons")
            ),
            lambda: backlog.set_rejected_aside(out_dir),
        )
        silver_state.replace(
            versions.filter("replaced IS NULL").select(*GOLD_SOURCE_COLUMNS),
            source=str(schedule.metrics["last"]),
        )
    return gold.read()


def _build_run_schedule(
    snapshots: DataFrame, run_at: datetime | None
) -> MaterializedFrame:
    """Return each run time (``night``) with the previous one (``night_before``), at most one row per calendar day."""
    run_times = snapshots.select(*alias_columns(night=_NEXT_NIGHTLY_RUN)).distinct()
    if run_at:
        run_times = run_times.filter(f"night <= {timestamp_literal(run_at)}")
    schedule = with_running_aggregates(
        run_times,
        [],
        "night",
        slab=None,
        night_before=RunningAggregate("max", "night", "before"),
    )
    return materialize(schedule, first="min(night)", last="max(night)")


def _build_nightly_versions(
    initial_silver: DataFrame, backlog: Backlog, schedule: MaterializedFrame
) -> DataFrame:
    """Build the row version history. Each version is valid from the run at ``night`` until the run at ``replaced``."""
    incoming = backlog.accepted.select(
        *GOLD_SOURCE_COLUMNS, *backlog.load, *alias_columns(night=_NEXT_NIGHTLY_RUN)
    )
    records = union_batches(
        incoming.filter(f"night <= {timestamp_literal(schedule.metrics['last'])}"),
        initial_silver.select(
            *GOLD_SOURCE_COLUMNS,
            *alias_columns(night=timestamp_literal(schedule.metrics["first"])),
        ),
    )
    versions = get_latest_records(records, ["id", "night"], backlog.load).drop(
        *backlog.load
    )
    return with_clock_times(
        versions.select(
            "*", *alias_columns(replaced=f"lead(night) {over(['id'], 'night')}")
        )
    )


def _compute_latest_stats(
    versions: DataFrame, schedule: MaterializedFrame
) -> DataFrame:
    """Compute each group's measures as of the last run in which it had rows, with that run time as ``last_updated``."""
    row_deltas = compute_contributions(versions, ["night", "replaced"]).selectExpr(
        *GOLD_KEY,
        "disruptions",
        "seconds",
        "stack(2, night, 1, replaced, -1) AS (night, sign)",
    )
    group_deltas = sum_totals(
        apply_sign(row_deltas.filter("night IS NOT NULL")), [*GOLD_KEY, "night"]
    )
    cumulative_window = over(GOLD_KEY, "night", "so_far")
    running_totals = group_deltas.select(
        *GOLD_KEY,
        "night",
        *alias_columns(
            disruptions=f"sum(disruptions) {cumulative_window}",
            seconds=f"sum(seconds) {cumulative_window}",
            next_change=f"lead(night) {over(GOLD_KEY, 'night')}",
        ),
    )
    # If a change follows a group's last non-empty state, that change empties the group.
    latest_totals = get_latest_records(
        running_totals.filter("disruptions > 0"), GOLD_KEY, ["night"]
    )
    latest_totals = lookup_join(
        latest_totals,
        schedule.renamed("next_change", "night_before"),
        ["next_change"],
        "left",
    )
    last_updated_sql = (
        f"coalesce(night_before, {timestamp_literal(schedule.metrics['last'])})"
    )
    return compute_gold_measures(
        latest_totals.withColumn("last_updated", expr(last_updated_sql)),
        ["last_updated"],
    )


def prune_gold(
    old_silver: DataFrame, new_silver: DataFrame, out_dir: str, run_at: datetime
) -> DataFrame:
    """Build gold from ``old_silver``, then apply and return the changes needed to match ``new_silver``.

    The updated table is published only if it equals the aggregates computed from ``new_silver``.
    """
    spark = old_silver.sparkSession
    gold = Table(spark, f"{out_dir}/gold")
    changes_table = Table(spark, f"{out_dir}/gold_changes")
    last_updated = expr(timestamp_literal(run_at)).alias("last_updated")
    old_totals, new_totals = run_concurrently(
        spark,
        lambda: checkpoint(compute_gold_totals(old_silver)),
        lambda: checkpoint(compute_gold_totals(new_silver)),
    )
    run_concurrently(
        spark,
        lambda: gold.replace(
            compute_gold_measures(old_totals).select("*", last_updated)
        ),
        lambda: changes_table.replace(_changes(old_totals, new_totals)),
    )

    def validate_against_new_totals(staged_df: DataFrame) -> None:
        expected = compute_gold_measures(new_totals).withColumn("side", lit(-1))
        combined = (
            staged_df.drop("last_updated").withColumn("side", lit(1)).union(expected)
        )
        if (
            not combined.groupBy(*combined.columns[:-1])
            .agg(F.sum("side").alias("excess"))
            .filter("excess != 0")
            .isEmpty()
        ):
            raise ConstraintError(
                "Gold would differ from the new summary after the changes"
            )

    changes = changes_table.read()
    upserts = changes.filter("action != 'delete'").select(
        *GOLD_KEY, "new_total", "new_avg_hours", last_updated
    )
    gold.replace(
        gold.read().join(changes, list(GOLD_KEY), "left_anti").union(upserts),
        check=validate_against_new_totals,
    )
    return changes


def _changes(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    joined = old_totals.toDF(*GOLD_KEY, "old_disruptions", "old_seconds").join(
        new_totals.toDF(*GOLD_KEY, "new_disruptions", "new_seconds"),
        list(GOLD_KEY),
        "full_outer",
    )
    return joined.filter(
        "NOT (old_disruptions <=> new_disruptions AND old_seconds <=> new_seconds)"
    ).select(
        *GOLD_KEY,
        *alias_columns(
            action="CASE WHEN old_disruptions IS NULL THEN 'insert' WHEN new_disruptions IS NULL THEN 'delete' "
            "ELSE 'update' END",
            old_total="int(old_disruptions)",
            old_avg_hours=mean_hours_sql("old_seconds", "old_disruptions"),
            new_total="int(new_disruptions)",
            new_avg_hours=mean_hours_sql("new_seconds", "new_disruptions"),
        ),
    )


def gold_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run the nightly gold refreshes due by ``run_at`` (all of them by default) and return the gold table."""
    return catch_up_gold(
        read_input(spark, data_dir, "road_disruptions"),
        read_input(spark, data_dir, "disruption_snapshots"),
        resolve_output_dir(spark, "gold_daily_refresh", out_dir),
        run_at,
    )


def gold_prune_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Sync gold with each disruption's latest record, deleting stale groups, and return the changes."""
    old_silver = read_input(spark, data_dir, "road_disruptions").select(
        *GOLD_SOURCE_COLUMNS
    )
    records = read_input(spark, data_dir, "disruption_snapshots").filter(
        "id IS NOT NULL"
    )
    new_silver = upsert_full(
        old_silver,
        get_latest_records(
            records.select(*GOLD_SOURCE_COLUMNS, *FEED_ORDER), ["id"], FEED_ORDER
        ),
        ["id"],
    )
    return prune_gold(
        old_silver,
        new_silver,
        resolve_output_dir(spark, "gold_prune_changes", out_dir),
        run_at or datetime.now(UTC),
    )
