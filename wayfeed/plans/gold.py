"""Gold layer: disruption counts and mean durations by start date, category and severity.

Each disruption is counted once, with its full duration attributed to its start date as written in the source.
Durations are summed as exact decimals, so totals can be compared, added and subtracted without rounding drift.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wayfeed.functions import alias_columns
from wayfeed.functions.times import (
    truncate_to_month,
    seconds_between,
    timestamp_literal,
)
from wayfeed.operators.constraints import validate_primary_key, split_by_rules
from wayfeed.operators.joins import materialize
from wayfeed.operators.merge import upsert_full
from wayfeed.plans.prepared import with_clock_times
from wayfeed.schemas import GOLD_KEY, GOLD_SCHEMA
from wayfeed.session import resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table

# The silver columns on which gold depends.
GOLD_SOURCE_COLUMNS = ("id", "category", "severity", "startdatetime", "enddatetime")

# Reasons to reject a silver row from gold, whose key columns must be non-null.
GOLD_REJECTION_RULES = {
    "bad_start": "start_time IS NULL",
    "bad_end": "end_time IS NULL",
    "null_category": "category IS NULL",
    "null_severity": "severity IS NULL",
}
_BOTH_TIMES_NOT_NULL = "startdatetime IS NOT NULL AND enddatetime IS NOT NULL"


def mean_hours_sql(seconds_sql: str, count_sql: str) -> str:
    """Return SQL for a group's mean duration in hours, given its total seconds and disruption count."""
    return f"double({seconds_sql}) / {count_sql} / 3600"


def compute_contributions(
    df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each row's contribution to its group's count and total duration."""
    return df.select(
        *alias_columns(report_date="CAST(start_time AS DATE)"),
        "category",
        "severity",
        *alias_columns(
            disruptions="1L", seconds=seconds_between("start_time", "end_time")
        ),
        *extra_columns,
    )


def sum_totals(totals: DataFrame, keys: Sequence[str] = GOLD_KEY) -> DataFrame:
    """Sum ``disruptions`` and ``seconds`` per key."""
    return totals.groupBy(*keys).agg(
        *alias_columns(
            disruptions="sum(disruptions)",
            seconds="CAST(sum(seconds) AS DECIMAL(28, 6))",
        )
    )


def compute_gold_totals(silver: DataFrame, sign_sql: str = "1") -> DataFrame:
    """Sum ``disruptions`` and ``seconds`` per gold group, subtracting rows for which ``sign_sql`` is negative."""
    valid_df, _ = split_by_rules(
        with_clock_times(
            silver.selectExpr(*GOLD_SOURCE_COLUMNS, f"{sign_sql} AS sign")
        ),
        GOLD_REJECTION_RULES,
    )
    return sum_totals(apply_sign(compute_contributions(valid_df, ["sign"])))


def apply_sign(contributions: DataFrame) -> DataFrame:
    """Negate ``disruptions`` and ``seconds`` where ``sign`` is negative."""
    return contributions.withColumns(
        {
            name: expr(f"IF(sign < 0, -{name}, {name})")
            for name in ("disruptions", "seconds")
        }
    )


def compute_gold_measures(
    totals: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert totals to the gold measures: disruption count and mean duration in hours."""
    measures = alias_columns(
        total_disruptions="int(disruptions)",
        avg_duration_hours=mean_hours_sql("seconds", "disruptions"),
    )
    return totals.select(*GOLD_KEY, *measures, *extra_columns)


def _compute_valid_contributions(silver: DataFrame, strict: bool = False) -> DataFrame:
    return compute_contributions(
        with_clock_times(silver, strict).filter(
            "start_time IS NOT NULL AND end_time IS NOT NULL"
        )
    )


def compute_daily_stats(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the count and mean duration in hours per start date, category and severity.

    A null category or severity forms its own group. Rows with a missing start or end are dropped. Rows with
    an unparseable start or end are also dropped, or fail the query if ``strict`` is set.
    """
    with_times = silver.filter(f"{_BOTH_TIMES_NOT_NULL} AND startdatetime != ''")
    return compute_gold_measures(
        sum_totals(_compute_valid_contributions(with_times, strict))
    )


def compute_daily_stats_strict(silver: DataFrame) -> DataFrame:
    """Like ``compute_daily_stats``, but skip only null timestamps: even an empty start string fails the query."""
    return compute_gold_measures(
        sum_totals(
            _compute_valid_contributions(
                silver.filter(_BOTH_TIMES_NOT_NULL), strict=True
            )
        )
    )


def compute_monthly_rollup(silver: DataFrame) -> DataFrame:
    """Roll up the gold measures by month, category and severity (``detail_level`` 3) to a grand total (level 0)."""
    keys = ("start_month", "category", "severity")
    monthly_totals = sum_totals(
        _compute_valid_contributions(silver).withColumn(
            "start_month", truncate_to_month("report_date")
        ),
        keys,
    )
    rollup_df = monthly_totals.rollup(*keys).agg(
        *alias_columns(
            detail_level=f"{len(keys)} - bit_count(grouping_id())",
            total_disruptions="sum(disruptions)",
            avg_duration_hours=mean_hours_sql("sum(seconds)", "sum(disruptions)"),
        )
    )
    return rollup_df.select(
        "detail_level", *keys, "total_disruptions", "avg_duration_hours"
    )


def upsert_daily_stats(stats: DataFrame, out_dir: str, prune: bool = False) -> int:
    """Upsert timestamped stats into ``<out_dir>/gold`` and return its row count. Keep stale groups unless ``prune``."""
    gold = Table(stats.sparkSession, f"{out_dir}/gold").ensure(GOLD_SCHEMA)
    incoming = materialize(stats)
    validate_primary_key(incoming.df, GOLD_KEY)
    return gold.replace(
        incoming.df if prune else upsert_full(gold.read(), incoming, GOLD_KEY)
    )


def refresh_gold(
    silver: DataFrame, out_dir: str, run_at: datetime | None, prune: bool = False
) -> dict[str, int]:
    """Quarantine invalid rows, aggregate and upsert the rest into gold, and return both tables' row counts."""
    valid_df, rejected_df = split_by_rules(
        with_clock_times(silver.select(*GOLD_SOURCE_COLUMNS)), GOLD_REJECTION_RULES
    )
    stats = compute_gold_measures(
        sum_totals(compute_contributions(valid_df))
    ).withColumn("last_updated", expr(timestamp_literal(run_at)))
    gold_count, rejected_count = run_concurrently(
        silver.sparkSession,
        lambda: upsert_daily_stats(stats, out_dir, prune),
        lambda: Table(silver.sparkSession, f"{out_dir}/unfit_rows").replace(
            rejected_df.select(*GOLD_SOURCE_COLUMNS, "reasons")
        ),
    )
    return {"rows": gold_count, "set_aside": rejected_count}


def blocking_rows(silver: DataFrame) -> DataFrame:
    """Return one row per id and ``reason`` that would fail ``compute_daily_stats_strict`` or the subsequent upsert."""
    _, rejected_df = split_by_rules(
        with_clock_times(silver.filter(_BOTH_TIMES_NOT_NULL)), GOLD_REJECTION_RULES
    )
    bad_value_sql = "CASE reason WHEN 'bad_start' THEN startdatetime WHEN 'bad_end' THEN enddatetime END"
    return rejected_df.selectExpr("*", "explode(reasons) AS reason").select(
        "id", "reason", *alias_columns(bad_value=bad_value_sql)
    )


def publish_if_valid(silver: DataFrame, out_dir: str, run_at: datetime) -> DataFrame:
    """Upsert the strict daily stats into gold if validation passes; log the outcome and return any blocking rows."""
    violations_table = Table(silver.sparkSession, f"{out_dir}/blocking_rows")
    run_log = RunLog(silver.sparkSession, out_dir)
    if violation_count := violations_table.replace(blocking_rows(silver)):
        run_log.record("gold", "failed", blocking_rows=violation_count)
    else:
        stats = compute_daily_stats_strict(silver).withColumn(
            "last_updated", expr(timestamp_literal(run_at))
        )
        run_log.record("gold", "succeeded", rows=upsert_daily_stats(stats, out_dir))
    return violations_table.read()


def daily_road_stats(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the disruptions that started each day, by category and severity, with their mean duration."""
    return compute_daily_stats(read_input(spark, data_dir, "road_disruptions"), strict)


def monthly_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gold measures by month, category and severity, with subtotals and a grand total."""
    return compute_monthly_rollup(read_input(spark, data_dir, "road_disruptions"))


def gold_single_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
    prune: bool = False,
) -> DataFrame:
    """Aggregate the current silver table into gold. ``run_at`` defaults to silver's latest ``extracted_at``."""
    silver, out_dir = read_input(
        spark, data_dir, "road_disruptions"
    ), resolve_output_dir(spark, "gold_single_run", out_dir)
    run_at = run_at or silver.agg(F.max("extracted_at")).first()[0]
    RunLog(spark, out_dir).run_once(
        "gold", lambda: refresh_gold(silver, out_dir, run_at, prune)
    )
    return Table(spark, f"{out_dir}/gold").read()


def gold_strict_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the daily stats only if strict validation passes, and return all blocking rows."""
    silver = read_input(spark, data_dir, "road_disruptions")
    return publish_if_valid(
        silver,
        resolve_output_dir(spark, "gold_strict_gate", out_dir),
        run_at or datetime.now(UTC),
    )
