"""Snapshot history and change tracking, preserving the earlier disruption states that upserts overwrite.

Windows are partitioned by id after ``deduplicate_snapshots``, so each holds at most one row per snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wayfeed.functions import alias_columns, struct_sql
from wayfeed.functions.times import (
    hours_between,
    seconds_between,
    snapshot_name,
    timestamp_literal,
    parse_utc_time,
)
from wayfeed.operators.joins import lookup_join
from wayfeed.operators.merge import drop_exact_duplicates
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import union_batches, with_computed_columns
from wayfeed.plans.prepared import (
    max_subquery,
    deduplicate_snapshots,
    build_snapshot_calendar,
)
from wayfeed.schemas import DISRUPTION_FIELDS, VALUE_FIELDS
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

SNAPSHOT_WINDOW = over(["id"], "snapshot_ts")
_VALUES = struct_sql(VALUE_FIELDS)
# The partition value includes any fractional seconds so that no two snapshots share a partition.
_SNAPSHOT_PARTITION_SQL = "translate(CAST({} AS STRING), ' .-:', '__')"
_FILES_PER_SNAPSHOT = 4


class SnapshotHistory:
    """A table of all landed records, deduplicated but otherwise unmodified, partitioned by snapshot."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._table = Table(spark, f"{out_dir}/history", partition_by="pull")

    def store(self, snapshots: DataFrame) -> int:
        """Append new records and return their count. Late-arriving records do not trigger a partition rewrite."""
        return self._table.append_new(self._filed(snapshots), ["record_id"])

    def rewrite(self, snapshots: DataFrame) -> int:
        """Overwrite only the partitions present in ``snapshots``, for corrections or compaction."""
        return self._table.replace_partitions(self._filed(snapshots))

    def read(self, snapshot_ts: datetime | None = None) -> DataFrame:
        """Read the full history, or only the partition for ``snapshot_ts`` if given."""
        if snapshot_ts is None:
            return self._table.read()
        return self._table.read().filter(
            f"pull = {_SNAPSHOT_PARTITION_SQL.format(timestamp_literal(snapshot_ts))}"
        )

    def manifest(self) -> DataFrame:
        """Return record, area and disruption counts, total comment length and latest landing time per snapshot."""
        return (
            self.read()
            .groupBy("snapshot_ts")
            .agg(
                *alias_columns(
                    snapshot_name=snapshot_name("snapshot_ts"),
                    records="count(*)",
                    areas="count(DISTINCT area_id)",
                    disruptions="count(DISTINCT id)",
                    comment_chars="sum(coalesce(length(comments), 0))",
                    last_landed_at="max(landed_at)",
                )
            )
        )

    @staticmethod
    def _filed(snapshots: DataFrame) -> DataFrame:
        # Rebalancing coalesces each snapshot into a few files while splitting large snapshots across tasks.
        deduped_df = drop_exact_duplicates(snapshots, "record_id").withColumn(
            "pull", expr(_SNAPSHOT_PARTITION_SQL.format("snapshot_ts"))
        )
        salted_df = deduped_df.withColumn(
            "hand", expr(f"pmod(xxhash64(record_id DIV 1000), {_FILES_PER_SNAPSHOT})")
        )
        return salted_df.hint("rebalance", "pull", "hand").drop("hand")


def _with_next_snapshot(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        build_snapshot_calendar(snapshots).select("snapshot_ts", "next_ts"),
        ["snapshot_ts"],
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return a row for each id that is ``new``, ``changed``, ``gone`` or ``returned`` between consecutive snapshots."""
    windowed_df = _with_next_snapshot(
        deduplicate_snapshots(snapshots), snapshots
    ).select(
        "*",
        *alias_columns(
            previous=f"lag({_VALUES}) {SNAPSHOT_WINDOW}",
            stayed=f"lag(next_ts) {SNAPSHOT_WINDOW} <=> snapshot_ts",
            stays=f"lead(snapshot_ts) {SNAPSHOT_WINDOW} <=> next_ts",
        ),
    )
    changed_fields_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in VALUE_FIELDS
    )
    upsert_event_sql = (
        "struct(snapshot_ts, CASE WHEN previous IS NULL THEN 'new' WHEN NOT stayed THEN 'returned' "
        f"WHEN previous != {_VALUES} THEN 'changed' END AS change_type, "
        f"IF(stayed, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields)"
    )
    delete_event_sql = "struct(next_ts AS snapshot_ts, IF(stays, NULL, 'gone') AS change_type, string(NULL) AS changed_fields)"
    return (
        windowed_df.selectExpr(
            "id", f"inline(array({upsert_event_sql}, {delete_event_sql}))"
        )
        .filter("change_type IS NOT NULL")
        .select("snapshot_ts", "id", "change_type", "changed_fields")
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each disruption. Absence from a snapshot does not close a version."""
    return (
        deduplicate_snapshots(snapshots)
        .select(
            "*",
            *alias_columns(unchanged=f"lag({_VALUES}) {SNAPSHOT_WINDOW} <=> {_VALUES}"),
        )
        .filter("NOT unchanged")
        .select(
            *DISRUPTION_FIELDS,
            *alias_columns(
                version_no=f"row_number() {SNAPSHOT_WINDOW}",
                valid_from="snapshot_ts",
                valid_to=f"lead(snapshot_ts) {SNAPSHOT_WINDOW}",
            ),
        )
        .withColumn("is_current", expr("valid_to IS NULL"))
    )


def get_disruptions_as_of(
    silver: DataFrame, snapshots: DataFrame, moment: datetime
) -> DataFrame:
    """Return each disruption as known at ``moment``, flagging those with a newer record that had not yet landed.

    A record is known once it has been extracted and landed. If there is none, fall back to a silver row loaded by then.
    """
    as_of_sql = timestamp_literal(moment)
    snapshots_as_of_df = snapshots.filter(
        f"id IS NOT NULL AND snapshot_ts <= {as_of_sql}"
    ).selectExpr(
        *DISRUPTION_FIELDS,
        "snapshot_ts AS observed_at",
        "snapshot_ts",
        "record_id",
        f"landed_at <= {as_of_sql} AS is_known",
    )
    silver_as_of_df = silver.filter(f"extracted_at <= {as_of_sql}").selectExpr(
        *DISRUPTION_FIELDS, "extracted_at AS observed_at", "true AS is_known"
    )
    record_sql = struct_sql([*VALUE_FIELDS, "observed_at"])
    return (
        union_batches(snapshots_as_of_df, silver_as_of_df)
        .groupBy("id")
        .agg(
            *alias_columns(
                known=f"max_by({record_sql}, IF(is_known, struct(snapshot_ts, record_id), NULL))",
                in_transit="max(IF(is_known, NULL, snapshot_ts))",
            )
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            "id",
            "known.*",
            "(in_transit > known.observed_at) IS TRUE AS newer_in_transit",
        )
    )


def find_presence_intervals(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots containing an id, with the snapshot at which it disappeared."""
    presence_df = (
        snapshots.filter("id IS NOT NULL").select("id", "snapshot_ts").distinct()
    )
    return (
        _with_next_snapshot(presence_df, snapshots)
        .select(
            "*",
            *alias_columns(stayed=f"lag(next_ts) {SNAPSHOT_WINDOW} <=> snapshot_ts"),
        )
        .select(
            "*",
            *alias_columns(
                spell_no=f"int(count_if(NOT stayed) {over(['id'], 'snapshot_ts', 'so_far')})"
            ),
        )
        .groupBy("id", "spell_no")
        .agg(
            *alias_columns(
                first_seen="min(snapshot_ts)",
                last_seen="max(snapshot_ts)",
                snapshots="count(*)",
                gone_at="max_by(next_ts, snapshot_ts)",
            )
        )
    )


def transitions(snapshots: DataFrame) -> DataFrame:
    """Count transitions between each pair of severities, with the average time spent in the previous severity."""
    run_starts_df = (
        deduplicate_snapshots(snapshots, ["severity"])
        .filter("severity IS NOT NULL")
        .select("*", *alias_columns(from_severity=f"lag(severity) {SNAPSHOT_WINDOW}"))
        .filter("from_severity IS DISTINCT FROM severity")
    )
    return (
        run_starts_df.select(
            "*", *alias_columns(held_since=f"lag(snapshot_ts) {SNAPSHOT_WINDOW}")
        )
        .filter("from_severity IS NOT NULL")
        .withColumn("seconds_held", seconds_between("held_since", "snapshot_ts"))
        .groupBy("from_severity", *alias_columns(to_severity="severity"))
        .agg(
            *alias_columns(
                transitions="count(*)",
                disruptions="count(DISTINCT id)",
                avg_hours_held="double(sum(seconds_held)) / count(*) / 3600",
            )
        )
    )


def _parse_announced_ends(snapshots: DataFrame) -> DataFrame:
    return with_computed_columns(
        deduplicate_snapshots(snapshots, ["enddatetime"]),
        end_at=parse_utc_time("enddatetime"),
    ).filter("end_at IS NOT NULL")


def compute_end_time_slippage(snapshots: DataFrame) -> DataFrame:
    """Return extension and shortening counts and net slippage for each disruption whose announced end time changed."""
    return (
        _parse_announced_ends(snapshots)
        .select("*", *alias_columns(previous_end=f"lag(end_at) {SNAPSHOT_WINDOW}"))
        .groupBy("id")
        .agg(
            *alias_columns(
                extensions="count_if(end_at > previous_end)",
                shortenings="count_if(end_at < previous_end)",
                first_end="min_by(end_at, snapshot_ts)",
                last_end="max_by(end_at, snapshot_ts)",
                slip_hours=hours_between(
                    "min_by(end_at, snapshot_ts)", "max_by(end_at, snapshot_ts)"
                ),
                last_moved_at="max(IF(end_at != previous_end, snapshot_ts, NULL))",
            )
        )
        .filter("last_moved_at IS NOT NULL")
    )


def find_overdue_disruptions(snapshots: DataFrame) -> DataFrame:
    """Return each disruption listed after its announced end, flagging those still overdue in the latest snapshot."""
    return (
        _parse_announced_ends(snapshots)
        .filter("end_at < snapshot_ts")
        .groupBy("id")
        .agg(
            *alias_columns(
                overdue_snapshots="count(*)",
                first_overdue="min(snapshot_ts)",
                last_overdue="max(snapshot_ts)",
                max_overdue_hours=F.max(hours_between("end_at", "snapshot_ts")),
            )
        )
        .withColumn(
            "still_overdue",
            col("last_overdue") == max_subquery(snapshots, "snapshot_ts"),
        )
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "disruption_snapshots")


def snapshot_history_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all snapshots, including late-arriving files, in the history table and return its manifest."""
    history = SnapshotHistory(
        spark, resolve_output_dir(spark, "snapshot_history_store", out_dir)
    )
    history.store(_read_snapshots(spark, data_dir))
    return history.manifest()


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert full snapshots into a change feed table of new, changed, removed and reappearing disruptions."""
    table = Table(
        spark, f"{resolve_output_dir(spark, 'snapshot_change_feed', out_dir)}/changes"
    )
    table.replace(build_change_feed(_read_snapshots(spark, data_dir)))
    return table.read()


def disruption_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table of every version of each disruption with its validity interval."""
    table = Table(
        spark, f"{resolve_output_dir(spark, 'disruption_versions', out_dir)}/versions"
    )
    table.replace(build_version_history(_read_snapshots(spark, data_dir)))
    return table.read()


def disruptions_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 3, 27, 12)
) -> DataFrame:
    """Return a point-in-time view of disruptions, flagging rows that late-arriving files would have changed."""
    return get_disruptions_as_of(
        read_input(spark, data_dir, "road_disruptions"),
        _read_snapshots(spark, data_dir),
        moment,
    )


def feed_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous interval during which a disruption is present in the feed."""
    return find_presence_intervals(_read_snapshots(spark, data_dir))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between severity levels and measure the time spent at each level."""
    return transitions(_read_snapshots(spark, data_dir))


def end_time_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which disruptions had their announced end time changed, how often and by how much."""
    return compute_end_time_slippage(_read_snapshots(spark, data_dir))


def overdue_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List disruptions that remain in the feed after their announced end time."""
    return find_overdue_disruptions(_read_snapshots(spark, data_dir))
