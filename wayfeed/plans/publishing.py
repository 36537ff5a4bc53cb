"""Publish the silver table and its views under persistent names, and show that other sessions see later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.operators.merge import get_latest_records, upsert_full
from wayfeed.operators.shape import union_batches
from wayfeed.plans.silver import accumulated_table
from wayfeed.plans.views import DISRUPTION_ANALYSIS, TRAFFIC_ANALYSIS
from wayfeed.schemas import DISRUPTION_FIELDS, FEED_ORDER, SILVER_COLUMNS
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import read_inputs, get_silver_relation
from wayfeed.sources.table import Table
from wayfeed.sources.view_store import register_views, save_view

TABLE_NAME = "v_road_disruptions"
VIEWS = {"analysis": DISRUPTION_ANALYSIS, "traffic": TRAFFIC_ANALYSIS}


def publish_catalog(initial: DataFrame, out_dir: str) -> None:
    """Create the silver table from ``initial`` if it is missing, and persist definitions for it and both views.

    After ``register_views(spark, out_dir)``, any session in any process can query them by name.
    """
    spark = initial.sparkSession
    silver = accumulated_table(initial.sparkSession, out_dir)
    if not silver.exists():
        silver.replace(initial)
    relation = get_silver_relation(spark, out_dir)
    save_view(
        spark,
        out_dir,
        TABLE_NAME,
        f"SELECT {', '.join(SILVER_COLUMNS)} FROM {relation}",
    )
    for view in VIEWS.values():
        save_view(spark, out_dir, view.name, view.query(relation))


def view_summary(spark: SparkSession) -> DataFrame:
    """Summarize each view in the session by severity: row count, rows with coordinates and mean duration in minutes."""
    view_dfs = (
        spark.table(view.name).withColumn("view_name", lit(name))
        for name, view in VIEWS.items()
    )
    return (
        union_batches(*view_dfs)
        .groupBy("view_name", "severity")
        .agg(
            *alias_columns(
                disruptions="count(*)",
                located="count_if(latitude IS NOT NULL AND longitude IS NOT NULL)",
                avg_duration_minutes="avg(duration_minutes)",
            )
        )
    )


def catalog_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the table and views, and summarize them from another session before and after upserting the latest records."""
    initial, snapshots = read_inputs(
        spark, data_dir, "road_disruptions", "disruption_snapshots"
    )
    out_dir = resolve_output_dir(spark, "catalog_publish", out_dir)
    reader_session = spark.newSession()
    publish_catalog(initial, out_dir)
    register_views(reader_session, out_dir)
    report = Table(reader_session, f"{out_dir}/view_summary")
    report.replace(view_summary(reader_session).selectExpr("'before' AS stage", "*"))

    latest_records = get_latest_records(
        snapshots.filter("id IS NOT NULL").select(*DISRUPTION_FIELDS, *FEED_ORDER),
        ["id"],
        FEED_ORDER,
    )
    silver = accumulated_table(spark, out_dir)
    updates = latest_records.withColumnRenamed("snapshot_ts", "extracted_at")
    silver.replace(upsert_full(silver.read_or(initial), updates, ["id"]))
    report.append(view_summary(reader_session).selectExpr("'after' AS stage", "*"))
    return Table(spark, report.path).read()
