"""Registry of jobs by name. Each job takes ``(spark, data_dir)`` followed by its options and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wayfeed.models import (
    arrival_time,
    delay_effect,
    duration,
    forecast,
    severity,
    topics,
    zones,
)
from wayfeed.plans import (
    archive,
    bronze,
    duplicates,
    fact,
    fetch,
    gold,
    gold_upkeep,
    history,
    ingest,
    journeys,
    landing_folder,
    live_ingest,
    monitoring,
    network,
    places,
    publishing,
    quality,
    recovery,
    roads,
    search,
    silver,
    sketches,
    stops,
    trends,
    views,
    waits,
)
from wayfeed.streaming import alerts, arrivals
from wayfeed.streaming import silver as silver_stream

Job = Callable[..., DataFrame]

GROUPS: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        fetch.api_fetch_requests,
        bronze.road_feed_extract,
        bronze.bus_arrivals_ingest,
        bronze.flatten_road_records,
        bronze.flatten_arrival_records,
        ingest.road_ingest_full,
        ingest.road_ingest_partial,
        ingest.feed_to_gold_run,
        live_ingest.fetch_to_tables_run,
    ),
    "Archive": (
        archive.jsonl_archive_scan,
        archive.csv_archive_scan,
        archive.jsonl_to_csv_convert,
        archive.archive_twin_check,
        archive.archive_backfill,
        landing_folder.landing_folder_load,
    ),
    "Silver": (
        silver.upsert_full_replay,
        silver.upsert_partial_replay,
        silver.upsert_divergence,
        silver.current_table_refresh,
        recovery.rejected_load_recovery,
        silver.database_bulk_load,
        views.disruption_analysis_view,
        views.traffic_analysis_view,
        publishing.catalog_publish,
    ),
    "Gold": (
        gold.daily_road_stats,
        gold.monthly_stats_rollup,
        gold.gold_single_run,
        gold_upkeep.gold_daily_refresh,
        gold.gold_strict_gate,
        gold_upkeep.gold_prune_changes,
    ),
    "Facts": (
        fact.fact_table_load,
        fact.fact_incremental_merge,
        search.fact_start_range,
        search.fact_category_lookup,
        search.fact_box_search,
        search.fact_radius_search,
    ),
    "Quality": (
        quality.key_violations,
        quality.length_violations,
        monitoring.payload_schema_drift,
        quality.snapshot_quality_profile,
        monitoring.feed_delivery_gaps,
        monitoring.feed_response_health,
        quality.load_rejections,
        quality.misplaced_disruptions,
    ),
    "History": (
        history.snapshot_history_store,
        history.snapshot_change_feed,
        history.disruption_versions,
        history.disruptions_as_of,
        history.feed_presence_spells,
        history.severity_transitions,
        history.end_time_slippage,
        history.overdue_in_feed,
    ),
    "Roads": (
        trends.daily_active_disruptions,
        trends.start_hour_profile,
        trends.daily_count_spikes,
        roads.corridor_occupancy,
        roads.corridor_monthly_ranking,
        roads.borough_stats,
        roads.repeat_works,
    ),
    "Map": (
        places.grid_heatmap,
        places.clashing_disruptions,
        places.hotspot_clusters,
        duplicates.duplicate_report_groups,
        stops.nearest_stops,
        stops.lines_affected,
        stops.bus_waits_near_disruptions,
        network.station_reach_under_closures,
    ),
    "Buses": (
        waits.next_arrivals_board,
        waits.line_wait_stats,
        waits.headways_and_bunching,
        journeys.stop_visits,
        journeys.prediction_error_by_horizon,
        journeys.segment_travel_times,
        journeys.vehicle_trips,
        sketches.approx_fleet_counts,
        sketches.approx_arrival_quantiles,
    ),
    "Streams": (
        silver_stream.stream_upsert_full,
        silver_stream.stream_upsert_partial,
        silver_stream.stream_daily_stats,
        alerts.stream_severity_alerts,
        alerts.stream_stop_warnings,
        arrivals.stream_arrivals_landing,
        arrivals.stream_arrival_windows,
        arrivals.stream_vehicle_positions,
    ),
    "Models": (
        severity.severity_classifier,
        duration.duration_model,
        arrival_time.arrival_time_model,
        forecast.daily_count_forecast,
        zones.response_zones,
        topics.comment_topics,
        delay_effect.disruption_delay_effect,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
