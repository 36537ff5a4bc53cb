"""DuckDB SQL equivalents of the reports on stops and lines near disruptions."""

from wayfeed.plans.places_sql import within_distance_sql
from wayfeed.plans.prepared_sql import (
    SEVERITY_SCORE,
    STOPS,
    WITH_UTC_TIMES,
    metres,
    with_position_sql,
)

NEAREST_STOPS_SQL = f"""
WITH located AS {with_position_sql("road_disruptions")}, nearest AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY {metres("d", "s")}, stop_id)::INT AS nearness,
        stop_id, stationname, {metres("d", "s")} AS distance_m
    FROM located d JOIN {STOPS} s ON {within_distance_sql("d", "s", 500)} QUALIFY nearness <= 3
)
FROM nearest UNION ALL SELECT id, 0, NULL, NULL, NULL FROM located WHERE id NOT IN (SELECT id FROM nearest)
"""

AFFECTED_STOPS = f"""affected AS MATERIALIZED (
    SELECT id, severity, start_at, end_at, stop_id
    FROM {with_position_sql(WITH_UTC_TIMES)} d JOIN {STOPS} s ON {within_distance_sql("d", "s", 150)})"""

LINES_AFFECTED_SQL = f"""
WITH {AFFECTED_STOPS}, hits AS (
    SELECT *, row_number() OVER (PARTITION BY lineid, id) AS hit_no FROM affected JOIN route_stops USING (stop_id)
    WHERE start_at IS NOT NULL
)
SELECT lineid, date_trunc('month', start_at)::DATE AS start_month, count(DISTINCT id) AS disruptions,
    count(DISTINCT stop_id) AS affected_stops, coalesce(sum({SEVERITY_SCORE}) FILTER (hit_no = 1), 0)::BIGINT AS total_score
FROM hits GROUP BY ALL
"""

BUS_WAITS_NEAR_DISRUPTIONS_SQL = f"""
WITH {AFFECTED_STOPS}, waits AS (
    SELECT lineid, direction, stationname, snapshot_ts, min(timetostation) AS wait FROM arrival_snapshots
    WHERE lineid != '' AND direction != '' AND stationname != '' AND timetostation BETWEEN 0 AND 3600 GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (FROM affected JOIN route_stops r USING (stop_id) WHERE r.lineid = w.lineid
        AND r.direction = w.direction AND r.stationname = w.stationname
        AND start_at <= snapshot_ts AND snapshot_ts < end_at) AS disrupted
    FROM waits w
)
SELECT lineid, disrupted, count(*) AS waits, avg(wait) AS avg_wait_seconds FROM flagged GROUP BY ALL
"""
