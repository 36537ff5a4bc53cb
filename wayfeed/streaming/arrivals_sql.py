"""DuckDB SQL equivalents of the final outputs of the arrival streaming jobs."""

from wayfeed.plans.prepared_sql import ARRIVAL_RECORDS, PREDICTIONS

STREAM_ARRIVALS_LANDING_SQL = f"""
SELECT DISTINCT *,
    snapshot_ts + to_seconds(CASE WHEN timetostation BETWEEN 0 AND 3600 THEN timetostation END) AS expected_at
FROM {ARRIVAL_RECORDS}
"""

STREAM_ARRIVAL_WINDOWS_SQL = """
SELECT lineid, time_bucket(INTERVAL 15 MINUTES, snapshot_ts) AS window_start, count(*) AS predictions,
    count(*) FILTER (timetostation <= 120) AS due_soon, avg(timetostation) AS avg_seconds
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM arrival_snapshots
    WHERE lineid != '' AND timetostation BETWEEN 0 AND 3600 AND landed_at <= snapshot_ts + INTERVAL 1 HOUR)
GROUP BY ALL
"""

STREAM_VEHICLE_POSITIONS_SQL = f"""
SELECT vehicleid, min(snapshot_ts) OVER (PARTITION BY vehicleid) AS first_seen, snapshot_ts AS last_seen,
    lineid, direction, stationname AS next_station, snapshot_ts + to_seconds(timetostation) AS expected_at
FROM {PREDICTIONS}
QUALIFY row_number() OVER (
    PARTITION BY vehicleid ORDER BY snapshot_ts DESC, timetostation, lineid, direction, stationname) = 1
"""
