"""DuckDB reference queries for inferred stop visits, travel times and trips."""

from wayfeed.plans.prepared_sql import PREDICTIONS, SEGMENTS

_VISITS = f"""
WITH marked AS (
    SELECT *, snapshot_ts > lag(snapshot_ts) OVER approach + INTERVAL 600 SECONDS
        OR abs(epoch_us(due) - epoch_us(lag(due) OVER approach)) > 600e6 AS is_new
    FROM (SELECT *, snapshot_ts + to_seconds(timetostation) AS due FROM {PREDICTIONS})
    WINDOW approach AS (PARTITION BY lineid, direction, stationname, vehicleid ORDER BY snapshot_ts)
), numbered AS (
    SELECT *,
        count(*) FILTER (is_new) OVER (PARTITION BY lineid, direction, stationname, vehicleid ORDER BY snapshot_ts)
        AS visit_no
    FROM marked
), visits AS (
    SELECT lineid, direction, stationname, vehicleid, visit_no, min(snapshot_ts) AS first_seen,
        max(snapshot_ts) AS last_seen, count(*) AS predictions, arg_max(due, snapshot_ts) AS arrival_at,
        arg_max(timetostation, snapshot_ts) <= 180 AS confirmed
    FROM numbered GROUP BY ALL
)"""

STOP_VISITS_SQL = f"{_VISITS} SELECT * EXCLUDE (visit_no) FROM visits"

PREDICTION_ERROR_BY_HORIZON_SQL = f"""{_VISITS}
SELECT lineid, (timetostation // 300 * 5)::INT AS horizon_minutes, count(*) AS predictions,
    avg(miss) AS mean_error_seconds, avg(abs(miss)) AS mean_abs_error_seconds,
    count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM (SELECT *, (epoch_us(arrival_at) - epoch_us(due)) / 1e6 AS miss
    FROM numbered JOIN visits USING (lineid, direction, stationname, vehicleid, visit_no))
WHERE confirmed AND snapshot_ts < last_seen GROUP BY ALL
"""

SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH due AS {PREDICTIONS}
SELECT s.lineid, s.direction, stop_seq, from_stop_id, to_stop_id, count(*) AS samples,
    avg(b.timetostation - a.timetostation) AS avg_seconds, median(b.timetostation - a.timetostation) AS median_seconds
FROM {SEGMENTS} s
JOIN due a ON a.lineid = s.lineid AND a.direction = s.direction AND a.stationname = from_station
JOIN due b ON b.lineid = s.lineid AND b.direction = s.direction AND b.stationname = to_station
    AND b.vehicleid = a.vehicleid AND b.snapshot_ts = a.snapshot_ts
WHERE b.timetostation > a.timetostation GROUP BY ALL
"""

VEHICLE_TRIPS_SQL = f"""
WITH sightings AS (
    FROM {PREDICTIONS} QUALIFY row_number() OVER (
        PARTITION BY vehicleid, snapshot_ts ORDER BY timetostation, lineid, direction, stationname) = 1
), marked AS (
    SELECT *, lineid != lag(lineid) OVER vehicle OR direction != lag(direction) OVER vehicle
        OR snapshot_ts > lag(snapshot_ts) OVER vehicle + INTERVAL 600 SECONDS AS is_new
    FROM sightings WINDOW vehicle AS (PARTITION BY vehicleid ORDER BY snapshot_ts)
)
SELECT vehicleid, min(snapshot_ts) AS started_at, max(snapshot_ts) AS ended_at, lineid, direction,
    arg_min(stationname, snapshot_ts) AS first_station, arg_max(stationname, snapshot_ts) AS last_station,
    count(*) AS sightings
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY vehicleid ORDER BY snapshot_ts) AS trip_no FROM marked)
GROUP BY vehicleid, trip_no, lineid, direction
"""
