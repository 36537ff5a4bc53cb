"""DuckDB SQL equivalents of the arrivals board, wait time and headway reports."""

from wayfeed.plans.prepared_sql import PREDICTIONS

NEXT_ARRIVALS_BOARD_SQL = f"""
SELECT lineid, direction, stationname,
    row_number() OVER (PARTITION BY lineid, direction, stationname ORDER BY timetostation, vehicleid)::INT AS place,
    vehicleid, snapshot_ts, timetostation, snapshot_ts + to_seconds(timetostation) AS expected_at
FROM (FROM {PREDICTIONS} QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY lineid))
QUALIFY place <= 3
"""

_STOP_WINDOW_SQL = "OVER (PARTITION BY lineid, direction, stationname, snapshot_ts ORDER BY timetostation)"

LINE_WAIT_STATS_SQL = f"""
SELECT lineid, direction, hour(snapshot_ts)::INT AS hour_of_day, count(wait) AS waits, avg(wait) AS avg_wait_seconds,
    quantile_cont(wait, 0.5) AS median_wait_seconds, quantile_cont(wait, 0.9) AS p90_wait_seconds,
    count(DISTINCT vehicleid) AS vehicles
FROM (SELECT *, CASE WHEN row_number() {_STOP_WINDOW_SQL} = 1 THEN timetostation END AS wait FROM {PREDICTIONS})
GROUP BY ALL
"""

HEADWAYS_AND_BUNCHING_SQL = f"""
SELECT lineid, direction, snapshot_ts::DATE AS service_date, count(*) AS headways, avg(gap) AS avg_headway_seconds,
    max(gap) AS max_headway_seconds, count(*) FILTER (gap < 60) AS bunched,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM (SELECT *, timetostation - lag(timetostation) {_STOP_WINDOW_SQL} AS gap FROM {PREDICTIONS})
WHERE gap IS NOT NULL GROUP BY ALL
"""
