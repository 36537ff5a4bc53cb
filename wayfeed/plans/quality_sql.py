"""DuckDB SQL equivalents of the data quality checks."""

from wayfeed.plans.prepared_sql import (
    ACCEPTED_FILES,
    FIELDS,
    STOPS,
    VALUES,
    clock_time_sql,
    with_position_sql,
)

KEY_VIOLATIONS_SQL = f"""
SELECT landed_at, snapshot_ts, area_id, id, CASE WHEN id IS NULL THEN 'missing' ELSE 'repeated' END AS violation,
    count(*) AS row_count, count(DISTINCT [{VALUES}]) AS variants
FROM (SELECT * REPLACE (nullif(id, '') AS id) FROM disruption_snapshots)
GROUP BY landed_at, snapshot_ts, area_id, id HAVING id IS NULL OR count(*) > 1
"""

LENGTH_VIOLATIONS_SQL = """
SELECT DISTINCT record_id, target, column_name, max_length, length(rtrim(bad_value, ' '))::INT AS value_length,
    bad_value
FROM (
    SELECT record_id, unnest(['silver', 'silver', 'silver', 'fact', 'fact', 'fact']) AS target,
        unnest(['id', 'category', 'severity', 'id', 'category', 'severity']) AS column_name,
        unnest([100, 100, 100, 100, 50, 50]) AS max_length,
        unnest([id, category, severity, id, category, severity]) AS bad_value
    FROM disruption_snapshots)
WHERE value_length > max_length
"""

SNAPSHOT_QUALITY_PROFILE_SQL = f"""
SELECT snapshot_ts, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell != trim(cell, ' ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
    count(*) FILTER (cell != '' AND CASE WHEN column_name LIKE '%datetime' THEN {clock_time_sql("cell")} IS NULL
        WHEN column_name = 'point' THEN cell NOT IN (SELECT point FROM {with_position_sql("disruption_snapshots")}) END)
        AS unreadable_count
FROM (SELECT snapshot_ts, unnest({FIELDS.split(", ")}) AS column_name, unnest([{FIELDS}]) AS cell
    FROM disruption_snapshots)
GROUP BY snapshot_ts, column_name
"""

LOAD_REJECTIONS_SQL = f"""
WITH landed AS (
    SELECT *, nullif(CASE WHEN length(rtrim(id, ' ')) <= 100 THEN left(id, 100) ELSE id END, '') AS key
    FROM disruption_snapshots
), judged AS (
    SELECT *, NOT EXISTS (FROM {ACCEPTED_FILES} a WHERE a.id = l.key AND a.snapshot_ts >= l.snapshot_ts) AS is_lost
    FROM landed l
)
SELECT landed_at, snapshot_ts, area_id,
    concat_ws(',', CASE WHEN count(key) < count(*) THEN 'missing_id' END,
        CASE WHEN count(DISTINCT key) < count(key) THEN 'repeated_id' END,
        CASE WHEN max(length(key)) > 100 THEN 'id_too_long' END,
        CASE WHEN max(length(rtrim(category, ' '))) > 100 THEN 'category_too_long' END,
        CASE WHEN max(length(rtrim(severity, ' '))) > 100 THEN 'severity_too_long' END) AS reasons,
    count(*) AS row_count, count(DISTINCT key) FILTER (is_lost) AS lost_ids
FROM judged GROUP BY landed_at, snapshot_ts, area_id HAVING reasons != ''
"""

_NORMALIZED_POINTS = "(SELECT id, '[' || replace(replace(point, '[', ''), ']', '') || ']' AS point FROM road_disruptions)"
MISPLACED_DISRUPTIONS_SQL = f"""
WITH squares AS (SELECT DISTINCT floor(longitude * 10) AS x, floor(latitude * 10) AS y FROM {STOPS}), readings AS (
    SELECT d.id, d.point, t.longitude AS first_axis, t.latitude AS second_axis,
        EXISTS (FROM squares WHERE abs(x - floor(t.longitude * 10)) <= 1 AND abs(y - floor(t.latitude * 10)) <= 1)
            AS fits,
        EXISTS (FROM squares WHERE abs(x - floor(t.latitude * 10)) <= 1 AND abs(y - floor(t.longitude * 10)) <= 1)
            AS fits_swapped
    FROM road_disruptions d LEFT JOIN {with_position_sql(_NORMALIZED_POINTS)} t ON t.id = d.id WHERE d.point != ''
)
SELECT id, point,
    CASE WHEN first_axis IS NULL THEN 'unreadable' WHEN fits THEN 'stray_brackets'
        WHEN fits_swapped THEN 'swapped_axes' ELSE 'outside_area' END AS fault,
    CASE WHEN fits THEN first_axis WHEN fits_swapped THEN second_axis END AS longitude,
    CASE WHEN fits THEN second_axis WHEN fits_swapped THEN first_axis END AS latitude
FROM readings WHERE NOT (fits AND id IN (SELECT id FROM {with_position_sql("road_disruptions")}))
"""
