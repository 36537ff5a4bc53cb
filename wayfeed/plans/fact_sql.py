"""DuckDB SQL equivalents of the fact jobs, excluding surrogate keys and run timestamps, which SQL cannot reproduce."""

from wayfeed.plans.prepared_sql import (
    CORRIDOR,
    FIELDS,
    SEVERITY_SCORE,
    cut,
    exceeds_length_sql,
    utc_time_sql,
    with_position_sql,
)


def facts_sql(silver: str) -> str:
    """Return a subquery that derives the typed fact columns from a silver relation."""
    return f"""(SELECT id AS disruption_id, category, severity AS severity_level, {SEVERITY_SCORE} AS severity_score,
            location AS location_name, {CORRIDOR} AS corridor_name, comments,
            try_cast(lat AS DECIMAL(9, 6)) AS latitude, try_cast(lon AS DECIMAL(9, 6)) AS longitude,
            timezone('UTC', {utc_time_sql("startdatetime")}) AS start_at, timezone('UTC', {utc_time_sql("enddatetime")}) AS end_at,
            timezone('UTC', {utc_time_sql("lastmoddatetime")}) AS updated_at
        FROM {silver} LEFT JOIN (SELECT id, lon, lat FROM {with_position_sql(silver)}) USING (id))"""


FACT_TABLE_LOAD_SQL = f"""
WITH fitting AS (SELECT * {cut(50)} FROM (
    FROM road_disruptions WHERE NOT {exceeds_length_sql(label_limit=50)} AND coalesce(length(rtrim({CORRIDOR}, ' ')), 0) <= 255
    QUALIFY length(id) = min(length(id)) OVER (PARTITION BY left(id, 100))))
SELECT * REPLACE (left(corridor_name, 255) AS corridor_name), true AS is_active,
    CASE WHEN longitude IS NOT NULL THEN struct_pack(lon := longitude::DOUBLE, lat := latitude::DOUBLE) END AS geom
FROM {facts_sql("fitting")}
"""

FACT_INCREMENTAL_MERGE_SQL = f"""
WITH newest AS (
    SELECT {FIELDS}, 2 AS load_no FROM disruption_snapshots WHERE length(rtrim(id, ' ')) <= 100
    QUALIFY row_number() OVER (PARTITION BY left(id, 100) ORDER BY snapshot_ts DESC, record_id DESC) = 1
), loads AS (
    SELECT * {cut(50)} FROM (SELECT {FIELDS}, 1 AS load_no FROM road_disruptions UNION ALL FROM newest)
    WHERE NOT {exceeds_length_sql(label_limit=50)}
), merged AS (
    SELECT *, ['kept', 'inserted', 'updated'][(sum(load_no) OVER (PARTITION BY id))::INT] AS action FROM loads
    QUALIFY load_no = max(load_no) OVER (PARTITION BY id)
)
SELECT disruption_id, action, f.category, severity_level, severity_score, start_at, end_at,
    EXISTS (FROM disruption_snapshots s WHERE left(s.id, 100) = disruption_id AND length(rtrim(s.id, ' ')) <= 100
        AND snapshot_ts = (SELECT max(snapshot_ts) FROM disruption_snapshots)) AS is_active
FROM {facts_sql("merged")} f JOIN merged ON id = disruption_id
"""
