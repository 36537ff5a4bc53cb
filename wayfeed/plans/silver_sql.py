"""DuckDB SQL equivalents of the silver jobs."""

from wayfeed.plans.prepared_sql import (
    ACCEPTED_FILES,
    FIELDS,
    LANDING_ORDER,
    cut,
    exceeds_length_sql,
    upsert_sql,
)

UPSERT_FULL_REPLAY_SQL = (
    f"SELECT * FROM {upsert_sql('road_disruptions', ACCEPTED_FILES, LANDING_ORDER)}"
)

UPSERT_PARTIAL_REPLAY_SQL = f"SELECT * FROM {upsert_sql('road_disruptions', ACCEPTED_FILES, LANDING_ORDER, partial=True)}"

CURRENT_TABLE_REFRESH_SQL = f"""
SELECT area_id, {FIELDS}, snapshot_ts, landed_at AS extracted_at FROM {ACCEPTED_FILES}
QUALIFY rank() OVER (PARTITION BY area_id ORDER BY landed_at DESC, snapshot_ts DESC) = 1
"""

UPSERT_DIVERGENCE_SQL = f"""
SELECT * FROM (
    SELECT id, unnest(['startdatetime', 'enddatetime', 'lastmoddatetime', 'point']) AS column_name,
        unnest([p.startdatetime, p.enddatetime, p.lastmoddatetime, p.point]) AS partial_value,
        unnest([f.startdatetime, f.enddatetime, f.lastmoddatetime, f.point]) AS full_value
    FROM ({UPSERT_PARTIAL_REPLAY_SQL}) p JOIN ({UPSERT_FULL_REPLAY_SQL}) f USING (id))
WHERE partial_value IS DISTINCT FROM full_value
"""

DATABASE_BULK_LOAD_SQL = (
    f"SELECT * {cut()} FROM road_disruptions WHERE NOT {exceeds_length_sql()}"
)
