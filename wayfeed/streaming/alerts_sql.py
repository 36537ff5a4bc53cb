"""DuckDB SQL equivalents of the alert and warning outputs after all records are processed."""

from wayfeed.plans.places_sql import within_distance_sql
from wayfeed.plans.prepared_sql import (
    DEDUPLICATED_SNAPSHOTS,
    SEVERITY_SCORE,
    STOPS,
    metres,
    with_position_sql,
)

STREAM_SEVERITY_ALERTS_SQL = f"""
WITH scored AS (SELECT *, {SEVERITY_SCORE} AS score FROM {DEDUPLICATED_SNAPSHOTS} WHERE score IS NOT NULL)
SELECT n.id, n.snapshot_ts, o.snapshot_ts AS previous_ts, o.severity AS from_severity, n.severity AS to_severity,
    n.location
FROM scored n ASOF JOIN scored o ON n.id = o.id AND n.snapshot_ts > o.snapshot_ts
WHERE n.score > o.score
"""

STREAM_STOP_WARNINGS_SQL = f"""
SELECT id, stop_id, min(snapshot_ts) AS first_warned, max(snapshot_ts) AS last_warned,
    min({metres("d", "s")}) AS min_distance_m
FROM {with_position_sql("disruption_snapshots")} d JOIN {STOPS} s ON {within_distance_sql("d", "s", 250)}
WHERE id IS NOT NULL AND severity = 'Serious' GROUP BY ALL
"""
