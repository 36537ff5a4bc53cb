"""DuckDB SQL equivalents of the gold nightly refresh and pruning jobs."""

from wayfeed.plans.gold_sql import gold_summary_sql
from wayfeed.plans.prepared_sql import ACCEPTED_FILES, LANDING_ORDER, upsert_sql

GOLD_DAILY_REFRESH_SQL = f"""
WITH nights AS (SELECT DISTINCT (landed_at::DATE + 1)::TIMESTAMP AS last_updated FROM disruption_snapshots),
writes AS (
    SELECT *, TIMESTAMP '-infinity' AS landed_at FROM road_disruptions UNION ALL BY NAME SELECT * FROM {ACCEPTED_FILES}
), silver_by_night AS (
    SELECT * FROM nights JOIN writes ON landed_at < last_updated
    QUALIFY row_number() OVER (PARTITION BY last_updated, id ORDER BY ({LANDING_ORDER}) DESC) = 1
)
SELECT * EXCLUDE (microseconds) FROM {gold_summary_sql("silver_by_night", also_by="last_updated,")}
QUALIFY row_number() OVER (PARTITION BY report_date, category, severity ORDER BY last_updated DESC) = 1
"""

_NEW_SILVER = upsert_sql(
    "road_disruptions",
    "(FROM disruption_snapshots WHERE id IS NOT NULL)",
    "snapshot_ts, record_id",
)
GOLD_PRUNE_CHANGES_SQL = f"""
SELECT report_date, category, severity,
    CASE WHEN o.microseconds IS NULL THEN 'insert' WHEN n.microseconds IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    o.total_disruptions AS old_total, o.avg_duration_hours AS old_avg_hours,
    n.total_disruptions AS new_total, n.avg_duration_hours AS new_avg_hours
FROM {gold_summary_sql("road_disruptions")} o FULL JOIN {gold_summary_sql(_NEW_SILVER)} n USING (report_date, category, severity)
WHERE o.total_disruptions IS DISTINCT FROM n.total_disruptions OR o.microseconds != n.microseconds
"""
