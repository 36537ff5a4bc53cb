"""DuckDB reference query summarizing the published views before and after a load."""

from wayfeed.plans.prepared_sql import upsert_sql
from wayfeed.plans.views_sql import (
    DISRUPTION_ANALYSIS_VIEW_SQL,
    TRAFFIC_ANALYSIS_VIEW_SQL,
)

_VIEW_ROWS_BY_STAGE = " UNION ALL BY NAME ".join(
    f"SELECT '{stage}' AS stage, '{name}' AS view_name, * FROM ({view.replace('road_disruptions', table)})"
    for stage, table in (("before", "road_disruptions"), ("after", "loaded"))
    for name, view in (
        ("analysis", DISRUPTION_ANALYSIS_VIEW_SQL),
        ("traffic", TRAFFIC_ANALYSIS_VIEW_SQL),
    )
)
_RECORDS = "(FROM disruption_snapshots WHERE id IS NOT NULL)"

CATALOG_PUBLISH_SQL = f"""
WITH loaded AS MATERIALIZED {upsert_sql("road_disruptions", _RECORDS, "snapshot_ts, record_id")}
SELECT stage, view_name, severity, count(*) AS disruptions, count(latitude + longitude) AS located,
    avg(duration_minutes) AS avg_duration_minutes
FROM ({_VIEW_ROWS_BY_STAGE}) GROUP BY ALL
"""
