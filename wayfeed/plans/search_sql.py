"""DuckDB SQL equivalents of the fact searches, using their default arguments."""

from wayfeed.plans.fact_sql import facts_sql
from wayfeed.plans.prepared_sql import metres

_FACTS = facts_sql("road_disruptions")

FACT_START_RANGE_SQL = f"""
SELECT disruption_id, category, severity_level, start_at, end_at FROM {_FACTS}
WHERE start_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND start_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

FACT_CATEGORY_LOOKUP_SQL = f"""
SELECT disruption_id, category, severity_level, severity_score, corridor_name, start_at FROM {_FACTS}
WHERE category IN ('Crashes', 'Stalled vehicles')
"""

FACT_BOX_SEARCH_SQL = f"""
SELECT disruption_id, category, severity_level, longitude, latitude FROM {_FACTS}
WHERE longitude BETWEEN -0.25 AND 0.01 AND latitude BETWEEN 51.495 AND 51.7
"""

FACT_RADIUS_SEARCH_SQL = f"""
SELECT disruption_id, category, severity_level, f.longitude, f.latitude, {metres("centre", "f")} AS distance_m
FROM (SELECT *, struct_pack(longitude := 0.05, latitude := 51.52) AS centre FROM {_FACTS}) f
WHERE f.longitude IS NOT NULL AND distance_m <= 5000
"""
