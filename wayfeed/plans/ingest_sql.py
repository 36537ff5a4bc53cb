"""DuckDB reference queries for the end-to-end road ingestion jobs."""

from wayfeed.plans.gold_sql import gold_summary_sql
from wayfeed.plans.prepared_sql import ROAD_RECORDS, accepted, upsert_sql

_ORDER = "snapshot_ts, response_id"
_LOADS = f"WITH loads AS {accepted(ROAD_RECORDS, _ORDER)}"
_LATEST_SNAPSHOT_TS = "(SELECT max(snapshot_ts) FROM road_responses)"


def _silver_tables_sql(partial: bool) -> str:
    latest_loads_sql = f"(FROM loads WHERE snapshot_ts = {_LATEST_SNAPSHOT_TS})"
    current_sql = upsert_sql(
        "(FROM road_disruptions LIMIT 0)", latest_loads_sql, _ORDER, partial
    )
    return f"""{_LOADS}
        SELECT 'accumulated' AS table_name, * FROM {upsert_sql("road_disruptions", "loads", _ORDER, partial)}
        UNION ALL SELECT 'current', * FROM {current_sql}"""


ROAD_INGEST_FULL_SQL = _silver_tables_sql(partial=False)

ROAD_INGEST_PARTIAL_SQL = _silver_tables_sql(partial=True)

FEED_TO_GOLD_RUN_SQL = f"""{_LOADS}
SELECT * EXCLUDE (microseconds), {_LATEST_SNAPSHOT_TS} AS last_updated
FROM {gold_summary_sql(upsert_sql("road_disruptions", "loads", _ORDER))}
"""
