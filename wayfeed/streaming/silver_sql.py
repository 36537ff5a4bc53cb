"""DuckDB SQL queries for the expected results of the streaming upserts."""

from wayfeed.plans.gold_sql import gold_summary_sql
from wayfeed.plans.prepared_sql import (
    cut,
    empty_to_null_sql,
    exceeds_length_sql,
    upsert_sql,
)

_VALID_RECORDS_SQL = f"(SELECT * {cut()} FROM {empty_to_null_sql('disruption_snapshots')} WHERE id IS NOT NULL AND NOT {exceeds_length_sql()})"
_FEED_ORDER_SQL = "snapshot_ts, record_id"

STREAM_UPSERT_FULL_SQL = f"SELECT * FROM {upsert_sql('road_disruptions', _VALID_RECORDS_SQL, _FEED_ORDER_SQL)}"

STREAM_UPSERT_PARTIAL_SQL = f"SELECT * FROM {upsert_sql('road_disruptions', _VALID_RECORDS_SQL, _FEED_ORDER_SQL, partial=True)}"

STREAM_DAILY_STATS_SQL = f"SELECT * EXCLUDE (microseconds) FROM {gold_summary_sql(f'({STREAM_UPSERT_FULL_SQL})')}"
