"""DuckDB reference query for the request ledger of the live ingestion job."""

from wayfeed.plans.fetch_sql import API_FETCH_REQUESTS_SQL
from wayfeed.plans.prepared_sql import ROAD_RECORDS, accepted, records

FETCH_TO_TABLES_RUN_SQL = f"""
WITH answers AS MATERIALIZED ({API_FETCH_REQUESTS_SQL}),
road_answers AS (FROM answers WHERE feed = 'road'),
arrival_answers AS (FROM answers WHERE feed = 'arrival'),
written AS (
    SELECT 'road' AS feed, response_id,
        row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, response_id) = 1
            AND id NOT IN (SELECT id FROM road_disruptions) AS is_first,
        row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, response_id DESC) = 1 AS is_last
    FROM {accepted(ROAD_RECORDS.replace("road_responses", "road_answers"), "snapshot_ts, response_id")}
    UNION ALL SELECT 'arrival', response_id, true, true FROM {records("arrival_answers")}
), counted AS (
    SELECT *, CASE WHEN NOT succeeded THEN 0 WHEN json_type(body) = 'OBJECT' THEN 1
        ELSE json_array_length(body)::BIGINT END AS records
    FROM answers
)
SELECT feed, snapshot_ts, endpoint, params, calls,
    CASE WHEN NOT succeeded THEN 'failed' WHEN records = 0 THEN 'empty'
        WHEN count(is_first) = 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
    records, count(*) FILTER (is_first) AS inserted, count(*) FILTER (is_last) AS held
FROM counted LEFT JOIN written USING (feed, response_id)
GROUP BY feed, snapshot_ts, endpoint, params, calls, succeeded, records
"""
