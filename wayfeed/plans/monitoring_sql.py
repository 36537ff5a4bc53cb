"""DuckDB reference queries for the feed monitoring reports."""

from wayfeed.plans.prepared_sql import SNAPSHOT_CALENDAR, hours, records


def _response_health_sql(feed: str, responses: str) -> str:
    return rf"""
        SELECT '{feed}' AS feed, snapshot_ts::DATE AS service_date, count(*) AS calls,
            count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status IS NULL) AS unanswered,
            count(*) FILTER (http_status = 429) AS throttled,
            count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
            count(*) FILTER (http_status = 200 AND size IS NULL) AS unreadable, count(*) FILTER (size = 0) AS empty,
            count(size) / count(*) AS usable_share, coalesce(sum(size), 0)::BIGINT AS records
        FROM (SELECT *, CASE WHEN http_status = 200 AND regexp_full_match(body, '\s*\[\s*\]\s*') THEN 0
                ELSE (SELECT max(record_no) FROM {records(responses)} found WHERE found.response_id = r.response_id)
            END AS size FROM {responses} r)
        GROUP BY service_date"""


FEED_RESPONSE_HEALTH_SQL = f"{_response_health_sql('road', 'road_responses')} UNION ALL {_response_health_sql('arrival', 'arrival_responses')}"

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE road_records AS {records("road_responses")},
members AS (
    SELECT snapshot_ts, response_id, record_no, NULL::VARCHAR AS field_path, record AS member FROM road_records
    UNION ALL
    SELECT snapshot_ts, response_id, record_no, concat_ws('.', field_path, unnest(json_keys(member))),
        unnest(json_extract(member, '$.*'))
    FROM members WHERE json_type(member) = 'OBJECT'
), counts AS (
    SELECT snapshot_ts, field_path,
        CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(member) = 'VARCHAR' THEN 'string' ELSE lower(json_type(member)) END AS json_type,
        count(DISTINCT (response_id, record_no)) AS records
    FROM members WHERE field_path IS NOT NULL GROUP BY ALL
)
SELECT *, records / (SELECT count(*) FROM road_records r WHERE r.snapshot_ts = c.snapshot_ts) AS share,
    snapshot_ts > (SELECT min(snapshot_ts) FROM road_records) AND NOT EXISTS (
        FROM counts e WHERE e.field_path = c.field_path AND e.json_type = c.json_type AND e.snapshot_ts < c.snapshot_ts
    ) AS is_new
FROM counts c
"""

FEED_DELIVERY_GAPS_SQL = f"""
WITH deliveries AS (
    SELECT area_id, snapshot_ts, max(landed_at) AS landing, count(DISTINCT record_id) AS records
    FROM disruption_snapshots GROUP BY ALL
), expected AS (
    SELECT area_id, unnest((SELECT list(snapshot_ts) FROM {SNAPSHOT_CALENDAR})) AS snapshot_ts
    FROM (SELECT DISTINCT area_id FROM deliveries)
)
SELECT * FROM (
    SELECT area_id, snapshot_ts,
        CASE WHEN landing IS NULL THEN 'missing'
            WHEN EXISTS (FROM deliveries n WHERE n.area_id = d.area_id AND n.snapshot_ts > d.snapshot_ts
                AND n.landing < d.landing) THEN 'overtaken'
            WHEN landing > snapshot_ts + INTERVAL 1 HOUR THEN 'late' END AS status,
        {hours("snapshot_ts", "landing")} * 3600 AS delay_seconds, coalesce(records, 0) AS records
    FROM expected LEFT JOIN deliveries d USING (area_id, snapshot_ts))
WHERE status IS NOT NULL
"""
