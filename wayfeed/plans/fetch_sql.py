"""DuckDB SQL equivalent of the fetch job."""

API_FETCH_REQUESTS_SQL = """
WITH recording AS (
    SELECT 'road' AS feed, * FROM road_responses UNION ALL BY NAME SELECT 'arrival' AS feed, * FROM arrival_responses
), numbered AS (
    SELECT feed, snapshot_ts, endpoint, params,
        row_number() OVER (PARTITION BY feed, snapshot_ts, endpoint, params ORDER BY attempt, response_id)::INT
            AS calls,
        CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') ELSE false END
            AS succeeded,
        response_id, http_status, body
    FROM recording
)
SELECT * FROM numbered WHERE calls <= 2
QUALIFY row_number() OVER (
    PARTITION BY feed, snapshot_ts, endpoint, params ORDER BY (calls = 1 AND succeeded) DESC, calls DESC) = 1
"""
