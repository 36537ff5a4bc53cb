"""DuckDB SQL equivalent of the rejected load recovery."""

from wayfeed.plans.prepared_sql import (
    ACCEPTED_FILES,
    FIELDS,
    LANDING_ORDER,
    empty_to_null_sql,
    exceeds_length_sql,
)

_TRUNCATED_COLUMNS = ", ".join(
    f"IF(length(rtrim({name}, ' ')) <= 100, left({name}, 100), {name}) AS {name}"
    for name in ("id", "category", "severity")
)

REJECTED_LOAD_RECOVERY_SQL = f"""
WITH loaded AS MATERIALIZED {ACCEPTED_FILES},
refused AS (SELECT * REPLACE ({_TRUNCATED_COLUMNS}) FROM {empty_to_null_sql("disruption_snapshots")} ANTI JOIN loaded USING ({LANDING_ORDER})),
agreeing AS (
    SELECT {LANDING_ORDER}, id FROM (SELECT DISTINCT {LANDING_ORDER}, {FIELDS} FROM refused)
    GROUP BY ALL HAVING count(*) = 1
), candidates AS (
    FROM refused JOIN agreeing USING ({LANDING_ORDER}, id) WHERE NOT {exceeds_length_sql()}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, record_id DESC) = 1
), known AS (
    SELECT id, max(snapshot_ts) AS latest
    FROM (SELECT id, snapshot_ts FROM loaded UNION ALL SELECT id, extracted_at FROM road_disruptions) GROUP BY id
)
SELECT {FIELDS}, snapshot_ts, IF(latest IS NULL, 'insert', 'update') AS action
FROM candidates LEFT JOIN known USING (id) WHERE latest IS NULL OR snapshot_ts > latest
"""
