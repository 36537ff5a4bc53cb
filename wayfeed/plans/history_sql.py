"""DuckDB reference queries for the history jobs."""

from wayfeed.plans.prepared_sql import (
    FIELDS,
    DEDUPLICATED_SNAPSHOTS,
    SNAPSHOT_CALENDAR,
    VALUES,
    hours,
    utc_time_sql,
)

_SNAPSHOT_WINDOW = "OVER (PARTITION BY id ORDER BY snapshot_ts)"
_ANNOUNCED_ENDS = f"(SELECT id, snapshot_ts, {utc_time_sql('enddatetime')} AS end_at FROM {DEDUPLICATED_SNAPSHOTS} WHERE end_at IS NOT NULL)"

SNAPSHOT_HISTORY_STORE_SQL = """
SELECT snapshot_ts, strftime(snapshot_ts, '%Y%m%d_%H%M%S') AS snapshot_name, count(*) AS records,
    count(DISTINCT area_id) AS areas, count(DISTINCT id) AS disruptions,
    coalesce(sum(length(comments)), 0)::BIGINT AS comment_chars, max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM disruption_snapshots) GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in VALUES.split(", ")
)
SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH listed AS (SELECT pull_no, {FIELDS} FROM {DEDUPLICATED_SNAPSHOTS} JOIN {SNAPSHOT_CALENDAR} USING (snapshot_ts)),
changes AS (
    SELECT pull_no, id,
        CASE WHEN n.id IS NULL THEN 'gone' WHEN o.id IS NOT NULL THEN 'changed'
            WHEN pull_no = min(pull_no) OVER (PARTITION BY id) THEN 'new' ELSE 'returned' END AS change_type,
        CASE WHEN o.id = n.id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_fields
    FROM listed n FULL JOIN (SELECT * REPLACE (pull_no + 1 AS pull_no) FROM listed) o USING (pull_no, id)
)
SELECT snapshot_ts, id, change_type, changed_fields FROM changes JOIN {SNAPSHOT_CALENDAR} USING (pull_no)
WHERE changed_fields IS DISTINCT FROM ''
"""

DISRUPTION_VERSIONS_SQL = f"""
SELECT {FIELDS}, row_number() {_SNAPSHOT_WINDOW}::INT AS version_no, snapshot_ts AS valid_from,
    lead(snapshot_ts) {_SNAPSHOT_WINDOW} AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM {DEDUPLICATED_SNAPSHOTS} QUALIFY lag([{VALUES}]) {_SNAPSHOT_WINDOW} IS DISTINCT FROM [{VALUES}])
"""

_AS_OF_TIMESTAMP = "TIMESTAMP '2026-03-27 12:00:00'"
DISRUPTIONS_AS_OF_SQL = f"""
WITH landed AS (
    SELECT {FIELDS}, snapshot_ts AS observed_at FROM disruption_snapshots
    WHERE id IS NOT NULL AND snapshot_ts <= {_AS_OF_TIMESTAMP} AND landed_at <= {_AS_OF_TIMESTAMP}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, record_id DESC) = 1
), known AS (
    FROM landed UNION ALL
    SELECT {FIELDS}, extracted_at FROM road_disruptions
    WHERE extracted_at <= {_AS_OF_TIMESTAMP} AND id NOT IN (SELECT id FROM landed)
)
SELECT *, EXISTS (FROM disruption_snapshots s WHERE s.id = known.id AND snapshot_ts > observed_at
    AND snapshot_ts <= {_AS_OF_TIMESTAMP} AND landed_at > {_AS_OF_TIMESTAMP}) AS newer_in_transit
FROM known
"""

FEED_PRESENCE_SPELLS_SQL = f"""
WITH present AS (
    SELECT *, pull_no - row_number() {_SNAPSHOT_WINDOW} AS absences
    FROM (SELECT id, snapshot_ts FROM {DEDUPLICATED_SNAPSHOTS}) JOIN {SNAPSHOT_CALENDAR} USING (snapshot_ts)
), spells AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY absences)::INT AS spell_no,
        min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS snapshots
    FROM present GROUP BY id, absences
)
SELECT *, (SELECT min(snapshot_ts) FROM {SNAPSHOT_CALENDAR} WHERE snapshot_ts > last_seen) AS gone_at FROM spells
"""

SEVERITY_TRANSITIONS_SQL = f"""
WITH runs AS (
    SELECT id, snapshot_ts, severity FROM {DEDUPLICATED_SNAPSHOTS} WHERE severity IS NOT NULL
    QUALIFY lag(severity) {_SNAPSHOT_WINDOW} IS DISTINCT FROM severity
), moves AS (
    SELECT id, severity AS from_severity, lead(severity) {_SNAPSHOT_WINDOW} AS to_severity,
        {hours("snapshot_ts", f"lead(snapshot_ts) {_SNAPSHOT_WINDOW}")} AS held
    FROM runs
)
SELECT from_severity, to_severity, count(*) AS transitions, count(DISTINCT id) AS disruptions,
    avg(held) AS avg_hours_held
FROM moves WHERE to_severity IS NOT NULL GROUP BY ALL
"""

END_TIME_SLIPPAGE_SQL = f"""
SELECT id, count(*) FILTER (end_at > previous) AS extensions, count(*) FILTER (end_at < previous) AS shortenings,
    arg_min(end_at, snapshot_ts) AS first_end, arg_max(end_at, snapshot_ts) AS last_end,
    {hours("first_end", "last_end")} AS slip_hours, max(snapshot_ts) FILTER (end_at != previous) AS last_moved_at
FROM (SELECT *, lag(end_at) {_SNAPSHOT_WINDOW} AS previous FROM {_ANNOUNCED_ENDS})
GROUP BY id HAVING count(DISTINCT end_at) > 1
"""

OVERDUE_IN_FEED_SQL = f"""
SELECT id, count(*) AS overdue_snapshots, min(snapshot_ts) AS first_overdue, max(snapshot_ts) AS last_overdue,
    max({hours("end_at", "snapshot_ts")}) AS max_overdue_hours,
    max(snapshot_ts) = (SELECT max(snapshot_ts) FROM disruption_snapshots) AS still_overdue
FROM {_ANNOUNCED_ENDS} WHERE end_at < snapshot_ts GROUP BY id
"""
