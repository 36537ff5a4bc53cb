"""DuckDB SQL equivalents of the road, street and borough reports."""

from wayfeed.plans.prepared_sql import (
    CORRIDOR,
    WITH_VALID_PERIODS,
    SEVERITY_SCORE,
    WITH_UTC_TIMES,
    hours,
)

CORRIDOR_OCCUPANCY_SQL = f"""
WITH periods AS (SELECT {CORRIDOR} AS corridor_name, start_at, end_at FROM {WITH_VALID_PERIODS} WHERE corridor_name IS NOT NULL),
instants AS (SELECT corridor_name, start_at AS moment FROM periods UNION SELECT corridor_name, end_at FROM periods),
levels AS (
    SELECT i.corridor_name, moment, count(start_at) AS in_force, count(*) FILTER (start_at = moment) AS starting,
        lead(moment) OVER (PARTITION BY i.corridor_name ORDER BY moment) AS next_moment
    FROM instants i LEFT JOIN periods p ON p.corridor_name = i.corridor_name AND start_at <= moment AND moment < end_at
    GROUP BY i.corridor_name, moment
)
SELECT corridor_name, sum(starting)::BIGINT AS disruptions,
    sum({hours("moment", "next_moment")}) FILTER (in_force > 0) AS covered_hours,
    count(*) FILTER (in_force = 0) AS episodes, max(in_force) AS peak_concurrent,
    first(moment ORDER BY in_force DESC, moment) AS peak_at
FROM levels GROUP BY corridor_name
"""

CORRIDOR_MONTHLY_RANKING_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', start_at)::DATE AS start_month, {CORRIDOR} AS corridor_name, count(*) AS disruptions,
        coalesce(sum({SEVERITY_SCORE}), 0)::BIGINT AS total_score
    FROM {WITH_UTC_TIMES} WHERE start_at IS NOT NULL AND corridor_name IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY start_month ORDER BY total_score DESC, disruptions DESC, corridor_name)::INT
        AS place
    FROM totals
)
SELECT r.start_month, r.place, r.corridor_name, r.disruptions, r.total_score, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.corridor_name = r.corridor_name AND p.start_month + INTERVAL 1 MONTH = r.start_month
WHERE r.place <= 10
"""

BOROUGH_STATS_SQL = rf"""
WITH named AS (
    SELECT severity, CASE WHEN end_at > start_at THEN {hours("start_at", "end_at")} END AS duration,
        list_distinct([nullif(trim(piece, ' '), '') FOR piece IN
            string_split(regexp_extract(rtrim(location, ' '), '\(([^()]*)\)$', 1), ',')]) AS boroughs
    FROM {WITH_UTC_TIMES}
)
SELECT borough, count(*) AS disruptions, count(*) FILTER (severity = 'Serious') AS serious,
    quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM (SELECT *, unnest(CASE WHEN len(boroughs) > 0 THEN boroughs ELSE [NULL] END) AS borough FROM named)
GROUP BY borough
"""

REPEAT_WORKS_SQL = f"""
WITH works AS (SELECT id, trim(location, ' ') AS street, start_at, end_at FROM {WITH_VALID_PERIODS} WHERE category = 'Roadworks')
SELECT w.id, w.street, w.start_at, p.id AS previous_id, p.end_at AS previous_end_at,
    {hours("p.end_at", "w.start_at")} AS gap_hours
FROM works w JOIN works p ON p.street = w.street AND p.end_at BETWEEN w.start_at - INTERVAL 720 HOURS AND w.start_at
WHERE w.street != ''
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY p.end_at DESC, p.id) = 1
"""
