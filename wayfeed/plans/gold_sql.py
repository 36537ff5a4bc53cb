"""DuckDB SQL equivalents of the gold jobs."""

from wayfeed.plans.prepared_sql import WITH_CLOCK_TIMES, clock_time_sql, hours


def gold_summary_sql(silver: str, also_by: str = "") -> str:
    """Return a subquery that aggregates silver into gold groups, with exact total durations in ``microseconds``."""
    return f"""(SELECT start_time::DATE AS report_date, category, severity, count(*)::INT AS total_disruptions,
            avg({hours("start_time", "end_time")}) AS avg_duration_hours, {also_by}
            sum(epoch_us(end_time) - epoch_us(start_time)) AS microseconds
        FROM (SELECT *, {clock_time_sql("startdatetime")} AS start_time, {clock_time_sql("enddatetime")} AS end_time FROM {silver})
        WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND category IS NOT NULL AND severity IS NOT NULL
        GROUP BY ALL)"""


DAILY_ROAD_STATS_SQL = f"""
SELECT start_time::DATE AS report_date, category, severity, count(*)::INT AS total_disruptions,
    avg({hours("start_time", "end_time")}) AS avg_duration_hours
FROM {WITH_CLOCK_TIMES} WHERE start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_STATS_ROLLUP_SQL = f"""
SELECT (3 - grouping(start_month) - grouping(category) - grouping(severity))::INT AS detail_level,
    start_month, category, severity, count(*) AS total_disruptions,
    avg({hours("start_time", "end_time")}) AS avg_duration_hours
FROM (SELECT *, date_trunc('month', start_time)::DATE AS start_month FROM {WITH_CLOCK_TIMES})
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY ROLLUP (start_month, category, severity) HAVING count(*) > 0
"""

GOLD_STRICT_GATE_SQL = f"""
WITH given AS (SELECT * FROM {WITH_CLOCK_TIMES} WHERE startdatetime IS NOT NULL AND enddatetime IS NOT NULL)
SELECT id, 'bad_start' AS reason, startdatetime AS bad_value FROM given WHERE start_time IS NULL
UNION ALL SELECT id, 'bad_end', enddatetime FROM given WHERE end_time IS NULL
UNION ALL SELECT id, 'null_category', NULL FROM given WHERE category IS NULL
UNION ALL SELECT id, 'null_severity', NULL FROM given WHERE severity IS NULL
"""

GOLD_SINGLE_RUN_SQL = f"""
SELECT * EXCLUDE (microseconds), (SELECT max(extracted_at) FROM road_disruptions) AS last_updated
FROM {gold_summary_sql("road_disruptions")}
"""
