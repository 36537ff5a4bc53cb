"""DuckDB SQL equivalents of the disruption trend reports."""

from wayfeed.plans.prepared_sql import WITH_CLOCK_TIMES, WITH_VALID_PERIODS, hours

DAILY_ACTIVE_DISRUPTIONS_SQL = f"""
WITH days AS (
    SELECT category, start_at, end_at, unnest(generate_series(date_trunc('day', start_at),
        least(end_at, (SELECT max(extracted_at) FROM road_disruptions)), INTERVAL 1 DAY)) AS midnight
    FROM {WITH_VALID_PERIODS}
)
SELECT midnight::DATE AS active_date, category, count(*) AS active_disruptions,
    count(*) FILTER (start_at >= midnight) AS started,
    sum({hours("greatest(start_at, midnight)", "least(end_at, midnight + INTERVAL 1 DAY)")}) AS disrupted_hours
FROM days WHERE midnight < end_at GROUP BY ALL
"""

START_HOUR_PROFILE_SQL = f"""
SELECT category, isodow(start_time)::INT AS start_weekday, hour(start_time)::INT AS start_hour, count(*) AS disruptions,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
    avg({hours("start_time", "end_time")}) * 60 AS avg_duration_minutes
FROM {WITH_CLOCK_TIMES} WHERE start_time IS NOT NULL GROUP BY category, start_weekday, start_hour
"""

DAILY_COUNT_SPIKES_SQL = f"""
WITH counts AS (
    SELECT category, start_time::DATE AS report_date, count(*) AS disruptions FROM {WITH_CLOCK_TIMES}
    WHERE start_time IS NOT NULL AND category IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT c.category, c.report_date, c.disruptions, coalesce(e.disruptions, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 29))::INT AS days_before FROM counts) c
    LEFT JOIN counts e ON e.category = c.category AND e.report_date = c.report_date - days_before
)
SELECT category, report_date, disruptions, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev,
    disruptions >= 5 AND disruptions > baseline_mean + 3 * baseline_stddev + 1e-9 AS is_spike
FROM baselines GROUP BY category, report_date, disruptions
"""
