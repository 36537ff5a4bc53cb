"""DuckDB SQL equivalents of the disruption and traffic analysis views."""

from wayfeed.plans.prepared_sql import WITH_CLOCK_TIMES, hours

_TIME_COLUMNS_SQL = (
    f"start_time, end_time, {hours('start_time', 'end_time')} * 60 AS duration_minutes"
)
_COORDINATES_SQL = ", ".join(
    rf"""CASE WHEN regexp_full_match(pieces[{position}], ' *[-+]?\d+(\.\d+)?([eE][-+]?\d+)? *')
        THEN pieces[{position}]::DOUBLE END AS {axis}"""
    for position, axis in ((1, "latitude"), (2, "longitude"))
)

DISRUPTION_ANALYSIS_VIEW_SQL = rf"""
SELECT id, category, severity, location, {_TIME_COLUMNS_SQL}, {_COORDINATES_SQL}, extracted_at
FROM (SELECT *, string_split(regexp_replace(point, '[\[\]]', '', 'g'), ',') AS pieces FROM {WITH_CLOCK_TIMES})
"""

TRAFFIC_ANALYSIS_VIEW_SQL = rf"""
SELECT id, category, severity, {_COORDINATES_SQL}, {_TIME_COLUMNS_SQL}, location
FROM (SELECT *, string_split(regexp_replace(point, '^[\[\]]+|[\[\]]+$', '', 'g'), ',') AS pieces FROM {WITH_CLOCK_TIMES})
"""
