"""DuckDB SQL equivalent of the duplicate report grouping job."""

from wayfeed.plans.places_sql import within_distance_sql, connected_components_ctes
from wayfeed.plans.prepared_sql import WITH_UTC_TIMES, with_position_sql

DUPLICATE_REPORT_GROUPS_SQL = rf"""
WITH RECURSIVE reports AS (
    SELECT *, list_distinct([lower(word) FOR word IN regexp_extract_all(comments, '[\pL\p{{Nd}}]+')]) AS words
    FROM {with_position_sql(WITH_UTC_TIMES)}
), matches AS (
    SELECT x.id AS a, y.id AS b FROM reports x JOIN reports y ON {within_distance_sql("x", "y", 100)}
    WHERE x.id != y.id AND x.category = y.category AND abs(epoch_us(x.start_at) - epoch_us(y.start_at)) <= 3600e6
        AND len(x.words) > 0
        AND 10 * len(list_intersect(x.words, y.words)) >= 7 * len(list_distinct(x.words || y.words))
), {connected_components_ctes("matches")}
SELECT id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
"""
