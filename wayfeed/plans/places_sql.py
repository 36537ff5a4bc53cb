"""DuckDB reference queries for the spatial disruption reports."""

from wayfeed.plans.prepared_sql import (
    WITH_VALID_PERIODS,
    SEVERITY_SCORE,
    hours,
    metres,
    with_position_sql,
)


def within_distance_sql(a: str, b: str, max_metres: int) -> str:
    """Build a predicate for two positions within ``max_metres``. The latitude prefilter is only an optimization."""
    latitude_filter = f"{b}.latitude BETWEEN {a}.latitude - {max_metres / 1e5} AND {a}.latitude + {max_metres / 1e5}"
    return f"{latitude_filter} AND {metres(a, b)} <= {max_metres}"


def connected_components_ctes(edges: str) -> str:
    """Build CTEs ending in ``labels``, which labels each ``id`` with the smallest id in its connected component."""
    return f"""reached AS (
        SELECT a AS id, a AS label FROM {edges} GROUP BY a HAVING a <= min(b)
        UNION SELECT b, label FROM reached JOIN {edges} ON a = id WHERE label < b
    ), labels AS (SELECT id, min(label) AS label FROM reached GROUP BY id)"""


GRID_HEATMAP_SQL = f"""
WITH placed AS (
    SELECT *, floor(lon::DECIMAL(28, 24) * cells_per_degree)::INT AS cell_x,
        floor(lat::DECIMAL(28, 24) * cells_per_degree)::INT AS cell_y,
        count(category) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, category) AS alike
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM {with_position_sql("road_disruptions")})
)
SELECT cells_per_degree, cell_x, cell_y, count(*) AS disruptions, coalesce(sum({SEVERITY_SCORE}), 0)::BIGINT AS total_score,
    first(category ORDER BY alike DESC, category) AS top_category
FROM placed GROUP BY ALL
"""

CLASHING_DISRUPTIONS_SQL = f"""
WITH located AS {with_position_sql(WITH_VALID_PERIODS)}
SELECT a.id AS id_a, b.id AS id_b, {metres("a", "b")} AS distance_m,
    {hours("greatest(a.start_at, b.start_at)", "least(a.end_at, b.end_at)")} AS overlap_hours
FROM located a JOIN located b ON {within_distance_sql("a", "b", 200)}
WHERE a.id < b.id AND overlap_hours > 0
"""

HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE located AS {with_position_sql("road_disruptions")},
neighbours AS (SELECT x.id AS a, y.id AS b FROM located x JOIN located y ON {within_distance_sql("x", "y", 100)}),
cores AS (SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 5),
core_links AS (FROM neighbours WHERE a IN (FROM cores) AND b IN (FROM cores)),
{connected_components_ctes("core_links")},
members AS (SELECT a AS id, min(label) AS cluster_id FROM neighbours LEFT JOIN labels ON labels.id = b GROUP BY a)
SELECT id, CASE WHEN id IN (FROM cores) THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM members
"""
