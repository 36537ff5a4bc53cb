"""DuckDB reference query for each stop's minimum hops to an interchange, using breadth-first search."""

from wayfeed.plans.prepared_sql import SEGMENTS
from wayfeed.plans.stops_sql import AFFECTED_STOPS


def _shortest_path_cte(name: str, excluded_stops: str) -> str:
    return f"""{name}(stop_id, hops) USING KEY (stop_id) AS (
        SELECT stop_id, 0 FROM bus_stops WHERE ends_with(stationname, ' Station') AND stop_id NOT IN ({excluded_stops})
        UNION ALL
        SELECT DISTINCT from_stop_id, hops + 1 FROM {name} JOIN segments ON to_stop_id = stop_id
        WHERE from_stop_id NOT IN ({excluded_stops}) AND from_stop_id NOT IN (SELECT stop_id FROM recurring.{name})
    )"""


STATION_REACH_UNDER_CLOSURES_SQL = f"""
WITH RECURSIVE {AFFECTED_STOPS}, segments AS {SEGMENTS}, closed AS (
    SELECT stop_id FROM affected WHERE severity = 'Serious'
        AND start_at <= (SELECT max(extracted_at) FROM road_disruptions)
        AND end_at > (SELECT max(extracted_at) FROM road_disruptions)
), {_shortest_path_cte("normal", "FROM closed LIMIT 0")}, {_shortest_path_cte("disrupted", "FROM closed")}
SELECT stop_id, stop_id IN (FROM closed) AS is_closed, normal.hops AS normal_hops, disrupted.hops AS disrupted_hops
FROM bus_stops LEFT JOIN normal USING (stop_id) LEFT JOIN disrupted USING (stop_id)
"""
