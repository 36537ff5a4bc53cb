"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The reference queries favour readability over performance. Tests compare each job's output against them.
"""

FIELDS = "id, category, severity, location, comments, startdatetime, enddatetime, lastmoddatetime, point"
VALUES = FIELDS.removeprefix("id, ")
ROAD_KEYS = "id category severity location comments startDateTime endDateTime lastModDateTime point".split()
ARRIVAL_KEYS = (
    "vehicleId stationName lineId lineName direction timeToStation towards".split()
)

SEVERITY_SCORE = "CASE severity WHEN 'Minimal' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Serious' THEN 3 END"
CORRIDOR = "CASE WHEN location LIKE '[%]%' THEN nullif(location[2:instr(location, ']') - 1], '') END"

_TIME_PATTERN = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
_POINT_PATTERN = r"^ *\[ *(-?\d+(?:\.\d+)?) *, *(-?\d+(?:\.\d+)?) *\] *$"


def clock_time_sql(text: str) -> str:
    """Build SQL that parses a feed timestamp as local time, ignoring its UTC offset."""
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '), '{_TIME_PATTERN}') AND trim({text}, ' ') NOT LIKE '0000%'
        THEN try_cast(regexp_extract(trim({text}, ' '), '^.{{10}}(T.{{8}}(\.\d{{1,6}})?)?') AS TIMESTAMP) END"""


def utc_time_sql(text: str) -> str:
    """Build SQL that parses a feed timestamp and converts it to UTC."""
    sign, hours, minutes = (
        rf"regexp_extract({text}, '([+-])(\d\d):(\d\d) *$', {group})"
        for group in (1, 2, 3)
    )
    offset = f"try_cast({sign} || '1' AS INT) * (60 * try_cast({hours} AS INT) + try_cast({minutes} AS INT))"
    return f"({clock_time_sql(text)} - to_minutes(coalesce({offset}, 0)))"


def hours(start: str, end: str) -> str:
    """Build SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def metres(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between two relations' ``longitude`` and ``latitude``."""
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"""


def exceeds_length_sql(id_limit: int = 100, label_limit: int = 100) -> str:
    """Build a predicate for rows whose id, category or severity exceeds its length limit."""
    return f"""coalesce(length(rtrim(id, ' ')) > {id_limit} OR length(rtrim(category, ' ')) > {label_limit}
        OR length(rtrim(severity, ' ')) > {label_limit}, false)"""


def cut(label_limit: int = 100) -> str:
    """Build a ``REPLACE`` clause that truncates id, category and severity to their length limits."""
    return f"""REPLACE (left(id, 100) AS id, left(category, {label_limit}) AS category,
        left(severity, {label_limit}) AS severity)"""


def empty_to_null_sql(relation: str) -> str:
    """Build a subquery that replaces empty strings in the feed fields with null."""
    fields = ", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS.split(", "))
    return f"(SELECT * REPLACE ({fields}) FROM {relation})"


def accepted(relation: str, load_key: str) -> str:
    """Build a subquery for rows from loads with no missing ids, duplicate ids or length violations."""
    return f"""(SELECT * {cut()} FROM (
        SELECT * FROM {empty_to_null_sql(relation)} WINDOW whole_load AS (PARTITION BY {load_key})
        QUALIFY count(DISTINCT left(id, 100)) OVER whole_load = count(*) OVER whole_load
            AND NOT bool_or({exceeds_length_sql()}) OVER whole_load))"""


def upsert_sql(target: str, source: str, order_by: str, partial: bool = False) -> str:
    """Build a subquery upserting ``source`` into ``target`` by ``order_by``, whose first column sets ``extracted_at``."""
    insert_only_columns = (
        ("startdatetime", "enddatetime", "lastmoddatetime", "point") if partial else ()
    )
    aggregates = ", ".join(
        f"{'first' if name in insert_only_columns else 'last'}({name} ORDER BY turn) AS {name}"
        for name in [*VALUES.split(", "), "extracted_at"]
    )
    return f"""(SELECT id, {aggregates} FROM (
        SELECT {FIELDS}, extracted_at, 0 AS turn FROM {target} UNION ALL
        SELECT {FIELDS}, {order_by.split(",")[0]}, row_number() OVER (ORDER BY {order_by}) FROM {source}) GROUP BY id)"""


def with_position_sql(relation: str) -> str:
    """Build a subquery for rows with a valid point, adding numeric coordinates and raw ``lon`` and ``lat`` strings."""
    return f"""(SELECT * FROM (
        SELECT *, regexp_extract(point, '{_POINT_PATTERN}', 1) AS lon, regexp_extract(point, '{_POINT_PATTERN}', 2) AS lat,
            try_cast(lon AS DOUBLE) AS longitude, try_cast(lat AS DOUBLE) AS latitude FROM {relation})
        WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)"""


def records(responses: str) -> str:
    """Build a subquery that explodes valid responses into one row per ``record``, with its ``record_no``."""
    return f"""(SELECT response_id, snapshot_ts, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
        FROM (SELECT *, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN [body::JSON]
            WHEN 'ARRAY' THEN json_extract(body, '$[*]') END END AS items FROM {responses} WHERE http_status = 200)
        WHERE len([item FOR item IN items IF json_type(item) != 'OBJECT']) = 0)"""


def json_text_sql(key: str) -> str:
    """Build SQL that extracts ``key`` from ``record`` as a string, or null if the value is an object."""
    return f"CASE WHEN json_type(record, '$.{key}') != 'OBJECT' THEN json_extract_string(record, '$.{key}') END"


WITH_CLOCK_TIMES = f"""(SELECT *, {clock_time_sql("startdatetime")} AS start_time, {clock_time_sql("enddatetime")} AS end_time
    FROM road_disruptions)"""
WITH_UTC_TIMES = f"(SELECT *, {utc_time_sql('startdatetime')} AS start_at, {utc_time_sql('enddatetime')} AS end_at FROM road_disruptions)"
WITH_VALID_PERIODS = f"(SELECT * FROM {WITH_UTC_TIMES} WHERE end_at > start_at)"
STOPS = "(SELECT * FROM bus_stops WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)"
LANDING_ORDER = "landed_at, snapshot_ts, area_id"
ACCEPTED_FILES = accepted("disruption_snapshots", LANDING_ORDER)

DEDUPLICATED_SNAPSHOTS = """(SELECT * FROM disruption_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_ts ORDER BY record_id DESC) = 1)"""
SNAPSHOT_CALENDAR = """(SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS pull_no
    FROM (SELECT DISTINCT snapshot_ts FROM disruption_snapshots))"""
PREDICTIONS = """(SELECT lineid, direction, stationname, vehicleid, snapshot_ts, min(timetostation) AS timetostation
    FROM arrival_snapshots WHERE lineid != '' AND direction != '' AND stationname != '' AND vehicleid != ''
        AND timetostation BETWEEN 0 AND 3600 GROUP BY ALL)"""
SEGMENTS = """(SELECT lineid, direction, stop_seq, stop_id AS from_stop_id, stationname AS from_station,
        lead(stop_id) OVER route AS to_stop_id, lead(stationname) OVER route AS to_station
    FROM (SELECT DISTINCT * FROM route_stops) WINDOW route AS (PARTITION BY lineid, direction ORDER BY stop_seq)
    QUALIFY to_stop_id IS NOT NULL)"""

_ROAD_VALUES = ", ".join(
    f"{json_text_sql(key)} AS {key.lower()}" for key in ROAD_KEYS[:-1]
)
ROAD_RECORDS = f"""(SELECT response_id, snapshot_ts, {_ROAD_VALUES},
    CASE WHEN json_type(record, '$.point') = 'ARRAY' THEN replace({json_text_sql("point")}, ',', ', ')
        ELSE {json_text_sql("point")} END AS point FROM {records("road_responses")})"""

_SECONDS = f"""CASE WHEN json_type(record, '$.timeToStation') LIKE '%BIGINT'
    THEN try_cast({json_text_sql("timeToStation")} AS BIGINT) END"""
_ARRIVAL_VALUES = ", ".join(
    f"{_SECONDS if key == 'timeToStation' else json_text_sql(key)} AS {key.lower()}"
    for key in ARRIVAL_KEYS
)
ARRIVAL_RECORDS = f"(SELECT response_id, snapshot_ts, {_ARRIVAL_VALUES} FROM {records('arrival_responses')})"
