"""DuckDB SQL reference queries for the bronze jobs."""

from wayfeed.plans.prepared_sql import ARRIVAL_RECORDS, ROAD_KEYS, ROAD_RECORDS, records

ROAD_FEED_EXTRACT_SQL = f"SELECT * FROM {ROAD_RECORDS}"

BUS_ARRIVALS_INGEST_SQL = f"""
SELECT * REPLACE (nullif(vehicleid, '') AS vehicleid, nullif(stationname, '') AS stationname,
    nullif(lineid, '') AS lineid, nullif(linename, '') AS linename, nullif(direction, '') AS direction,
    nullif(towards, '') AS towards)
FROM {ARRIVAL_RECORDS}
"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_scalar_sql(path: str, sql_type: str = "VARCHAR", of: str = "record") -> str:
    return f"""CASE WHEN json_type({of}, '${path}') IN ({_JSON_TYPES[sql_type]})
        THEN try_cast(json_extract_string({of}, '${path}') AS {sql_type}) END"""


def _json_array_sql(path: str, element_sql: str) -> str:
    return f"""CASE WHEN json_type(record, '${path}') = 'ARRAY'
        THEN [{element_sql} FOR item IN json_extract(record, '${path}[*]')] END"""


_STREET = f"""CASE WHEN json_type(item) = 'OBJECT'
    THEN struct_pack(name := {_json_scalar_sql(".name", of="item")}, closed := {_json_scalar_sql(".closed", "BOOLEAN", "item")}) END"""

FLATTEN_ROAD_RECORDS_SQL = f"""
SELECT response_id, record_no::INT AS record_no,
    {", ".join(f"{_json_scalar_sql('.' + key)} AS {key.lower()}" for key in ROAD_KEYS)},
    {_json_scalar_sql(".point.lat", "DOUBLE")} AS point_lat,
    {_json_scalar_sql(".point.lon", "DOUBLE")} AS point_lon,
    {_json_scalar_sql(".rank", "BIGINT")} AS rank,
    {_json_scalar_sql(".cause")} AS cause,
    {_json_scalar_sql(".modifiedTime")} AS modifiedtime,
    {_json_scalar_sql(".hasClosures", "BOOLEAN")} AS hasclosures,
    {_json_array_sql(".corridorIds", _json_scalar_sql("", of="item"))} AS corridorids,
    {_json_array_sql(".streets", _STREET)} AS streets,
    {_json_scalar_sql(".geography.type")} AS geography_type,
    {_json_array_sql(".geography.coordinates", _json_scalar_sql("", "DOUBLE", "item"))} AS geography_coordinates,
    {_json_scalar_sql(".geography.crs.name")} AS geography_crs_name,
    {_json_scalar_sql(".permit.ref")} AS permit_ref,
    {_json_scalar_sql(".permit.lanes", "BIGINT")} AS permit_lanes
FROM {records("road_responses")}
"""
