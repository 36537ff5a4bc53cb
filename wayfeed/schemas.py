"""Field names, length limits and schemas for the feeds and their derived tables."""

# JSON keys of disruption and arrival prediction records, in the feeds' original casing.
DISRUPTION_KEYS = (
    "id",
    "category",
    "severity",
    "location",
    "comments",
    "startDateTime",
    "endDateTime",
    "lastModDateTime",
    "point",
)
ARRIVAL_KEYS = (
    "vehicleId",
    "stationName",
    "lineId",
    "lineName",
    "direction",
    "timeToStation",
    "towards",
)

# Tables use the same names in lower case.
DISRUPTION_FIELDS = tuple(key.lower() for key in DISRUPTION_KEYS)
ARRIVAL_FIELDS = tuple(key.lower() for key in ARRIVAL_KEYS)

# The partial upsert updates the description fields and preserves the first-seen values of the others.
DESCRIPTION_FIELDS = ("category", "severity", "location", "comments")
FIRST_SEEN_FIELDS = ("startdatetime", "enddatetime", "lastmoddatetime", "point")
VALUE_FIELDS = DESCRIPTION_FIELDS + FIRST_SEEN_FIELDS
SILVER_COLUMNS = (*DISRUPTION_FIELDS, "extracted_at")

# Composite keys that identify a load and define the order in which loads are applied.
FILE_LOAD_KEY = ("landed_at", "snapshot_ts", "area_id")
RESPONSE_LOAD_KEY = ("snapshot_ts", "response_id")
# Sort key for feed publication order, independent of landing time.
FEED_ORDER = ("snapshot_ts", "record_id")

GOLD_KEY = ("report_date", "category", "severity")

# Maximum column lengths, in characters.
SILVER_MAX_LENGTHS = {"id": 100, "category": 100, "severity": 100}
FACT_MAX_LENGTHS = {"id": 100, "category": 50, "severity": 50}
CORRIDOR_MAX_LENGTHS = {"corridor_name": 255}

# Severity levels that have a score, ordered from 1 to 3.
SEVERITIES = ("Minimal", "Moderate", "Serious")

_DISRUPTION_SCHEMA = ", ".join(f"{field} STRING" for field in DISRUPTION_FIELDS)
_RESPONSE_SCHEMA = (
    "response_id BIGINT, snapshot_ts TIMESTAMP_NTZ, endpoint STRING, params STRING, attempt INT, "
    "http_status INT, body STRING"
)
_PREDICTION_SCHEMA = (
    "snapshot_ts TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, vehicleid STRING, stationname STRING, "
    "lineid STRING, linename STRING, direction STRING, timetostation BIGINT, towards STRING"
)

SILVER_SCHEMA = f"{_DISRUPTION_SCHEMA}, extracted_at TIMESTAMP_NTZ"
GOLD_SCHEMA = (
    "report_date DATE, category STRING, severity STRING, total_disruptions INT, "
    "avg_duration_hours DOUBLE, last_updated TIMESTAMP_NTZ"
)
FACT_SCHEMA = (
    "surrogate_key BIGINT, disruption_id STRING, category STRING, severity_level STRING, severity_score INT, "
    "location_name STRING, corridor_name STRING, comments STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6), "
    "geom STRUCT<lon: DOUBLE, lat: DOUBLE>, start_at TIMESTAMP_LTZ, end_at TIMESTAMP_LTZ, "
    "updated_at TIMESTAMP_LTZ, inserted_at TIMESTAMP_LTZ, is_active BOOLEAN"
)

FEED_TABLES = {"road": "road_responses", "arrival": "arrival_responses"}
INPUT_SCHEMAS = {
    "road_responses": _RESPONSE_SCHEMA,
    "arrival_responses": _RESPONSE_SCHEMA,
    "road_disruptions": SILVER_SCHEMA,
    "disruption_snapshots": (
        f"record_id BIGINT, area_id BIGINT, snapshot_ts TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, {_DISRUPTION_SCHEMA}"
    ),
    "archive_files": "file_path STRING, file_text STRING",
    "arrival_snapshots": _PREDICTION_SCHEMA,
    "arrival_history": _PREDICTION_SCHEMA,
    "bus_stops": "stop_id BIGINT, stationname STRING, longitude DOUBLE, latitude DOUBLE",
    "route_stops": "lineid STRING, direction STRING, stop_seq INT, stop_id BIGINT, stationname STRING",
}
