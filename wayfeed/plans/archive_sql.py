"""DuckDB SQL reference queries for the archive jobs."""

from wayfeed.plans.prepared_sql import FIELDS, ROAD_KEYS, empty_to_null_sql

_TIMESTAMP_PATTERN = r"_(\d{8}_(?:[01]\d|2[0-3])[0-5]\d[0-5]\d)\.\w+$"
_FILENAME_TIMESTAMP = f"try_strptime(regexp_extract(file_path, '{_TIMESTAMP_PATTERN}', 1), '%Y%m%d_%H%M%S')"

JSONL_ROWS = rf"""
json_files AS (
    SELECT file_path, [line FOR line IN string_split(file_text, chr(10)) IF regexp_matches(line, '[^ \t\r]')] AS lines,
        len([line FOR line IN lines IF CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END]) = len(lines)
            AS ok
    FROM archive_files WHERE ends_with(file_path, '.jsonl')
), json_rows AS (
    SELECT file_path, {_FILENAME_TIMESTAMP} AS snapshot_ts, line_no,
        {", ".join(f"json_extract_string(line, '$.{key}') AS {key.lower()}" for key in ROAD_KEYS)}
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM json_files WHERE ok)
)"""

# After splitting on quotes, odd-numbered segments are unquoted. Replace their delimiters with control characters.
CSV_ROWS = rf"""
csv_marked AS (
    SELECT file_path, string_split(file_text, '"') AS pieces, array_to_string(list_transform(pieces, lambda piece, i:
        IF(i % 2 = 1, replace(regexp_replace(piece, '\r?\n', chr(30), 'g'), ',', chr(31)), piece)), '"')
        AS marked
    FROM archive_files WHERE ends_with(file_path, '.csv')
), csv_files AS (
    SELECT file_path,
        [string_split(line, chr(31)) FOR line IN string_split(regexp_replace(marked, '\x1e$', ''), chr(30))[2:]]
            AS lines,
        len(pieces) % 2 = 1 AND len([line FOR line IN lines IF len(line) != 9]) = 0 AS ok
    FROM csv_marked
), csv_rows AS (
    SELECT file_path, {_FILENAME_TIMESTAMP} AS snapshot_ts,
        {", ".join(f"cells[{n}] AS {key.lower()}" for n, key in enumerate(ROAD_KEYS, 1))}
    FROM (SELECT file_path,
            [IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), nullif(cell, '')) FOR cell IN line] AS cells
        FROM (SELECT file_path, unnest(lines) AS line FROM csv_files WHERE ok))
)"""

JSONL_ARCHIVE_SCAN_SQL = f"WITH {JSONL_ROWS} SELECT * EXCLUDE (line_no) FROM json_rows"

CSV_ARCHIVE_SCAN_SQL = f"WITH {CSV_ROWS} SELECT * FROM csv_rows"

JSONL_TO_CSV_CONVERT_SQL = rf"""
WITH {JSONL_ROWS}, csv_lines AS (
    SELECT file_path, regexp_replace(file_path, '^json/', 'csv/')[:-7] || '.csv' AS csv_path, line_no,
        array_to_string([CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
            ELSE coalesce(cell, '') END FOR cell IN [{FIELDS}]], ',') || chr(10) AS line
    FROM json_rows
)
SELECT file_path, csv_path, count(*) AS records,
    '{",".join(ROAD_KEYS)}' || chr(10) || string_agg(line, '' ORDER BY line_no) AS csv_text
FROM csv_lines WHERE csv_path NOT IN (SELECT file_path FROM archive_files) GROUP BY ALL
"""

ARCHIVE_TWIN_CHECK_SQL = f"""
WITH {JSONL_ROWS}, {CSV_ROWS},
j AS (SELECT file_path[6:-7] AS stem, ok, len(lines) AS size FROM json_files WHERE file_path LIKE 'json/%'),
c AS (SELECT file_path[5:-5] AS stem, ok, len(lines) AS size FROM csv_files WHERE file_path LIKE 'csv/%'),
in_json AS (SELECT file_path[6:-7] AS stem, {FIELDS} FROM {empty_to_null_sql("json_rows")} WHERE file_path LIKE 'json/%'),
in_csv AS (SELECT file_path[5:-5] AS stem, {FIELDS} FROM {empty_to_null_sql("csv_rows")} WHERE file_path LIKE 'csv/%'),
json_excess AS (SELECT stem, count(*) AS json_left FROM (FROM in_json EXCEPT ALL FROM in_csv) GROUP BY stem),
csv_excess AS (SELECT stem, count(*) AS csv_left FROM (FROM in_csv EXCEPT ALL FROM in_json) GROUP BY stem)
SELECT stem,
    CASE WHEN j.ok IS NULL THEN 'json_missing' WHEN c.ok IS NULL THEN 'csv_missing' WHEN NOT j.ok THEN 'json_broken'
        WHEN NOT c.ok THEN 'csv_broken' WHEN coalesce(json_left, csv_left) > 0 THEN 'different'
        ELSE 'equal' END AS status,
    CASE WHEN j.ok THEN j.size END AS json_records, CASE WHEN c.ok THEN c.size END AS csv_records,
    CASE WHEN j.ok AND c.ok THEN coalesce(json_left, 0) END AS only_json,
    CASE WHEN j.ok AND c.ok THEN coalesce(csv_left, 0) END AS only_csv
FROM j FULL JOIN c USING (stem) LEFT JOIN json_excess USING (stem) LEFT JOIN csv_excess USING (stem)
"""

ARCHIVE_BACKFILL_SQL = f"""
WITH {JSONL_ROWS}, candidates AS (
    SELECT {FIELDS}, snapshot_ts AS extracted_at FROM {empty_to_null_sql("json_rows")}
    WHERE id IS NOT NULL AND snapshot_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, file_path DESC, line_no DESC) = 1
)
SELECT c.*, CASE WHEN d.id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM candidates c LEFT JOIN road_disruptions d ON c.id = d.id WHERE d.id IS NULL OR c.extracted_at > d.extracted_at
"""
