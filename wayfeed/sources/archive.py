"""Read, parse and write archived snapshot files, represented as ``(file_path, file_text)`` rows.

Each file is one snapshot of one area and is accepted or rejected as a whole. Keeping one row per file allows
parsing and validation without a shuffle.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wayfeed.functions import alias_columns
from wayfeed.functions.json_values import parse_strict_json_sql
from wayfeed.functions.times import parse_file_time
from wayfeed.operators.shape import with_computed_columns
from wayfeed.schemas import DISRUPTION_FIELDS, DISRUPTION_KEYS
from wayfeed.session import checkpoint
from wayfeed.sources.filesystem import HadoopDirectory

_JSON_RECORD_SCHEMA = (
    f"STRUCT<{', '.join(f'{key}: STRING' for key in DISRUPTION_KEYS)}>"
)
_RECORD_SCHEMA = (
    f"STRUCT<{', '.join(f'{field}: STRING' for field in DISRUPTION_FIELDS)}>"
)

# Parse CSV with regexes because Spark's reader tolerates blank lines and unclosed quotes, which a bulk load rejects.
_CSV_RECORD_PATTERN = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'
_CSV_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_CSV_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'

# The archive directory layout is <format>/<feed>/<area>.
_PARALLEL_LISTING_DEPTH = 3
# Matches relative paths without "." or ".." directory segments, to prevent path traversal.
_SAFE_RELATIVE_PATH_PATTERN = r"^(?:(?!\.\.?/)[^/\x00]++/)*+[^/\x00]++\z"


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read non-hidden files as ``(file_path, file_text)``, with paths relative to ``archive_dir``."""
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(archive_dir)
    )
    prefix_length = len(HadoopDirectory(spark, archive_dir).uri()) + 1
    text_files = binary_files.select(
        *alias_columns(
            file_path=f"substring(path, {prefix_length + 1})",
            file_text="CAST(content AS STRING)",
        )
    )
    return text_files.union(
        checkpoint(_list_empty_files(spark, archive_dir)).selectExpr("path", "''")
    )


def read_files(paths_df: DataFrame, base_dir: str) -> DataFrame:
    """Read each ``file_path`` under ``base_dir`` into ``file_text``. Spark's readers cannot take paths from a column."""
    spark = paths_df.sparkSession
    uri = HadoopDirectory(spark, base_dir).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for file_path in (
            file_path
            for batch in batches
            for file_path in batch["file_path"].to_pylist()
        ):
            with filesystem.open_input_file(f"{root}/{file_path}") as file:
                yield pa.record_batch(
                    {"file_path": [file_path], "content": [file.read()]}
                )

    # Set the partition count explicitly: path rows are tiny but expensive to process, so size is a poor guide.
    repartitioned_df = paths_df.select("file_path").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    binary_files = repartitioned_df.mapInArrow(
        read_partition, "file_path STRING, content BINARY"
    )
    return binary_files.select(
        "file_path", *alias_columns(file_text="CAST(content AS STRING)")
    )


def _list_empty_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the ``path`` of each zero-byte file, which Spark's readers skip. Subdirectories are listed in parallel."""
    uri = HadoopDirectory(spark, base_dir).arrow_uri()

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                for dir_path in batch.filter(batch["is_folder"])["path"].to_pylist():
                    file_infos = filesystem.get_file_info(
                        FileSelector(f"{root}/{dir_path}", recursive=recursive)
                    )
                    rows = [
                        {
                            "path": info.path[len(root) + 1 :],
                            "is_folder": not info.is_file,
                        }
                        for info in file_infos
                        if not info.size
                    ]
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return entries.mapInArrow(expand_partition, entries.schema).filter(
            "path NOT RLIKE '(^|/)[._]'"
        )

    entries, num_partitions = (
        spark.sql("SELECT '' AS path, true AS is_folder"),
        spark.sparkContext.defaultParallelism,
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = expand_directories(entries, recursive=False).repartition(
            num_partitions, "path"
        )
    return expand_directories(entries, recursive=True).filter("NOT is_folder")


def parse_jsonl_files(files: DataFrame) -> DataFrame:
    """Parse each ``.jsonl`` file into one row with either its ``records`` or a rejection reason in ``problem``."""
    lines_sql = r"filter(split(file_text, '\n'), line -> btrim(line, ' \t\r') != '')"
    parsed_sql = f"CAST(transform({lines_sql}, line -> {parse_strict_json_sql('line', _JSON_RECORD_SCHEMA)}) AS ARRAY<{_RECORD_SCHEMA}>)"
    error_sql = (
        "IF(exists(parsed, record -> record IS NULL), 'line_is_not_an_object', NULL)"
    )
    return _build_parse_result(
        with_computed_columns(
            files.filter("endswith(file_path, '.jsonl')"), parsed=parsed_sql
        ),
        error_sql,
        "parsed",
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each ``.csv`` file into one row with either its ``records`` or a rejection reason in ``problem``.

    The header is skipped and fields are mapped by position. An empty field is null unless it is quoted.
    """
    lines_sql = f"filter(regexp_extract_all(file_text, r'{_CSV_RECORD_PATTERN}', 1), (line, number) -> number > 0)"
    parsed_sql = f"transform({lines_sql}, line -> regexp_extract_all(concat(line, ','), r'{_CSV_FIELD_PATTERN}', 1))"
    error_sql = (
        """CASE WHEN (octet_length(file_text) - octet_length(replace(file_text, '"'))) % 2 = 1 THEN 'open_quote' """
        f"WHEN exists(parsed, fields -> size(fields) != {len(DISRUPTION_FIELDS)}) THEN 'wrong_field_count' END"
    )

    def unquote_field(field_sql: str) -> str:
        unescaped_sql = f"""replace(regexp_replace({field_sql}, r'{_CSV_QUOTED_PATTERN}', '$1'), '""', '"')"""
        return f"""IF(contains({field_sql}, '"'), {unescaped_sql}, nullif({field_sql}, ''))"""

    fields_sql = ", ".join(
        f"{unquote_field(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(DISRUPTION_FIELDS)
    )
    records_sql = f"transform(parsed, fields -> struct({fields_sql}))"
    return _build_parse_result(
        with_computed_columns(
            files.filter("endswith(file_path, '.csv')"), parsed=parsed_sql
        ),
        error_sql,
        records_sql,
    )


def _build_parse_result(
    files: DataFrame, error_sql: str, records_sql: str
) -> DataFrame:
    return with_computed_columns(files, problem=error_sql).select(
        "file_path",
        *alias_columns(
            snapshot_ts=parse_file_time("file_path"),
            records=f"IF(problem IS NULL, {records_sql}, NULL)",
        ),
        "problem",
    )


def csv_text(records_sql: str) -> Column:
    """Serialize an array of records to CSV text with a header, quoting fields only where needed."""

    def quote_field(field_sql: str) -> str:
        escaped_sql = f"""concat('"', replace({field_sql}, '"', '""'), '"')"""
        return rf"""IF({field_sql} RLIKE r'[",\r\n]', {escaped_sql}, coalesce({field_sql}, ''))"""

    line_sql = f"concat_ws(',', {', '.join(quote_field(f'record.{name}') for name in DISRUPTION_FIELDS)})"
    return expr(
        rf"concat_ws('\n', '{','.join(DISRUPTION_KEYS)}', transform({records_sql}, record -> {line_sql}), '')"
    )


def is_safe_relative_path(path_col: str) -> Column:
    """Check whether ``path_col`` holds a relative path that stays inside the output directory."""
    return col(path_col).rlike(_SAFE_RELATIVE_PATH_PATTERN)


def with_files_written(
    files: DataFrame, out_dir: str, path_col: str, text_col: str
) -> DataFrame:
    """Return the rows unchanged, lazily writing each row's ``text_col`` to ``<out_dir>/<path_col>`` as a side effect.

    Spark's writers cannot name individual files, so tasks write them directly. Writes are atomic, so retries are safe.
    The caller must own ``out_dir``, as files with the same names are overwritten. Rows with a null path write nothing.
    """
    uri = HadoopDirectory(files.sparkSession, out_dir).arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_path, content in zip(
                batch[path_col].to_pylist(), batch[text_col], strict=True
            ):
                if file_path is not None:
                    parent_dir = posixpath.dirname(f"{root}/{file_path}")
                    filesystem.create_dir(parent_dir)
                    with filesystem.open_output_stream(
                        temp_path := f"{parent_dir}/_draft-{uuid.uuid4().hex}"
                    ) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, f"{root}/{file_path}")
            yield batch

    return files.mapInArrow(write_partition, files.schema)
