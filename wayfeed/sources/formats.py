"""JSON Lines and CSV reader and writer options for lossless round trips of feed text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    # The default is NUL, which would cause NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_CSV_OPTIONS, "emptyValue": ""},
}
READ_OPTIONS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"},
}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = {"csv": 500_000}


def create_writer(
    df: DataFrame, file_format: str, rows_per_file: int | None = None
) -> DataFrameWriter:
    """Create a writer with the format's options. Writing fails if the output path already exists."""
    writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    rows_per_file = rows_per_file or ROWS_PER_FILE.get(file_format)
    return (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    )


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType | str | None
) -> DataFrameReader:
    """Create a reader with the format's options. Reading fails on malformed records."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return reader.schema(schema) if schema else reader
