"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wayfeed.catalog import JOBS
from wayfeed.schemas import INPUT_SCHEMAS

# Force the join strategies used on large data: disable broadcast joins and salt hot keys.
NO_BROADCAST_CONF = {
    "spark.wayfeed.broadcastBytes": "-1",
    "spark.wayfeed.rowsPerSalt": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

METRES_PER_DEGREE = 111_195.08

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string with no time zone into a naive datetime."""
    return datetime.fromisoformat(text)


def disruption(disruption_id: str | None, **fields: Any) -> dict[str, Any]:
    """Build a valid synthetic disruption record; ``fields`` override or extend the defaults."""
    return {
        "id": disruption_id,
        "category": "Roadworks",
        "severity": "Minimal",
        "location": "[A1] MILL LANE (N1) (Northby)",
        "comments": "Lane closed.",
        "startdatetime": "2026-03-02T08:00:00Z",
        "enddatetime": "2026-03-02T10:00:00Z",
        "lastmoddatetime": None,
        "point": "[-0.1,51.5]",
        "extracted_at": at("2026-03-01"),
        **fields,
    }


def make_snapshot_record(
    record_id: int, disruption_id: str | None, snapshot_time: str, **fields: Any
) -> dict[str, Any]:
    """Build a synthetic landed record for area 1. ``landed_at`` is the snapshot time unless overridden in ``fields``."""
    load_metadata = {
        "record_id": record_id,
        "area_id": 1,
        "snapshot_ts": at(snapshot_time),
        "landed_at": at(snapshot_time),
    }
    return disruption(disruption_id, **{**load_metadata, **fields})


def response(
    response_id: int, snapshot_time: str, body: Any, **fields: Any
) -> dict[str, Any]:
    """Build a synthetic API response. ``body`` is serialised as JSON unless it is a string or ``None``."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    request = {
        "snapshot_ts": at(snapshot_time),
        "endpoint": "Road",
        "params": f"area={response_id}",
        "attempt": 1,
    }
    return {
        "response_id": response_id,
        **request,
        "http_status": 200,
        "body": body_text,
        **fields,
    }


def point_at(east_m: float, north_m: float = 0) -> str:
    """Return a ``[longitude,latitude]`` string for an offset in metres from longitude 10 on the equator."""
    return f"[{10 + east_m / METRES_PER_DEGREE:.9f},{north_m / METRES_PER_DEGREE:.9f}]"


def stop_at(stop_id: int, east_m: float, north_m: float = 0) -> dict[str, Any]:
    """Build a synthetic bus stop located at ``point_at(east_m, north_m)``."""
    longitude, latitude = json.loads(point_at(east_m, north_m))
    return {
        "stop_id": stop_id,
        "stationname": f"Stop {stop_id}",
        "longitude": longitude,
        "latitude": latitude,
    }


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance between two ``(longitude, latitude)`` pairs from their chord length."""

    def to_unit_vector(longitude: float, latitude: float) -> tuple[float, float, float]:
        lon_rad = math.radians(longitude)
        lat_rad = math.radians(latitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table. Missing fields are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns),
    )


def frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def load_reference_sql(job: str) -> str | None:
    """Return the DuckDB reference query from the job's sibling ``_sql`` module, if it has one."""
    module = f"{JOBS[job].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{job.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, job: str, data_dir: str | Path) -> None:
    """Assert that a job's result matches its reference query, comparing only the columns the query returns."""
    expected = run_sql(load_reference_sql(job), data_dir)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables contain the same multiset of rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(map(_normalise_row, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalise_row(row: Mapping[str, Any]) -> tuple:
    return tuple(
        value.astimezone(UTC) if getattr(value, "tzinfo", None) else value
        for value in row.values()
    )


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted and type(got) is type(wanted)


def _sort_key(row: tuple) -> tuple:
    def to_comparable(value: Any) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, (list, tuple, dict)) else value,
        )

    return tuple(
        to_comparable(round(value, 4) if isinstance(value, float) else value)
        for value in row
    )
