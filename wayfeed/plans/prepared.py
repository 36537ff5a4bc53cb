"""Input table transformations shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfeed.functions import alias_columns
from wayfeed.functions.positions import position
from wayfeed.functions.times import parse_local_time, parse_utc_time
from wayfeed.operators.merge import get_latest_records
from wayfeed.operators.ordered import RunningAggregate, with_running_aggregates
from wayfeed.operators.shape import with_computed_columns
from wayfeed.schemas import VALUE_FIELDS

POSITION = ("longitude", "latitude")
ROUTE_KEY = ("lineid", "direction")
NAMED_STOP_KEY = (*ROUTE_KEY, "stationname")
APPROACH_KEY = (*NAMED_STOP_KEY, "vehicleid")

MAX_PREDICTED_SECONDS = 3600
PLAUSIBLE_SECONDS = f"timetostation BETWEEN 0 AND {MAX_PREDICTED_SECONDS}"
DUE_AT = "snapshot_ts + timetostation * INTERVAL 1 SECOND"


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum over the whole table as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def with_clock_times(disruptions: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``start_time`` and ``end_time`` as local times, ignoring UTC offsets, for reports by calendar day."""
    return with_computed_columns(
        disruptions,
        start_time=parse_local_time("startdatetime", strict),
        end_time=parse_local_time("enddatetime", strict),
    )


def with_periods(disruptions: DataFrame) -> DataFrame:
    """Add the half-open active period ``[start_at, end_at)`` in UTC, keeping only rows with a positive duration."""
    parsed = with_computed_columns(
        disruptions,
        start_at=parse_utc_time("startdatetime"),
        end_at=parse_utc_time("enddatetime"),
    )
    return parsed.filter("end_at > start_at")


def with_starts(disruptions: DataFrame) -> DataFrame:
    """Add ``start_at`` in UTC, dropping rows without a parseable start time."""
    return with_computed_columns(
        disruptions, start_at=parse_utc_time("startdatetime")
    ).filter("start_at IS NOT NULL")


def with_positions(disruptions: DataFrame, data_type: str = "DOUBLE") -> DataFrame:
    """Add ``longitude`` and ``latitude``, dropping rows without a parseable ``point``."""
    return with_computed_columns(disruptions, **position("point", data_type)).filter(
        "longitude IS NOT NULL"
    )


def filter_located_stops(stops: DataFrame) -> DataFrame:
    """Keep stops whose longitude and latitude are within the valid ranges."""
    return stops.filter(
        "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    )


def deduplicate_snapshots(
    snapshots: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Return one row per snapshot and non-null id, taking ``fields`` from the row with the highest ``record_id``.

    This bounds windows partitioned by id to one row per snapshot, however many duplicates were ingested.
    """
    keyed_records = snapshots.filter("id IS NOT NULL").select(
        "id", "snapshot_ts", "record_id", *fields
    )
    return get_latest_records(keyed_records, ["id", "snapshot_ts"], ["record_id"]).drop(
        "record_id"
    )


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each distinct ``snapshot_ts`` with its successor (``next_ts``) and newest-first rank (``countdown``).

    Snapshots are sorted within daily partitions. The only unpartitioned window has one row per calendar day.
    """
    return with_running_aggregates(
        snapshots.select("snapshot_ts").distinct(),
        keys=[],
        order="snapshot_ts",
        slab="CAST(snapshot_ts AS DATE)",
        descending=True,
        next_ts=RunningAggregate("min", "snapshot_ts", "before"),
        countdown=RunningAggregate("sum", "1L"),
    )


def filter_complete_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep arrivals due within an hour that have a non-empty line, direction, stop and vehicle."""
    return arrivals.filter(
        " AND ".join([*(f"{name} != ''" for name in APPROACH_KEY), PLAUSIBLE_SECONDS])
    )


def predictions(arrivals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate complete arrivals per vehicle, stop and snapshot, keeping the minimum ``timetostation``."""
    grouped_arrivals = filter_complete_arrivals(arrivals).groupBy(
        *APPROACH_KEY, *keep, "snapshot_ts"
    )
    return grouped_arrivals.agg(*alias_columns(timetostation="min(timetostation)"))


def route_segments(routes: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive route stops. ``stops_to_go`` counts the stops after ``from_stop_id``."""
    with_next_stop = with_running_aggregates(
        routes.select(*ROUTE_KEY, "stop_seq", "stop_id", "stationname").distinct(),
        keys=ROUTE_KEY,
        order="stop_seq",
        slab="shiftright(stop_seq, 14)",
        descending=True,
        next_stop=RunningAggregate(
            "min", "struct(stop_seq, stop_id, stationname)", "before"
        ),
        stops_to_go=RunningAggregate("sum", "1L", "before"),
    )
    return with_next_stop.filter("next_stop IS NOT NULL").select(
        *ROUTE_KEY,
        "stop_seq",
        "stops_to_go",
        *alias_columns(
            from_stop_id="stop_id",
            to_stop_id="next_stop.stop_id",
            from_station="stationname",
            to_station="next_stop.stationname",
        ),
    )
