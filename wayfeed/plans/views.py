"""Typed views over the silver table, which stores feed timestamps and points as strings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import quoted
from wayfeed.functions.positions import (
    parse_coordinate_sql,
    point_part_sql,
    remove_brackets_sql,
    trim_brackets_sql,
)
from wayfeed.functions.times import parse_local_time_sql, seconds_between_sql
from wayfeed.sources.inputs import get_silver_relation
from wayfeed.sources.view_store import save_view

PointOrder = Literal["lat_lon", "lon_lat"]
_COORDINATE_COLUMNS = {
    "lat_lon": ("latitude", "longitude"),
    "lon_lat": ("longitude", "latitude"),
}


@dataclass(frozen=True)
class AnalysisView:
    """A projection of the silver table with parsed timestamps, duration and coordinates. No rows are filtered out.

    By default, a point's first value is labelled as latitude to match what consumers expect, although
    the feed sends longitude first; use ``point_order="lon_lat"`` for correct coordinates. Unparseable values
    become null, or fail the query when ``strict`` is set.
    """

    name: str
    columns: tuple[str, ...]
    without_brackets: Callable[[str], str]

    def of(
        self,
        silver: DataFrame,
        point_order: PointOrder = "lat_lon",
        strict: bool = False,
    ) -> DataFrame:
        """Apply the view's projection to a DataFrame."""
        return silver.selectExpr(*self._select_list(point_order, strict))

    def query(
        self, relation: str, point_order: PointOrder = "lat_lon", strict: bool = False
    ) -> str:
        """Return the view's SQL definition over ``relation``, which is resolved each time the view is queried."""
        return f"SELECT {', '.join(self._select_list(point_order, strict))} FROM {relation}"

    def publish(
        self,
        spark: SparkSession,
        data_dir: str,
        point_order: PointOrder = "lat_lon",
        out_dir: str | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        """Create or replace the view over the silver table in ``data_dir`` and return it as a DataFrame.

        The view is session-scoped. To persist it, pass ``out_dir`` to save it for ``register_views``, or
        ``schema`` to create it in the session's catalog.
        """
        query = self.query(get_silver_relation(spark, data_dir), point_order)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {self.name} AS {query}")
        if out_dir:
            save_view(spark, out_dir, self.name, query)
        if schema:
            spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{self.name} AS {query}")
        return spark.table(self.name)

    def _select_list(self, point_order: PointOrder, strict: bool) -> list[str]:
        start_sql = parse_local_time_sql("startdatetime", strict)
        end_sql = parse_local_time_sql("enddatetime", strict)
        derived_exprs = {
            "start_time": start_sql,
            "end_time": end_sql,
            "duration_minutes": f"double({seconds_between_sql(start_sql, end_sql)}) / 60",
        }
        for position, axis in enumerate(_COORDINATE_COLUMNS[point_order], 1):
            derived_exprs[axis] = parse_coordinate_sql(
                point_part_sql(self.without_brackets("point"), position), strict
            )
        return [
            f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
            for name in self.columns
        ]


_LABEL_COLUMNS = ("id", "category", "severity")
_TIME_COLUMNS = ("start_time", "end_time", "duration_minutes")

DISRUPTION_ANALYSIS = AnalysisView(
    "v_road_disruptions_analysis",
    (
        *_LABEL_COLUMNS,
        "location",
        *_TIME_COLUMNS,
        "latitude",
        "longitude",
        "extracted_at",
    ),
    remove_brackets_sql,
)
TRAFFIC_ANALYSIS = AnalysisView(
    "v_traffic_analysis",
    (*_LABEL_COLUMNS, "latitude", "longitude", *_TIME_COLUMNS, "location"),
    trim_brackets_sql,
)


def disruption_analysis_view(
    spark: SparkSession,
    data_dir: str,
    point_order: PointOrder = "lat_lon",
    out_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish the typed analysis view, with parsed timestamps, duration, coordinates and load time."""
    return DISRUPTION_ANALYSIS.publish(spark, data_dir, point_order, out_dir, schema)


def traffic_analysis_view(
    spark: SparkSession,
    data_dir: str,
    point_order: PointOrder = "lat_lon",
    out_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish the typed traffic view for maps and hourly reports."""
    return TRAFFIC_ANALYSIS.publish(spark, data_dir, point_order, out_dir, schema)
