"""Bronze layer: flatten raw responses into records and land them as JSON Lines and CSV."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, schema_of_variant_agg
from pyspark.sql.types import StructType

from wayfeed.functions import alias_columns
from wayfeed.functions.json_values import variant_to_type_sql
from wayfeed.functions.times import snapshot_name
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.shape import flatten_records, select_existing
from wayfeed.session import checkpoint, resolve_output_dir, run_concurrently
from wayfeed.sources.inputs import read_input
from wayfeed.sources.responses import (
    explode_variant_records,
    parse_arrival_responses,
    parse_road_responses,
    parse_payloads,
    record_type,
    unusable_responses,
    explode_valid_records,
)
from wayfeed.sources.table import Table, build_range_predicate

# Key paths and types of the road record fields included in the wide table.
ROAD_RECORD_PATHS = (
    "id STRING, category STRING, severity STRING, location STRING, comments STRING, startDateTime STRING, "
    "endDateTime STRING, lastModDateTime STRING, point STRING, `point.lat` DOUBLE, `point.lon` DOUBLE, rank BIGINT, "
    "cause STRING, modifiedTime STRING, hasClosures BOOLEAN, corridorIds ARRAY<STRING>, "
    "streets ARRAY<STRUCT<name: STRING, closed: BOOLEAN>>, `geography.type` STRING, "
    "`geography.coordinates` ARRAY<DOUBLE>, `geography.crs.name` STRING, `permit.ref` STRING, `permit.lanes` BIGINT"
)


@dataclass(frozen=True)
class Feed:
    """A feed's response parser and its partition column, which is derived from the snapshot timestamp."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    filed_by: str
    filing: Callable[[str], Column]


ROAD_FEED = Feed(
    "road_disruption", parse_road_responses, "snapshot_name", snapshot_name
)
# Bus lines are polled every few minutes on separate schedules, so a partition per poll would create small files.
ARRIVAL_FEED = Feed(
    "bus_arrival",
    parse_arrival_responses,
    "snapshot_date",
    lambda time_col: col(time_col).cast("date"),
)


class BronzeWriter:
    """Writes a batch of responses to the mirrored bronze directories ``json/<feed>`` and ``csv/<feed>``.

    Each step appends only the responses missing from its table, so it is safe to rerun after an interruption.
    Responses that the caller has already ``parsed`` and checkpointed are not parsed again, either from their
    bodies or from the JSON Lines.
    """

    def __init__(
        self, responses: DataFrame, feed: Feed, out_dir: str, parsed: bool = False
    ) -> None:
        spark = responses.sparkSession
        self._responses = responses
        self._feed = feed
        self._is_parsed = parsed
        self.jsonl = Table(spark, f"{out_dir}/json/{feed.name}", "json", feed.filed_by)
        self.csv = Table(spark, f"{out_dir}/csv/{feed.name}", "csv", feed.filed_by)
        self.unusable = Table(spark, f"{out_dir}/unusable_responses/{feed.name}")

    def extract(self) -> dict[str, int]:
        """Write valid records as JSON Lines, quarantine unusable responses, and return both counts."""
        parsed = (
            self._responses
            if self._is_parsed
            else checkpoint(self._feed.parse(self._responses))
        )
        record_count, quarantined_count = run_concurrently(
            parsed.sparkSession,
            lambda: self.jsonl.append_new(
                self._filed(explode_valid_records(parsed)), ["response_id"]
            ),
            lambda: self.unusable.append_new(
                unusable_responses(parsed), ["response_id"]
            ),
        )
        return {"rows": record_count, "set_aside": quarantined_count}

    def convert(self) -> int:
        """Convert JSON Lines records to CSV and return the count. Records need a response id and snapshot timestamp."""
        if self._is_parsed:
            records = self._filed(
                explode_valid_records(
                    self._responses.dropna(subset=["response_id", "snapshot_ts"])
                )
            )
        else:
            records = self._own_records(self.jsonl)
        return self.csv.append_new(records, ["response_id"])

    def read(self, table: Table) -> DataFrame:
        """Read this batch's records from ``jsonl`` or ``csv``, with lower-case column names."""
        records = self._own_records(table).drop(self._feed.filed_by)
        return records.toDF(*map(str.lower, records.columns))

    def _own_records(self, table: Table) -> DataFrame:
        """Prune partitions to this batch's range, then semi-join on response id to exclude other batches in it."""
        return lookup_join(
            table.read().filter(self._in_period),
            self._own.select("response_id"),
            ["response_id"],
            "semi",
        )

    @cached_property
    def _own(self) -> MaterializedFrame:
        return materialize(
            self._filed(self._responses).select("response_id", self._feed.filed_by)
        )

    @cached_property
    def _in_period(self) -> Column:
        return build_range_predicate(
            self._own.df, self._feed.filed_by, self._feed.filed_by
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._feed.filed_by, self._feed.filing("snapshot_ts"))


def flatten_road_responses(responses: DataFrame) -> DataFrame:
    """Return one row per road record and one typed column per key path. Values of the wrong JSON type become null."""
    schema = StructType.fromDDL(ROAD_RECORD_PATHS)
    columns = {}
    for field in schema:
        key, _, subpath = field.name.partition(".")
        value_sql = (
            f"variant_get(record.{key}, '$.{subpath}')" if subpath else f"record.{key}"
        )
        columns[field.name.lower().replace(".", "_")] = variant_to_type_sql(
            value_sql, field.dataType
        )
    top_level_keys = dict.fromkeys(name.partition(".")[0] for name in schema.names)
    return (
        parse_payloads(responses, record_type(top_level_keys))
        .selectExpr("response_id", "posexplode(records) AS (position, record)")
        .select("response_id", *alias_columns(record_no="position + 1", **columns))
    )


def flatten_with_inferred_schema(
    responses: DataFrame, wanted: Collection[str] | None = None
) -> DataFrame:
    """Flatten a feed with no declared schema into one row per record and one column per key path.

    The schema is inferred from all records, and keys with mixed types become strings. Path segments are
    joined with ``_``. If ``wanted`` is given, those columns are selected and any that never occur are omitted.
    """
    records = checkpoint(explode_variant_records(responses))
    (inferred_ddl,) = records.agg(schema_of_variant_agg("record")).first()
    if inferred_ddl in ("VOID", "OBJECT<>"):
        return records.drop("record")
    # Match quoted identifiers too, so that their contents are not mistaken for type names.
    target_ddl = re.sub(
        r"`[^`]*`|\b(?:OBJECT|VARIANT|VOID|DECIMAL\(.*?\))(?![\w:])",
        _normalize_inferred_type,
        inferred_ddl,
    )
    typed_df = records.withColumn("record", col("record").cast(target_ddl))
    flat_df = flatten_records(
        typed_df.select("response_id", "snapshot_ts", "record.*"), sep="_"
    )
    return (
        flat_df
        if wanted is None
        else select_existing(flat_df, {"response_id", "snapshot_ts", *wanted})
    )


def _normalize_inferred_type(inferred: re.Match[str]) -> str:
    type_name = inferred[0].partition("(")[0]
    return {
        "OBJECT": "STRUCT",
        "VARIANT": "STRING",
        "VOID": "STRING",
        "DECIMAL": "DOUBLE",
    }.get(type_name, inferred[0])


def road_feed_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nine core fields of every road record as JSON Lines, then read back and return the records."""
    responses = read_input(spark, data_dir, "road_responses")
    writer = BronzeWriter(
        responses, ROAD_FEED, resolve_output_dir(spark, "road_feed_extract", out_dir)
    )
    writer.extract()
    return writer.read(writer.jsonl)


def bus_arrivals_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seven core fields of every bus prediction as JSON Lines and CSV, and return the CSV rows."""
    responses = read_input(spark, data_dir, "arrival_responses")
    writer = BronzeWriter(
        responses,
        ARRIVAL_FEED,
        resolve_output_dir(spark, "bus_arrivals_ingest", out_dir),
    )
    writer.extract()
    writer.convert()
    return writer.read(writer.csv)


def flatten_road_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested road records into a wide typed table, including details beyond the nine core fields."""
    return flatten_road_responses(read_input(spark, data_dir, "road_responses"))


def flatten_arrival_records(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Flatten arrival records using an inferred schema, including the extra platform, mode and timing fields."""
    return flatten_with_inferred_schema(
        read_input(spark, data_dir, "arrival_responses"), wanted
    )
