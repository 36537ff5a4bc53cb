"""Execute a table of feed requests and persist the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.functions.json_values import first_json_char_sql, parse_strict_json_sql
from wayfeed.operators.merge import upsert_full
from wayfeed.operators.shape import union_batches
from wayfeed.schemas import FEED_TABLES
from wayfeed.session import resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.service import REQUEST_COLUMNS, RecordedService, Service
from wayfeed.sources.table import Table

# This config key's name makes Spark redact its value in logs.
ACCESS_KEY_SETTING = "spark.wayfeed.access.key"
REQUEST_SCHEMA = (
    "feed STRING, snapshot_ts TIMESTAMP_NTZ, endpoint STRING, params STRING"
)

_SUCCEEDED = (
    f"(http_status = 200 AND {first_json_char_sql('body')} IN ('[', '{{') "
    f"AND {parse_strict_json_sql('body', 'STRING')} IS NOT NULL) IS TRUE"
)


def fetch_requests(
    requests: DataFrame, service: Service, out_dir: str, access_key: str | None = None
) -> DataFrame:
    """Call ``service`` for each request, retry failures once, and return the final response per request.

    A call succeeds with status 200 and a well-formed JSON array or object. Every response is persisted to
    ``<out_dir>/answers`` before it is read, and a rerun skips calls that already have a stored response.
    """
    response_table = Table(requests.sparkSession, f"{out_dir}/answers")
    requests = requests.select(*REQUEST_COLUMNS).distinct()
    is_rerun = response_table.exists()

    def read_responses(call_no: int) -> DataFrame:
        responses = response_table.read().filter(f"call_no = {call_no}")
        return (
            responses.join(requests, list(REQUEST_COLUMNS), "left_semi")
            if is_rerun
            else responses
        )

    def fetch_and_store(pending: DataFrame, call_no: int) -> None:
        if is_rerun:
            pending = pending.join(
                read_responses(call_no), list(REQUEST_COLUMNS), "left_anti"
            )
        responses = service.answer(
            pending.select(*REQUEST_COLUMNS, lit(call_no).alias("call_no")), access_key
        )
        response_table.append(
            responses.select("*", *alias_columns(succeeded=_SUCCEEDED))
        )

    fetch_and_store(requests, 1)
    fetch_and_store(read_responses(1).filter("NOT succeeded"), 2)
    return upsert_full(
        read_responses(1), read_responses(2), REQUEST_COLUMNS
    ).selectExpr(
        *REQUEST_COLUMNS,
        "call_no AS calls",
        "succeeded",
        "response_id",
        "http_status",
        "body",
    )


def resolve_requests_and_service(
    spark: SparkSession, data_dir: str, requests: str | None, service: Service | None
) -> tuple[DataFrame, Service]:
    """Return the requests read from Parquet and the service. Each defaults to the responses recorded in ``data_dir``."""

    def read_recorded_responses() -> DataFrame:
        feeds = FEED_TABLES.items()
        return union_batches(
            *(
                read_input(spark, data_dir, name).withColumn("feed", lit(feed))
                for feed, name in feeds
            )
        )

    requests_df = (
        spark.read.schema(REQUEST_SCHEMA).parquet(requests).fillna("", ["params"])
        if requests
        else read_recorded_responses()
    )
    return requests_df, service or RecordedService(read_recorded_responses())


def api_fetch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Execute the requests for both feeds, retrying each failure once. Recorded responses are replayed by default."""
    return fetch_requests(
        *resolve_requests_and_service(spark, data_dir, requests, service),
        resolve_output_dir(spark, "api_fetch_requests", out_dir),
        spark.conf.get(ACCESS_KEY_SETTING, None),
    )
