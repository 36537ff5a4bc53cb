"""Fetch API requests and load the responses into both feeds' tables, recording every request in a ledger."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.plans.bronze import ARRIVAL_FEED, BronzeWriter
from wayfeed.plans.fetch import (
    ACCESS_KEY_SETTING,
    fetch_requests,
    resolve_requests_and_service,
)
from wayfeed.plans.ingest import land_roads, load_roads
from wayfeed.plans.silver import Backlog, accumulated_table
from wayfeed.session import checkpoint, resolve_output_dir, run_concurrently
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.inputs import read_input
from wayfeed.sources.responses import parse_arrival_responses, parse_road_responses
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.service import REQUEST_COLUMNS, Service
from wayfeed.sources.table import Table

LEDGER_SCHEMA = (
    "feed STRING, snapshot_ts TIMESTAMP_NTZ, endpoint STRING, params STRING, calls INT, outcome STRING, "
    "records BIGINT, inserted BIGINT, held BIGINT, reasons ARRAY<STRING>"
)

# Columns carried through parsing for the ledger. A body is reparsed for its element count only if it gave no records.
_ELEMENT_COUNT = "IF(succeeded, coalesce(array_size(records), json_array_length(body), 1), 0L) AS elements"
_LEDGER_INPUT_COLUMNS = (
    "feed",
    "endpoint",
    "params",
    "calls",
    "succeeded",
    _ELEMENT_COUNT,
)


def ingest_requests(
    requests: DataFrame,
    service: Service,
    initial: DataFrame,
    out_dir: str,
    access_key: str | None = None,
) -> DataFrame:
    """Fetch the requests, land the responses, load road records into silver, and return a ledger entry per request.

    The ledger at ``<out_dir>/requests`` also stores ``reasons`` for failed and rejected requests. ``held`` counts the
    rows last written by a request as of the end of its run. Requests already in the ledger are skipped.
    """
    spark = requests.sparkSession
    keys = list(REQUEST_COLUMNS)
    ledger = Table(spark, f"{out_dir}/requests").ensure(LEDGER_SCHEMA)
    distinct_requests_df = checkpoint(requests.select(*keys).distinct())
    new_requests = materialize(
        distinct_requests_df.join(ledger.read(), keys, "left_anti"),
        digest=f"hex(bit_xor(xxhash64({', '.join(keys)})))",
    )
    if new_requests.rows:
        responses = checkpoint(
            fetch_requests(new_requests.df, service, out_dir, access_key)
        )
        run_log = RunLog(
            spark, out_dir, run=f"{new_requests.rows}-{new_requests.metrics['digest']}"
        )
        with HadoopDirectory.scratch(spark) as scratch_dir:
            ledger.append(
                _load_responses(responses, initial, out_dir, scratch_dir, run_log)
            )
    return ledger.read().join(distinct_requests_df, keys, "left_semi").drop("reasons")


def _load_responses(
    responses: DataFrame,
    initial: DataFrame,
    out_dir: str,
    scratch_dir: str,
    run_log: RunLog,
) -> DataFrame:
    """Load the responses and return their ledger entries, parsing each once for both its files and its entry.

    Entries are persisted before silver is updated, because new ids cannot be identified afterwards.
    """
    spark = responses.sparkSession
    entries_table = Table(spark, f"{out_dir}/accounts/{run_log.run}")
    get_road_responses = cache(
        lambda: checkpoint(
            parse_road_responses(
                responses.filter("feed = 'road'"), _LEDGER_INPUT_COLUMNS
            )
        )
    )
    get_backlog = cache(
        lambda: land_roads(
            get_road_responses(),
            out_dir,
            scratch_dir,
            parsed=True,
            traced=["response_id"],
        )
    )

    def land_arrivals() -> DataFrame:
        # Responses from unknown feeds are not landed, but still need a ledger entry.
        non_road_df = checkpoint(
            parse_arrival_responses(
                responses.filter("feed IS DISTINCT FROM 'road'"), _LEDGER_INPUT_COLUMNS
            )
        )
        bronze_writer = BronzeWriter(
            non_road_df.filter("feed = 'arrival'"), ARRIVAL_FEED, out_dir, parsed=True
        )
        bronze_writer.extract()
        bronze_writer.convert()
        return non_road_df

    def load_bronze() -> dict[str, int]:
        _, non_road_df = run_concurrently(spark, get_backlog, land_arrivals)
        parsed_df = (
            get_road_responses()
            .drop("records")
            .unionByName(non_road_df.drop("records"))
        )
        existing_df = accumulated_table(spark, out_dir).read_or(initial)
        return {
            "requests": entries_table.replace(
                _build_ledger_entries(parsed_df, get_backlog(), existing_df)
            )
        }

    run_log.run_once("bronze", load_bronze)
    run_log.run_once(
        "silver",
        lambda: (
            {}
            if get_road_responses().isEmpty()
            else load_roads(get_road_responses(), get_backlog(), initial, out_dir)
        ),
    )
    return entries_table.read()


def _build_ledger_entries(
    parsed_df: DataFrame, backlog: Backlog, existing_df: DataFrame
) -> DataFrame:
    road_feed_col = lit("road").alias("feed")
    lineage_df = backlog.latest.df.selectExpr(
        "id", "first_response_id AS first", "response_id AS last"
    )
    write_counts_df = (
        lineage_df.join(existing_df.selectExpr("id", "true AS known"), "id", "left")
        .selectExpr(
            "stack(2, first, bigint(known IS NULL), 0L, last, 0L, 1L) AS (response_id, inserted, held)"
        )
        .groupBy(road_feed_col, "response_id")
        .agg(*alias_columns(inserted="sum(inserted)", held="sum(held)"))
    )
    rejected_df = backlog.rejected.select(road_feed_col, "response_id", "reasons")
    # A call also fails if its body has a number too long to parse, even though the road parser accepts it as a string.
    error_sql = "coalesce(problem, IF(succeeded, NULL, 'malformed_body')) AS problem"
    entries_df = parsed_df.selectExpr(
        *REQUEST_COLUMNS,
        "calls",
        "succeeded",
        "response_id",
        error_sql,
        "elements AS records",
    )
    for details_df in (write_counts_df, rejected_df):
        entries_df = entries_df.join(details_df, ["feed", "response_id"], "left")
    outcome_sql = (
        "CASE WHEN NOT succeeded THEN 'failed' WHEN records = 0 THEN 'empty' "
        "WHEN problem IS NOT NULL OR reasons IS NOT NULL THEN 'rejected' ELSE 'loaded' END"
    )
    appended_count_sql = (
        f"IF(feed = 'arrival' AND {outcome_sql} = 'loaded', records, 0)"
    )
    return entries_df.select(
        *REQUEST_COLUMNS,
        "calls",
        *alias_columns(
            outcome=outcome_sql,
            records="records",
            inserted=f"coalesce(inserted, {appended_count_sql})",
            held=f"coalesce(held, {appended_count_sql})",
            reasons="coalesce(reasons, array_compact(array(problem)))",
        ),
    )


def fetch_to_tables_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch a list of road and bus requests, load the responses into the tables, and record each request's outcome."""
    return ingest_requests(
        *resolve_requests_and_service(spark, data_dir, requests, service),
        read_input(spark, data_dir, "road_disruptions"),
        resolve_output_dir(spark, "fetch_to_tables_run", out_dir),
        spark.conf.get(ACCESS_KEY_SETTING, None),
    )
