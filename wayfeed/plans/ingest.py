"""End-to-end road feed ingestion: raw responses to bronze files, silver tables and gold statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wayfeed.functions import alias_columns
from wayfeed.functions.times import timestamp_literal
from wayfeed.operators.shape import union_batches
from wayfeed.plans.bronze import ROAD_FEED, BronzeWriter
from wayfeed.plans.gold import refresh_gold
from wayfeed.plans.silver import Backlog, accumulated_table, replay_backlog
from wayfeed.schemas import RESPONSE_LOAD_KEY, SILVER_COLUMNS
from wayfeed.session import resolve_output_dir, run_concurrently, materialize_to_parquet
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.inputs import read_inputs
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table


def ingest_roads(
    responses: DataFrame, initial: DataFrame, out_dir: str, partial: bool = False
) -> DataFrame:
    """Land the responses as JSON Lines and CSV, load the CSV into both silver tables, and return their union."""
    spark = responses.sparkSession
    with HadoopDirectory.scratch(spark) as scratch_dir:
        load_roads(
            responses,
            land_roads(responses, out_dir, scratch_dir),
            initial,
            out_dir,
            partial,
        )
    tables = {
        "current": Table(spark, f"{out_dir}/current"),
        "accumulated": accumulated_table(spark, out_dir),
    }
    return union_batches(
        *(
            table.read().select(*alias_columns(table_name=lit(name)), "*")
            for name, table in tables.items()
        )
    )


def land_roads(
    responses: DataFrame,
    out_dir: str,
    scratch_dir: str,
    parsed: bool = False,
    traced: Sequence[str] = (),
) -> Backlog:
    """Land the responses as JSON Lines and CSV, and validate the CSV records. Each response is one load.

    The backlog reads from Parquet files in ``scratch_dir``, so key validation does not scan the comments column.
    See ``BronzeWriter`` for ``parsed``, and ``Backlog`` for ``traced``.
    """
    bronze_writer = BronzeWriter(responses, ROAD_FEED, out_dir, parsed)
    bronze_writer.extract()
    bronze_writer.convert()
    return Backlog(
        materialize_to_parquet(bronze_writer.read(bronze_writer.csv), scratch_dir),
        RESPONSE_LOAD_KEY,
        traced,
    )


def load_roads(
    responses: DataFrame,
    backlog: Backlog,
    initial: DataFrame,
    out_dir: str,
    partial: bool = False,
) -> dict[str, int]:
    """Load the backlog into both silver tables and return counts of accumulated rows and rejected loads.

    The accumulated table is seeded from ``initial`` and upserted with every accepted load. ``current`` is overwritten
    with the latest snapshot's accepted loads, so an empty or failed snapshot empties it. The two tables are published
    independently: a failure in one does not block the other.
    """
    spark = responses.sparkSession
    (latest_snapshot_ts,) = responses.agg(F.max("snapshot_ts")).first()
    if partial:
        current_df = backlog.net_rows(
            partial, only=f"snapshot_ts = {timestamp_literal(latest_snapshot_ts)}"
        )
    else:
        # Nothing supersedes the latest snapshot, so its net rows are a subset of the full backlog's net rows.
        current_df = backlog.latest.df.filter(
            f"extracted_at = {timestamp_literal(latest_snapshot_ts)}"
        )
    _, counts = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/current").replace(
            current_df.select(*SILVER_COLUMNS)
        ),
        lambda: replay_backlog(backlog, initial, out_dir, partial),
    )
    return counts


def run_to_gold(responses: DataFrame, initial: DataFrame, out_dir: str) -> DataFrame:
    """Process the responses through bronze, silver and gold, stamping gold with the latest snapshot time.

    The run ID is derived from the responses, so a rerun with the same input skips the stages marked as
    complete in ``<out_dir>/run_log``.
    """
    spark = responses.sparkSession
    response_count, digest, latest_snapshot_ts = responses.selectExpr(
        "count(*)",
        "hex(bit_xor(xxhash64(response_id, snapshot_ts)))",
        "max(snapshot_ts)",
    ).first()
    bronze_writer = BronzeWriter(responses, ROAD_FEED, out_dir)

    def load_silver() -> dict[str, int]:
        with HadoopDirectory.scratch(spark) as scratch_dir:
            backlog = Backlog(
                materialize_to_parquet(
                    bronze_writer.read(bronze_writer.jsonl), scratch_dir
                ),
                RESPONSE_LOAD_KEY,
            )
            return replay_backlog(backlog, initial, out_dir)

    run_log = RunLog(spark, out_dir, run=f"{response_count}-{digest}")
    run_log.run_once("bronze", bronze_writer.extract)
    run_log.run_once("silver", load_silver)
    run_log.run_once(
        "gold",
        lambda: refresh_gold(
            accumulated_table(spark, out_dir).read(), out_dir, latest_snapshot_ts
        ),
    )
    return Table(spark, f"{out_dir}/gold").read()


def _read_road_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "road_responses", "road_disruptions")


def road_ingest_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, land and validate the road feed, replace the current table and fully upsert the accumulated one."""
    return ingest_roads(
        *_read_road_inputs(spark, data_dir),
        resolve_output_dir(spark, "road_ingest_full", out_dir),
    )


def road_ingest_partial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the road feed with a partial upsert that preserves each disruption's first-seen times and point."""
    out_dir = resolve_output_dir(spark, "road_ingest_partial", out_dir)
    return ingest_roads(*_read_road_inputs(spark, data_dir), out_dir, partial=True)


def feed_to_gold_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process raw responses through bronze, silver and gold, resuming an interrupted run."""
    return run_to_gold(
        *_read_road_inputs(spark, data_dir),
        resolve_output_dir(spark, "feed_to_gold_run", out_dir),
    )
