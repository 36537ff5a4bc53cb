"""Read an input table as a stream and pass its micro-batches to a job."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wayfeed.schemas import INPUT_SCHEMAS
from wayfeed.session import run_concurrently
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.inputs import (
    get_input_path,
    get_input_fingerprint,
    list_files,
    read_input,
)
from wayfeed.sources.table import Table

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 20_000
_FILES_PER_SPLIT_BATCH = 4
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


class StreamingJob(Protocol):
    """Interface for jobs that update tables incrementally from micro-batches."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, even when retried after a partial failure."""

    def read(self) -> DataFrame:
        """Return the job's current result."""


def run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[], StreamingJob],
    out_dir: str,
    trigger_interval: str | None,
) -> DataFrame:
    """Stream an input table to the job from ``job_factory`` and return its result. Jobs must not share ``out_dir``."""
    stream_df, job = run_concurrently(
        spark,
        lambda: read_input_stream(spark, data_dir, table_name, out_dir),
        job_factory,
    )
    run_stream(stream_df, job, out_dir, trigger_interval)
    return job.read()


def read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str, out_dir: str
) -> DataFrame:
    """Read an input table as a file stream that processes its backlog in several micro-batches.

    A directory input is read in place, and files that arrive later are picked up. A single file or a
    versioned table is split into smaller files in ``<out_dir>/inbox``, since a micro-batch consists of whole files.
    New rows cannot be identified in such an input, so a ``ValueError`` is raised if it has changed since the split.
    """
    input_df = read_input(spark, data_dir, table_name)
    source_dir = get_input_path(data_dir, table_name)
    if not HadoopDirectory(spark, source_dir).exists():
        staging_table = Table(spark, f"{out_dir}/inbox")
        fingerprint = get_input_fingerprint(spark, data_dir, table_name)
        if not staging_table.exists():
            rows_per_file = math.ceil(
                input_df.count() / (BACKLOG_BATCHES * _FILES_PER_SPLIT_BATCH)
            )
            staging_table.replace(
                input_df, rows_per_file=rows_per_file, source=fingerprint
            )
        if staging_table.version().source != fingerprint:
            raise ValueError(
                f"{table_name} has changed. Land new rows as files in a folder, or start over in a new out_dir"
            )
        source_dir = f"{staging_table.path}/{(staging_table.version().folders or ['write=*'])[0]}"
    files_per_batch = min(
        math.ceil(list_files(spark, source_dir).count() / BACKLOG_BATCHES),
        MAX_FILES_PER_BATCH,
    )
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.option(
        "maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH
    ).parquet(source_dir)


def run_stream(
    stream_df: DataFrame,
    job: StreamingJob,
    out_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch to ``job``, resuming from ``<out_dir>/checkpoint``.

    Stops once all available data is processed, or keeps polling if ``trigger_interval`` is set, e.g. "1 minute".
    """
    aqe_enabled = stream_df.sparkSession.conf.get(_AQE_ENABLED_CONF)

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session disables AQE to support state stores. None are used here, so restore the setting.
        batch_df.sparkSession.conf.set(_AQE_ENABLED_CONF, aqe_enabled)
        job.handle(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_with_aqe).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    writer.trigger(**trigger).start().awaitTermination()
