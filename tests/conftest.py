"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings, write_tables
from wayfeed.catalog import JOBS
from wayfeed.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local Spark session in a time zone with DST to expose time-zone-dependent behaviour."""
    session = build_session(
        "wayfeed-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Lisbon",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with edge cases and hot keys, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the join strategies used on large datasets."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def run_job(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Return a helper that runs a job with the given options and input tables and collects its sorted rows."""

    def run(
        job_name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](
                spark,
                write_tables(tmp_path_factory.mktemp(job_name), **tables),
                **(options or {}),
            )
        )

    return run
