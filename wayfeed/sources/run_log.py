"""A job's log of stage outcomes, also used to resume an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from wayfeed.session import generate_unique_name
from wayfeed.sources.filesystem import HadoopDirectory

logger = logging.getLogger(__name__)


class RunLog:
    """Stores one JSON file per stage outcome in ``<out_dir>/run_log``, readable as a table with ``spark.read.json``."""

    def __init__(
        self, spark: SparkSession, out_dir: str, run: str | None = None
    ) -> None:
        self.run = run or generate_unique_name()
        self._folder = HadoopDirectory(spark, f"{out_dir}/run_log")

    def record(self, stage: str, status: str, **details: Any) -> None:
        """Write a log entry with the outcome of a stage."""
        entry = {"run": self.run, "stage": stage, "status": status, **details}
        logger.log(logging.WARNING if status == "failed" else logging.INFO, "%s", entry)
        self._folder.write_note(
            f"{generate_unique_name()}.{self.run}.{stage}.{status}.json", entry
        )

    def run_once(self, stage: str, stage_fn: Callable[[], Mapping[str, Any]]) -> None:
        """Call ``stage_fn`` and log the metrics it returns, unless the stage already succeeded in this run."""
        if self._folder.last_name(f"*.{self.run}.{stage}.succeeded.json"):
            return
        try:
            metrics = stage_fn()
        except Exception as error:
            self.record(stage, "failed", error=repr(error))
            raise
        self.record(stage, "succeeded", **metrics)

    def entries(self) -> list[dict[str, Any]]:
        """Return the log entries of all runs, oldest first."""
        return [
            self._folder.read_note(file_name)
            for file_name in self._folder.names("*.json")
        ]

    def last_entry(self, stage: str = "*") -> dict[str, Any] | None:
        """Return the latest log entry across all runs, optionally filtered by stage."""
        file_name = self._folder.last_name(f"*.{stage}.*.json")
        return self._folder.read_note(file_name) if file_name else None
