"""Live and replay clients for the feed API that fetch responses for a DataFrame of calls."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.operators.ordered import top_n_per_key

REQUEST_COLUMNS = ("feed", "snapshot_ts", "endpoint", "params")
CALL_COLUMNS = (*REQUEST_COLUMNS, "call_no")
MAX_CALLS = 2


class Service(Protocol):
    """Interface for executing API calls given as a DataFrame with ``CALL_COLUMNS``."""

    def answer(self, calls_df: DataFrame, access_key: str | None) -> DataFrame:
        """Return the executed calls with ``response_id``, ``http_status`` and ``body``."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client that calls the live API from up to ``connections`` concurrent tasks.

    A call that times out or fails to connect gets a null status and does not affect other calls. Calls are
    idempotent GET requests, so a lost task can safely be retried.
    """

    base_url: str
    key_parameter: str = "app_key"
    timeout_seconds: float = 30.0
    connections: int = 16
    open_url: Callable[..., Any] = urllib.request.urlopen

    def answer(self, calls_df: DataFrame, access_key: str | None) -> DataFrame:
        """Execute the calls. The access key is added to each URL but not to the rows, so it is never persisted."""
        base_url = self.base_url.rstrip("/")
        timeout = self.timeout_seconds
        open_url = self.open_url
        credentials = [(self.key_parameter, access_key)] if access_key else []

        def http_get(endpoint: str, params: str) -> tuple[int | None, str | None]:
            query = urllib.parse.urlencode(
                urllib.parse.parse_qsl(params, keep_blank_values=True) + credentials
            )
            try:
                try:
                    response = open_url(
                        f"{base_url}/{urllib.parse.quote(endpoint)}?{query}",
                        timeout=timeout,
                    )
                except urllib.error.HTTPError as http_error:
                    response = http_error
                with response:
                    return response.status, response.read().decode(
                        "utf-8", errors="replace"
                    )
            except (OSError, http.client.HTTPException):
                return None, None

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    status, body = http_get(request["endpoint"], request["params"])
                    response_row = batch.slice(index, 1).append_column(
                        "http_status", pa.array([status], pa.int32())
                    )
                    yield response_row.append_column(
                        "body", pa.array([body], pa.string())
                    )

        calls_with_id_df = calls_df.select(
            *CALL_COLUMNS,
            *alias_columns(
                response_id=f"shiftrightunsigned(xxhash64({', '.join(CALL_COLUMNS)}), 1)"
            ),
        )
        schema = StructType(
            [
                *calls_with_id_df.schema,
                *StructType.fromDDL("http_status INT, body STRING"),
            ]
        )
        return calls_with_id_df.repartition(self.connections, "response_id").mapInArrow(
            fetch_responses, schema
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses, which must have a ``feed`` column, in place of the live API.

    The nth call for a request returns its nth recorded response; calls without one are skipped. If
    ``required_key`` is set, calls with any other key return status 401.
    """

    recording: DataFrame
    required_key: str | None = field(default=None, repr=False)

    def answer(self, calls_df: DataFrame, access_key: str | None) -> DataFrame:
        """Look up each call's response. Bodies are joined last to avoid shuffling them when ranking attempts."""
        attempts_df = self.recording.select(*REQUEST_COLUMNS, "attempt", "response_id")
        ranked_df = top_n_per_key(
            attempts_df, REQUEST_COLUMNS, "attempt, response_id", MAX_CALLS, "call_no"
        )
        matched_calls = materialize(
            ranked_df.join(calls_df, list(CALL_COLUMNS), "left_semi").select(
                "feed", "response_id", "call_no"
            )
        )
        responses_df = self.recording.join(
            matched_calls.broadcast_if_small(), ["feed", "response_id"]
        )
        if self.required_key is not None and access_key != self.required_key:
            responses_df = responses_df.withColumns(
                {"http_status": lit(401), "body": lit(None).cast("string")}
            )
        return responses_df.select(*CALL_COLUMNS, "response_id", "http_status", "body")
