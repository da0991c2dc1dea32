"""HTTP clients for the history service and the geocoder, run on the executors.

The API key is passed in the task closure. It is never stored in a column, so it cannot leak into
query plans, logs or tables.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake.schemas import GEOCODE_CANDIDATES_SCHEMA
from barolake.session import checkpoint, ship_package
from barolake.sources.services import PAGE_SCHEMA

# HTTP status code and body; both are None if no response was received.
Response = tuple[int | None, str | None]
Transport = Callable[[str, dict[str, Any]], Response]

TIMEOUT_SECONDS = 30


def http_get(url: str, params: dict[str, Any]) -> Response:
    """Send a GET request, suppressing network errors because their messages contain the API key."""
    import requests

    try:
        response = requests.get(url, params=params, timeout=TIMEOUT_SECONDS)
    except requests.RequestException:
        return None, None
    return response.status_code, response.text


@dataclass(frozen=True)
class Connection:
    """API connection settings. ``concurrency`` sets the task count, capping in-flight requests."""

    key: str = field(repr=False)
    key_parameter: str = "appid"
    transport: Transport = http_get
    concurrency: int = 64
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("A service key is required")

    def tries(self, url: str, params: dict[str, Any]) -> Iterator[Response]:
        """Yield one response per attempt with exponential backoff; stop on a non-retryable 4xx."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, {**params, self.key_parameter: self.key})
            yield status, body and body.replace(self.key, "***")
            if status in range(400, 500) and status not in (408, 429):
                return


@dataclass(frozen=True)
class HttpHistoryService:
    """Paginating client for the history service. Each task sends one request at a time."""

    connection: Connection

    def pages(self, requests: DataFrame) -> DataFrame:
        """See :meth:`barolake.sources.services.HistoryService.pages`.

        The result is checkpointed so that later actions or executor loss do not repeat API calls.
        """
        schema = to_arrow_schema(StructType.fromDDL(PAGE_SCHEMA))

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    for page in self._page_through(request):
                        yield pa.RecordBatch.from_pylist([page], schema)

        ship_package(requests.sparkSession)
        partitioned = requests.repartition(
            self.connection.concurrency, "endpoint", "location"
        )
        return checkpoint(partitioned.mapInArrow(fetch_pages, PAGE_SCHEMA))

    def _page_through(self, request: dict[str, Any]) -> Iterator[dict[str, Any]]:
        cursor, end = request["start_dt"], request["end_dt"]
        params = dict(request["params"], lat=request["lat"], lon=request["lon"])
        page_ids = count(1)
        while cursor <= end:
            metadata = {**request, "from_dt": request["start_dt"], "start_dt": cursor}
            timestamps = None
            time_range = {"start": cursor, "end": end}
            for status, body in self.connection.tries(
                request["url"], params | time_range
            ):
                yield {
                    **metadata,
                    "page_id": next(page_ids),
                    "http_status": status,
                    "body": body,
                }
                if (
                    status == 200
                    and (timestamps := _parse_timestamps(body)) is not None
                ):
                    break
            if not any(cursor <= dt <= end for dt in timestamps or ()):
                return
            cursor = max(timestamps) + 1


def _parse_timestamps(body: str | None) -> list[int] | None:
    """Return the ``dt`` of each record in a response body, or None if the body is malformed."""
    try:
        records = json.loads(body)["list"]
        timestamps = [record["dt"] for record in records]
    except (ValueError, TypeError, KeyError):
        return None
    return (
        timestamps
        if isinstance(records, list) and all(type(dt) is int for dt in timestamps)
        else None
    )


@dataclass(frozen=True)
class HttpGeocoder:
    """Client for the geocoding API at ``url``."""

    connection: Connection
    url: str

    def search(self, queries: DataFrame) -> DataFrame:
        """See :meth:`barolake.sources.services.Geocoder.search`."""

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bodies = map(self._answer, batch["search_text"].to_pylist())
                yield batch.append_column("body", pa.array(bodies, pa.string()))

        ship_package(queries.sparkSession)
        partitioned = queries.repartition(self.connection.concurrency, "search_text")
        responses = checkpoint(
            partitioned.mapInArrow(fetch_responses, "search_text string, body string")
        )
        return responses.select(
            "search_text",
            from_json("body", GEOCODE_CANDIDATES_SCHEMA).alias("candidates"),
        )

    def _answer(self, search_text: str) -> str | None:
        responses = self.connection.tries(self.url, {"q": search_text, "limit": 1})
        return next((body for status, body in responses if status == 200), None)
