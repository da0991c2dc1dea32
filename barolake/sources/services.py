"""History service and geocoder interfaces for ingestion, with recorded-response implementations.

Each service maps a DataFrame of requests to a DataFrame of responses, so implementations are
interchangeable: :mod:`barolake.sources.http` calls the live APIs, while the classes here join
against recorded responses.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, min_by

from barolake.errors import DataError
from barolake.operators.joins import join_aggregate
from barolake.operators.pages import validate_pages, follow_cursors, is_valid_page
from barolake.session import checkpoint

# Endpoint settings are embedded in query plans as literals, so their number is capped.
MAX_ENDPOINTS = 100


@dataclass(frozen=True)
class Endpoint:
    """A history service endpoint with its name, URL and static query parameters."""

    name: str
    url: str = ""
    params: tuple[tuple[str, str], ...] = ()

    @property
    def query_string(self) -> str:
        """The static parameters as ``name=value`` pairs joined by ``&``."""
        return "&".join(f"{name}={value}" for name, value in self.params)


def read_endpoints(feed_endpoints: DataFrame) -> list[Endpoint]:
    """Read endpoints from a config table, skipping parameters with a null name or value."""
    rows = feed_endpoints.limit(MAX_ENDPOINTS + 1).collect()
    if len(rows) > MAX_ENDPOINTS:
        raise DataError(f"More than {MAX_ENDPOINTS} endpoints are configured")
    return [
        Endpoint(row.endpoint, row.url, _drop_incomplete_params(row.extra_params or []))
        for row in rows
    ]


def _drop_incomplete_params(params: list[Row | None]) -> tuple[tuple[str, str], ...]:
    pairs = ((param.name, param.value) for param in params if param is not None)
    return tuple(pair for pair in pairs if None not in pair)


def select_endpoints(
    endpoints: Sequence[Endpoint], names: Sequence[str] | None
) -> list[Endpoint]:
    """Filter endpoints by name, or return all if no names are given. Raise on unknown names."""
    unknown = set(names or ()) - {endpoint.name for endpoint in endpoints}
    if unknown:
        raise ValueError(f"Unknown endpoints: {sorted(unknown, key=str)}")
    return [endpoint for endpoint in endpoints if not names or endpoint.name in names]


class HistoryService(Protocol):
    """Interface for fetching hourly historical data."""

    def pages(self, requests: DataFrame) -> DataFrame:
        """Fetch the paginated responses for each request.

        A request has ``location``, ``endpoint``, ``url``, ``params``, ``lat``, ``lon``,
        ``start_dt`` and ``end_dt``. The result follows :data:`PAGE_SCHEMA` and has one row per API
        call, including failed calls. Page IDs increase in call order within each request.
        """


class Geocoder(Protocol):
    """Interface for resolving location names to coordinates."""

    def search(self, queries: DataFrame) -> DataFrame:
        """Return at most one row per distinct ``search_text``, with ``candidates`` best first."""


# ``from_dt`` and ``end_dt`` are the request bounds; ``start_dt`` is the pagination cursor.
PAGE_SCHEMA = """
    location string, endpoint string, lat double, lon double, from_dt bigint, end_dt bigint,
    start_dt bigint, page_id bigint, http_status int, body string
"""


@dataclass(frozen=True)
class RecordedHistoryService:
    """Returns all recorded calls that match a request's endpoint and coordinates."""

    recorded: DataFrame

    def pages(self, requests: DataFrame) -> DataFrame:
        """See :meth:`HistoryService.pages`."""
        join_keys = ["endpoint", "lat", "lon"]
        request_bounds = requests.selectExpr(
            "location", *join_keys, "start_dt AS from_dt", "end_dt"
        )
        responses = self.recorded.select(
            *join_keys, "start_dt", "page_id", "http_status", "body"
        )
        return responses.join(request_bounds, join_keys)


@dataclass(frozen=True)
class ReplayHistoryService:
    """Replays recorded calls by following each request's cursor, mirroring live pagination.

    If ``retries`` is false, pagination stops at any page whose first recorded attempt failed.
    """

    recorded: DataFrame
    retries: bool = True

    def pages(self, requests: DataFrame) -> DataFrame:
        """See :meth:`HistoryService.pages`."""
        keys = ["endpoint", "location"]
        validated = checkpoint(
            validate_pages(RecordedHistoryService(self.recorded).pages(requests))
        )
        eligible = validated
        if not self.retries:
            first_attempt_valid = min_by(is_valid_page(), "page_id").alias("at_once")
            first_attempts = validated.groupBy(*keys, "start_dt").agg(
                first_attempt_valid
            )
            eligible = join_aggregate(
                validated, first_attempts, [*keys, "start_dt"]
            ).filter("at_once OR times IS NULL")
        reachable = validated.join(
            follow_cursors(eligible, keys), [*keys, "page_id"], "left_semi"
        )
        return reachable.withColumn("from_dt", col("start_dt")).drop("times", "outcome")


@dataclass(frozen=True)
class RecordedGeocoder:
    """Returns the recorded response for each geocoding query."""

    responses: DataFrame

    def search(self, queries: DataFrame) -> DataFrame:
        """See :meth:`Geocoder.search`."""
        return self.responses.join(queries, "search_text", "left_semi")
