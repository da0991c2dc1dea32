"""Ingestion job: load data from the history service into one or more raw stores."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from barolake.errors import DataError, NoHistoryError, raise_if_not_empty
from barolake.functions.times import zoned_day, zoned_midnight
from barolake.operators.listings import get_resume_days, list_saved_batches
from barolake.operators.locations import (
    geocode,
    has_coordinates,
    places,
    find_locations_without_coordinates,
)
from barolake.operators.pages import (
    validate_pages,
    build_raw_batches,
    find_unrecovered_calls,
)
from barolake.operators.progress import SERIES, get_earliest_resume_points
from barolake.operators.request_planning import build_request_grid
from barolake.operators.tables import union_by_name
from barolake.runs import DEFAULT_SOURCE_NAME, Run
from barolake.session import cached, checkpoint, run_concurrently
from barolake.sources.layers import write_tables
from barolake.sources.raw_layer import RawLayer, save_to_all
from barolake.sources.services import (
    Endpoint,
    Geocoder,
    HistoryService,
    select_endpoints,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """A run's skipped location entries, locations with no coordinates at all, and failed calls."""

    run: Run
    skipped_locations: DataFrame
    unresolved_locations: DataFrame
    failed_calls: DataFrame

    def is_complete(self) -> bool:
        """Return whether every location was requested and every call succeeded."""
        return self.failed_calls.isEmpty() and self.unresolved_locations.isEmpty()


class IncompleteRunError(DataError):
    """Raised after a run has saved partial results. ``report`` describes what is missing."""

    def __init__(self, report: IngestReport):
        num_failed = report.failed_calls.count()
        num_unresolved = report.unresolved_locations.count()
        super().__init__(
            f"{num_failed} calls failed and {num_unresolved} locations have no coordinates"
        )
        self.report = report


@dataclass(frozen=True)
class Ingestion:
    """Fetches ``endpoints`` for ``locations`` and saves daily batches to ``destinations``.

    Each batch carries run metadata and overwrites the one for the same endpoint, day and location,
    so runs are idempotent. Day boundaries use the time zone ``zone``. If a call still fails after
    retries, its cursor is saved with the batches and later runs resume from it.

    Failed calls and locations without coordinates are reported, and written under ``reports`` if
    set. With ``must_complete``, the run then raises :class:`IncompleteRunError`; with ``strict``,
    it fails before anything is saved.
    """

    locations: DataFrame
    endpoints: Sequence[Endpoint]
    history: HistoryService
    destinations: Sequence[RawLayer]
    geocoder: Geocoder | None = None
    source: str = DEFAULT_SOURCE_NAME
    zone: str = "UTC"
    reports: str | None = None
    strict: bool = False
    must_complete: bool = False

    def __post_init__(self) -> None:
        if not self.destinations:
            raise ValueError("Ingestion needs at least one destination")

    def incremental(
        self, today: date, run_id: str | None = None, listing: DataFrame | None = None
    ) -> IngestReport | None:
        """Load the days after the high-water mark, through yesterday, and retry earlier failures.

        The high-water mark is the last day that every endpoint has reached. It is read from the
        destinations' day folders, or from ``listing``, an inventory of them. Returns ``None`` if
        there is nothing to fetch.
        """
        first_day = self._resume_day(listing)
        if (
            first_day >= today
            and self.progress().filter("failed_dt IS NOT NULL").isEmpty()
        ):
            log.info("The raw layer is up to date")
            return None
        start_dt = least(self._midnight(first_day), "failed_dt")
        end_dt = self._midnight(today) - 1
        return self._load(self.endpoints, start_dt, end_dt, run_id, new_from=first_day)

    def backfill(
        self,
        start: datetime,
        end: datetime,
        endpoints: Sequence[str] | None = None,
        run_id: str | None = None,
    ) -> IngestReport:
        """Load ``start`` to ``end`` inclusive.

        ``start`` is truncated to midnight because batches cover whole days.
        """
        if start >= end:
            raise ValueError(f"The start {start} is not before the end {end}")
        end_dt = lit(int(end.replace(tzinfo=ZoneInfo(self.zone)).timestamp()))
        selected_endpoints = select_endpoints(self.endpoints, endpoints)
        return self._load(
            selected_endpoints, self._midnight(start.date()), end_dt, run_id
        )

    def catch_up(
        self,
        first_day: date,
        today: date,
        run_id: str | None = None,
        listing: DataFrame | None = None,
    ) -> IngestReport:
        """Resume each endpoint and location from where it failed or ended, through yesterday.

        Series with no saved data start on ``first_day``. This recovers an interrupted run and loads
        newly added locations.
        """
        resume_dt = zoned_midnight(coalesce("resume_day", lit(first_day)), self.zone)
        start_dt = least(resume_dt, "failed_dt")
        end_dt = self._midnight(today) - 1
        return self._load(self.endpoints, start_dt, end_dt, run_id, listing)

    def retry(self, run_id: str | None = None) -> IngestReport:
        """Retry only the failed ranges, resuming pagination from each saved cursor."""
        return self._load(self.endpoints, col("failed_dt"), col("failed_until"), run_id)

    def progress(self, listing: DataFrame | None = None) -> DataFrame:
        """Return the earliest ``resume_day`` and ``failed_dt`` per series across destinations.

        ``listing`` is an inventory of previously saved batch files and applies to all destinations.
        """
        listed = [] if listing is None else [list_saved_batches(listing)]
        listed = [batches.withColumnRenamed("day", "last_day") for batches in listed]
        stored = (store.progress() for store in self.destinations)
        return get_earliest_resume_points(
            [union_by_name([progress, *listed]) for progress in stored]
        )

    def _resume_day(self, listing: DataFrame | None) -> date:
        if listing is not None:
            first_day = get_resume_days(listing).agg(F.min("resume_day")).first()[0]
        else:
            last_days = [
                day for store in self.destinations for day in store.last_days().values()
            ]
            first_day = min(last_days) + timedelta(days=1) if last_days else None
        if first_day is None:
            raise NoHistoryError(
                "Nothing is saved to resume from; start with a backfill"
            )
        return first_day

    def _midnight(self, day: date) -> Column:
        return zoned_midnight(lit(day), self.zone)

    def _load(
        self,
        endpoints: Sequence[Endpoint],
        start_dt: Column,
        end_dt: Column,
        run_id: str | None,
        listing: DataFrame | None = None,
        new_from: date = date.max,
    ) -> IngestReport:
        """Fetch and save a time range. The bounds may reference the columns of :meth:`progress`."""
        run = Run.start(run_id, self.source)
        locations = self.locations
        if self.geocoder is not None:
            locations = checkpoint(geocode(locations, self.geocoder))
        requests = (
            build_request_grid(places(locations), endpoints, lit(None), lit(None))
            .join(self.progress(listing), SERIES, "left")
            .withColumns(
                {"start_dt": start_dt.cast("bigint"), "end_dt": end_dt.cast("bigint")}
            )
            .filter("start_dt <= end_dt")
        )

        with cached(validate_pages(self.history.pages(requests))) as pages:
            # Checkpoint because the report is read repeatedly, even after the pages are unpersisted.
            failed_calls = checkpoint(
                find_unrecovered_calls(pages).filter("start_dt <= end_dt")
            )
            report = IngestReport(
                run,
                locations.filter(~has_coordinates()),
                find_locations_without_coordinates(locations),
                failed_calls,
            )
            if self.strict:
                raise_if_not_empty(
                    report.skipped_locations, "A location has no coordinates"
                )
                raise_if_not_empty(failed_calls, "A call to the history service failed")
            first_failed_dt = F.min(greatest("start_dt", "from_dt")).alias("broke_at")
            failures = failed_calls.groupBy(*SERIES).agg(first_failed_dt)
            fetch_ranges = requests.select(*SERIES, "start_dt", "end_dt").join(
                failures, SERIES, "left"
            )
            with cached(fetch_ranges):
                records = build_raw_batches(pages, run, self.source, self.zone)
                records = self._mark_partial(records, fetch_ranges, new_from)
                run_concurrently(
                    records.sparkSession,
                    lambda: save_to_all(records, self.destinations, fetch_ranges),
                    lambda: self._publish(report),
                )
            if self.must_complete and not report.is_complete():
                raise IncompleteRunError(report)
        return report

    def _mark_partial(
        self, records: DataFrame, fetch_ranges: DataFrame, new_from: date
    ) -> DataFrame:
        """Flag partially fetched days so that they never overwrite a more complete batch.

        Days from ``new_from`` onward are not considered saved yet and are always overwritten.
        """
        day = zoned_day("dt", self.zone)
        starts_late = day <= zoned_day(col("start_dt") - 1, self.zone)
        ends_early = day >= zoned_day(least("broke_at", col("end_dt") + 1), self.zone)
        is_partial = (starts_late | ends_early) & (day < lit(new_from))
        joined = records.join(
            fetch_ranges.withColumnRenamed("endpoint", "feed"), ["feed", "location"]
        )
        return joined.select(
            "feed", "path", "dt", "record", is_partial.alias("partial")
        )

    def _publish(self, report: IngestReport) -> None:
        if self.reports:
            tables = {
                name: getattr(report, name)
                for name in ("skipped_locations", "failed_calls")
            }
            write_tables(tables, self.reports)
