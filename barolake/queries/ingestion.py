"""Ingestion and request planning queries. Recorded API responses replace the live services."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, json_tuple, lit

from barolake.functions.columns import alias_columns
from barolake.functions.json_text import extract_number
from barolake.functions.keys import extract_location, slug
from barolake.operators import listings, pages, request_planning, series
from barolake.operators.locations import places, find_slug_collisions
from barolake.operators.progress import SERIES
from barolake.operators.tables import union_by_name
from barolake.plans.geocoding import refresh_locations
from barolake.plans.history import scan_history
from barolake.plans.ingest import IncompleteRunError, Ingestion, IngestReport
from barolake.queries import settings
from barolake.schemas import AIR_POLLUTION, WEATHER
from barolake.session import make_scratch_path
from barolake.sources.dataset import load
from barolake.sources.location_list import LocationList
from barolake.sources.raw_layer import RawLayer
from barolake.sources.services import (
    Endpoint,
    RecordedGeocoder,
    RecordedHistoryService,
    ReplayHistoryService,
    read_endpoints,
    select_endpoints,
)


def build_recorded_ingestion(
    spark: SparkSession,
    data_dir: str,
    *stores: RawLayer,
    endpoints: list[Endpoint] | None = None,
    geocoding: bool = True,
    reports: str | None = None,
) -> Ingestion:
    """Build a job that ingests recorded responses for the dataset's locations into ``stores``."""
    return Ingestion(
        load(spark, data_dir, "locations"),
        endpoints or _load_endpoints(spark, data_dir),
        RecordedHistoryService(load(spark, data_dir, "history_pages")),
        stores,
        build_recorded_geocoder(spark, data_dir) if geocoding else None,
        reports=reports,
    )


def build_recorded_geocoder(spark: SparkSession, data_dir: str) -> RecordedGeocoder:
    """Build a geocoder backed by the dataset's recorded responses."""
    return RecordedGeocoder(load(spark, data_dir, "geocode_responses"))


def load_primary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file listing of the primary raw store."""
    listing = load(spark, data_dir, "lake_listing")
    return listing.filter(col("destination") == settings.PRIMARY_STORE)


def get_load_epoch_range() -> tuple[int, int]:
    """Return the inclusive bounds of the one-week load window in epoch seconds."""
    return _to_epoch_seconds(settings.LOAD_START), _to_epoch_seconds(settings.LOAD_END)


def _to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def _load_endpoints(spark: SparkSession, data_dir: str) -> list[Endpoint]:
    return read_endpoints(load(spark, data_dir, "feed_endpoints"))


def _load_endpoint_names(spark: SparkSession, data_dir: str) -> list[str]:
    return [endpoint.name for endpoint in _load_endpoints(spark, data_dir)]


def _explode_endpoint_names(ingestion: Ingestion) -> Column:
    names = [endpoint.name for endpoint in ingestion.endpoints]
    return explode(lit(names).cast("array<string>"))


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume after the primary store's last saved day; return the batches that were saved."""
    scratch_dir = make_scratch_path(spark, "ingest")
    store = RawLayer(spark, f"{scratch_dir}/raw")
    ingestion = build_recorded_ingestion(
        spark, data_dir, store, reports=f"{scratch_dir}/reports"
    )
    ingestion.incremental(settings.TODAY, listing=load_primary_listing(spark, data_dir))
    return store.batches()


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of air pollution into two empty stores; return the records of both."""
    scratch_dir = make_scratch_path(spark, "backfill")
    store_names = (settings.PRIMARY_STORE, settings.MIRROR_STORE)
    stores = {name: RawLayer(spark, f"{scratch_dir}/{name}") for name in store_names}
    ingestion = build_recorded_ingestion(
        spark, data_dir, *stores.values(), endpoints=[Endpoint(AIR_POLLUTION)]
    )
    ingestion.backfill(
        settings.LOAD_START, settings.LOAD_END, run_id=settings.BACKFILL_RUN.id
    )
    saved_records = union_by_name(
        store.records().withColumn("destination", lit(name))
        for name, store in stores.items()
    )
    return saved_records.select(
        "destination",
        extract_location("path").alias("location"),
        "dt",
        "path",
        extract_number("record", "main", "aqi").alias("aqi"),
        extract_number("record", "components", "pm2_5").alias("pm2_5"),
        json_tuple("record", "source", "ingestion_id").alias("source", "ingestion_id"),
    )


def ingest_restart_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each location after its last saved day, stop early and restart; return the totals."""
    store = RawLayer(spark, make_scratch_path(spark, "restart"))
    ingestion = build_recorded_ingestion(spark, data_dir, store, geocoding=False)
    listing = load_primary_listing(spark, data_dir)
    first_day = settings.LOAD_START.date()

    resume_points = (
        places(ingestion.locations)
        .withColumn("endpoint", _explode_endpoint_names(ingestion))
        .join(ingestion.progress(listing), SERIES, "left")
        .select(*SERIES, coalesce("resume_day", lit(first_day)).alias("resumed_from"))
    )
    for stop_before in (settings.TODAY - timedelta(days=2), settings.TODAY):
        ingestion.catch_up(first_day, stop_before, listing=listing)

    return (
        resume_points.join(store.batches(), SERIES, "left")
        .groupBy(*resume_points.columns)
        .agg(
            expr("coalesce(sum(records), 0) AS records"),
            *alias_columns(days=count("day"), last_dt=F.max("last_dt")),
        )
    )


def ingest_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill during a simulated outage, then retry; return per-series status after each run."""
    store = RawLayer(spark, make_scratch_path(spark, "outage"))
    recorded_pages = load(spark, data_dir, "history_pages")
    ingestion = replace(
        build_recorded_ingestion(spark, data_dir, store), must_complete=True
    )
    locations = ingestion.locations.select(
        slug("search_name").alias("location")
    ).distinct()

    def run_and_summarize(
        run_number: int, run: Callable[[], IngestReport]
    ) -> DataFrame:
        try:
            report, failed = run(), False
        except IncompleteRunError as error:
            report, failed = error.report, True
        unresolved = report.unresolved_locations.withColumn("status", lit("unresolved"))
        record_counts = (
            store.batches().groupBy(*SERIES).agg(F.sum("records").alias("records"))
        )
        return (
            locations.join(unresolved, "location", "left")
            .withColumn("endpoint", _explode_endpoint_names(ingestion))
            .join(store.progress(), SERIES, "left")
            .join(record_counts, SERIES, "left")
            .selectExpr(
                f"{run_number} AS run_number",
                *SERIES,
                "coalesce(status, nvl2(failed_dt, 'failed', 'complete')) AS status",
                "failed_dt",
                "coalesce(records, 0) AS records",
                f"{failed} AS run_failed",
            )
        )

    failing_ingestion = replace(
        ingestion, history=ReplayHistoryService(recorded_pages, retries=False)
    )
    first_summary = run_and_summarize(
        1, lambda: failing_ingestion.backfill(settings.LOAD_START, settings.LOAD_END)
    )
    return first_summary.union(
        run_and_summarize(
            2, replace(ingestion, history=ReplayHistoryService(recorded_pages)).retry
        )
    )


def create_location_list(spark: SparkSession, data_dir: str) -> LocationList:
    """Write the dataset's locations to a new JSON location list and return it."""
    location_list = LocationList(spark, make_scratch_path(spark, "locations"))
    location_list.write(load(spark, data_dir, "locations"))
    return location_list


def locations_geocode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the entries that lack coordinates and write the list back; return every entry."""
    location_list = create_location_list(spark, data_dir)
    return refresh_locations(location_list, build_recorded_geocoder(spark, data_dir))


def api_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through the recorded API responses and return the readings for the load window."""
    recorded_pages = load(spark, data_dir, "history_pages")
    return scan_history(
        recorded_pages,
        *get_load_epoch_range(),
        reports=make_scratch_path(spark, "history"),
    )


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls by outcome, along with the failures that succeeded on retry."""
    return pages.audit_responses(
        pages.validate_pages(load(spark, data_dir, "history_pages"))
    )


def request_grid(
    spark: SparkSession, data_dir: str, endpoints: list[str] | None = None
) -> DataFrame:
    """Build the load window's first request per location and endpoint (default: all endpoints)."""
    return request_planning.build_request_grid(
        load(spark, data_dir, "locations").drop("name"),
        select_endpoints(_load_endpoints(spark, data_dir), endpoints),
        *map(lit, get_load_epoch_range()),
    ).drop("params")


def last_saved_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last saved day per store and endpoint, using only directory names."""
    return listings.saved_days(load(spark, data_dir, "lake_listing"))


def resume_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingestion request's status, time window and run ID."""
    return request_planning.resolve_windows(
        load(spark, data_dir, "ingest_requests"),
        load(spark, data_dir, "lake_listing"),
        _load_endpoint_names(spark, data_dir),
    )


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the time bounds of each ingestion request and derive their day boundaries."""
    return request_planning.normalize_bounds(load(spark, data_dir, "ingest_requests"))


def day_batches(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Madrid"
) -> DataFrame:
    """Summarize the weather batches that partitioning by date in ``time_zone`` would produce."""
    return series.summarize_day_batches(
        load(spark, data_dir, "weather_records"), WEATHER, time_zone
    )


def location_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file name slug in the location list and flag collisions between locations."""
    return find_slug_collisions(load(spark, data_dir, "locations"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from the primary store, per endpoint and location."""
    return listings.find_missing_ranges(
        load_primary_listing(spark, data_dir),
        load(spark, data_dir, "locations"),
        _load_endpoint_names(spark, data_dir),
        *settings.HISTORY_DAYS,
    )


def destination_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files that differ between the primary store and its mirror."""
    listing = load(spark, data_dir, "lake_listing")
    return listings.reconcile_destinations(
        listing, settings.PRIMARY_STORE, settings.MIRROR_STORE
    )
