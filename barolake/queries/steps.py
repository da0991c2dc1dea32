"""Queries that run individual pipeline steps in isolation so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, json_tuple, lit, to_date

from barolake.functions import keys, times
from barolake.functions.columns import alias_columns
from barolake.functions.measures import celsius, rain_class
from barolake.operators import flatten, pages, rain_labels, silver, tables
from barolake.operators.daily_report import DAY_KEY
from barolake.operators.locations import geocode, places
from barolake.operators.raw_files import validate_files, file_records, filter_by_feeds
from barolake.operators.request_planning import build_request_grid
from barolake.plans.geocoding import refresh_locations
from barolake.queries import ingestion, settings
from barolake.queries.modelling import daily_general_report, weather_conditions_parsed
from barolake.schemas import (
    AIR_POLLUTION,
    LINEAGE_COLUMNS,
    WEATHER,
    WEATHER_READINGS_SCHEMA,
)
from barolake.session import make_scratch_path
from barolake.sources.dataset import load
from barolake.sources.layers import write_table
from barolake.sources.raw_layer import RawLayer, as_raw_records, save_to_all
from barolake.sources.services import RecordedHistoryService, read_endpoints


def _load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weather_records")


def _load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten(_load_weather(spark, data_dir), WEATHER)["weather__weather"]


def locations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five fields of the location list from JSON."""
    return ingestion.create_location_list(spark, data_dir).read()


def geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each location entry and return it with its status, without writing anything."""
    return geocode(
        load(spark, data_dir, "locations"),
        ingestion.build_recorded_geocoder(spark, data_dir),
    )


def locations_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored location list and read it back."""
    location_list = ingestion.create_location_list(spark, data_dir)
    refresh_locations(location_list, ingestion.build_recorded_geocoder(spark, data_dir))
    return location_list.read()


def location_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location entry's slug and its weather batch path for the load start date."""
    location = keys.slug("search_name")
    path = keys.batch_path(lit(WEATHER), lit(settings.LOAD_START.date()), location)
    locations_df = load(spark, data_dir, "locations")
    return locations_df.select("search_name", *alias_columns(slug=location, path=path))


def ingest_lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch path and lineage columns for each record fetched for the week."""
    requests_df = build_request_grid(
        places(geocode_enrich(spark, data_dir)),
        read_endpoints(load(spark, data_dir, "feed_endpoints")),
        *map(lit, ingestion.get_load_epoch_range()),
    )
    pages_df = RecordedHistoryService(load(spark, data_dir, "history_pages")).pages(
        requests_df
    )
    return pages.build_raw_batches(
        pages.validate_pages(pages_df), settings.BACKFILL_RUN
    ).select(
        "path", "dt", json_tuple("record", *LINEAGE_COLUMNS).alias(*LINEAGE_COLUMNS)
    )


def raw_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather records to a raw store and return its batches."""
    store = RawLayer(spark, make_scratch_path(spark, "raw"))
    store.replace_batches(as_raw_records(_load_weather(spark, data_dir), WEATHER))
    return store.batches()


def multi_destination_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pollution records to two raw stores at once and return the batches of both."""
    store_names = (settings.PRIMARY_STORE, settings.MIRROR_STORE)
    stores = {
        name: RawLayer(spark, make_scratch_path(spark, name)) for name in store_names
    }
    records_df = as_raw_records(
        load(spark, data_dir, "pollution_records"), AIR_POLLUTION
    )
    save_to_all(records_df, list(stores.values()))
    return tables.union_by_name(
        store.batches().withColumn("destination", lit(name))
        for name, store in stores.items()
    )


def parquet_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed weather conditions to a silver table and read it back."""
    conditions_df = weather_conditions_parsed(spark, data_dir)
    return write_table(
        conditions_df, make_scratch_path(spark, "silver"), "weather__weather_parsed"
    )


def stringify_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pollution records and cast every column to string."""
    return tables.cast_columns_to_string(
        flatten.flat_columns(load(spark, data_dir, "pollution_records"))
    )


def compound_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record's composite ID, which child tables use as a foreign key."""
    record_id = keys.composite_id(*flatten.RECORD_ID_COLUMNS).alias("record_id")
    return _load_weather(spark, data_dir).select(*flatten.RECORD_ID_COLUMNS, record_id)


def stage_audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze weather conditions table with its audit columns."""
    conditions_df = tables.cast_columns_to_string(_load_conditions(spark, data_dir))
    return flatten.with_audit_columns(conditions_df, settings.STAGING_RUN)


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures from the raw weather files to their silver types; failed casts become null."""
    files_df = validate_files(
        filter_by_feeds(load(spark, data_dir, "raw_files"), [WEATHER])
    )
    strings_df = flatten.select_declared_fields(
        file_records(files_df, numbers_as_text=True), WEATHER_READINGS_SCHEMA
    )
    typed_df = silver.observations(flatten.flat_columns(strings_df), WEATHER)
    return typed_df.select("path", "recorded_at", *silver.MEASURES[WEATHER])


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record's temperature in Kelvin and Celsius."""
    temperature_columns = alias_columns(
        kelvin="main.temp", celsius=celsius("main.temp")
    )
    return _load_weather(spark, data_dir).select("path", "dt", *temperature_columns)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each weather record's ``dt`` from epoch seconds to a UTC timestamp."""
    return _load_weather(spark, data_dir).select(
        "path", "dt", times.utc_time("dt").alias("recorded_at")
    )


def timestamp_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record's report date and the date folder it is stored in."""
    date_columns = alias_columns(
        recorded_day=to_date("recorded_at"), folder=keys.extract_day_folder("path")
    )
    return epoch_to_timestamp(spark, data_dir).select(
        "path", "recorded_at", *date_columns
    )


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each ingestion request's day, and its default window end."""
    bounds = alias_columns(
        day_start=times.day_start("requested_at"),
        day_end=times.day_end("requested_at"),
        default_end=times.day_end(times.shift("requested_at", -times.DAY)),
    )
    return load(spark, data_dir, "ingest_requests").select("request_id", *bounds)


def location_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location from each weather file name."""
    paths_df = _load_weather(spark, data_dir).select("path").distinct()
    return paths_df.withColumn("location", keys.extract_location("path"))


def observation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key linking each weather record to its conditions and pollution records."""
    join_key = keys.observation_key(keys.extract_location("path"), "dt")
    return _load_weather(spark, data_dir).select(
        "path", "dt", join_key.alias("observation_key")
    )


def split_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the location and ``dt`` from each weather condition's ``parent_id``."""
    file_name, dt = keys.split_record_id("parent_id")
    key_columns = alias_columns(location=keys.extract_location(file_name), dt=dt)
    return _load_conditions(spark, data_dir).select("parent_id", *key_columns)


def condition_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather conditions to one name and one description per observation."""
    return silver.collapse_conditions(weather_conditions_parsed(spark, data_dir))


def recording_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored weather records."""
    return _load_weather(spark, data_dir).agg(count("*").alias("recording_count"))


def _get_daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_general_report(spark, data_dir).select(*DAY_KEY, "rain", "max_rain")


def rain_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the same-day rainfall of each daily report row."""
    return _get_daily_rain(spark, data_dir).withColumn(
        "rain_class", rain_class("rain", "max_rain")
    )


def next_day_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's rainfall along with that of the next row for the same location."""
    return rain_labels.with_next_row_rain(_get_daily_rain(spark, data_dir))


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full labelled report, excluding next-day rainfall to prevent label leakage."""
    return rain_labels.label_days(daily_general_report(spark, data_dir))
