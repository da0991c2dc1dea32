"""Geocoding, lookups and slug collision checks for the manually maintained location list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, countDistinct, expr, get, lit, struct

from barolake.functions.keys import slug
from barolake.operators.joins import join_aggregate
from barolake.sources.services import Geocoder

UNKNOWN_COUNTRY = "unknown"
SEARCH_KEY = ["search_name", "country_code"]


def has_coordinates() -> Column:
    """Return whether an entry has both ``lat`` and ``lon``."""
    return expr("lat IS NOT NULL AND lon IS NOT NULL")


def search_text() -> Column:
    """Build the geocoder query string for an entry."""
    return concat("search_name", lit(","), "country_code").alias("search_text")


def geocode(
    locations: DataFrame, geocoder: Geocoder, cached_results: DataFrame | None = None
) -> DataFrame:
    """Fill entries lacking coordinates with the first geocoder candidate's name and coordinates.

    Queries are deduplicated, and skipped for entries that already have coordinates or appear in
    ``cached_results``. ``status`` is ``kept``, ``remembered`` (cache hit), ``geocoded`` or, if the
    first candidate is missing or incomplete, ``unresolved``.
    """
    resolved = locations.filter(has_coordinates()).withColumn("status", lit("kept"))
    pending = locations.filter(~has_coordinates())
    if cached_results is not None:
        cache_hits = pending.select(*SEARCH_KEY).join(cached_results, SEARCH_KEY)
        resolved = resolved.unionByName(
            cache_hits.withColumn("status", lit("remembered"))
        )
        pending = pending.join(cached_results, SEARCH_KEY, "left_anti")

    pending = pending.select("*", search_text())
    matches = (
        geocoder.search(pending.select("search_text").distinct())
        .select("search_text", get("candidates", 0).alias("hit"))
        .filter("hit.lat IS NOT NULL AND hit.lon IS NOT NULL")
    )
    geocoded = join_aggregate(pending, matches, ["search_text"]).selectExpr(
        *SEARCH_KEY,
        *(
            f"if(hit IS NULL, {name}, hit.{name}) AS {name}"
            for name in ("name", "lat", "lon")
        ),
        "if(hit IS NULL, 'unresolved', 'geocoded') AS status",
    )
    return resolved.unionByName(geocoded)


def find_locations_without_coordinates(locations: DataFrame) -> DataFrame:
    """Return each ``location`` that has no entry with coordinates."""
    by_slug = locations.groupBy(slug("search_name").alias("location"))
    return (
        by_slug.agg(F.max(has_coordinates()).alias("placed"))
        .filter("NOT placed")
        .drop("placed")
    )


def places(locations: DataFrame) -> DataFrame:
    """Return the minimum (``lat``, ``lon``) per location, ignoring entries without coordinates."""
    return (
        locations.filter(has_coordinates())
        .groupBy(slug("search_name").alias("location"))
        .agg(F.min(struct("lat", "lon")).alias("position"))
        .select("location", "position.*")
    )


def with_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each location's ``country_code``: the minimum across its entries, or ``unknown``."""
    countries = locations.groupBy(slug("search_name").alias("location")).agg(
        F.min("country_code").alias("country_code")
    )
    return join_aggregate(df, countries, ["location"]).fillna(
        UNKNOWN_COUNTRY, "country_code"
    )


def find_slug_collisions(locations: DataFrame) -> DataFrame:
    """Count entries per slug and flag collisions, where places overwrite each other's files."""
    return (
        locations.groupBy(slug("search_name").alias("slug"))
        .agg(
            count("*").alias("entries"),
            countDistinct("search_name").alias("spellings"),
            countDistinct("country_code").alias("countries"),
            countDistinct("lat", "lon").alias("places"),
        )
        .selectExpr(
            "*",
            "countries > 1 OR places > 1 AS collides",
            "slug NOT RLIKE '[^A-Za-z0-9_]' AS plain",
        )
    )
