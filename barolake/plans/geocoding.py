"""Geocoding job: fill in missing coordinates in the location list."""

from pyspark.sql import DataFrame

from barolake.errors import raise_if_not_empty
from barolake.operators.locations import geocode
from barolake.session import checkpoint
from barolake.sources.location_list import LocationList
from barolake.sources.services import Geocoder


def refresh_locations(
    locations: LocationList, geocoder: Geocoder, strict: bool = False
) -> DataFrame:
    """Geocode the entries that lack coordinates, and write the list back if any were resolved.

    Successful lookups are cached across refreshes and never repeated. Returns every entry with its
    status. With ``strict``, an unresolved entry fails the job before anything is written.
    """
    refreshed = checkpoint(geocode(locations.read(), geocoder, locations.remembered()))
    if strict:
        unresolved = refreshed.filter("status = 'unresolved'")
        raise_if_not_empty(
            unresolved.select("search_name", "country_code"),
            "No coordinates were found",
        )
    statuses = {row.status for row in refreshed.select("status").distinct().collect()}
    if "geocoded" in statuses:
        locations.remember(refreshed.filter("status = 'geocoded'"))
    return (
        locations.write(refreshed)
        if statuses & {"geocoded", "remembered"}
        else refreshed
    )
