"""The list of places: a hand-kept ``locations.json``, and the geocoded copies made from it."""

from pyspark.sql import DataFrame, SparkSession

from barolake.schemas import TABLE_SCHEMAS
from barolake.sources.storage import Storage
from barolake.sources.versioned import VersionedJsonTable

MANUAL_LOCATIONS_FILE = "locations.json"

_FIELDS = "search_name", "name", "country_code", "lat", "lon"


class LocationList:
    """The location list stored in ``folder``.

    The manually maintained file, a single JSON array, is treated as read-only. Updates are written
    to a table next to it, which takes precedence until the file is edited again. Geocoding results
    are cached separately and persist across edits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._file = f"{folder}/{MANUAL_LOCATIONS_FILE}"
        self._written = VersionedJsonTable(spark, f"{folder}/written")
        self._geocoded = VersionedJsonTable(spark, f"{folder}/geocoded")

    def read(self) -> DataFrame:
        """Read the current list with the five location columns."""
        if self._written.exists and self._written.mark == self._last_edit():
            return self._written.read().select(*_FIELDS)
        reader = self._spark.read.schema(TABLE_SCHEMAS["locations"])
        return reader.json(self._file, multiLine=True, mode="FAILFAST")

    def write(self, locations: DataFrame) -> DataFrame:
        """Atomically replace the current list with ``locations`` and read it back."""
        self._written.replace(locations, partitions=None, mark=self._last_edit())
        return self._written.read()

    def remembered(self) -> DataFrame | None:
        """Return all cached geocoding results, or ``None`` if there is no cache yet."""
        return self._geocoded.read() if self._geocoded.exists else None

    def remember(self, geocoded: DataFrame) -> None:
        """Append new geocoding results to the cache."""
        self._geocoded.append(geocoded.select(*_FIELDS).distinct())

    def _last_edit(self) -> int | None:
        return (
            self._storage.modified_at(self._file)
            if self._storage.exists(self._file)
            else None
        )
