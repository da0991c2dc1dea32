"""Streaming job that stages raw weather files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, struct

from barolake.functions.keys import (
    extract_day_folder,
    extract_location,
    observation_key,
)
from barolake.functions.times import parse_day
from barolake.operators.flatten import select_declared_fields, flat_columns
from barolake.operators.raw_files import (
    validate_files,
    file_records,
    filter_by_feeds,
    get_rejected_files,
)
from barolake.operators.silver import MEASURES, observations
from barolake.schemas import WEATHER, WEATHER_CONDITION_SCHEMA, WEATHER_READINGS_SCHEMA
from barolake.session import cached, map_concurrently
from barolake.streaming.job import StreamJob, is_new_batch

_TYPED_COLUMNS = (
    "weather_id",
    "path",
    "location",
    "recorded_at",
    *MEASURES[WEATHER],
    "conditions",
)


class WeatherStaging(StreamJob):
    """Appends typed weather records and their conditions, and quarantines invalid files.

    All three tables are partitioned by ``day``, which is parsed from the source file's directory
    name and is null if that name is not a valid date.
    """

    inputs = {"raw_files": ["path", "content"]}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weather = self.stored("weather", "day")
        self.conditions = self.stored("conditions", "day")
        self.quarantine = self.stored("quarantine", "day")

    def prepare(self, files: DataFrame) -> DataFrame:
        return validate_files(filter_by_feeds(files, [WEATHER]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Parse conditions individually so that one malformed element cannot invalidate the array.
        schema = f"{WEATHER_READINGS_SCHEMA}, weather array<string>"
        with cached(
            select_declared_fields(file_records(batch, numbers_as_text=True), schema)
        ) as parsed:
            keyed = parsed.withColumns(
                {
                    "weather_id": observation_key(extract_location("path"), "dt"),
                    "conditions": expr("coalesce(array_size(weather), 0)"),
                }
            )
            day = parse_day(extract_day_folder("path")).alias("day")
            parent_ref = struct(col("weather_id").alias("parent_id"), day).alias("link")
            exploded = keyed.select(parent_ref, explode("weather").alias("record"))
            conditions = select_declared_fields(
                exploded, WEATHER_CONDITION_SCHEMA, keep="link"
            )
            typed_weather = observations(flat_columns(keyed), WEATHER)
            outputs = {
                self.weather: typed_weather.select(*_TYPED_COLUMNS, day),
                self.conditions: conditions.selectExpr("link.*", "* EXCEPT (link)"),
                self.quarantine: get_rejected_files(batch).select("*", day),
            }
            pending = [table for table in outputs if is_new_batch(table, batch_id)]
            map_concurrently(
                self.spark,
                lambda table: table.append(outputs[table], batch_id),
                pending,
            )

    def result(self) -> DataFrame:
        return self.weather.read().select(
            "path",
            "location",
            "recorded_at",
            "avg_temperature",
            "humidity",
            "rain",
            "conditions",
        )
