"""Read a dataset: one ``<name>.parquet`` per table in :data:`barolake.schemas.TABLE_SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession

from barolake.schemas import TABLE_SCHEMAS
from barolake.session import spread

# Tables with a whole JSON document per row, mapped to a unique key for even repartitioning.
_DOCUMENT_KEYS = {"raw_files": "path", "history_pages": "page_id"}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return (
        spread(df, _DOCUMENT_KEYS[table_name]) if table_name in _DOCUMENT_KEYS else df
    )


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the stored weather and pollution records, in that order."""
    return load(spark, data_dir, "weather_records"), load(
        spark, data_dir, "pollution_records"
    )
