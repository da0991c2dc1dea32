"""Builders for small test inputs. All locations, readings and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake.functions.times import DAY, HOUR
from barolake.schemas import TABLE_SCHEMAS

DECEMBER_1_EPOCH = 1764547200


def at(day: int, hour: float = 0) -> int:
    """Return epoch seconds for the given day and hour of December 2025 (UTC)."""
    return DECEMBER_1_EPOCH + (day - 1) * DAY + round(hour * HOUR)


def december(day: int) -> date:
    return date(2025, 12, day)


def epoch_to_date(dt: int) -> date:
    return datetime.fromtimestamp(dt, UTC).date()


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or table name; missing fields are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def _make_saved_record(feed: str, location: str, dt: int, fields: dict) -> dict:
    return {
        "path": f"raw/{feed}/{epoch_to_date(dt)}/{location}.json",
        "dt": dt,
        "source": "SkyLedger",
        "ingestion_id": "run-1",
        "ingested_at": "2025-12-20T02:00:00",
    } | fields


def weather(
    location: str, dt: int, temp: float = 280.0, mm: float | None = None, **fields
) -> dict:
    readings = {"main": {"temp": temp}, "rain": None if mm is None else {"1h": mm}}
    return _make_saved_record("weather", location, dt, readings | fields)


def make_pollution_record(
    location: str, dt: int, aqi: int = 1, pm2_5: float = 5.0, **fields
) -> dict:
    readings = {"main": {"aqi": aqi}, "components": {"pm2_5": pm2_5}}
    return _make_saved_record("air_pollution", location, dt, readings | fields)


def files(spark: SparkSession, contents: dict[str, str | list]) -> DataFrame:
    """Build a ``raw_files`` DataFrame from a mapping of paths to text or lists of records."""
    rows = [
        (path, datetime(2025, 12, 6), _serialize_content(content))
        for path, content in contents.items()
    ]
    return frame(spark, "raw_files", rows)


def write_files(root: Path, contents: dict[str, str | list]) -> str:
    """Write each relative path's text or records under ``root`` and return the root path."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(_serialize_content(content), encoding="utf-8")
    return str(root)


def _serialize_content(content: str | list) -> str:
    if isinstance(content, str):
        return content
    return json.dumps(content, indent=2, ensure_ascii=False)


def make_history_page(
    page_id: int,
    start_dt: int,
    timestamps: Iterable[int],
    temp: float = 280.0,
    **fields,
) -> dict:
    """Build a recorded weather API call for latitude 1, longitude 2."""
    return {
        "page_id": page_id,
        "endpoint": "weather",
        "lat": 1.0,
        "lon": 2.0,
        "start_dt": start_dt,
        "called_at": datetime(2025, 12, 8),
        "http_status": 200,
        "body": json.dumps(
            {"list": [{"dt": dt, "main": {"temp": temp}} for dt in timestamps]}
        ),
    } | fields
