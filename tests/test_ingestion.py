"""Tests for ingestion from a fake service and for location list maintenance."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, expr, raise_error

from barolake.errors import DataError
from barolake.operators.pages import follow_cursors
from barolake.plans.geocoding import refresh_locations
from barolake.plans.history import scan_history
from barolake.plans.ingest import Ingestion
from barolake.sources.http import Connection, HttpGeocoder
from barolake.sources.layers import read_table
from barolake.sources.location_list import LocationList
from barolake.sources.services import Endpoint
from tests.fake_service import FakeService
from tests.samples import at, frame, make_history_page, write_files
from tests.support import rows

ENDPOINTS = [
    Endpoint("weather", "w", (("type", "hour"),)),
    Endpoint("air_pollution", "p"),
]
PORT = {"search_name": "Port North", "country_code": "XA", "lat": 1.0, "lon": 2.0}


def end_of_day(day: int) -> datetime:
    return datetime(2025, 12, day, 23, 59, 59)


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path / "calls")


def test_long_cursor_chain_is_followed_in_one_pass(spark):
    calls_df = spark.range(400_000).selectExpr(
        *("'weather' endpoint", "1D lat", "2D lon", "0L from_dt", "500000L end_dt"),
        *("id page_id", "id start_dt", "array(id + 1) times"),
    )
    chain_df = follow_cursors(calls_df)
    assert chain_df.agg(
        count("*"), expr("every(page_id = 2 * page_number - 2)")
    ).first() == (
        200_000,
        True,
    )


def test_pagination_follows_cursor_and_reports_broken_chain(spark, tmp_path):
    pages_df = frame(
        spark,
        "history_pages",
        [
            make_history_page(1, 0, [0, 10], temp=1.0),
            make_history_page(2, 0, [20, 0], temp=2.0),
            make_history_page(3, 0, [], http_status=500),
            make_history_page(4, 11, [15]),
            make_history_page(5, 21, [5, 30], temp=3.0),
            make_history_page(6, 31, [], http_status=None, body=None),
        ],
    )
    readings_df = scan_history(pages_df, 0, 100, str(tmp_path))
    assert rows(readings_df, "page_number", "dt", "reading") == [
        (1, 0, 2),
        (1, 20, 2),
        (2, 30, 3),
    ]
    assert rows(read_table(spark, str(tmp_path), "broken_chains"), "page_id") == [(6,)]
    with pytest.raises(DataError, match="page_id=6"):
        scan_history(pages_df, 0, 100, strict=True)
    assert scan_history(pages_df, 0, 30, strict=True).count() == 3


@pytest.fixture
def places(spark, tmp_path):
    entries = [
        PORT,
        *({"search_name": name, "country_code": "XB"} for name in ("Found", "Found")),
    ]
    return LocationList(
        spark, write_files(tmp_path / "places", {"locations.json": entries})
    )


def test_refresh_geocodes_only_missing_coordinates_without_duplicate_calls(
    tmp_path, places, service
):
    geocoder = HttpGeocoder(service.connection(), "g")
    for _ in range(2):
        refresh_locations(places, geocoder)
        assert rows(places.read(), "name", "lon") == [
            (None, 2),
            *[("Found Town", 6.5)] * 2,
        ]
    assert [call["q"] for call in service.calls()] == ["Found,XB"]
    assert len(list(tmp_path.glob("places/written/version=*"))) == 1


def test_newer_manual_edit_takes_precedence_and_can_fail_strict_refresh(
    tmp_path, places, service
):
    geocoder = HttpGeocoder(service.connection(), "g")
    refresh_locations(places, geocoder)
    edited_entries = [{"search_name": "Lost", "country_code": "XB"}]
    write_files(tmp_path / "places", {"locations.json": edited_entries})

    assert rows(refresh_locations(places, geocoder), "status") == [("unresolved",)]
    with pytest.raises(DataError, match="Lost"):
        refresh_locations(places, geocoder, strict=True)


def test_geocoded_coordinates_are_reused_after_manual_edit(tmp_path, places, service):
    geocoder = HttpGeocoder(service.connection(), "g")
    refresh_locations(places, geocoder)
    entry = {"search_name": "Found", "country_code": "XB"}
    write_files(
        tmp_path / "places", {"locations.json": [entry, entry | {"lat": 0, "lon": 1}]}
    )

    refreshed_df = refresh_locations(places, geocoder)
    assert rows(refreshed_df, "status", "lon") == [("kept", 1), ("remembered", 6.5)]
    assert rows(places.read(), "lon") == [(1,), (6.5,)] and len(service.calls()) == 1


def test_failed_write_preserves_existing_location_list(places):
    original_rows = rows(places.read())
    with pytest.raises((PySparkException, Py4JJavaError)):
        places.write(
            places.read().withColumn("name", raise_error("full").cast("string"))
        )
    assert rows(places.read()) == original_rows
