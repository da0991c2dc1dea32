"""End-to-end CLI tests, from ingestion to forecasting, against a fake service."""

import json
from functools import partial

import pytest

from barolake import cli
from barolake.sources.layers import read_table
from barolake.sources.versioned import VersionedTable
from barolake.streaming.weather import DailyWeather
from tests.fake_service import API_KEY, FakeService
from tests.samples import at, december, frame, weather, write_files
from tests.support import rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    transport = FakeService(tmp_path / "calls").connection().transport
    monkeypatch.setattr(cli, "Connection", partial(cli.Connection, transport=transport))
    monkeypatch.setattr(cli, "get_spark", lambda: spark)
    monkeypatch.setenv(cli.KEY_VARIABLE, API_KEY)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_api_ingestion_to_forecasts_and_custom_sql_model(spark, tmp_path, run):
    service_config = {
        "geocoder_url": "g",
        "endpoints": {"weather": {"url": "w", "params": {"type": "hour"}}},
        "connection": {"concurrency": 1},
    }
    inputs = {
        "service.json": json.dumps(service_config),
        "places/locations.json": [{"search_name": "Found", "country_code": "XA"}],
        "hours.sql": "SELECT count(*) AS hours FROM weather_rich",
    }
    write_files(tmp_path, inputs)

    ingest_args = "--service @service.json --locations @places"
    run(f"ingest @lake/raw {ingest_args} --start 2025-12-01 --today 2025-12-02")
    run(f"daily @lake {ingest_args} --today 2025-12-04 --strict")
    run("train @lake/gold @lake/ml")
    run("forecast @lake/gold @lake/ml")
    run("models @lake/silver --model @hours.sql @lake/gold")

    forecasts = VersionedTable(spark, f"{tmp_path}/lake/ml/rain_forecasts").read()
    assert rows(forecasts, "location", "forecast_day", "predicted") == [
        ("found", december(4), "light")
    ]
    assert rows(read_table(spark, f"{tmp_path}/lake/gold", "hours")) == [(72,)]


def test_file_delivery_to_daily_report(spark, tmp_path, run):
    for delivery, rain in (("old", 1), ("new", 2)):
        record = {"dt": at(1), "rain": {"1h": rain}}
        write_files(tmp_path / delivery, {"weather/2025-12-01/a.json": [record]})
    run("compact @old @raw")
    run("deliver @new @raw --compression gzip")
    assert list(tmp_path.glob("raw/**/*.gz"))
    run("export @raw @exported")
    exported = json.loads((tmp_path / "exported/weather/2025-12-01/a.json").read_text())
    assert exported == [{"dt": at(1), "rain": {"1h": 2}}]
    run("stage @exported @bronze")
    run("transform @bronze @silver @gold @ml")
    assert rows(
        read_table(spark, f"{tmp_path}/gold", "daily_general_report"), "rain"
    ) == [(2,)]


def test_costs_and_stream_commands(spark, tmp_path, run):
    write_files(
        tmp_path, {"bill.csv": "UsageDate,ResourceType,Cost\n2025-12-03,disk,1.5\n"}
    )
    frame(spark, "resource_categories", [("disk", "storage")]).write.parquet(
        f"{tmp_path}/kinds"
    )
    period_args = "--development 2025-12-01 2025-12-02 --running-from 2025-12-03"
    run(f"costs @bill.csv @kinds @costs {period_args}")
    assert rows(read_table(spark, f"{tmp_path}/costs", "total"), "cost") == [(1.5,)]

    landing_df = frame(spark, "weather_records", [weather("a", at(1))])
    landing_df.write.parquet(f"{tmp_path}/landing/weather_records")
    run("stream daily-weather @landing @job")
    assert rows(DailyWeather(spark, f"{tmp_path}/job").result(), "records") == [(1,)]
