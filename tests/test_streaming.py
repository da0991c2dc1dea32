"""Streaming jobs under late data, empty batches and stops."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from barolake.session import map_concurrently
from barolake.streaming.job import StreamJob, read_stream
from barolake.streaming.pollution import FeedPairs, PollutionAlerts, PollutionDeliveries
from barolake.streaming.staging import WeatherStaging
from barolake.streaming.weather import (
    CurrentWeather,
    DailyWeather,
    RainEpisodes,
    RainLabels,
)
from tests.samples import at, december, frame, make_pollution_record, weather
from tests.support import rows


def deliver(job: StreamJob, *loads: list) -> None:
    """Land one list of rows for each input, and run the job until it has caught up."""
    streams = []
    for name, load in zip(job.inputs, loads, strict=True):
        landing = f"{job.folder}-landing/{name}"
        frame(job.spark, name, load).write.mode("append").parquet(landing)
        streams.append(read_stream(job.spark, landing, name))
    job.start(*streams).awaitTermination()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_a_batch_that_is_offered_again_after_a_stop_counts_once(spark, folder):
    loads = {
        "weather_records": [weather("a", at(1), mm=1)],
        "pollution_records": [make_pollution_record("a", at(1), aqi=4)],
        "raw_files": [("raw/weather/d/a.json", datetime(2025, 12, 1), '[{"dt": 1}]')],
    }

    def stop_and_restart(job_type: type[StreamJob]) -> None:
        class StopsAfterWriting(job_type):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                raise RuntimeError("stopped before the batch was acknowledged")

        job = StopsAfterWriting(spark, f"{folder}/{job_type.__name__}")
        with pytest.raises(StreamingQueryException, match="acknowledged"):
            deliver(job, *(loads[name] for name in job.inputs))
        written = rows(job.result())

        deliver(job_type(spark, job.folder), *([] for _ in job.inputs))
        assert written and rows(job.result()) == written, job_type.__name__

    weather_jobs = [
        WeatherStaging,
        DailyWeather,
        CurrentWeather,
        RainEpisodes,
        RainLabels,
    ]
    pollution_jobs = [PollutionDeliveries, PollutionAlerts, FeedPairs]
    map_concurrently(spark, stop_and_restart, weather_jobs + pollution_jobs)


def test_a_late_record_joins_two_episodes(spark, folder):
    job = RainEpisodes(spark, folder)
    deliver(job, [weather("a", at(1, 22), mm=1), weather("a", at(2, 2), mm=3)])
    assert job.result().count() == 2
    deliver(job, [weather("a", at(2, 0), mm=2), weather("a", at(2, 4) + 1, mm=1)])
    assert rows(job.result(), "started_at", "records", "peak_rain") == [
        (datetime(2025, 12, 1, 22), 3, 3),
        (datetime(2025, 12, 2, 4, 0, 1), 1, 1),
    ]


def test_a_late_day_relabels_its_distant_predecessor(spark, folder):
    job = RainLabels(spark, folder)
    deliver(job, [weather("a", at(1)), weather("a", at(20), mm=9)])
    deliver(job, [weather("a", at(10), mm=1)])
    assert rows(job.result(), "recorded_day", "label_day", "rain_prediction") == [
        (december(1), december(10), "light"),
        (december(10), december(20), "intense"),
        (december(20), None, "dry"),
    ]


@pytest.mark.parametrize(
    ("job_type", "name"), [(RainLabels, "days"), (RainEpisodes, "episodes")]
)
def test_one_late_record_rewrites_only_the_days_that_it_changes(
    spark, folder, job_type, name
):
    job = job_type(spark, folder)
    deliver(
        job, [weather(place, at(day), mm=1) for place in "ab" for day in range(1, 24)]
    )
    before = set(getattr(job, name).versions())
    deliver(job, [weather("a", at(3, 1), mm=9)])
    assert 1 <= len(before - set(getattr(job, name).versions())) <= 2


def test_later_records_cancel_an_alert(spark, folder):
    job = PollutionAlerts(spark, folder)
    deliver(job, [make_pollution_record("a", at(1), aqi=3)])
    assert job.result().count() == 4
    deliver(job, [make_pollution_record("a", at(1, 1), aqi=2)])
    assert job.result().isEmpty()


def test_a_late_partner_replaces_the_unmatched_row(spark, folder):
    job = FeedPairs(spark, folder)
    deliver(job, [weather("a", at(1))], [make_pollution_record("a", at(2), aqi=2)])
    assert rows(job.result(), "dt", "matched") == [(at(1), False)]
    deliver(job, [weather("a", at(2))], [make_pollution_record("a", at(1), aqi=1)])
    assert rows(job.result(), "dt", "matched", "aqi") == [
        (at(1), True, 1),
        (at(2), True, 2),
    ]
    deliver(job, [weather("a", at(1))], [make_pollution_record("a", at(1), aqi=3)])
    assert [aqi for _, aqi in rows(job.result(), "dt", "aqi")] == [1, 1, 3, 3, 2]


def test_bad_files_and_absurd_times_do_not_stop_staging(spark, folder):
    job = WeatherStaging(spark, folder)
    # One file is cut off and one time is out of all range, on purpose.
    contents = {
        "cut": "[{",
        "a": f'[{{"dt": {2**62}, "weather": [{{"main": "Rain"}}, 7]}}]',
    }
    arrived = datetime(2025, 12, 1)
    deliver(
        job,
        [
            (f"raw/weather/d/{name}.json", arrived, text)
            for name, text in contents.items()
        ],
    )
    assert rows(job.result(), "recorded_at", "conditions") == [(None, 2)]
    assert rows(job.conditions.read(), "main") == [(None,), ("Rain",)]
    assert rows(job.quarantine.read(), "status") == [("malformed",)]
