"""Replay the dataset through the streaming jobs in arrival order, restarting between loads."""

from pyspark.sql import Column, DataFrame, SparkSession

from barolake.functions.times import build_period_filters
from barolake.queries.settings import FILE_LOAD_CUTOFFS, RECORD_LOAD_CUTOFFS
from barolake.session import make_scratch_path
from barolake.sources.dataset import load
from barolake.streaming.job import StreamJob
from barolake.streaming.pollution import FeedPairs, PollutionAlerts, PollutionDeliveries
from barolake.streaming.replay import replay
from barolake.streaming.staging import WeatherStaging
from barolake.streaming.weather import (
    CurrentWeather,
    DailyWeather,
    RainEpisodes,
    RainLabels,
)


def _run_stream_job(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    load_filters: list[Column] | None = None,
) -> DataFrame:
    scratch_dir = make_scratch_path(spark, "stream")
    return replay(
        job_class(spark, f"{scratch_dir}/job"),
        [load(spark, data_dir, name) for name in job_class.inputs],
        load_filters or build_period_filters("ingested_at", RECORD_LOAD_CUTOFFS),
        f"{scratch_dir}/landing",
    )


def stream_stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append typed weather records exactly once as their files arrive."""
    load_filters = build_period_filters("modified_at", FILE_LOAD_CUTOFFS)
    return _run_stream_job(WeatherStaging, spark, data_dir, load_filters)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather per location, including late-arriving records."""
    return _run_stream_job(DailyWeather, spark, data_dir)


def stream_dedup_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered pollution records while keeping revisions."""
    return _run_stream_job(PollutionDeliveries, spark, data_dir)


def stream_weather_pollution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weather and pollution feeds on location and ``dt``."""
    return _run_stream_job(FeedPairs, spark, data_dir)


def stream_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation and ingestion progress for each location."""
    return _run_stream_job(CurrentWeather, spark, data_dir)


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize rain into episodes per location, merging those that a late record connects."""
    return _run_stream_job(RainEpisodes, spark, data_dir)


def stream_pollution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour sliding windows in which a location's mean AQI was moderate or worse."""
    return _run_stream_job(PollutionAlerts, spark, data_dir)


def stream_rain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day rain labels, relabelling earlier days when late data arrives."""
    return _run_stream_job(RainLabels, spark, data_dir)
