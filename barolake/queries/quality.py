"""Data quality queries that check the completeness and validity of the saved records."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import quality, rain_labels, series
from barolake.plans.summaries import SketchStore
from barolake.plans.validation import quarantine_out_of_range
from barolake.queries.modelling import daily_general_report, rain_prediction
from barolake.schemas import FEEDS
from barolake.session import make_scratch_path
from barolake.sources.dataset import load, load_feeds


def measurement_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both feeds into valid and quarantined records; return the out-of-range readings."""
    feeds = dict(zip(FEEDS, load_feeds(spark, data_dir), strict=True))
    return quarantine_out_of_range(feeds, make_scratch_path(spark, "ranges"))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations, including both exact copies and revisions."""
    return quality.find_duplicate_observations(*load_feeds(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of both feeds per location and day."""
    return quality.compute_feed_coverage(*load_feeds(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's time series."""
    return series.find_observation_gaps(*load_feeds(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature to an hourly series, interpolating gaps of up to six hours."""
    return series.interpolate_hourly_temperature(
        load(spark, data_dir, "weather_records")
    )


def weather_pollution_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join weather to the latest pollution reading within a three-hour lookback window."""
    return series.join_recent_pollution(*load_feeds(spark, data_dir))


def ingestion_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, timing and late-arriving records of each ingestion run."""
    return quality.audit_runs(*load_feeds(spark, data_dir))


def daily_report_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report that excludes duplicates and out-of-range sensor readings."""
    return quality.build_cleaned_daily_report(*load_feeds(spark, data_dir))


def rain_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the training table's class balance and whether labels cover the next calendar day."""
    return rain_labels.audit_labels(daily_general_report(spark, data_dir))


def rain_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each training feature by rain class."""
    return rain_labels.profile_features(rain_prediction(spark, data_dir))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and observation counts per day, per month and overall."""
    store = SketchStore(spark, make_scratch_path(spark, "sketches"))
    store.refresh(*load_feeds(spark, data_dir))
    return store.estimates()
