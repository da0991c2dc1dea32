"""Queries that train ML models on the daily report and predict later days."""

from pyspark.sql import DataFrame, SparkSession

from barolake.ml import clustering, rain_jobs, regression
from barolake.ml.rain_model import TrainingConfig
from barolake.operators.daily_report import DAY_KEY
from barolake.queries.modelling import daily_general_report
from barolake.queries.settings import FOLD_STARTS, TEST_FROM, VALIDATE_FROM
from barolake.schemas import WEATHER_MEASURES
from barolake.session import checkpoint, make_scratch_path


def _classify(spark: SparkSession, data_dir: str, config: TrainingConfig) -> DataFrame:
    report = daily_general_report(spark, data_dir)
    predictions = rain_jobs.train_and_test(
        report, TEST_FROM, make_scratch_path(spark, "ml"), config
    )
    return predictions.select(*DAY_KEY, "actual", "predicted")


def rain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next-day rain class for each test day."""
    return _classify(spark, data_dir, TrainingConfig())


def rain_classifier_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rain_classifier` with class balancing to offset the rarity of heavy rain."""
    return _classify(spark, data_dir, TrainingConfig(balanced=True))


def rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted next-day rain probability and the actual outcome for each test day."""
    predictions = rain_jobs.train_and_test(
        daily_general_report(spark, data_dir), TEST_FROM
    )
    return predictions.selectExpr(
        *DAY_KEY, "NOT actual <=> 'dry' AS wet", "1 - p_dry AS probability"
    )


def rain_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest over three weekly folds, training each model on all data before its fold."""
    report = daily_general_report(spark, data_dir)
    return rain_jobs.backtest(report, FOLD_STARTS, make_scratch_path(spark, "ml"))


def rain_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all known outcomes, save the model and return the published forecasts."""
    report = checkpoint(
        daily_general_report(spark, data_dir).select(*DAY_KEY, *WEATHER_MEASURES)
    )
    ml_layer = make_scratch_path(spark, "ml")
    rain_jobs.train_forecaster(report, ml_layer)
    return rain_jobs.publish_forecasts(report, ml_layer)


def rain_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families, hyperparameters and class balancing on held-out days; save the best."""
    report = daily_general_report(spark, data_dir)
    return rain_jobs.select_model(
        report, VALIDATE_FROM, TEST_FROM, make_scratch_path(spark, "ml")
    )


def rain_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve weather features by their importance to the rain classifier."""
    return rain_jobs.feature_importance(
        daily_general_report(spark, data_dir), TEST_FROM
    )


def next_day_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test day's mean temperature with the actual and predicted next-day values."""
    return regression.forecast_temperature(
        daily_general_report(spark, data_dir), TEST_FROM
    )


def pollution_from_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from weather features for each test day, including days with no reading."""
    return regression.estimate_pm25(daily_general_report(spark, data_dir), TEST_FROM)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's climate profile and its assignment to one of four clusters."""
    return clustering.climate_clusters(daily_general_report(spark, data_dir))
