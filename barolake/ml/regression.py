"""Ridge regression models on the daily report, solved in closed form in a single pass."""

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from barolake.ml.features import split_by_date, training_set
from barolake.operators.daily_report import DAY_KEY
from barolake.operators.rain_labels import lead_by_day
from barolake.schemas import WEATHER_MEASURES
from barolake.session import checkpoint

RIDGE_PENALTY = 0.001

# Shrink each location's offset towards zero, as if it had this many extra zero-residual days.
PRIOR_DAYS = 1


def fit_ridge(train_df: DataFrame) -> Transformer:
    """Fit a ridge regression of ``label`` on the weather features; with no rows, it predicts 0."""
    with training_set(train_df, "label") as train_set:
        if train_set.size == 0:
            return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
        return train_set.fit(LinearRegression(regParam=RIDGE_PENALTY, solver="normal"))


def forecast_temperature(report: DataFrame, test_from: date) -> DataFrame:
    """Forecast next-day mean temperature from ``test_from`` onwards, training on earlier days.

    The target is the day-over-day change, so the model adjusts a persistence forecast.
    """
    daily_df = checkpoint(
        report.select(
            *DAY_KEY,
            *WEATHER_MEASURES,
            lead_by_day("avg_temperature").alias("actual"),
            lead_by_day("recorded_day").alias("next_day"),
        )
        .withColumn("label", expr("actual - avg_temperature"))
        .filter("datediff(next_day, recorded_day) = 1 AND label IS NOT NULL")
    )
    train_df, test_df = split_by_date(daily_df, test_from)
    scored = (
        fit_ridge(train_df)
        .transform(test_df)
        .withColumnRenamed("avg_temperature", "today")
    )
    return scored.selectExpr(
        *DAY_KEY, "today", "actual", "today + prediction AS predicted"
    )


def estimate_pm25(report: DataFrame, test_from: date) -> DataFrame:
    """Estimate daily PM2.5 from ``test_from`` onwards, using only weather and location.

    Weather has a multiplicative effect on a location's baseline, so the model is fitted in log
    space. Per-location offsets are joined in rather than fitted as coefficients, so solver cost
    does not grow with the number of locations. Unseen locations use the global baseline.
    """
    daily_df = checkpoint(
        report.selectExpr(
            *DAY_KEY, *WEATHER_MEASURES, "if(pm2_5 >= 0, pm2_5, NULL) AS actual"
        )
    )
    train_df, test_df = split_by_date(daily_df, test_from)
    labelled = train_df.filter("actual IS NOT NULL").withColumn(
        "label", log1p("actual")
    )
    model = fit_ridge(labelled)
    # Round to remove floating-point differences caused by summation order.
    location_offsets = (
        model.transform(labelled)
        .groupBy("location")
        .agg(
            expr(
                f"round(sum(label - prediction) / (count(*) + {PRIOR_DAYS}), 9) AS level"
            )
        )
    )
    prediction_expr = "greatest(expm1(prediction + coalesce(level, 0)), 0) AS predicted"
    scored = model.transform(test_df).join(location_offsets, "location", "left")
    return scored.selectExpr(*DAY_KEY, "actual", prediction_expr)
