"""The gold model: daily weather and air quality per location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from barolake.operators.flatten import flat_columns
from barolake.operators.joins import aggregate_with_single_shuffle
from barolake.operators.silver import observations
from barolake.operators.tables import union_by_name
from barolake.schemas import AIR_POLLUTION, POLLUTANTS, WEATHER

DAY_KEY = ["location", "recorded_day"]

_SECOND_KEY = [*DAY_KEY, "recorded_at"]

# Maps each statistic to its per-second partial aggregates and the SQL template that merges them
# into a daily value. Sums and means weight each second by the other feed's record count.
_STATISTICS = {
    "mean": (("sum", "count"), "try_divide(sum(sum_{0} * {1}), sum(count_{0} * {1}))"),
    "sum": (("sum",), "sum(sum_{0} * {1})"),
    "max": (("max",), "max(max_{0})"),
    "min": (("min",), "min(min_{0})"),
}

# Maps each report column to its statistic and hourly source column.
_WEATHER_AGGREGATES = {
    "clouds": ("mean", "clouds"),
    "temperature_feels_like": ("mean", "temperature_feels_like"),
    "avg_temperature": ("mean", "avg_temperature"),
    "max_temperature": ("max", "max_temperature"),
    "min_temperature": ("min", "min_temperature"),
    "humidity": ("mean", "humidity"),
    "pressure": ("mean", "pressure"),
    "degrees": ("mean", "degrees"),
    "wind_gusts": ("mean", "wind_gusts"),
    "wind_speed": ("mean", "wind_speed"),
    "rain": ("sum", "rain"),
    "max_rain": ("max", "rain"),
}
_POLLUTION_AGGREGATES = {
    name: ("mean", name) for name in (*POLLUTANTS, "air_quality_index")
}


def daily_report(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Compute 21 measures for each location and UTC day with weather data.

    The result is equivalent to aggregating a left join of weather to pollution on location and
    timestamp, so a duplicate pollution record double-counts that second's rain. The join is never
    materialised: each feed is aggregated per second and weighted by the other feed's record count.
    Records with a null timestamp never match.

    Records are shuffled once, by location and day, before aggregation widens the rows. Only hot
    keys are pre-aggregated per second, to reduce their size before the shuffle.

    Nulls are ignored, so a day without rain values has null rain. ``degrees`` is an arithmetic
    mean, not a circular one.
    """
    valid_pollution = pollution.dropna(subset=["location", "recorded_at"])
    records = union_by_name(
        [
            _select_measures(weather, _WEATHER_AGGREGATES, True),
            _select_measures(valid_pollution, _POLLUTION_AGGREGATES, False),
        ]
    )
    return aggregate_with_single_shuffle(records, DAY_KEY, _aggregate_by_day)


def daily_report_from_records(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Build :func:`daily_report` directly from raw nested records, without staging as strings."""
    return daily_report(
        observations(flat_columns(weather), WEATHER),
        observations(flat_columns(pollution), AIR_POLLUTION),
    )


def _select_measures(
    df: DataFrame, measures: dict[str, tuple[str, str]], is_weather: bool
) -> DataFrame:
    source_columns = dict.fromkeys(source for _, source in measures.values())
    with_day = df.withColumn("recorded_day", expr("date(recorded_at)"))
    return with_day.select(
        *_SECOND_KEY, lit(is_weather).alias("is_weather"), *source_columns
    )


def _aggregate_by_day(records: DataFrame) -> DataFrame:
    partial_aggs = [
        expr(f"{agg_name}({source}) AS {agg_name}_{source}")
        for statistic, source in (_WEATHER_AGGREGATES | _POLLUTION_AGGREGATES).values()
        for agg_name in _STATISTICS[statistic][0]
    ]
    per_second = records.groupBy(*_SECOND_KEY).agg(
        expr("double(count_if(is_weather)) AS weather_records"),
        expr("double(count_if(NOT is_weather)) AS pollution_records"),
        *partial_aggs,
    )
    weights = (_WEATHER_AGGREGATES, "greatest(pollution_records, 1)"), (
        _POLLUTION_AGGREGATES,
        "weather_records",
    )
    daily_aggs = [
        expr(f"{_STATISTICS[statistic][1].format(source, weight)} AS {name}")
        for measures, weight in weights
        for name, (statistic, source) in measures.items()
    ]
    return per_second.filter("weather_records > 0").groupBy(*DAY_KEY).agg(*daily_aggs)
