"""Unit conversions, thresholds and classifications for weather and air-quality readings."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, get, lit, pmod, when

from barolake.functions.columns import ColumnOrName, column
from barolake.schemas import AIR_POLLUTION, POLLUTANTS, WEATHER

ZERO_CELSIUS_IN_KELVIN = 273.15

# Days above this rainfall total are wet and classified by hourly peak (upper bounds inclusive).
WET_DAY_MM = 0.5
LIGHT_PEAK_MM = 2.5
MODERATE_PEAK_MM = 7.5
RAIN_CLASSES = ("dry", "light", "moderate", "intense")

# The air-quality index ranges from 1 (good) to 5.
MODERATE_AIR_INDEX = 3
POOR_AIR_INDEX = 4

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Physically plausible ranges by feed and field (bounds inclusive).
PLAUSIBLE_RANGES = {
    WEATHER: {
        "main.temp": (180, 340),
        "main.feels_like": (180, 340),
        "main.temp_min": (180, 340),
        "main.temp_max": (180, 340),
        "main.pressure": (850, 1100),
        "main.humidity": (0, 100),
        "clouds.all": (0, 100),
        "wind.deg": (0, 360),
        "wind.speed": (0, math.inf),
        "wind.gust": (0, math.inf),
        "rain.1h": (0, math.inf),
    },
    AIR_POLLUTION: {
        "main.aqi": (1, 5),
        **{f"components.{pollutant}": (0, math.inf) for pollutant in POLLUTANTS},
    },
}
_RANGE_BY_FIELD = PLAUSIBLE_RANGES[WEATHER] | PLAUSIBLE_RANGES[AIR_POLLUTION]


def celsius(kelvin: ColumnOrName) -> Column:
    """Convert Kelvin to Celsius using 32-bit floats so that 273.15 maps to exactly 0."""
    return column(kelvin).cast("float") - lit(ZERO_CELSIUS_IN_KELVIN).cast("float")


def is_wet(total_mm: ColumnOrName) -> Column:
    """Check whether daily rainfall exceeds the wet-day threshold; null if rainfall is missing."""
    return column(total_mm) > WET_DAY_MM


def rain_class(total_mm: ColumnOrName, peak_mm: ColumnOrName) -> Column:
    """Classify a day by total and peak hourly rainfall; null for a wet day with no valid peak."""
    peak_mm = column(peak_mm)
    dry, light, moderate, intense = RAIN_CLASSES
    intensity = (
        when(peak_mm > MODERATE_PEAK_MM, intense)
        .when(peak_mm > LIGHT_PEAK_MM, moderate)
        .when(peak_mm >= 0, light)
    )
    return when(is_wet(total_mm), intensity).otherwise(dry)


def in_range_sql(field: str) -> str:
    """Build a SQL range check for a field such as ``main.temp``. Null values evaluate to null."""
    low, high = _RANGE_BY_FIELD[field]
    return (
        f"{field} >= {low}"
        if high == math.inf
        else f"{field} >= {low} AND {field} <= {high}"
    )


def null_if_out_of_range(field: str) -> Column:
    """Return the field's value, or null if it is outside the plausible range."""
    return expr(f"if({in_range_sql(field)}, {field}, NULL)")


def wind_sector(degrees: ColumnOrName, speed: ColumnOrName) -> Column:
    """Return the nearest of the eight compass points, or ``calm`` if the wind speed is 0."""
    n_points = len(COMPASS_POINTS)
    index = pmod(floor(column(degrees) / (360 / n_points) + 0.5), lit(n_points)).cast(
        "int"
    )
    return when(column(speed) == 0, "calm").otherwise(
        get(lit(list(COMPASS_POINTS)), index)
    )
