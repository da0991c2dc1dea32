"""Approximate distinct counts from HyperLogLog sketches, which roll up without rescanning data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from barolake.functions.times import utc_day
from barolake.operators.records import OBSERVATION_KEY, union_feeds

# 2**14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
REGISTER_BITS = 14


def build_daily_sketches(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of the keys per feed and UTC day."""
    return (
        union_feeds(weather, pollution)
        .groupBy("feed", utc_day("dt").alias("day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("location"), REGISTER_BITS).alias("locations"),
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), REGISTER_BITS).alias(
                "observations"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations and observations by day, month and overall from daily sketches."""
    periods = (
        "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all')"
    )
    return (
        sketches.selectExpr("*", f"{periods} AS (level, period)")
        .groupBy("feed", "level", "period")
        .agg(
            F.sum("records").alias("records"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("locations", "observations")
            ),
        )
    )
