"""Approximate results stay within their error bounds."""

import math

import pytest

from barolake.operators.air_quality import PERCENTILES, approximate_percentiles
from barolake.queries.analytics import approx_pollutant_percentiles
from barolake.queries.analytics_sql import SORTED_READINGS
from barolake.queries.quality import approx_distinct_observations
from barolake.queries.quality_sql import DISTINCT_OBSERVATIONS
from barolake.schemas import POLLUTANTS
from tests.support import run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {row[:4]: row[4:] for row in run_sql(DISTINCT_OBSERVATIONS, data_dir)[1]}
    result_rows = approx_distinct_observations(spark, data_dir).collect()
    estimated = {row[:4]: row[4:] for row in result_rows}
    assert estimated.keys() == exact.keys()
    for period, counts in exact.items():
        assert estimated[period] == pytest.approx(counts, rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    readings = {row[:2]: row[2] for row in run_sql(SORTED_READINGS, data_dir)[1]}
    estimates = {
        row[:2]: row for row in approx_pollutant_percentiles(spark, data_dir).collect()
    }
    assert estimates.keys() == readings.keys()
    for key, values in readings.items():
        size = len(values)
        assert estimates[key].readings == size
        for name, quantile in PERCENTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size) + 1)
            assert values[min_rank - 1] <= estimates[key][name] <= values[max_rank - 1]


def test_percentiles_stay_accurate_when_many_sketches_are_merged(spark):
    components = ", ".join(
        f"double(id * 7919 % 100000) AS {name}" for name in POLLUTANTS
    )
    readings_df = spark.range(0, 100_000, numPartitions=40).selectExpr(
        "'a.json' AS path", f"struct({components}) AS components"
    )
    estimates = approximate_percentiles(readings_df).select(*PERCENTILES).first()
    assert estimates == pytest.approx((50_000, 95_000, 99_000), abs=500)
