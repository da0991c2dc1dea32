"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from barolake.operators.daily_report import daily_report_from_records
from barolake.operators.flatten import flatten_json
from barolake.operators.joins import join_aggregate, skewed_left_join
from barolake.operators.nearest import find_nearest_locations
from barolake.operators.raw_files import validate_files, file_records
from barolake.queries import analytics, costs, ingestion, modelling, quality, steps
from tests.samples import at, files, frame, make_pollution_record, weather
from tests.support import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and 10 KB AQE partition and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session


@pytest.mark.parametrize(
    "query",
    [
        modelling.weather_rich,
        modelling.weather_pollution_join,
        modelling.rain_prediction,
        ingestion.request_grid,
        ingestion.resume_window,
        ingestion.backfill_plan,
        ingestion.api_response_audit,
        quality.weather_pollution_asof_join,
        analytics.nearest_locations,
        analytics.weather_pollution_correlation,
        steps.typed_casts,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scans_prune_unused_nested_fields(spark, small_data, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(analytics.wet_dry_spells(spark, small_data))
    )
    assert schemas == [
        "struct<path:string,dt:bigint,rain:struct<1h:double>>",
        "struct<path:string,dt:bigint>",
    ]


def test_filters_are_pushed_down_to_scans(spark, small_data, plan_of):
    assert "StringStartsWith(path,raw/weather/)" in plan_of(
        steps.typed_casts(spark, small_data)
    )
    period_plan = plan_of(costs.cost_period_filter(spark, small_data))
    assert "GreaterThanOrEqual(usage_date,2025-10-01)" in period_plan


def test_flattening_does_not_shuffle(spark, plan_of):
    files_df = files(spark, {"raw/t/d/f.json": [{"dt": 1, "a": [{"b": [1]}]}]})
    for df in flatten_json(file_records(validate_files(files_df)), ["t"]).values():
        assert "Exchange" not in plan_of(df)


def make_skewed_df(spark) -> DataFrame:
    ids_df = spark.range(0, 60_000, numPartitions=8)
    return ids_df.selectExpr("if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS payload")


def test_join_aggregate_splits_skewed_partition(strained, plan_of):
    joined_df = join_aggregate(
        make_skewed_df(strained),
        make_skewed_df(strained).groupBy("key").count(),
        ["key"],
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_left_join_splits_skewed_partition_on_right_side(strained, plan_of):
    left_df = strained.range(-1, 11).toDF("key")
    joined_df = skewed_left_join(
        left_df, make_skewed_df(strained), ["key"], hot_key_rows=10_000
    )
    assert Counter(row.matched for row in joined_df.collect()) == {
        True: 54_002,
        False: 10,
    }
    assert "SortMergeJoin(skew=true) Inner" in plan_of(joined_df)


def test_report_aggregates_ten_billion_join_pairs_without_materialising_them(spark):
    def replicate_record(table: str, record: dict) -> DataFrame:
        return frame(spark, table, [record]).withColumn(
            "n", expr("explode(sequence(1, 100000))")
        )

    report_df = daily_report_from_records(
        replicate_record("weather_records", weather("a", at(1), mm=1)),
        replicate_record("pollution_records", make_pollution_record("a", at(1), aqi=2)),
    )
    assert rows(report_df, "rain", "air_quality_index") == [(1e10, 2)]


def test_report_scans_each_source_once(strained, small_data, plan_of):
    plan = plan_of(modelling.daily_general_report(strained, small_data))
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (node_counts["Scan"], node_counts["Exchange"]) == (2, 1)


def test_nearest_neighbour_search_handles_locations_within_one_metre(spark):
    locations_df = spark.range(20_000).selectExpr(
        "format_string('%05d', id) AS location",
        "id % 141 / 3e7 AS lat",
        "id DIV 141 / 3e7 AS lon",
    )
    stats = (
        find_nearest_locations(locations_df)
        .agg(count("*"), F.max("distance_km"))
        .first()
    )
    assert stats[0] == 60_000 and stats[1] < 0.0005


def test_nearest_neighbour_search_handles_input_too_large_for_cross_join(spark):
    locations_df = spark.range(60_000).selectExpr(
        "string(id) AS location",
        "if(id < 20000, 0D, id % 200 / 1e3) AS lat",
        "if(id < 20000, 0D, id DIV 200 / 1e3) AS lon",
    )
    stats = (
        find_nearest_locations(locations_df)
        .agg(count("*"), F.max("distance_km"))
        .first()
    )
    assert stats == (180_000, pytest.approx(0.157, abs=0.001))
