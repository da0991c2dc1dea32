"""Tests for the ML models: accuracy on held-out days, reproducibility and degenerate inputs."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from barolake.functions.measures import RAIN_CLASSES
from barolake.ml import rain_jobs, regression
from barolake.ml.clustering import PROFILE, climate_clusters
from barolake.ml.evaluation import class_scores, confusion_counts, overall_scores
from barolake.ml.rain_model import PROBABILITY_COLUMNS, RainModel
from barolake.queries import learning
from barolake.queries.modelling import daily_general_report
from barolake.queries.modelling_sql import LABELLED_REPORT
from barolake.queries.settings import TEST_FROM
from barolake.schemas import WEATHER_MEASURES
from barolake.session import checkpoint, map_concurrently
from barolake.sources.layers import read_table
from barolake.sources.versioned import VersionedTable
from tests.samples import frame
from tests.support import rows, run_sql

QUERIES = [
    learning.rain_model_selection,
    learning.rain_classifier,
    learning.rain_classifier_balanced,
    learning.rain_probability,
    learning.rain_model_backtest,
    learning.rain_forecast_scoring,
    learning.rain_feature_importance,
    learning.next_day_temperature_model,
    learning.pollution_from_weather_model,
    learning.climate_clusters,
]


def run_all_queries(spark, data_dir) -> dict[str, pd.DataFrame]:
    dfs = map_concurrently(
        spark, lambda query: query(spark, data_dir).toPandas(), QUERIES
    )
    return {query.__name__: df for query, df in zip(QUERIES, dfs, strict=True)}


@pytest.fixture(scope="module")
def results(spark, medium_data):
    return run_all_queries(spark, medium_data)


@pytest.fixture(scope="module")
def days(medium_data):
    columns, labelled_rows = run_sql(LABELLED_REPORT, medium_data)
    return pd.DataFrame(labelled_rows, columns=columns)


@pytest.fixture(scope="module")
def examples(days):
    return days[days.label_day == days.recorded_day + timedelta(days=1)]


@pytest.fixture(scope="module")
def report(spark, medium_data):
    return checkpoint(daily_general_report(spark, medium_data))


def to_sorted_rows(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        df[["location", "recorded_day", *columns]].itertuples(index=False, name=None)
    )


def test_classifier_beats_majority_class_baseline(results, examples):
    scored_df = results["rain_classifier"]
    is_test = examples.recorded_day >= TEST_FROM
    assert to_sorted_rows(scored_df, "actual") == to_sorted_rows(
        examples[is_test], "rain_prediction"
    )
    majority_class = examples[~is_test].rain_prediction.mode()[0]
    assert (scored_df.predicted == scored_df.actual).mean() >= (
        scored_df.actual == majority_class
    ).mean() + 0.04


def test_class_balancing_maintains_or_improves_macro_recall(results):
    baseline_recall, balanced_recall = (
        (scored_df.predicted == scored_df.actual)
        .groupby(scored_df.actual)
        .mean()
        .mean()
        for scored_df in (
            results["rain_classifier"],
            results["rain_classifier_balanced"],
        )
    )
    assert balanced_recall >= max(0.5, baseline_recall)


def test_rain_probabilities_beat_baseline_brier_score_and_are_calibrated(
    results, examples
):
    scored_df = results["rain_probability"]
    base_rate = (
        examples[examples.recorded_day < TEST_FROM].rain_prediction != "dry"
    ).mean()
    assert scored_df.probability.between(0, 1).all()
    brier_score = ((scored_df.probability - scored_df.wet) ** 2).mean()
    assert brier_score <= 0.8 * ((base_rate - scored_df.wet) ** 2).mean()
    assert scored_df.probability.mean() == pytest.approx(scored_df.wet.mean(), abs=0.1)


def test_backtest_folds_train_only_on_earlier_days(results, examples):
    scored_df = results["rain_model_backtest"]
    for start, fold_df in scored_df.groupby("fold_start"):
        train_df = examples[examples.recorded_day < start]
        test_df = examples[
            examples.recorded_day.between(start, start + timedelta(days=6))
        ]
        assert to_sorted_rows(fold_df) == to_sorted_rows(test_df)
        assert set(fold_df.training_rows) == {len(train_df)}
        assert set(fold_df.baseline) == {train_df.rain_prediction.mode()[0]}
    assert scored_df.fold_start.nunique() == 3
    assert (scored_df.predicted == scored_df.actual).mean() > (
        scored_df.baseline == scored_df.actual
    ).mean()


def test_forecasts_use_latest_day_for_each_location(results, days):
    forecasts = results["rain_forecast_scoring"]
    assert to_sorted_rows(forecasts) == sorted(
        days.groupby("location").recorded_day.max().items()
    )
    assert np.allclose(forecasts[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert (
        "p_" + forecasts.predicted == forecasts[PROBABILITY_COLUMNS].idxmax(axis=1)
    ).all()
    assert forecasts.p_dry.nunique() > 1


def test_only_best_candidate_is_selected_and_evaluated_on_test_set(results):
    ranking = results["rain_model_selection"].sort_values("place")
    assert len(ranking) == len(rain_jobs.CANDIDATE_CONFIGS)
    assert ranking.mean_f1.round(9).is_monotonic_decreasing
    assert (
        list(ranking.chosen)
        == list(ranking.test_accuracy.notna())
        == list(ranking.place == 1)
    )
    assert ranking.test_mean_f1.iloc[0] > 0.5


def test_feature_importance_ranks_rain_predictors_above_wind_direction(results):
    ranks = results["rain_feature_importance"].set_index("feature").place
    assert sorted(ranks.index) == sorted(WEATHER_MEASURES)
    assert ranks[["clouds", "pressure", "humidity"]].max() < ranks["degrees"]


def test_temperature_model_beats_persistence_baseline(results):
    scored_df = results["next_day_temperature_model"]
    mae = (scored_df.predicted - scored_df.actual).abs().mean()
    assert mae < (scored_df.today - scored_df.actual).abs().mean()


def test_pm25_model_beats_mean_baseline_and_imputes_missing_values(results, days):
    scored_df = results["pollution_from_weather_model"]
    training_mean = days[
        (days.recorded_day < TEST_FROM) & (days.pm2_5 >= 0)
    ].pm2_5.mean()
    assert to_sorted_rows(scored_df) == to_sorted_rows(
        days[days.recorded_day >= TEST_FROM]
    )
    assert (scored_df.predicted >= 0).all() and scored_df.actual.isna().any()
    mae = (scored_df.predicted - scored_df.actual).abs().mean()
    assert mae <= 0.92 * (training_mean - scored_df.actual).abs().mean()


def test_locations_are_assigned_to_nearest_centroid(results):
    clustered_df = results["climate_clusters"]
    profiles = clustered_df[list(PROFILE)]
    scaled_profiles = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled_profiles.groupby(clustered_df.cluster).mean()
    distances = np.linalg.norm(
        scaled_profiles.values[:, None] - centroids.values, axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.avg_temperature.is_monotonic_increasing
    assert (distances.argmin(axis=1) == clustered_df.cluster).all()


def test_clustering_is_independent_of_partitioning(results, report):
    expected_df = results["climate_clusters"]
    actual_df = climate_clusters(report.repartition(5))
    assert rows(actual_df, "location", "cluster") == sorted(
        zip(expected_df.location, expected_df.cluster)
    )


def test_edge_case_records_produce_non_null_predictions(spark, odd_data):
    for name, df in run_all_queries(spark, odd_data).items():
        output_df = df.filter(
            ["predicted", "probability", "cluster", "place", *PROBABILITY_COLUMNS]
        )
        assert len(output_df) and output_df.notna().all(axis=None), name


def test_training_is_independent_of_future_rows_and_partitioning(
    spark, report, tmp_path
):
    is_after_cutoff = col("recorded_day") > date(2025, 11, 25)
    perturbed_df = report.withColumn(
        "clouds", when(~is_after_cutoff, col("clouds"))
    ).repartition(5)
    scored_df = rain_jobs.train_and_test(report, TEST_FROM, str(tmp_path))
    perturbed_scored_df = rain_jobs.train_and_test(perturbed_df, TEST_FROM)
    assert rows(scored_df.where(~is_after_cutoff)) == rows(
        perturbed_scored_df.where(~is_after_cutoff)
    )

    confusion_df = read_table(spark, str(tmp_path), "rain_confusion")
    counts = {row[:2]: row[2] for row in rows(confusion_df)}
    assert counts == Counter(rows(scored_df, "actual", "predicted"))


def test_saved_model_matches_trained_model_and_overwrites_forecasts(
    spark, report, tmp_path
):
    model = rain_jobs.train_forecaster(report, str(tmp_path))
    day_df = report.where(col("recorded_day") == TEST_FROM)
    rain_jobs.publish_forecasts(day_df.withColumn("clouds", lit(0.0)), str(tmp_path))
    rain_jobs.publish_forecasts(day_df, str(tmp_path))
    published_df = VersionedTable(spark, f"{tmp_path}/rain_forecasts").read()
    assert rows(published_df, "location", *PROBABILITY_COLUMNS) == rows(
        model.predict(day_df), "location", *PROBABILITY_COLUMNS
    )


@pytest.mark.parametrize("classes", [(), ("moderate",), ("light", "intense")])
def test_classes_absent_from_training_have_zero_probability(
    spark, report, tmp_path, classes
):
    train_df = rain_jobs.build_labelled_examples(report).where(
        col("rain_prediction").isin(*classes)
    )
    RainModel.train(train_df).save(spark, str(tmp_path))
    probabilities = (
        RainModel.load(spark, str(tmp_path))
        .predict(report)
        .select(*PROBABILITY_COLUMNS)
        .first()
    )
    nonzero_classes = tuple(
        name for name, prob in zip(RAIN_CLASSES, probabilities) if prob
    )
    assert nonzero_classes == (classes or ("dry",))
    assert math.isclose(sum(probabilities), 1)


def test_regression_models_use_fallback_without_training_rows(report):
    early_cutoff = date(2000, 1, 1)
    assert (
        regression.forecast_temperature(report, early_cutoff)
        .where("predicted != today")
        .isEmpty()
    )
    assert (
        regression.estimate_pm25(report, early_cutoff).where("predicted != 0").isEmpty()
    )


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [
        ([], []),
        ([9, 1, 9], [1, 0, 1]),
        ([0] * 50 + [1e-3, 5, 9, 1e3], [0] * 51 + [1, 2, 3]),
    ],
)
def test_few_distinct_profiles_produce_non_empty_clusters(
    spark, temperatures, clusters
):
    schema = "location string, " + ", ".join(f"{name} double" for name in PROFILE)
    profiles = [
        (f"{n:02}", temperature, 50, 3, None)
        for n, temperature in enumerate(temperatures)
    ]
    clustered_df = climate_clusters(
        frame(spark, schema, [*profiles, ("incomplete", 1, None, 3, 0)])
    )
    assert [
        cluster for _, cluster in rows(clustered_df, "location", "cluster")
    ] == clusters


def test_computes_metrics_from_confusion_matrix(spark):
    pairs = [("dry", "dry")] * 3 + [
        ("dry", "light"),
        ("light", "light"),
        ("light", "intense"),
    ]
    confusion_df = confusion_counts(
        frame(spark, "actual string, predicted string", pairs)
    )
    assert rows(class_scores(confusion_df), "class", "precision", "recall") == [
        ("dry", 1, 0.75),
        ("intense", 0, None),
        ("light", 0.5, 0.5),
    ]
    assert overall_scores(confusion_df).first() == pytest.approx(
        (6, 4 / 6, 0.625, (6 / 7 + 0.5) / 3)
    )
