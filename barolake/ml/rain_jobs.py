"""Training, evaluation, model selection and inference jobs for the rain classifier.

Each job takes the daily report. Train/test splits are always chronological, and only days whose
label comes from the next calendar day are used for training or testing.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    first,
    get,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barolake.functions.measures import RAIN_CLASSES
from barolake.ml.evaluation import class_scores, confusion_counts, overall_scores
from barolake.ml.features import split_by_date, training_set
from barolake.ml.rain_model import PROBABILITY_COLUMNS, RainModel, TrainingConfig
from barolake.operators.daily_report import DAY_KEY
from barolake.operators.rain_labels import LABEL, has_next_day_label, label_days
from barolake.operators.records import max_row_per_key
from barolake.operators.tables import union_by_name
from barolake.schemas import WEATHER_MEASURES
from barolake.session import checkpoint, map_concurrently, run_concurrently
from barolake.sources.layers import write_table, write_tables
from barolake.sources.versioned import VersionedTable

MODEL_FOLDER = "rain_model"

CANDIDATE_CONFIGS = tuple(
    TrainingConfig(family, settings, balanced)
    for family, settings in (
        ("logistic", {"regParam": 0.002}),
        ("logistic", {"regParam": 0.05}),
        ("tree", {"maxDepth": 5}),
        ("forest", {"numTrees": 20, "maxDepth": 6}),
    )
    for balanced in (False, True)
)

# Permute features within random groups of about this many rows, so no task processes all rows.
_SHUFFLE_GROUP_ROWS = 1000


def build_labelled_examples(report: DataFrame) -> DataFrame:
    """Return the features and label of each day with a next-day label, checkpointed for reuse."""
    labelled = label_days(report).filter(has_next_day_label())
    return checkpoint(labelled.select(*DAY_KEY, *WEATHER_MEASURES, LABEL))


def _predict_test_set(model: RainModel, examples: DataFrame) -> DataFrame:
    return (
        model.predict(examples)
        .withColumnRenamed(LABEL, "actual")
        .drop(*WEATHER_MEASURES)
    )


def train_and_test(
    report: DataFrame,
    test_from: date,
    ml_layer: str | None = None,
    recipe: TrainingConfig | None = None,
) -> DataFrame:
    """Train on the days before ``test_from`` and return predictions for the remaining days.

    If ``ml_layer`` is given, save the model there along with tables for its confusion matrix,
    per-class precision and recall, and overall metrics.
    """
    train_df, test_df = split_by_date(build_labelled_examples(report), test_from)
    model = RainModel.train(train_df, recipe)
    predictions = _predict_test_set(model, test_df)
    if ml_layer:
        run_concurrently(
            report.sparkSession,
            lambda: model.save(report.sparkSession, f"{ml_layer}/{MODEL_FOLDER}"),
            lambda: _write_scores(predictions, ml_layer),
        )
    return predictions


def _write_scores(predictions: DataFrame, ml_layer: str) -> None:
    confusion = checkpoint(confusion_counts(predictions))
    metric_tables = {
        "rain_confusion": confusion,
        "rain_class_scores": class_scores(confusion),
        "rain_scores": overall_scores(confusion),
    }
    write_tables(metric_tables, ml_layer)


def backtest(
    report: DataFrame, fold_starts: Sequence[date], ml_layer: str, fold_days: int = 7
) -> DataFrame:
    """Run an expanding-window backtest, training each fold's model on all preceding days.

    Write each fold's accuracy to ``rain_backtest_scores`` in ``ml_layer``, along with that of a
    ``baseline`` that always predicts the most frequent training class.
    """
    examples = build_labelled_examples(report)

    def run_fold(start: date) -> DataFrame:
        train_df, remaining_df = split_by_date(examples, start)
        model = RainModel.train(train_df)
        test_df, _ = split_by_date(remaining_df, start + timedelta(days=fold_days))
        return _predict_test_set(model, test_df).select(
            lit(start).alias("fold_start"),
            *DAY_KEY,
            lit(sum(model.class_rows.values())).cast("bigint").alias("training_rows"),
            "actual",
            lit(model.commonest_class).alias("baseline"),
            "predicted",
        )

    predictions = checkpoint(
        union_by_name(map_concurrently(report.sparkSession, run_fold, fold_starts))
    )
    metrics = predictions.groupBy("fold_start", "training_rows").agg(
        count("*").alias("tested_rows"),
        expr("avg(int(predicted = actual)) AS accuracy"),
        expr("avg(int(baseline = actual)) AS baseline_accuracy"),
    )
    write_table(metrics, ml_layer, "rain_backtest_scores")
    return predictions


def select_model(
    report: DataFrame,
    validate_from: date,
    test_from: date,
    ml_layer: str,
    candidates: Sequence[TrainingConfig] = CANDIDATE_CONFIGS,
) -> DataFrame:
    """Rank ``candidates`` by macro F1 on the validation set, and save the best model.

    The best candidate is retrained on all days before ``test_from``. Only that model is evaluated
    on the test set, so the test metrics are free of selection bias.
    """
    spark = report.sparkSession
    train_val_df, test_df = split_by_date(build_labelled_examples(report), test_from)
    train_df, val_df = split_by_date(train_val_df, validate_from)
    with training_set(train_df, LABEL) as train_set:
        models = map_concurrently(
            spark, lambda recipe: RainModel.fit(train_set, recipe), candidates
        )
    val_predictions = union_by_name(
        _predict_test_set(model, val_df).withColumn("candidate", lit(index))
        for index, model in enumerate(models)
    )
    val_metrics = overall_scores(
        confusion_counts(val_predictions, "candidate"), "candidate"
    )
    # This window has only one row per candidate. With no validation data, the first is selected.
    ranked = checkpoint(
        spark.range(len(candidates))
        .selectExpr("int(id) AS candidate")
        .join(val_metrics, "candidate", "left")
        .fillna(0, "rows")
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY round(mean_f1, 9) DESC, candidate) AS place",
        )
    )

    best_model = RainModel.train(
        train_val_df, candidates[ranked.filter("place = 1").first().candidate]
    )
    best_model.save(spark, f"{ml_layer}/{MODEL_FOLDER}")
    test_metrics = overall_scores(
        confusion_counts(_predict_test_set(best_model, test_df))
    ).first()

    configs = array(*map(_config_struct, candidates))
    is_best = col("place") == 1
    test_metric_cols = {
        f"test_{metric}": when(is_best, lit(test_metrics[metric]).cast("double"))
        for metric in ("accuracy", "mean_f1")
    }
    return (
        ranked.withColumn("recipe", get(configs, "candidate"))
        .withColumnRenamed("rows", "validation_rows")
        .select(
            "place", "recipe.*", "validation_rows", "accuracy", "mean_recall", "mean_f1"
        )
        .withColumns({"chosen": is_best} | test_metric_cols)
    )


def _config_struct(recipe: TrainingConfig) -> Column:
    fields = asdict(recipe) | {"settings": json.dumps(recipe.settings)}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def feature_importance(
    report: DataFrame, test_from: date, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in test log loss.

    Each row takes its permuted values from the next row in a pseudo-random cyclic order, and all
    twelve permutations are scored in a single pass.
    """
    train_df, test_df = split_by_date(build_labelled_examples(report), test_from)
    model = RainModel.train(train_df, recipe)

    n_groups = max(1, math.ceil(test_df.count() / _SHUFFLE_GROUP_ROWS))
    key_hash = xxhash64(*DAY_KEY)
    window = Window.partitionBy(pmod(key_hash, lit(n_groups))).orderBy(
        key_hash, *DAY_KEY
    )
    features = struct(*WEATHER_MEASURES)
    permuted_exprs = [
        f"if(feature = '{x}', donor.{x}, {x}) AS {x}" for x in WEATHER_MEASURES
    ]
    permuted_df = (
        test_df.withColumn(
            "donor", coalesce(lead(features).over(window), first(features).over(window))
        )
        .withColumn("feature", explode(lit([None, *WEATHER_MEASURES])))
        .selectExpr(*DAY_KEY, LABEL, "feature", *permuted_exprs)
    )

    probability_cases = " ".join(
        f"WHEN '{name}' THEN p_{name}" for name in RAIN_CLASSES
    )
    metrics = (
        _predict_test_set(model, permuted_df)
        .groupBy("feature")
        .agg(
            expr(
                f"avg(-ln(greatest(CASE actual {probability_cases} END, 1e-9))) AS log_loss"
            ),
            expr("avg(int(predicted = actual)) AS accuracy"),
        )
    )
    # These windows have only thirteen rows: one per feature, plus the unpermuted baseline.
    baseline_template = "max(if(feature IS NULL, {}, NULL)) OVER ()"
    return (
        metrics.selectExpr(
            "feature",
            f"log_loss - {baseline_template.format('log_loss')} AS log_loss_increase",
            f"{baseline_template.format('accuracy')} - accuracy AS accuracy_drop",
        )
        .filter("feature IS NOT NULL")
        .selectExpr(
            "row_number() OVER (ORDER BY log_loss_increase DESC, feature) AS place", "*"
        )
    )


def train_forecaster(
    report: DataFrame, ml_layer: str, recipe: TrainingConfig | None = None
) -> RainModel:
    """Train on all labelled examples, and save the model in ``ml_layer``."""
    model = RainModel.train(build_labelled_examples(report), recipe)
    model.save(report.sparkSession, f"{ml_layer}/{MODEL_FOLDER}")
    return model


def publish_forecasts(report: DataFrame, ml_layer: str) -> DataFrame:
    """Score each location's latest day with the saved model, and return the stored forecasts.

    Forecasts are upserted into ``rain_forecasts``, so rescoring a day replaces its forecast.
    """
    spark = report.sparkSession
    model = RainModel.load(spark, f"{ml_layer}/{MODEL_FOLDER}")
    table = VersionedTable(spark, f"{ml_layer}/rain_forecasts", ["forecast_day"])
    run_id = (table.mark or 0) + 1

    daily_df = report.select(*DAY_KEY, *WEATHER_MEASURES)
    forecasts = model.predict(
        max_row_per_key(daily_df, ["location"], ["recorded_day"])
    ).select(
        *DAY_KEY,
        date_add("recorded_day", 1).alias("forecast_day"),
        *PROBABILITY_COLUMNS,
        "predicted",
    )
    table.merge(
        checkpoint(forecasts.withColumn("scoring", lit(run_id))),
        lambda df: max_row_per_key(df, DAY_KEY, ["scoring"]),
        mark=run_id,
    )
    return table.read().filter(col("scoring") == run_id).select(*forecasts.columns)
