"""Feature engineering for daily weather. All preprocessing is fitted on training rows only."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barolake.operators.daily_report import DAY_KEY
from barolake.schemas import WEATHER_MEASURES
from barolake.session import cached

ROWS_PER_TASK = 250_000

# One faulty reading can make a daily mean an outlier, so features are clipped to this many
# standard deviations from their mean.
CLIP_DEVIATIONS = 3

# Treat missing rain as a dry day, and log-transform rain as it spans several orders of magnitude.
_INPUT_EXPRESSIONS = {
    name: (
        f"log1p(greatest({name}, 0))"
        if name in ("rain", "max_rain")
        else f"double({name})"
    )
    for name in WEATHER_MEASURES
}


def split_by_date(days: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those before ``cutoff_date`` and those on or after it."""
    is_before_cutoff = col("recorded_day") < cutoff_date
    return days.filter(is_before_cutoff), days.filter(~is_before_cutoff)


def repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``row_count`` rows by ``key_cols``, so that training is reproducible."""
    n_partitions = max(1, math.ceil(row_count / ROWS_PER_TASK))
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, their count, and the preprocessing stages that produced their ``features``."""

    rows: DataFrame
    size: int
    preparation: list[Transformer]

    def fit(self, estimator: Estimator, df: DataFrame | None = None) -> PipelineModel:
        """Fit ``estimator`` and return a pipeline model that includes the preprocessing stages.

        If given, ``df`` must be this set's rows with additional columns.
        """
        model = estimator.fit(self.rows if df is None else df)
        return PipelineModel([*self.preparation, model])


@contextmanager
def training_set(days: DataFrame, target: str) -> Iterator[TrainingSet]:
    """Fit standardisation, clipping and imputation, and cache the features with ``target``."""
    stat_exprs = [
        f"array(avg({expr}), stddev_pop({expr}))"
        for expr in _INPUT_EXPRESSIONS.values()
    ]
    row_count, *statistics = days.selectExpr("count(*)", *stat_exprs).first()

    scaled_exprs = []
    for (name, expr), (mean, stddev) in zip(
        _INPUT_EXPRESSIONS.items(), statistics, strict=True
    ):
        z_score = (
            f"coalesce(try_divide({expr} - {mean or 0:.6f}D, {stddev or 0:.6f}D), 0)"
        )
        clipped = f"least(greatest({z_score}, -{CLIP_DEVIATIONS}), {CLIP_DEVIATIONS})"
        scaled_exprs.append(f"{clipped} AS scaled_{name}")
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"scaled_{name}" for name in _INPUT_EXPRESSIONS],
            outputCol="features",
        ),
    ]

    features_df = PipelineModel(stages).transform(
        repartition_deterministically(days, row_count, DAY_KEY)
    )
    with cached(features_df.select("features", target)) as cached_df:
        yield TrainingSet(cached_df, row_count, stages)
