"""A classifier that predicts the next day's rain class from daily weather features."""

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from barolake.functions.measures import RAIN_CLASSES
from barolake.ml.features import TrainingSet, training_set
from barolake.operators.rain_labels import LABEL
from barolake.sources.storage import Storage

PROBABILITY_COLUMNS = [f"p_{name}" for name in RAIN_CLASSES]

_MODEL_FAMILIES = {
    "logistic": (
        LogisticRegression,
        {"family": "multinomial", "maxIter": 60, "tol": 1e-4},
    ),
    "tree": (DecisionTreeClassifier, {"minInstancesPerNode": 10, "seed": 1}),
    "forest": (RandomForestClassifier, {"minInstancesPerNode": 5, "seed": 1}),
}


@dataclass(frozen=True)
class TrainingConfig:
    """A model family, its Spark ML hyperparameters, and whether to use balanced class weights."""

    family: str = "logistic"
    settings: dict[str, Any] = field(default_factory=lambda: {"regParam": 0.002})
    balanced: bool = False


@dataclass(frozen=True)
class RainModel:
    """A trained classifier, with the training row count of each observed class.

    With fewer than two classes, no ``pipeline`` is fitted: the model always predicts the only
    observed class, or ``dry`` if there is none.
    """

    class_rows: dict[str, int]
    pipeline: PipelineModel | None = None

    @classmethod
    def train(
        cls, examples: DataFrame, config: TrainingConfig | None = None
    ) -> "RainModel":
        """Train a classifier on the twelve weather features of the labelled ``examples``."""
        with training_set(examples, LABEL) as train_set:
            return cls.fit(train_set, config or TrainingConfig())

    @classmethod
    def fit(cls, train_set: TrainingSet, config: TrainingConfig) -> "RainModel":
        """Like :meth:`train`, but on a preprocessed training set that several configs can share."""
        counts = train_set.rows.selectExpr(
            *(f"count_if({LABEL} = '{name}') AS {name}" for name in RAIN_CLASSES)
        ).first()
        class_counts = {name: count for name, count in counts.asDict().items() if count}
        if len(class_counts) < 2:
            return cls(class_counts)

        mean_count = train_set.size / len(class_counts)
        weights = [
            mean_count / count if config.balanced else 1.0
            for count in class_counts.values()
        ]
        index = (array_position(lit(list(class_counts)), col(LABEL)) - 1).cast("int")
        train_df = train_set.rows.withColumns(
            {"label": index, "weight": get(lit(weights), index)}
        )
        estimator_cls, defaults = _MODEL_FAMILIES[config.family]
        estimator = estimator_cls(weightCol="weight", **defaults | config.settings)
        return cls(
            class_counts, train_set.fit(estimator, train_df.filter("label IS NOT NULL"))
        )

    @property
    def commonest_class(self) -> str:
        """The most frequent training class, used as a baseline; ties are broken alphabetically."""
        return max(
            sorted(self.class_rows), key=self.class_rows.get, default=RAIN_CLASSES[0]
        )

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add class probabilities and the ``predicted`` class; ties go to the drier class."""
        classes = list(self.class_rows) or [self.commonest_class]
        if self.pipeline is None:
            scored = daily_df.withColumn("chances", lit([1.0]))
        else:
            scored = self.pipeline.transform(daily_df)
            scored = scored.withColumn("chances", vector_to_array("probability"))
        probability_exprs = [
            (
                f"chances[{classes.index(name)}] AS p_{name}"
                if name in classes
                else f"0D AS p_{name}"
            )
            for name in RAIN_CLASSES
        ]
        argmax_cases = " ".join(f"WHEN p_{name} THEN '{name}'" for name in RAIN_CLASSES)
        return scored.selectExpr(*daily_df.columns, *probability_exprs).selectExpr(
            "*",
            f"CASE greatest({', '.join(PROBABILITY_COLUMNS)}) {argmax_cases} END AS predicted",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, including its feature imputation, as a new version in ``folder``."""
        storage = Storage(spark)
        versions = [int(name) for name in storage.names(folder) if name.isdigit()]
        path = f"{folder}/{max(versions, default=0) + 1:06d}"
        if self.pipeline is not None:
            self.pipeline.save(f"{path}/pipeline")
        storage.publish_text(f"{path}/class_rows.json", json.dumps(self.class_rows))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RainModel":
        """Load the latest fully written model version from ``folder``."""
        storage = Storage(spark)
        for version in reversed(storage.names(folder)):
            path = f"{folder}/{version}"
            if storage.exists(f"{path}/class_rows.json"):
                class_counts = json.loads(storage.read_text(f"{path}/class_rows.json"))
                has_pipeline = len(class_counts) > 1
                return cls(
                    class_counts,
                    PipelineModel.load(f"{path}/pipeline") if has_pipeline else None,
                )
        raise FileNotFoundError(f"No rain model has been saved in {folder}")
