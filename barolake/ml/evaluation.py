"""Classification metrics computed from the ``actual`` and ``predicted`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr


def confusion_counts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the confusion matrix as a ``rows`` count per actual and predicted class."""
    return predictions.groupBy(*group_cols, "actual", "predicted").agg(
        count("*").alias("rows")
    )


def class_scores(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-class precision and recall from the output of :func:`confusion_counts`."""
    return (
        confusion.withColumn(
            "class", expr("explode(array_distinct(array(actual, predicted)))")
        )
        .groupBy(*group_cols, "class")
        .agg(
            expr("sum(if(actual = class, rows, 0)) AS actual_rows"),
            expr("sum(if(predicted = class, rows, 0)) AS predicted_rows"),
            expr("sum(if(actual = predicted, rows, 0)) AS right_rows"),
        )
        .selectExpr(
            "*",
            "try_divide(right_rows, predicted_rows) AS precision",
            "try_divide(right_rows, actual_rows) AS recall",
        )
    )


def overall_scores(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Compute accuracy, plus macro-averaged recall and F1, which weight all classes equally."""
    return (
        class_scores(confusion, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("actual_rows").alias("rows"),
            expr("try_divide(sum(right_rows), sum(actual_rows)) AS accuracy"),
            avg("recall").alias("mean_recall"),
            expr(
                "avg(try_divide(2 * right_rows, actual_rows + predicted_rows)) AS mean_f1"
            ),
        )
    )
