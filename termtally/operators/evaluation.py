"""Compute precision, recall and F1 from ``label`` and ``predicted`` columns, grouped by the ``by`` columns.

0/0 is NaN and NaN propagates: F1 is NaN for a class with no true positives, as is any macro average that includes it.
Rows with a null label or prediction are ignored. Partial aggregation emits only a few rows per class and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import null_to_nan, safe_divide
from termtally.sources.tables import create_literal_df

METRICS = ("precision", "recall", "f1")


def _has_label_and_prediction() -> Column:
    return F.col("label").isNotNull() & F.col("predicted").isNotNull()


def _count_outcomes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp, fp, fn`` per class. Ignored rows map to a null class so that their group stays in the output."""
    outcomes = F.expr("""inline(array(
            struct(label, int(label = predicted) AS tp, 0 AS fp, int(label != predicted) AS fn),
            struct(predicted AS label, 0 AS tp, int(label != predicted) AS fp, 0 AS fn)
        ))""")
    masked = predictions.select(
        *by,
        *(
            F.when(_has_label_and_prediction(), F.col(name)).alias(name)
            for name in ("label", "predicted")
        ),
    )
    return sum_confusion_counts(masked.select(*by, outcomes), by)


def _metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    precision = safe_divide(tp, tp + fp)
    recall = safe_divide(tp, tp + fn)
    return {
        "precision": precision,
        "recall": recall,
        "f1": safe_divide(2 * precision * recall, precision + recall),
    }


def _macro_metric_columns() -> dict[str, Column]:
    return {
        name: null_to_nan(F.avg(F.when(F.col("label").isNotNull(), F.col(name))))
        for name in METRICS
    }


def _micro_metric_columns() -> dict[str, Column]:
    return _metrics(F.sum("tp"), F.sum("fp"), F.sum("fn"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def observed_classes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``label`` that occurs as a true or predicted class."""
    return (
        predictions.filter(_has_label_and_prediction())
        .select(*by, F.explode(F.array("label", "predicted")).alias("label"))
        .distinct()
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``label, tp, fp, fn`` per class.

    A misclassification is a false negative for the true class and a false positive for the predicted class.
    """
    return _count_outcomes(predictions.filter(_has_label_and_prediction()), by)


def sum_confusion_counts(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the confusion counts per class."""
    return confusion.groupBy(*by, "label").agg(
        *(F.sum(name).alias(name) for name in ("tp", "fp", "fn"))
    )


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``precision, recall, f1`` to confusion counts."""
    return confusion.withColumns(_metrics(F.col("tp"), F.col("fp"), F.col("fn")))


def macro_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean of each per-class metric. Macro F1 is not the F1 of macro precision and recall."""
    return metrics.groupBy(*by).agg(*_alias_columns(_macro_metric_columns()))


def micro_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute micro-averaged metrics from the confusion counts summed over all classes."""
    return confusion.groupBy(*by).agg(*_alias_columns(_micro_metric_columns()))


def metrics_by_scope(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``scope, label, tp, fp, fn`` and metrics per class, plus ``macro`` and ``micro`` with summed counts."""
    confusion = _count_outcomes(predictions, by)
    if not by:
        # Add a null-label placeholder row so that the averages are reported even if there are no predictions.
        confusion = confusion.unionByName(
            create_literal_df(predictions.sparkSession), allowMissingColumns=True
        )
    scope = F.col("scope")
    macro = _macro_metric_columns()
    micro = _micro_metric_columns()
    scoped = class_metrics(confusion).withColumn(
        "scope", F.explode(F.lit(["class", "macro", "micro"]))
    )
    return (
        scoped.filter((scope != "class") | F.col("label").isNotNull())
        .groupBy(*by, "scope", F.when(scope == "class", F.col("label")).alias("label"))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("tp", "fp", "fn")
            ),
            *(
                F.when(scope == "micro", micro[name]).otherwise(macro[name]).alias(name)
                for name in METRICS
            ),
        )
    )


def unpivot_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of :func:`metrics_by_scope` into ``scope, label, metric, value``."""
    return metrics.unpivot([*by, "scope", "label"], list(METRICS), "metric", "value")


def evaluation_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``scope, label, metric, value``: three rows per class, plus three ``macro`` and three ``micro`` rows."""
    return unpivot_metrics(metrics_by_scope(predictions, by), by)


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``label, predicted, n`` for each non-empty cell, with its share of the row and column totals."""
    cells = (
        predictions.filter(_has_label_and_prediction())
        .groupBy(*by, "label", "predicted")
        .agg(F.count("*").alias("n"))
    )
    return cells.withColumns(
        {
            f"share_of_{axis}": F.col("n")
            / F.sum("n").over(Window.partitionBy(*by, axis))
            for axis in ("label", "predicted")
        }
    )


def accuracy(
    predictions: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_test, n_correct, accuracy`` over labelled rows. ``groups`` lists groups to report even if empty."""
    df = predictions.select(*by, "label", "predicted")
    if groups is not None:
        df = df.unionByName(groups, allowMissingColumns=True)
    counts = df.groupBy(*by).agg(
        F.count("label").alias("n_test"),
        F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", safe_divide("n_correct", "n_test"))


def accuracy_by_slice(
    predictions: DataFrame, dimensions: dict[str, Column]
) -> DataFrame:
    """Compute accuracy per ``dimension, slice`` for all ``dimensions`` in a single aggregation."""
    slices = (
        F.struct(F.lit(name).alias("dimension"), column.alias("slice"))
        for name, column in dimensions.items()
    )
    return accuracy(
        predictions.select("label", "predicted", F.inline(F.array(*slices))),
        ["dimension", "slice"],
    )


def length_bucket(n_terms: Column) -> Column:
    """Bucket document length by order of magnitude, for use as a slice."""
    return (
        F.when(n_terms == 0, "0")
        .when(n_terms < 10, "1-9")
        .when(n_terms < 100, "10-99")
        .when(n_terms < 1000, "100-999")
        .otherwise("1000+")
    )
