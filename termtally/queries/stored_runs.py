"""Evaluation and ensembling of stored predictions from multiple runs."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import evaluation, runs
from termtally.queries.dataset import Dataset
from termtally.sources import layouts
from termtally.sources.scratch import materialize, new_scratch_path
from termtally.sources.text_files import write_lines

PER_RUN = ["run_name"]
PERCENTILES = (5, 25, 50, 75, 95)


def observed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that appear in each run as a true or predicted label."""
    return evaluation.observed_classes(
        Dataset(spark, data_dir).stored_predictions(), PER_RUN
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives per run and class."""
    return evaluation.confusion_counts(
        Dataset(spark, data_dir).stored_predictions(), PER_RUN
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class. Undefined metrics are NaN."""
    return evaluation.class_metrics(confusion_counts(spark, data_dir))


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged metrics per run, weighting all classes equally."""
    return evaluation.macro_metrics(class_metrics(spark, data_dir), PER_RUN)


def micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged metrics per run, weighting all predictions equally."""
    return evaluation.micro_metrics(confusion_counts(spark, data_dir), PER_RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return evaluation.confusion_matrix(
        Dataset(spark, data_dir).stored_predictions(), PER_RUN
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs with McNemar's test on the documents that both classified."""
    return runs.compare_runs(Dataset(spark, data_dir).stored_predictions())


def vote_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the runs by majority vote and write the result as a new run."""
    votes_df = materialize(
        runs.majority_vote(Dataset(spark, data_dir).stored_predictions())
    )
    write_lines(
        votes_df, layouts.UNSCORED_PREDICTIONS, new_scratch_path(spark, "votes")
    )
    return votes_df


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction score percentiles per run and predicted class, for setting alert thresholds."""
    return runs.score_quantiles(
        Dataset(spark, data_dir).stored_predictions(), PERCENTILES
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro recall per run with 95% bootstrap confidence intervals."""
    return runs.bootstrap_intervals(Dataset(spark, data_dir).stored_predictions())
