"""Queries that classify the held-out documents with alternative classifiers."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import variants
from termtally.operators.fixed_size import fixed_size_scorer, compress_model
from termtally.operators.logistic import LogisticModel
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import write_parquet

BERNOULLI_ALPHA = 0.1
MIN_PHRASE_COUNT = 5
ENTRIES_PER_CLASS = 262_144


def textbook_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with global-vocabulary smoothing, ignoring unknown terms so that they do not favour small classes."""
    dataset = Dataset(spark, data_dir)
    return variants.global_vocabulary_scorer(dataset.texts("train_docs")).predict(
        dataset.docs("test_docs", "label")
    )


def complement_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with complement naive Bayes, which is more robust to class imbalance."""
    dataset = Dataset(spark, data_dir)
    predictions = variants.complement_scorer(dataset.texts("train_docs")).predict(
        dataset.docs("test_docs", "label")
    )
    return predictions.withColumnRenamed("log_score", "score")


def bernoulli_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with Bernoulli naive Bayes, which uses term presence and absence rather than frequency."""
    dataset = Dataset(spark, data_dir)
    return variants.bernoulli_scorer(
        dataset.texts("train_docs"), BERNOULLI_ALPHA
    ).predict(dataset.docs("test_docs", "label"))


def tfidf_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with TF-IDF weighting, which down-weights repeated and common terms."""
    dataset = Dataset(spark, data_dir)
    return variants.tfidf_scorer(dataset.texts("train_docs")).predict(
        dataset.docs("test_docs", "label")
    )


def bigram_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with frequent bigrams as additional terms."""
    dataset = Dataset(spark, data_dir)
    return variants.phrase_scorer(
        dataset.texts("train_docs"), MIN_PHRASE_COUNT
    ).predict(dataset.docs("test_docs", "label"))


def fixed_size_model_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model capped at 262,144 entries per class regardless of vocabulary size, and classify using only it."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "fixed-size-model")
    saved_model = write_parquet(
        compress_model(dataset.model(), ENTRIES_PER_CLASS),
        model_path,
        "fixed_size_model",
    )
    return (
        fixed_size_scorer(saved_model)
        .predict(dataset.docs("test_docs", "label"))
        .drop("log_score")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a logistic regression model, then classify with it as a baseline for naive Bayes."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "logistic-model")
    LogisticModel.fit(dataset.labelled_docs("train_docs")).save(model_path)
    return LogisticModel.load(spark, model_path).predict(
        dataset.docs("test_docs", "label")
    )
