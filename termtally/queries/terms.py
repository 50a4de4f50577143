"""Vocabulary analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from termtally.functions.times import utc_date
from termtally.operators import sketches, vocabulary
from termtally.operators.counting import class_term_counts
from termtally.operators.documents import filter_labelled, tokenize, whitespace_terms
from termtally.operators.variants import presence_model
from termtally.queries.dataset import Dataset
from termtally.sources.layouts import parse_term_counts

TELLING_TERMS = 20
SELECTED_TERMS = 100
DOMINANT_SHARE = 0.005
SHARE_ERROR = 0.001


def _training_terms(dataset: Dataset) -> DataFrame:
    return whitespace_terms(filter_labelled(dataset.texts("train_docs")))


def telling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms for each class (one-vs-rest)."""
    return vocabulary.telling_terms(Dataset(spark, data_dir).model(), TELLING_TERMS)


def select_terms_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 terms per class using chi-square feature selection on term presence."""
    return vocabulary.chi_square_terms(
        presence_model(Dataset(spark, data_dir).texts("train_docs")), SELECTED_TERMS
    )


def class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the term distributions of each pair of classes to identify those likely to be confused."""
    return vocabulary.class_similarity(Dataset(spark, data_dir).model())


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-class drift between the saved text-format model and a newly trained model."""
    dataset = Dataset(spark, data_dir)
    stored_counts_df = parse_term_counts(dataset.table("term_count_lines")).filter(
        "valid"
    )
    return vocabulary.model_drift(
        stored_counts_df, class_term_counts(_training_terms(dataset))
    )


def unknown_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's out-of-vocabulary rate by date received. Unknown terms bias scores towards small classes."""
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.table("incoming_docs").dropDuplicates(["doc_id"])
    docs = tokenize(feed_df, utc_date("received_at").alias("received_on"))
    return vocabulary.unknown_term_rates(
        docs, _training_terms(dataset), by="received_on"
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per class and overall, to size a model before training it."""
    return sketches.vocabulary_sizes(
        Dataset(spark, data_dir).labelled_docs("train_docs")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.5% of a class's tokens, using a fixed-size sketch."""
    return sketches.frequent_terms(
        Dataset(spark, data_dir).labelled_docs("train_docs"),
        DOMINANT_SHARE,
        SHARE_ERROR,
    )
