"""Semi-supervised and unsupervised learning on the unlabelled feed."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import discovery
from termtally.operators.caching import cached_documents
from termtally.operators.calibration import estimate_priors
from termtally.operators.scoring import scorer_for
from termtally.operators.semi_supervised import expectation_maximization, self_train
from termtally.queries.dataset import Dataset
from termtally.sources.models import ModelStore, with_kind
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import write_parquet

ADOPTION_MARGIN = 10.0
SOFT_ALPHA = 0.1


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train on confident feed pseudo-labels for three iterations, save the model and classify the test set."""
    dataset = Dataset(spark, data_dir)
    with cached_documents(dataset.table("incoming_docs")) as feed_docs:
        model = self_train(
            dataset.model(), feed_docs, n_iterations=3, min_margin=ADOPTION_MARGIN
        )
    ModelStore(spark, new_scratch_path(spark, "model")).save(model.counts)
    return scorer_for(model).predict(dataset.docs("test_docs", "label"))


def semi_supervised_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three expectation-maximization iterations, save the weighted counts and classify the feed."""
    dataset = Dataset(spark, data_dir)
    with cached_documents(dataset.table("incoming_docs")) as feed_docs:
        model = expectation_maximization(
            dataset.texts("train_docs"), feed_docs, n_iterations=3, alpha=SOFT_ALPHA
        )
    write_parquet(
        with_kind(model.counts()),
        new_scratch_path(spark, "weighted-model"),
        "weighted_model",
    )
    return model.scorer(SOFT_ALPHA).predict(dataset.docs("incoming_docs"))


def estimate_feed_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training prior and its estimated prior in the feed."""
    dataset = Dataset(spark, data_dir)
    return estimate_priors(
        dataset.docs("incoming_docs"), scorer_for(dataset.model()), n_iterations=10
    )


def discover_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed into up to 24 classes and return each document's class with its ten representative terms."""
    with cached_documents(Dataset(spark, data_dir).table("incoming_docs")) as feed_docs:
        return discovery.discover_classes(
            feed_docs, n_classes=24, n_iterations=5, n_terms=10
        )
