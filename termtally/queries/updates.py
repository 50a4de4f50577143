"""Incremental model updates that avoid retraining from scratch."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators.changes import apply_changes_to_model
from termtally.plans import maintenance
from termtally.plans.training_set import TrainingSet
from termtally.queries.dataset import Dataset
from termtally.sources.models import ModelStore, with_kind
from termtally.sources.scratch import new_scratch_path

# Maps old class labels to new ones; None drops the class.
CLASS_MAPPING = {
    "Dravel": "dravel",
    "i4207": "velsk",
    "brizum": "velsk",
    "osk tarn": "osk-tarn",
    "old-bulk": None,
}


def merge_into_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the training table into a saved text-format model and return the merged counts."""
    dataset = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    maintenance.import_text_model(
        spark,
        dataset.path("doc_count_lines"),
        dataset.path("term_count_lines"),
        model_dir,
        "stored",
    )
    maintenance.merge_corpus(dataset.texts("train_docs"), model_dir, "train_docs")
    return ModelStore(spark, model_dir).read()


def regroup_stored_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, merge and retire classes in a model that survives only as text, and return the counts as saved."""
    dataset = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    text_model_paths = dataset.path("doc_count_lines"), dataset.path("term_count_lines")
    return with_kind(
        maintenance.regroup_text_model(
            spark, *text_model_paths, CLASS_MAPPING, model_dir
        ).counts
    )


def apply_training_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training set and its model, apply the change log to both, and return the updated counts."""
    dataset = Dataset(spark, data_dir)
    training_set = TrainingSet(spark, new_scratch_path(spark, "training-set"))
    training_set.initialize(dataset.texts("train_docs"))
    training_set.apply(dataset.table("train_changes"), "train_changes")
    return training_set.model.read()


def reclassify_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored predictions after training set changes and return documents whose predicted class changed."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    model = dataset.model()
    docs = dataset.docs("test_docs")
    maintenance.refresh_predictions(model, docs, output_dir, "train_docs")
    updated_model = apply_changes_to_model(
        model, dataset.table("train_docs"), dataset.table("train_changes")
    )
    return maintenance.refresh_predictions(
        updated_model, docs, output_dir, "train_changes"
    )


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add reviewed feed documents to the model, save it and compare per-class test metrics with the baseline."""
    dataset = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    baseline = dataset.model()
    retrained = maintenance.retrain_with_reviews(
        baseline,
        dataset.table("incoming_docs"),
        dataset.table("label_reviews"),
        model_dir,
    )
    return maintenance.compare_models(baseline, retrained, dataset.texts("test_docs"))


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model, promote it only if it outperforms the stored one on the test set, and return the metrics."""
    dataset = Dataset(spark, data_dir)
    text_model_paths = dataset.path("doc_count_lines"), dataset.path("term_count_lines")
    train_test_dfs = dataset.texts("train_docs"), dataset.texts("test_docs")
    return maintenance.promote_if_better(
        *text_model_paths, *train_test_dfs, new_scratch_path(spark, "model")
    )
