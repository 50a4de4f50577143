"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.classes import summarize_class_counts
from termtally.plans.maintenance import refresh_history
from termtally.plans.table_jobs import train_job
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import new_scratch_path
from termtally.streaming.feed import (
    ClassVolume,
    DailyModelClassifier,
    FeedClassifier,
    ReviewAccuracy,
)
from termtally.streaming.lines import LineClassifier
from termtally.streaming.metrics import RunningMetrics
from termtally.streaming.training import ChangeApplier, FileTrainer


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents with a saved model, writing one prediction per document."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "feed")
    model = train_job(dataset.texts("train_docs"), f"{output_dir}/model")
    return FeedClassifier(model, output_dir).catch_up(dataset.stream("incoming_docs"))


def stream_classify_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed document with the model as of the start of the day it was received."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "feed")
    train_df = dataset.table("train_docs")
    changes_df = dataset.table("train_changes")
    history = refresh_history(
        dataset.model().counts, train_df, changes_df, f"{output_dir}/history"
    )
    return DailyModelClassifier(history, output_dir).catch_up(
        dataset.stream("incoming_docs")
    )


def stream_class_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed documents per predicted class and event-time hour, including late arrivals."""
    dataset = Dataset(spark, data_dir)
    return ClassVolume(dataset.model(), new_scratch_path(spark, "volume")).catch_up(
        dataset.stream("incoming_docs")
    )


def stream_review_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily accuracy on the feed as label reviews arrive."""
    dataset = Dataset(spark, data_dir)
    events_df = ReviewAccuracy.events(
        dataset.stream("incoming_docs"), dataset.stream("label_reviews")
    )
    return ReviewAccuracy(
        dataset.model(), new_scratch_path(spark, "accuracy")
    ).catch_up(events_df)


def stream_assemble_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble files from a stream of lines and maintain a prediction for each file."""
    dataset = Dataset(spark, data_dir)
    return LineClassifier(dataset.model(), new_scratch_path(spark, "files")).catch_up(
        dataset.stream("shipped_lines")
    )


def stream_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved model as training files arrive, and return its counts."""
    trainer = FileTrainer(spark, new_scratch_path(spark, "model"), root="train")
    return trainer.catch_up(Dataset(spark, data_dir).stream("corpus_files"))


def stream_training_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change stream to the training set and its model, and return the size of each class."""
    dataset = Dataset(spark, data_dir)
    applier = ChangeApplier(spark, new_scratch_path(spark, "training-set"))
    applier.training_set.initialize(dataset.texts("train_docs"))
    sizes_df = summarize_class_counts(applier.catch_up(dataset.stream("train_changes")))
    return sizes_df.select(
        "label",
        *(F.col(name).cast("bigint") for name in ("n_docs", "n_tokens", "vocab_size")),
    )


def stream_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update precision, recall and F1 per run and class as predictions arrive."""
    job = RunningMetrics(spark, new_scratch_path(spark, "metrics"))
    return job.catch_up(Dataset(spark, data_dir).stream("prediction_lines"))
