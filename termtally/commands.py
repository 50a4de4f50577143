"""Subcommands of ``python -m termtally``.

Positional parameters after ``spark`` become CLI arguments, and keyword-only parameters become CLI options.
"""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from termtally.errors import InvalidInputError
from termtally.operators.audits import audit_corpus
from termtally.operators.evaluation import unpivot_metrics
from termtally.operators.regrouping import parse_mapping
from termtally.plans import maintenance, table_jobs, text_jobs
from termtally.plans.staged_run import StagedRun
from termtally.plans.table_jobs import load_model
from termtally.plans.training_set import TrainingSet
from termtally.queries.catalog import all_queries
from termtally.queries.dataset import Dataset
from termtally.sources import schemas
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import Location
from termtally.sources.scratch import new_scratch_path
from termtally.sources.stored_outputs import read_predictions
from termtally.sources.tables import (
    is_parquet,
    read_parquet,
    read_texts,
    stream_parquet,
    write_parquet,
)
from termtally.sources.text_files import stream_run_lines
from termtally.streaming.base import StreamJob
from termtally.streaming.feed import (
    ClassVolume,
    DailyModelClassifier,
    FeedClassifier,
    ReviewAccuracy,
)
from termtally.streaming.lines import LineClassifier
from termtally.streaming.metrics import RunningMetrics
from termtally.streaming.training import ChangeApplier, FileTrainer


class Following(NamedTuple):
    """A job and its input stream, returned by a streaming command. Parameters of :meth:`run` become CLI options."""

    job: StreamJob
    stream: DataFrame

    def run(self, *, interval: str | None = None, snapshot: str | None = None) -> None:
        if interval is None:
            self.job.catch_up(self.stream)
        else:
            self.job.follow(self.stream, interval)
        if snapshot is not None:
            write_parquet(
                self.job.result(), snapshot, f"snapshot_of_{type(self.job).__name__}"
            )


def run(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    *,
    files_table: str | None = None,
    strict: bool = False,
    sort: bool = False,
    resume: bool = False,
    stop_after: str | None = None,
    only: str | None = None,
) -> None:
    """Train on one directory tree, classify another, save each stage's output and print the evaluation report."""
    staged_run = StagedRun(spark, train, test, output, files_table, strict, sort)
    if only is None:
        staged_run.run(resume, stop_after)
    else:
        staged_run.run_stage(only)
    if "predictions" in staged_run.finished():
        text_jobs.print_report(staged_run.report(), sys.stdout)


def count_documents(
    spark: SparkSession, train: str, output: str, *, files_table: str | None = None
) -> None:
    """Count files per class in a directory tree."""
    text_jobs.count_documents_job(Corpus.open(spark, train, files_table), output)


def count_terms(
    spark: SparkSession, train: str, output: str, *, files_table: str | None = None
) -> None:
    """Count terms per class in a directory tree of files with one term per line."""
    text_jobs.count_terms_job(Corpus.open(spark, train, files_table), output)


def prepare(
    spark: SparkSession, test: str, output: str, *, files_table: str | None = None
) -> None:
    """Convert each file in a directory tree to a single line with its class, name and terms."""
    text_jobs.prepare_job(Corpus.open(spark, test, files_table), output)


def predict(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    documents: str,
    output: str,
    *,
    strict: bool = False,
) -> None:
    """Classify prepared documents using the outputs of count-documents and count-terms."""
    text_jobs.predict_job(spark, doc_counts, term_counts, documents, output, strict)


def evaluate(
    spark: SparkSession,
    predictions: str,
    *,
    label_column: str = "label",
    predicted_column: str = "predicted",
    report: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Print precision, recall and F1 for predictions in a table, a text directory or per-run subdirectories."""
    is_table = is_parquet(spark, predictions)
    if report or (
        is_table
        and not {"run_name", "line"} <= set(read_parquet(spark, predictions).columns)
    ):
        report = report or new_scratch_path(spark, "report")
        report_df = table_jobs.evaluate_table_job(
            spark, predictions, report, label_column, predicted_column
        )
        text_jobs.print_report(unpivot_metrics(report_df), sys.stdout)
    elif read_predictions(spark, predictions).rows.isEmpty():
        raise InvalidInputError(f"{predictions} holds no line that is a prediction")
    else:
        text_jobs.evaluate_job(
            spark, predictions, quarantine, strict, print_to=sys.stdout
        )


def validate(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    *,
    files_table: str | None = None,
) -> None:
    """Validate the training and test files and write the data quality findings to a table."""
    corpora = (Corpus.open(spark, folder, files_table) for folder in (train, test))
    write_parquet(audit_corpus(*corpora), output, "corpus_findings")


def ingest(spark: SparkSession, folder: str, output: str) -> None:
    """Compact a directory tree of small files into one table that later commands can read instead."""
    table_jobs.ingest_job(spark, folder, output)


def train(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    label_column: str = "label",
    text_column: str = "text",
    strict: bool = False,
) -> None:
    """Train on a table of labelled texts and save the model."""
    table_jobs.train_job(
        read_texts(spark, table), model, label_column, text_column, strict
    )


def classify(
    spark: SparkSession,
    model: str,
    table: str,
    output: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "label",
) -> None:
    """Classify a table of texts with a saved model."""
    table_jobs.classify_job(
        model, read_texts(spark, table), output, id_column, text_column, label_column
    )


def classify_files(
    spark: SparkSession,
    model: str,
    folder: str,
    output: str,
    *,
    files_table: str | None = None,
) -> None:
    """Classify the files in a directory tree with a saved model. Class subdirectories are optional."""
    table_jobs.classify_files_job(
        model, Corpus.open(spark, folder, files_table, with_root=False), output
    )


def promote(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    train: str,
    test: str,
    model: str,
    *,
    strict: bool = False,
) -> None:
    """Retrain and save the new model if it beats the text-format baseline on a holdout set, else save the baseline."""
    tables = read_texts(spark, train), read_texts(spark, test)
    for row in sorted(
        maintenance.promote_if_better(
            doc_counts, term_counts, *tables, model, strict
        ).collect()
    ):
        print(*row, sep="\t")


def import_model(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    model: str,
    batch: str,
    *,
    strict: bool = False,
) -> None:
    """Merge a text-format model into a saved model, creating the saved model if it does not exist."""
    maintenance.import_text_model(spark, doc_counts, term_counts, model, batch, strict)


def export_model(
    spark: SparkSession, model: str, output: str, *, single_file: bool = False
) -> None:
    """Export a saved model as sorted text."""
    text_jobs.export_model(load_model(spark, model), output, single_file)


def audit_model(
    spark: SparkSession, doc_counts: str, term_counts: str, output: str
) -> None:
    """Validate a text-format model and write the findings to a table."""
    write_parquet(
        text_jobs.audit_text_model(spark, doc_counts, term_counts),
        output,
        "model_findings",
    )


def merge(
    spark: SparkSession, table: str, model: str, batch: str, *, strict: bool = False
) -> None:
    """Merge a table of labelled texts into a saved model. Idempotent per batch name."""
    maintenance.merge_corpus(read_texts(spark, table), model, batch, strict)


def regroup(
    spark: SparkSession,
    model: str,
    mapping: str,
    new_model: str,
    *,
    strict: bool = False,
) -> None:
    """Rename, merge and retire the classes of a saved model, by a file of tab-separated old and new names."""
    maintenance.regroup_model(
        spark,
        model,
        parse_mapping(Location(spark, mapping).read_text()),
        new_model,
        strict,
    )


def init_training_set(spark: SparkSession, table: str, training_set: str) -> None:
    """Store a table of labelled texts together with its model so that both can be updated."""
    TrainingSet(spark, training_set).initialize(read_texts(spark, table))


def apply_changes(
    spark: SparkSession, changes: str, training_set: str, batch: str
) -> None:
    """Apply a table of change records to a stored training set and its model."""
    TrainingSet(spark, training_set).apply(read_parquet(spark, changes), batch)


def refresh_history(
    spark: SparkSession, model: str, table: str, changes: str, history: str
) -> None:
    """Write the daily model history from a saved model, its training table and subsequent dated changes."""
    counts = load_model(spark, model).counts
    maintenance.refresh_history(
        counts, read_parquet(spark, table), read_parquet(spark, changes), history
    )


def _read_document_stream(
    spark: SparkSession, folder: str, id_column: str, text_column: str, *times: str
) -> DataFrame:
    """Stream the id, text and given timestamp columns, renaming the first two to ``doc_id`` and ``text``."""
    feed_schema = StructType.fromDDL(schemas.FEED)
    source_names = {"doc_id": id_column, "text": text_column} | {
        name: name for name in times
    }
    schema = StructType(
        [
            StructField(source, feed_schema[name].dataType)
            for name, source in source_names.items()
        ]
    )
    return stream_parquet(spark, folder, schema).toDF(*source_names)


def stream_classify(
    spark: SparkSession,
    model: str,
    feed: str,
    output: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Following:
    """Stream documents from a directory and classify each one once."""
    return Following(
        FeedClassifier(load_model(spark, model), output),
        _read_document_stream(spark, feed, id_column, text_column),
    )


def stream_daily(
    spark: SparkSession,
    history: str,
    feed: str,
    output: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Following:
    """Classify incoming documents with the model version for the day they were received."""
    job = DailyModelClassifier(maintenance.history_table(spark, history), output)
    return Following(
        job, _read_document_stream(spark, feed, id_column, text_column, "received_at")
    )


def stream_volume(
    spark: SparkSession,
    model: str,
    feed: str,
    output: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Following:
    """Count incoming documents per predicted class and hour."""
    job = ClassVolume(load_model(spark, model), output)
    return Following(
        job,
        _read_document_stream(
            spark, feed, id_column, text_column, "written_at", "received_at"
        ),
    )


def stream_accuracy(
    spark: SparkSession,
    model: str,
    feed: str,
    reviews: str,
    output: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Following:
    """Track daily accuracy from incoming documents and their reviews."""
    streams = _read_document_stream(
        spark, feed, id_column, text_column, "received_at"
    ), stream_parquet(spark, reviews, schemas.REVIEWS)
    return Following(
        ReviewAccuracy(load_model(spark, model), output),
        ReviewAccuracy.events(*streams),
    )


def stream_lines(spark: SparkSession, model: str, lines: str, output: str) -> Following:
    """Classify files that are streamed line by line."""
    job = LineClassifier(load_model(spark, model), output)
    return Following(job, stream_parquet(spark, lines, schemas.SHIPPED_LINES))


def stream_train(
    spark: SparkSession, files: str, model: str, *, root: str = "train"
) -> Following:
    """Incrementally update a saved model from a stream of training file records."""
    return Following(
        FileTrainer(spark, model, root), stream_parquet(spark, files, schemas.FILES)
    )


def stream_changes(spark: SparkSession, changes: str, training_set: str) -> Following:
    """Apply a stream of change records to a stored training set and its model."""
    return Following(
        ChangeApplier(spark, training_set),
        stream_parquet(spark, changes, schemas.CHANGES),
    )


def stream_metrics(spark: SparkSession, predictions: str, output: str) -> Following:
    """Update per-class metrics as runs add prediction files to a directory."""
    return Following(
        RunningMetrics(spark, output), stream_run_lines(spark, predictions)
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query on a directory of the standard tables and write the result to a table."""
    queries = all_queries()
    if name not in queries:
        raise InvalidInputError(
            f"no query is named {name!r}; choose from {', '.join(sorted(queries))}"
        )
    Dataset(spark, data_dir).check()
    write_parquet(queries[name](spark, data_dir), output, name)
