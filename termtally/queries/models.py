"""Queries for the counts, probabilities and storage formats of the model fitted on the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counting, model
from termtally.operators.documents import filter_labelled, whitespace_terms
from termtally.plans.table_jobs import train_job
from termtally.plans.text_jobs import audit_text_model, export_model
from termtally.queries.dataset import Dataset
from termtally.sources.models import with_kind
from termtally.sources.scratch import new_scratch_path
from termtally.sources.text_files import read_numbered_lines


def class_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training documents per class."""
    return counting.class_doc_counts(
        filter_labelled(Dataset(spark, data_dir).table("train_docs"))
    )


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per class."""
    return counting.class_term_counts(
        whitespace_terms(filter_labelled(Dataset(spark, data_dir).texts("train_docs")))
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed prior of each class as its fraction of the training documents."""
    return model.class_priors(class_doc_counts(spark, data_dir))


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class token count, vocabulary size, smoothing denominator and unseen-term likelihood."""
    return model.class_totals(class_term_counts(spark, data_dir))


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed likelihood of each (class, term) pair seen in training."""
    return model.term_likelihoods(Dataset(spark, data_dir).model().term_counts)


def unseen_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's fallback likelihood for unseen terms."""
    return model.unseen_likelihoods(class_term_counts(spark, data_dir))


def train_table_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save a model, and return its saved document and term counts."""
    return with_kind(
        train_job(
            Dataset(spark, data_dir).texts("train_docs"),
            new_scratch_path(spark, "model"),
        ).counts
    )


def export_sorted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a model as text sorted by key, and return the written lines with their line numbers."""
    output_path = new_scratch_path(spark, "export")
    export_model(Dataset(spark, data_dir).model(), output_path)
    doc_lines, term_lines = (
        read_numbered_lines(spark, f"{output_path}/{layout}").select(
            F.lit(layout).alias("layout"), "*"
        )
        for layout in ("doc_counts", "term_counts")
    )
    return doc_lines.union(term_lines)


def audit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a text-format model per class for malformed lines, duplicate keys, multiword terms and missing counts."""
    data = Dataset(spark, data_dir)
    return audit_text_model(
        spark, data.path("doc_count_lines"), data.path("term_count_lines")
    )
