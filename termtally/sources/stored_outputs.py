"""Readers that parse the text outputs of previous runs into typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.sources.layouts import (
    parse_doc_counts,
    parse_documents,
    parse_predictions,
    parse_term_counts,
)
from termtally.sources.quarantine import ValidationResult
from termtally.sources.tables import repartition_if_small
from termtally.sources.text_files import read_lines, read_run_lines


def _split_by_validity(
    df: DataFrame, source_cols: list[str], fields: list[str], reason: str
) -> ValidationResult:
    is_valid = F.col("valid")
    return ValidationResult(
        df.filter(is_valid).select(fields),
        df.filter(~is_valid).select(*source_cols, "line"),
        reason,
    )


def read_text_model(
    spark: SparkSession, doc_counts_folder: str, term_counts_folder: str
) -> ValidationResult:
    """Read a model's document and term counts as ``label, term, n``, summing the counts of duplicate keys."""
    doc_counts = parse_doc_counts(
        read_lines(spark, doc_counts_folder)
    ).withColumnRenamed("n_docs", "n")
    term_counts = parse_term_counts(read_lines(spark, term_counts_folder))
    parsed = doc_counts.withColumn("layout", F.lit("doc_counts")).unionByName(
        term_counts.withColumn("layout", F.lit("term_counts")), allowMissingColumns=True
    )
    result = _split_by_validity(
        parsed, ["layout", "file_name"], ["label", "term", "n"], "invalid_model_lines"
    )
    return ValidationResult(
        result.rows.groupBy("label", "term").agg(F.sum("n").alias("n")),
        result.rejected,
        result.reason,
    )


def read_documents(spark: SparkSession, folder: str) -> ValidationResult:
    """Read prepared documents as ``label, doc_name, text``, one row per line, keeping duplicates."""
    parsed = parse_documents(repartition_if_small(read_lines(spark, folder), folder))
    return _split_by_validity(
        parsed, ["file_name"], ["label", "doc_name", "text"], "invalid_document_lines"
    )


def validate_predictions(lines: DataFrame) -> ValidationResult:
    """Parse and validate batch or streaming prediction lines as ``run_name, label, doc_name, predicted, log_score``."""
    fields = ["run_name", "label", "doc_name", "predicted", "log_score"]
    return _split_by_validity(
        parse_predictions(lines),
        ["run_name", "file_name"],
        fields,
        "invalid_prediction_lines",
    )


def read_predictions(spark: SparkSession, folder: str) -> ValidationResult:
    """Read the predictions of every run in a folder, keeping duplicates."""
    return validate_predictions(read_run_lines(spark, folder))
