"""Queries over corpus files, lines and terms."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import documents
from termtally.operators.audits import audit_corpus
from termtally.queries.dataset import Dataset
from termtally.sources import corpus
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import write_parquet


def path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the class label and document name from each path, including hidden files."""
    return corpus.with_path_labels(
        Dataset(spark, data_dir).table("corpus_files").select("path")
    )


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term occurrences used for training: one per trimmed, non-blank line in the ``train`` directory."""
    return documents.line_terms(Dataset(spark, data_dir).corpus("train").passages())


def whitespace_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term occurrences used for scoring: the test documents split on whitespace."""
    return documents.whitespace_terms(
        Dataset(spark, data_dir).texts("test_docs").select("doc_id", "label", "text")
    )


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the individual lines in ``shipped_lines`` into one sorted bag of terms per file."""
    return documents.assemble_documents(Dataset(spark, data_dir).table("shipped_lines"))


def validate_corpus_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the files in the ``train`` and ``test`` directories, then save and return the findings."""
    data = Dataset(spark, data_dir)
    findings = audit_corpus(data.corpus("train"), data.corpus("test"))
    return write_parquet(
        findings, new_scratch_path(spark, "findings"), "corpus_findings"
    )
