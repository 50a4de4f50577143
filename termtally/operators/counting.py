"""Count aggregations used to train a model.

A *count table* has the schema ``(label, term, n)``: occurrences per class and term, plus one null-term row per class
holding its document count. Storing both in one table allows training in one scan and updating in one step. Every
aggregation here uses map-side partial sums, so a skewed class or term costs only one row per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_doc_counts(docs: DataFrame) -> DataFrame:
    """Count documents per class as ``label, n_docs``. Every row counts, regardless of its content."""
    return docs.groupBy("label").agg(F.count("*").alias("n_docs"))


def class_term_counts(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate one row per term occurrence into ``label, term, n``, also grouping by the ``by`` columns."""
    return terms.groupBy(*by, "label", "term").agg(F.count("*").alias("n"))


def count_table(doc_counts: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Union document counts and term counts into one count table."""
    doc_rows = doc_counts.select(
        "label", F.lit(None).cast("string").alias("term"), F.col("n_docs").alias("n")
    )
    return doc_rows.unionByName(term_counts, allowMissingColumns=True)


def explode_terms_with_doc_marker() -> Column:
    """Explode ``tokens`` into one ``term`` per token, followed by a null marker representing the document."""
    return F.explode(F.array_append("tokens", F.lit(None).cast("string"))).alias("term")


def count_documents(
    docs: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Build a count table from labelled documents, also grouping by the ``by`` columns.

    A value of -1 in the ``weight`` column retracts a document. Counts that sum to zero are dropped.
    """
    grouped = docs.select("*", explode_terms_with_doc_marker()).groupBy(
        *by, "label", "term"
    )
    if weight is None:
        return grouped.agg(F.count("*").alias("n"))
    return grouped.agg(F.sum(weight).alias("n")).filter(F.col("n") != 0)


def count_by_part(docs: DataFrame, part: Column, n_parts: int) -> DataFrame:
    """Return ``label, term, by_part``, where ``by_part`` is an array of counts indexed by zero-based corpus part."""
    part_counts = F.expr(
        f"array({', '.join(f'count_if(part = {i})' for i in range(n_parts))})"
    )
    terms = docs.withColumn("part", part).select(
        "label", "part", explode_terms_with_doc_marker()
    )
    return terms.groupBy("label", "term").agg(part_counts.alias("by_part"))


def add_counts(*tables: DataFrame) -> DataFrame:
    """Sum count tables, dropping counts that sum to zero."""
    total = (
        reduce(DataFrame.unionByName, tables)
        .groupBy("label", "term")
        .agg(F.sum("n").alias("n"))
    )
    return total.filter(F.col("n") != 0)
