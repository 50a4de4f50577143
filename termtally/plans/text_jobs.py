"""The five pipeline stages from train and test directories to a report, as separate jobs linked by tab-separated files.

Each job overwrites its previous output and returns its result as a typed DataFrame.
"""

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.audits import audit_model_lines
from termtally.operators.counting import class_doc_counts
from termtally.operators.documents import count_line_terms, prepare_documents, tokenize
from termtally.operators.evaluation import METRICS, evaluation_report
from termtally.operators.model import CountModel
from termtally.operators.scoring import scorer_for
from termtally.operators.top_k import top_k
from termtally.sources import layouts
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import require_no_path_overlap
from termtally.sources.scratch import materialize, new_scratch_path
from termtally.sources.stored_outputs import (
    read_documents,
    read_predictions,
    read_text_model,
)
from termtally.sources.text_files import read_lines, write_lines


def _store(df: DataFrame, layout: layouts.Layout, output_path: str) -> DataFrame:
    df = materialize(df)
    write_lines(df, layout, output_path)
    return df


def count_documents_job(train_corpus: Corpus, output_path: str) -> DataFrame:
    """Count files per class, including empty files. Return ``label, n_docs``."""
    return _store(
        class_doc_counts(train_corpus.names()), layouts.DOC_COUNTS, output_path
    )


def count_terms_job(train_corpus: Corpus, output_path: str) -> DataFrame:
    """Count terms per class in files with one term per line. Return ``label, term, n``."""
    return _store(count_line_terms(train_corpus), layouts.TERM_COUNTS, output_path)


def prepare_job(
    test_corpus: Corpus, output_path: str, keep_rows: bool = False
) -> DataFrame:
    """Convert each file with at least one line into a ``path, label, doc_name, n_terms, terms`` row.

    The result is as large as the corpus, so it is materialized only with ``keep_rows``, for callers that read it.
    """
    documents = prepare_documents(test_corpus.texts())
    if keep_rows:
        documents = materialize(documents)
    write_lines(documents, layouts.DOCUMENTS, output_path)
    return documents


def predict_job(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    documents_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Classify prepared documents with a text-format model. Return ``label, doc_name, predicted, log_score``.

    Lines with the same ``(label, doc_name)`` key are scored separately, and the highest-scoring prediction is kept.
    """
    require_no_path_overlap(
        spark, output_path, [doc_counts, term_counts, documents_path]
    )
    counts = read_text_model(spark, doc_counts, term_counts).check(strict)
    lines = read_documents(spark, documents_path).check(strict)
    model = CountModel(materialize(counts.rows)).validate(strict)
    scored_lines = scorer_for(model).predict(
        tokenize(lines.rows, "label", "doc_name", F.md5("text").alias("digest"))
    )
    top_scored = top_k(
        scored_lines, ["label", "doc_name"], 1, F.desc("log_score"), "predicted"
    ).drop("digest", "rank")
    predictions = _store(top_scored, layouts.PREDICTIONS, output_path)
    counts.quarantine(output_path)
    lines.quarantine(output_path)
    return predictions


def evaluate_job(
    spark: SparkSession,
    predictions_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    print_to: TextIO | None = None,
) -> DataFrame:
    """Evaluate every run in a predictions directory. Return ``run_name, scope, label, metric, value``.

    Invalid lines are written to ``quarantine_path``, which defaults to a scratch directory. Runs with no valid lines
    are still reported, with NaN averages.
    """
    lines = read_predictions(spark, predictions_path).check(strict)
    lines = lines.quarantine(quarantine_path or new_scratch_path(spark, "evaluation"))
    all_runs = lines.rows.unionByName(
        lines.rejected.select("run_name"), allowMissingColumns=True
    )
    report = evaluation_report(all_runs, ["run_name"])
    if print_to is not None:
        print_report(report, print_to)
    return report


def print_report(report: DataFrame, out: TextIO) -> None:
    """Print a report as tab-separated lines: classes in order, then the macro and micro averages."""
    group_columns = [name for name in report.columns if name not in ("metric", "value")]
    sorted_report = report.orderBy(
        *group_columns, F.array_position(F.lit(list(METRICS)), F.col("metric"))
    )
    for row in sorted_report.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t", file=out)


def audit_text_model(
    spark: SparkSession, doc_counts: str, term_counts: str
) -> DataFrame:
    """Audit the two count directories of a text-format model. Return the issues as ``label, issue, n``."""
    doc_lines = read_lines(spark, doc_counts)
    term_lines = read_lines(spark, term_counts)
    return audit_model_lines(
        layouts.parse_doc_counts(doc_lines), layouts.parse_term_counts(term_lines)
    )


def export_model(model: CountModel, path: str, single_file: bool = False) -> None:
    """Export a model as text to ``doc_counts`` and ``term_counts`` under ``path``, sorted by key."""
    write_lines(
        model.doc_counts,
        layouts.DOC_COUNTS,
        f"{path}/doc_counts",
        sort=True,
        single_file=single_file,
    )
    write_lines(
        model.term_counts,
        layouts.TERM_COUNTS,
        f"{path}/term_counts",
        sort=True,
        single_file=single_file,
    )
