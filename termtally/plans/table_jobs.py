"""Table-based jobs for ingesting a directory tree, training on labelled texts, classification and evaluation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.functions.numeric import evaluate_once
from termtally.operators.counting import count_documents
from termtally.operators.documents import tokenize
from termtally.operators.evaluation import metrics_by_scope
from termtally.operators.model import CountModel
from termtally.operators.scoring import scorer_for
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import require_no_path_overlap
from termtally.sources.models import ModelStore
from termtally.sources.quarantine import ValidationResult
from termtally.sources.tables import (
    is_parquet,
    read_parquet,
    require_columns,
    write_parquet,
)

log = logging.getLogger(__name__)


def ingest_job(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Compact a directory tree of small files into one ``path, label, doc_name, content`` table and return it."""
    require_no_path_overlap(spark, output_path, [input_dir])
    return write_parquet(
        Corpus.from_tree(spark, input_dir, with_root=False).files(),
        output_path,
        "files",
    )


def load_model(spark: SparkSession, model_dir: str) -> CountModel:
    """Load the current model from ``model_dir``."""
    return CountModel(ModelStore(spark, model_dir).load())


def count_labelled_rows(
    df: DataFrame, label_column: str = "label", text_column: str = "text"
) -> ValidationResult:
    """Build the count table from the labelled rows, returning unlabelled rows as rejected."""
    require_columns(df, {label_column: "string", text_column: "string"})
    validated = ValidationResult.split(
        df, F.col(label_column).isNotNull(), "unlabelled_rows"
    )
    texts = validated.rows.select(
        F.col(label_column).alias("label"), F.col(text_column).alias("text")
    )
    return ValidationResult(
        count_documents(tokenize(texts, "label")), validated.rejected, validated.reason
    )


def train_job(
    df: DataFrame,
    model_dir: str,
    label_column: str = "label",
    text_column: str = "text",
    strict: bool = False,
) -> CountModel:
    """Train, validate and save a model. An existing model is overwritten only if the new one is valid."""
    counts = count_labelled_rows(df, label_column, text_column).check(strict)
    ModelStore(df.sparkSession, model_dir).save(
        counts.rows, lambda written: CountModel(written).validate(strict)
    )
    counts.quarantine(model_dir)
    return load_model(df.sparkSession, model_dir)


def classify_job(
    model_dir: str,
    df: DataFrame,
    output_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "label",
) -> DataFrame:
    """Classify every document in ``df`` and overwrite ``output_path`` with the predictions.

    The output has the ID column, the label column if present, ``predicted`` and ``log_score``. Duplicate rows produce
    one prediction; different texts with the same ID produce one each.
    """
    require_columns(df, {id_column: None, text_column: "string"})
    passthrough_columns = [
        name for name in (id_column, label_column) if name in df.columns
    ]
    texts = df.select(text_column, *passthrough_columns).toDF(
        "text", *("doc_id", "label")[: len(passthrough_columns)]
    )
    docs = tokenize(texts, *texts.columns[1:], F.xxhash64("text").alias("digest"))
    predictions = (
        scorer_for(load_model(df.sparkSession, model_dir)).predict(docs).drop("digest")
    )
    return write_parquet(
        predictions.toDF(*passthrough_columns, "predicted", "log_score"),
        output_path,
        "predictions",
    )


def classify_files_job(model_dir: str, corpus: Corpus, output_path: str) -> DataFrame:
    """Classify every non-empty file in the corpus and overwrite ``output_path`` with the predictions.

    The output columns are ``path, n_terms, predicted, log_score``. Directory names are ignored. Large files are scored
    in passages, so a file does not need to fit in a single row.
    """
    scorer = scorer_for(load_model(corpus.paths.sparkSession, model_dir))

    def classify(subset: Corpus) -> DataFrame:
        passages = (
            subset.passages()
            .withColumn("text", evaluate_once(F.col("text")))
            .filter(F.col("text") != "")
        )
        evidence = scorer.evidence(
            tokenize(passages, "path"),
            {"n_terms": F.col("term").isNotNull().cast("int")},
        )
        return scorer.decide(evidence)

    return write_parquet(corpus.piecewise(classify), output_path, "file_predictions")


def evaluate_table_job(
    spark: SparkSession,
    path: str,
    report_path: str,
    label_column: str = "label",
    predicted_column: str = "predicted",
) -> DataFrame:
    """Evaluate a Parquet table of true and predicted labels and overwrite ``report_path`` with the metrics.

    The output columns are ``scope, label, tp, fp, fn, precision, recall, f1``. Rows where either label is null are
    skipped, and their count is logged.
    """
    if not is_parquet(spark, path):
        raise InvalidInputError(f"{path} is not a Parquet table")
    require_no_path_overlap(spark, report_path, [path])
    df = read_parquet(spark, path)
    require_columns(df, dict.fromkeys([label_column, predicted_column]))
    label_columns = (
        df[name].cast("string") for name in (label_column, predicted_column)
    )
    predictions = df.select(*label_columns).toDF("label", "predicted")
    n_skipped = predictions.filter(
        F.col("label").isNull() | F.col("predicted").isNull()
    ).count()
    log.log(
        logging.WARNING if n_skipped else logging.INFO,
        "skipped %d rows that lack a label",
        n_skipped,
    )
    return write_parquet(metrics_by_scope(predictions), report_path, "report")
