"""The pipeline from train and test directories to an evaluation report, run end to end or as five separate stages."""

from pyspark.sql import DataFrame, SparkSession

from termtally.plans import text_jobs
from termtally.plans.staged_run import StagedRun
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import new_scratch_path


def _staged_run(spark: SparkSession, data_dir: str, output: str) -> StagedRun:
    return StagedRun(
        spark,
        "train",
        "test",
        output,
        files_table=Dataset(spark, data_dir).path("corpus_files"),
    )


def train_classify_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``train/``, classify ``test/``, write each stage's output and report precision, recall and F1."""
    pipeline = _staged_run(spark, data_dir, new_scratch_path(spark, "run"))
    pipeline.run()
    return pipeline.report()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after training, resume it from the saved stage outputs and return the predictions."""
    output = new_scratch_path(spark, "run")
    _staged_run(spark, data_dir, output).run(stop_after="term_counts")
    resumed_pipeline = _staged_run(spark, data_dir, output)
    resumed_pipeline.run(resume=True)
    return resumed_pipeline.result("predictions")


def count_class_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the per-class training file counts used to estimate the priors."""
    return text_jobs.count_documents_job(
        Dataset(spark, data_dir).corpus("train"), new_scratch_path(spark, "doc-counts")
    )


def count_class_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the per-class training term counts used to estimate the likelihoods."""
    return text_jobs.count_terms_job(
        Dataset(spark, data_dir).corpus("train"), new_scratch_path(spark, "term-counts")
    )


def prepare_test_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per test file with its label, name and sorted terms, ready for classification."""
    test_corpus = Dataset(spark, data_dir).corpus("test")
    return text_jobs.prepare_job(
        test_corpus, new_scratch_path(spark, "documents"), keep_rows=True
    )


def predict_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify previously prepared documents with a saved text-format model, without retraining."""
    input_paths = map(
        Dataset(spark, data_dir).path,
        ("doc_count_lines", "term_count_lines", "prepared_lines"),
    )
    return text_jobs.predict_job(
        spark, *input_paths, new_scratch_path(spark, "predictions")
    )


def evaluate_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class, macro and micro precision, recall and F1 for each stored run, excluding malformed lines."""
    return text_jobs.evaluate_job(
        spark, Dataset(spark, data_dir).path("prediction_lines")
    )
