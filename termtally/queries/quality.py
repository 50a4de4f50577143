"""Queries that evaluate the standard model on held-out documents and tune its hyperparameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.times import utc_date, year_month
from termtally.operators import calibration, evaluation, ranking, validation
from termtally.operators.scoring import scorer_for
from termtally.plans.table_jobs import classify_job, evaluate_table_job, train_job
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import create_literal_df

CONFIDENCE_BINS = 10
TEMPERATURE_RANGE = (0.1, 1000.0)
FOLDS = 5
SIXTEENTHS = (1, 2, 4, 8, 16)
ALPHAS = (0.01, 0.1, 0.5, 1, 2)
MIN_COUNTS = (1, 2, 5, 10)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class, macro and micro precision, recall and F1 on the test table."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluation_report(
        scorer_for(data.model()).predict(data.labelled_docs("test_docs"))
    )


def evaluate_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, classify and evaluate, with each job reading the previous job's output, and return the saved report."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "evaluation")
    train_job(data.texts("train_docs"), f"{scratch_dir}/model")
    classify_job(
        f"{scratch_dir}/model", data.texts("test_docs"), f"{scratch_dir}/predictions"
    )
    return evaluate_table_job(
        spark, f"{scratch_dir}/predictions", f"{scratch_dir}/report"
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy overall and by source, month and length, to show where the classifier underperforms."""
    data = Dataset(spark, data_dir)
    docs = data.labelled_docs("test_docs", "source", "written_at").withColumn(
        "n_terms", F.size("tokens")
    )
    dimensions = {
        "all": F.lit("all"),
        "source": F.col("source"),
        "month": year_month(utc_date("written_at")),
        "length": evaluation.length_bucket(F.col("n_terms")),
    }
    return evaluation.accuracy_by_slice(
        scorer_for(data.model()).predict(docs), dimensions
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with accuracy in ten bins, and report the effect of rejecting low-confidence predictions."""
    data = Dataset(spark, data_dir)
    return calibration.calibration_bins(
        data.labelled_docs("test_docs"), scorer_for(data.model()), CONFIDENCE_BINS
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling to correct overconfidence. Return the temperature and the log loss before and after."""
    data = Dataset(spark, data_dir)
    fit = calibration.fit_temperature(
        data.labelled_docs("test_docs"), scorer_for(data.model()), *TEMPERATURE_RANGE
    )
    fit_df = create_literal_df(
        spark, *(F.lit(value).alias(name) for name, value in fit._asdict().items())
    )
    return fit_df.withColumn("n_docs", F.col("n_docs").cast("bigint"))


def _margin_curves(data: Dataset) -> DataFrame:
    return ranking.margin_curves(
        data.labelled_docs("test_docs"), scorer_for(data.model())
    )


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision for each class, ranking documents by margin."""
    return ranking.ranking_quality(_margin_curves(Dataset(spark, data_dir)))


def tune_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the margin threshold that maximizes F1 for each class."""
    return ranking.best_thresholds(_margin_curves(Dataset(spark, data_dir)))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro F1 with five-fold cross-validation on the full training table."""
    return validation.cross_validate(
        Dataset(spark, data_dir).labelled_docs("train_docs"), FOLDS
    )


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each training document with a model trained on all the others. Mismatches suggest label errors."""
    data = Dataset(spark, data_dir)
    return validation.leave_one_out(data.labelled_docs("train_docs"), data.model())


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's accuracy as if the model had been retrained at the start of that month."""
    return validation.monthly_backtest(
        Dataset(spark, data_dir).labelled_docs("train_docs", "written_at")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for increasing fractions of the training table, to show whether more labels would help."""
    data = Dataset(spark, data_dir)
    curve = validation.learning_curve(
        data.labelled_docs("train_docs"),
        data.labelled_docs("test_docs"),
        16,
        SIXTEENTHS,
    )
    return curve.withColumnRenamed("parts", "sixteenths")


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for five smoothing values, using both the per-class and the global vocabulary."""
    data = Dataset(spark, data_dir)
    return validation.smoothing_grid(
        data.model(), data.labelled_docs("test_docs"), ALPHAS
    )


def prune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and accuracy when rare terms are pruned at increasing minimum-count thresholds."""
    data = Dataset(spark, data_dir)
    return validation.pruning_curve(
        data.model(), data.labelled_docs("test_docs"), MIN_COUNTS
    )
