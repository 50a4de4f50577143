"""Queries that classify documents with the standard model and explain its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import explanations, scoring
from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.model import CountModel
from termtally.operators.scoring import scorer_for
from termtally.plans.table_jobs import classify_files_job, classify_job, train_job
from termtally.queries.dataset import Dataset
from termtally.sources import layouts
from termtally.sources.scratch import materialize, new_scratch_path
from termtally.sources.text_files import read_lines, write_lines

HELD_OUT_EVERY = 5
SUGGESTED_CLASSES = 3
EXPLAINING_TERMS = 5
QUEUE_LENGTH = 20


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every fifth prose document (by ID) with a model trained on the rest."""
    texts = (
        Dataset(spark, data_dir).texts("documents").withColumnRenamed("lang", "label")
    )
    is_held_out = F.col("doc_id") % HELD_OUT_EVERY == 0
    model = CountModel.fit(texts.filter(~is_held_out))
    return scorer_for(model).predict(
        tokenize(texts.filter(is_held_out), "doc_id", "label")
    )


def candidate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate classes and their log priors for each test document."""
    data = Dataset(spark, data_dir)
    test_docs = data.table("test_docs").select("doc_id", "label")
    return scoring.candidate_classes(test_docs, data.model().classes).drop("slot")


def lookup_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the per-class likelihood of each term in each test document, including unseen terms."""
    data = Dataset(spark, data_dir)
    return scoring.lookup_likelihoods(data.docs("test_docs"), data.model())


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log score of each test document for every class."""
    data = Dataset(spark, data_dir)
    return scoring.score_documents(data.docs("test_docs", "label"), data.model())


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and score of each test document without saving any output."""
    data = Dataset(spark, data_dir)
    return scorer_for(data.model()).predict(data.docs("test_docs", "label"))


def classify_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, reload it to classify the test table, and return the saved predictions."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "classification")
    train_job(data.texts("train_docs"), f"{scratch_dir}/model")
    return classify_job(
        f"{scratch_dir}/model", data.texts("test_docs"), f"{scratch_dir}/predictions"
    )


def classify_folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, reload it to classify every non-empty file, and return the saved predictions."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "classification")
    train_job(data.texts("train_docs"), f"{scratch_dir}/model")
    return classify_files_job(
        f"{scratch_dir}/model", data.corpus(), f"{scratch_dir}/predictions"
    )


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all test predictions as sorted tab-separated text, then read them back."""
    output_path = new_scratch_path(spark, "predictions")
    layout = layouts.KEYED_PREDICTIONS
    escaped_columns = {
        name: layouts.escape_field(name) for name in ("label", "predicted")
    }
    write_lines(
        materialize(predict(spark, data_dir).withColumns(escaped_columns)),
        layout,
        output_path,
        sort=True,
    )
    return layouts.parse_keyed_predictions(read_lines(spark, output_path)).select(
        *layout.fields
    )


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely classes and their probabilities for each test document."""
    data = Dataset(spark, data_dir)
    return scoring.top_classes(
        data.docs("test_docs"), scorer_for(data.model()), SUGGESTED_CLASSES
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms in each test document that most favour the predicted class over the runner-up."""
    data = Dataset(spark, data_dir)
    return explanations.explain_predictions(
        data.docs("test_docs"), scorer_for(data.model()), EXPLAINING_TERMS
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty non-blank, unreviewed feed documents with the smallest margins per predicted class."""
    data = Dataset(spark, data_dir)
    feed = (
        data.table("incoming_docs")
        .filter(F.col("text").rlike(r"\S"))
        .dropDuplicates(["doc_id"])
    )
    pending = feed.join(
        filter_labelled(data.table("label_reviews")).select("doc_id").distinct(),
        "doc_id",
        "left_anti",
    )
    return explanations.least_confident_predictions(
        tokenize(pending, "doc_id"), scorer_for(data.model()), QUEUE_LENGTH
    )
