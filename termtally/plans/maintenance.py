"""Jobs that keep saved models and predictions up to date as labelled data is added and edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.numeric import constant, safe_divide
from termtally.operators.changes import (
    compute_nightly_count_deltas,
    latest_review_labels,
)
from termtally.operators.counting import add_counts, count_documents
from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.history import (
    HISTORY_SCHEMA,
    build_count_history,
    history_corrections,
)
from termtally.operators.model import CountModel
from termtally.operators.regrouping import ClassMapping, regroup_classes
from termtally.operators.scoring import scorer_for
from termtally.operators.weights import label_array
from termtally.plans.table_jobs import count_labelled_rows, load_model, train_job
from termtally.sources.batches import BatchTable, Snapshots, upsert
from termtally.sources.filesystem import require_no_path_overlap
from termtally.sources.models import ModelStore
from termtally.sources.quarantine import ValidationResult
from termtally.sources.scratch import materialize
from termtally.sources.stored_outputs import read_text_model
from termtally.sources.tables import create_literal_df, require_columns

_DECISION_SCHEMA = (
    "model string, n_test bigint, n_correct bigint, accuracy double, in_use boolean"
)


def import_text_model(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    model_folder: str,
    batch: str,
    strict: bool = False,
) -> None:
    """Import text-format document and term counts into a new or existing model folder. Idempotent per ``batch``."""
    counts = read_text_model(spark, doc_counts, term_counts).check(strict)
    ModelStore(spark, model_folder).add(
        batch, counts.quarantine(model_folder, batch).rows
    )


def merge_corpus(
    texts: DataFrame, model_folder: str, batch: str, strict: bool = False
) -> None:
    """Merge ``(label, text)`` rows into a saved model without reading its original corpus. Idempotent per ``batch``."""
    counts = count_labelled_rows(texts).check(strict)
    ModelStore(texts.sparkSession, model_folder).add(
        batch, counts.quarantine(model_folder, batch).rows
    )


def _save_regrouped_model(
    counts: DataFrame, mapping: ClassMapping, folder: str, strict: bool
) -> CountModel:
    store = ModelStore(counts.sparkSession, folder)
    store.save(
        regroup_classes(counts, mapping),
        lambda written: CountModel(written).validate(strict),
    )
    return CountModel(store.load())


def regroup_model(
    spark: SparkSession,
    model_folder: str,
    mapping: ClassMapping,
    new_folder: str,
    strict: bool = False,
) -> CountModel:
    """Save a copy of a model to ``new_folder`` with classes renamed, merged or dropped. The original is unchanged.

    An existing model in that folder is overwritten only if the new one is valid. Dropping every class fails validation.
    """
    require_no_path_overlap(spark, new_folder, [model_folder])
    return _save_regrouped_model(
        load_model(spark, model_folder).counts, mapping, new_folder, strict
    )


def regroup_text_model(
    spark: SparkSession,
    doc_counts: str,
    term_counts: str,
    mapping: ClassMapping,
    new_folder: str,
    strict: bool = False,
) -> CountModel:
    """Regroup a text-format model as in :func:`regroup_model`, quarantining invalid lines in ``new_folder``."""
    require_no_path_overlap(spark, new_folder, [doc_counts, term_counts])
    counts = read_text_model(spark, doc_counts, term_counts).check(strict)
    regrouped = _save_regrouped_model(counts.rows, mapping, new_folder, strict)
    counts.quarantine(new_folder)
    return regrouped


def history_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the model history table, which has one batch per refresh."""
    return BatchTable(spark, folder, HISTORY_SCHEMA, partition_by=["kind"])


def refresh_history(
    counts: DataFrame, corpus: DataFrame, changes: DataFrame, folder: str
) -> BatchTable:
    """Store the model as of each day: the ``counts`` of ``corpus`` with all ``changes`` before that day applied.

    Only differences from the stored history are written: the latest nightly delta and corrections for late changes.
    """
    table = history_table(corpus.sparkSession, folder)
    current_history = build_count_history(
        counts, materialize(compute_nightly_count_deltas(corpus, changes))
    )
    table.add(
        table.n_batches(),
        history_corrections(table.read().drop("batch"), current_history),
    )
    return table


def refresh_predictions(
    model: CountModel, docs: DataFrame, folder: str, batch: str
) -> DataFrame:
    """Upsert a model's predictions by ``doc_id`` into a new snapshot and return the documents whose class changed.

    Returns ``doc_id, old_predicted, old_score, new_predicted, new_score``, including when ``batch`` is rerun.
    """
    snapshots = Snapshots(
        docs.sparkSession, folder, "doc_id bigint, predicted string, log_score double"
    )
    if batch not in snapshots.names():
        snapshots.add(
            batch,
            upsert(
                snapshots.newest(),
                materialize(scorer_for(model).predict(docs)),
                "doc_id",
            ),
        )
    old, new = (
        snapshot.toDF("doc_id", f"{prefix}_predicted", f"{prefix}_score")
        for snapshot, prefix in zip(snapshots.around(batch), ("old", "new"))
    )
    return old.join(new, "doc_id").filter(
        F.col("old_predicted") != F.col("new_predicted")
    )


def retrain_with_reviews(
    model: CountModel, feed: DataFrame, reviews: DataFrame, model_folder: str
) -> CountModel:
    """Save ``model`` plus the reviewed feed documents. Every review of an unknown document or class is set aside."""
    is_known = F.array_contains(
        label_array([c.label for c in model.classes.stats]), F.col("label")
    )
    documents = feed.select("doc_id", "text").dropDuplicates(["doc_id"])
    delta = count_documents(
        tokenize(
            latest_review_labels(reviews).filter(is_known).join(documents, "doc_id"),
            "label",
        )
    )
    ModelStore(feed.sparkSession, model_folder).save(add_counts(model.counts, delta))
    # Materialize so that Spark can split a skewed join partition when one document has very many reviews.
    feed_ids = materialize(
        feed.select("doc_id", F.lit(True).alias("arrived")).distinct()
    )
    reason = F.when(F.col("arrived").isNull(), "unknown document").when(
        ~is_known, "unknown class"
    )
    validated = (
        reviews.distinct()
        .join(feed_ids, "doc_id", "left")
        .withColumn("problem", reason)
        .drop("arrived")
    )
    ValidationResult.split(
        validated, F.col("problem").isNull(), "unusable_reviews"
    ).quarantine(model_folder)
    return load_model(feed.sparkSession, model_folder)


def compare_models(before: CountModel, after: CountModel, test: DataFrame) -> DataFrame:
    """Evaluate both models per label on a ``(doc_id, label, text)`` test set.

    Returns ``label, n_added, n_test, correct_before, correct_after``.
    """
    models = {"before": before, "after": after}
    versioned_counts = [
        model.counts.withColumn("version", F.lit(version))
        for version, model in models.items()
    ]
    combined_model = CountModel(versioned_counts[0].unionByName(versioned_counts[1]))
    docs = tokenize(filter_labelled(test), "doc_id", "label").withColumn(
        "version", F.explode(F.lit(list(models)))
    )
    correct = F.col("predicted") == F.col("label")
    label_metrics = (
        scorer_for(combined_model)
        .predict(docs)
        .groupBy("label")
        .agg(
            F.count_if(F.col("version") == "before").alias("n_test"),
            *(
                F.count_if(correct & (F.col("version") == version)).alias(
                    f"correct_{version}"
                )
                for version in models
            ),
        )
    )
    signed_doc_count = F.when(F.col("version") == "after", F.col("n_docs")).otherwise(
        -F.col("n_docs")
    )
    doc_count_deltas = combined_model.doc_counts.groupBy("label").agg(
        F.sum(signed_doc_count).alias("n_added")
    )
    comparison = label_metrics.join(doc_count_deltas, "label", "left").fillna(
        {"n_added": 0}
    )
    return comparison.select(
        "label", "n_added", "n_test", "correct_before", "correct_after"
    )


def decisions_table(spark: SparkSession, model_folder: str) -> BatchTable:
    """Return a model folder's table of promotion decisions and their metrics, with one batch per decision."""
    return BatchTable(spark, f"{model_folder}/decisions", _DECISION_SCHEMA)


def promote_if_better(
    doc_counts: str,
    term_counts: str,
    train: DataFrame,
    test: DataFrame,
    model_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Train on ``train`` and promote to ``model_folder`` if accuracy on ``test`` beats the stored text-format model.

    Otherwise the stored model is promoted. The switch is atomic, so an interruption leaves the old or new model in use.
    Both stay loadable from ``candidates/stored`` and ``candidates/retrained`` in that folder. Returns the persisted
    decision: ``model, n_test, n_correct, accuracy, in_use``.
    """
    spark = train.sparkSession
    stored_folder = f"{model_folder}/candidates/stored"
    require_columns(test, {"doc_id": None, "label": "string", "text": "string"})
    counts = read_text_model(spark, doc_counts, term_counts).check(strict)
    ModelStore(spark, stored_folder).save(counts.quarantine(stored_folder).rows)
    models = {
        "stored": load_model(spark, stored_folder),
        "retrained": train_job(
            train, f"{model_folder}/candidates/retrained", strict=strict
        ),
    }
    totals = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("n_test", "correct_before", "correct_after")
    )
    n_test, n_correct_before, n_correct_after = (
        compare_models(*models.values(), test).agg(*totals).first()
    )
    chosen = "retrained" if n_correct_after > n_correct_before else "stored"
    ModelStore(spark, model_folder).save(models[chosen].counts)

    n_correct = constant(
        {"stored": n_correct_before, "retrained": n_correct_after},
        "map<string, bigint>",
    )
    metrics = create_literal_df(
        spark,
        F.explode(n_correct).alias("model", "n_correct"),
        F.lit(n_test).alias("n_test"),
    )
    decision = metrics.withColumns(
        {
            "accuracy": safe_divide("n_correct", "n_test"),
            "in_use": F.col("model") == chosen,
        }
    )
    decisions = decisions_table(spark, model_folder)
    return decisions.add(decisions.n_batches(), decision)
