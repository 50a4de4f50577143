"""Convert training set changes into count deltas, so that unchanged documents are never reprocessed.

A change record is ``change_id, doc_id, deleted, label, text, changed_at``. Only the latest change per document applies,
ordered by ``changed_at``, then ``change_id``. It is a delete if ``deleted`` is set, and a full-row upsert otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.times import utc_date
from termtally.operators.counting import add_counts, count_documents
from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.model import CountModel
from termtally.operators.top_k import latest_per_key
from termtally.sources.scratch import materialize


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document."""
    return latest_per_key(changes, ["doc_id"], "changed_at", "change_id")


def _tokenize_with_sign(texts: DataFrame, sign: int) -> DataFrame:
    return tokenize(filter_labelled(texts), "label", F.lit(sign).alias("sign"))


def compute_count_deltas(replaced_docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the count deltas from replacing ``replaced_docs`` with ``changes``. Expects one change per document."""
    upserts = changes.filter(~F.col("deleted"))
    return count_documents(
        _tokenize_with_sign(replaced_docs, -1).unionByName(
            _tokenize_with_sign(upserts, 1)
        ),
        weight="sign",
    )


def apply_changes_to_model(
    model: CountModel, corpus: DataFrame, changes: DataFrame
) -> CountModel:
    """Return ``model`` incrementally updated with ``changes``, given the ``corpus`` it was trained on."""
    latest = latest_changes(changes)
    replaced_docs = corpus.join(latest, "doc_id", "left_semi")
    return CountModel(
        materialize(
            add_counts(model.counts, compute_count_deltas(replaced_docs, latest))
        )
    )


def compute_nightly_count_deltas(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``since, label, term, n``: the deltas that each nightly refresh applies to the counts of ``corpus``.

    A document's last change of the day is effective from the next UTC date until a later change supersedes it.
    """
    dated_changes = changes.withColumn("since", F.date_add(utc_date("changed_at"), 1))
    nightly_changes = latest_per_key(
        dated_changes, ["doc_id", "since"], "changed_at", "change_id"
    )
    valid_until = F.lead("since").over(Window.partitionBy("doc_id").orderBy("since"))
    upserts = nightly_changes.withColumn("until", valid_until).filter(~F.col("deleted"))
    originals = corpus.join(
        dated_changes.groupBy("doc_id").agg(F.min("since").alias("until")), "doc_id"
    )
    versions = upserts.select("label", "text", "since", "until").unionByName(
        originals.select("label", "text", "until"), allowMissingColumns=True
    )
    sign_and_date = F.explode(
        F.create_map(F.lit(1), "since", F.lit(-1), "until")
    ).alias("sign", "since")
    events = tokenize(filter_labelled(versions), "label", "since", "until").select(
        "label", "tokens", sign_and_date
    )
    return count_documents(
        events.filter(F.col("since").isNotNull()), by=["since"], weight="sign"
    )


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest labelled review for each document, breaking ``reviewed_at`` ties by ``review_id``."""
    return latest_per_key(
        filter_labelled(reviews), ["doc_id"], "reviewed_at", "review_id"
    )
