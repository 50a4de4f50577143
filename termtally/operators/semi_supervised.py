"""Semi-supervised learning from unlabelled documents, given as a document table with a unique ``doc_id``.

Each iteration materializes its model to truncate lineage, so losing an executor recomputes at most one iteration.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import array_sum, posteriors
from termtally.operators.classes import Classes, ClassStats, collect_per_class
from termtally.operators.counting import (
    add_counts,
    count_documents,
    explode_terms_with_doc_marker,
)
from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.model import CountModel
from termtally.operators.scoring import Scorer, top_two_classes, scorer_for
from termtally.operators.weights import (
    ROW_OVERHEAD_BYTES,
    WeightTable,
    class_sums,
    label_array,
    slot_of,
)
from termtally.sources.scratch import materialize


def confident_labels(docs: DataFrame, scorer: Scorer, min_margin: float) -> DataFrame:
    """Return documents whose top class leads all others by at least ``min_margin``, with that class as ``label``."""
    confident = top_two_classes(docs, scorer).filter(
        F.coalesce(F.col("margin") >= min_margin, F.col("first").isNotNull())
    )
    return docs.join(
        confident.select("doc_id", scorer.label_at("first").alias("label")), "doc_id"
    )


def self_train(
    model: CountModel, docs: DataFrame, n_iterations: int, min_margin: float
) -> CountModel:
    """Iteratively augment ``model`` with pseudo-labelled documents whose margin is at least ``min_margin``.

    Every iteration reclassifies all documents, so an incorrect early pseudo-label can be corrected.
    """
    current = model
    for _ in range(n_iterations):
        counts = add_counts(
            model.counts,
            count_documents(confident_labels(docs, scorer_for(current), min_margin)),
        )
        current = CountModel(materialize(counts))
    return current


def one_hot_membership(slot: Column, n_classes: int) -> Column:
    """Return the one-hot ``weights`` array for a document that belongs to exactly one class."""
    return F.transform(
        F.array_repeat(F.lit(0.0), n_classes), lambda _, i: (i == slot).cast("double")
    )


@dataclass(frozen=True)
class SoftModel:
    """Fractional counts from documents with soft class assignments.

    Nearly every term has nonzero weight in every class, so ``vectors`` holds one dense ``weights`` array per ``term``.
    The row with a null term holds the document counts.
    """

    labels: Sequence[str]
    vectors: DataFrame

    @classmethod
    def fit(
        cls, labels: Sequence[str], weighted_docs: DataFrame, base: Self | None = None
    ) -> Self:
        """Aggregate ``(tokens, weights)`` rows into fractional counts, adding the counts of ``base`` if given."""
        terms = weighted_docs.select(explode_terms_with_doc_marker(), "weights")
        if base is not None:
            terms = terms.unionByName(base.vectors)
        return cls(
            labels,
            materialize(class_sums(terms, ["term"], len(labels), {"weights": "{w}"})),
        )

    def counts(self) -> DataFrame:
        """Return the count table ``label, term, n``."""
        exploded = self.vectors.select(
            "term", F.posexplode("weights").alias("slot", "n")
        ).filter(F.col("n") > 0)
        return exploded.select(
            F.get(label_array(self.labels), "slot").alias("label"), "term", "n"
        )

    @cached_property
    def classes(self) -> Classes:
        """Per-class statistics. Every class uses the global vocabulary, including its zero-weight terms."""
        sums = class_sums(
            self.vectors.withColumn("is_term", F.col("term").isNotNull()),
            ["is_term"],
            len(self.labels),
            {"n": "{w}"},
            {
                "n_rows": F.lit(1),
                "n_bytes": F.coalesce(F.octet_length("term"), F.lit(0)),
            },
        )
        totals = {row.is_term: row for row in sums.collect()}
        if not totals:
            return Classes([])
        doc_totals = totals[False]
        # With an empty vocabulary no likelihood is evaluated, so any positive totals work as a placeholder.
        term_totals = totals.get(True, doc_totals)
        return Classes(
            [
                ClassStats(
                    label,
                    n_docs,
                    n_tokens,
                    term_totals.n_rows,
                    term_totals.n_bytes,
                    n_docs / sum(doc_totals.n),
                )
                for label, n_docs, n_tokens in zip(
                    self.labels, doc_totals.n, term_totals.n
                )
            ]
        )

    def table(self, weight_fn: Callable[[Column], Column]) -> WeightTable:
        """Build a weight table by applying ``weight_fn`` to each count, with each term's ``total`` across classes."""
        terms = self.vectors.filter(F.col("term").isNotNull()).withColumn(
            "total", array_sum("weights")
        )
        vectors = terms.withColumns(
            {"weights": F.transform("weights", weight_fn), "frequency": F.col("total")}
        )
        row_bytes = 8 * len(self.labels) + ROW_OVERHEAD_BYTES
        n_bytes = max(
            (c.term_bytes + c.vocab_size * row_bytes for c in self.classes.stats),
            default=0,
        )
        return WeightTable.from_vectors(vectors, n_bytes)

    def scorer(self, alpha: float) -> Scorer:
        """Build a scorer with the likelihoods (n + alpha) / (N + alpha * W), where W is the vocabulary size."""
        table = self.table(lambda n: F.log1p(n / alpha))
        return Scorer(
            self.classes,
            table,
            slope=lambda c: -math.log(c.n_tokens / alpha + c.vocab_size),
        )


def compute_memberships(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``weights``, the posterior probability of each class, to a document table with a unique ``doc_id``."""
    return docs.join(
        scorer.score(docs).select("doc_id", posteriors("scores").alias("weights")),
        "doc_id",
    )


def expectation_maximization(
    texts: DataFrame, docs: DataFrame, n_iterations: int, alpha: float
) -> SoftModel:
    """Train on labelled ``texts`` and unlabelled ``docs`` using EM with soft assignments (Nigam et al., 2000)."""
    labels = sorted(
        label
        for (label,) in collect_per_class(
            filter_labelled(texts).select("label").distinct()
        )
    )
    labelled = tokenize(
        filter_labelled(texts), slot_of(labels, F.col("label")).alias("slot")
    )
    labelled = labelled.select(
        "tokens", one_hot_membership(F.col("slot"), len(labels)).alias("weights")
    )
    # Unlabelled documents initially have no weight, but their terms are in the vocabulary from the start.
    base = model = SoftModel.fit(
        labels, labelled.unionByName(docs.select("tokens"), allowMissingColumns=True)
    )
    for _ in range(n_iterations):
        model = SoftModel.fit(
            labels, compute_memberships(docs, model.scorer(alpha)), base
        )
    return model
