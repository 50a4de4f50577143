"""The count model and the probabilities derived from it.

For a class with N term occurrences and a *per-class* vocabulary of size V, a term seen n times has the likelihood
(n + 1) / (N + V). This also applies to n = 0, even if no class has seen the term. Priors are unsmoothed document
proportions.
"""

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.joins import broadcast_if_few_rows
from termtally.operators.classes import Classes, summarize_class_counts
from termtally.operators.counting import count_documents
from termtally.operators.documents import filter_labelled, tokenize
from termtally.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountModel:
    """A model backed by a stored or materialized count table, which is cheap to re-read.

    If the table has a ``version`` column, it holds one model per version.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame) -> Self:
        """Train on the labelled rows of a ``(label, text)`` table, in one scan and one shuffle."""
        return cls(
            materialize(count_documents(tokenize(filter_labelled(texts), "label")))
        )

    @property
    def doc_counts(self) -> DataFrame:
        """Document counts per class: ``label, n_docs``."""
        return (
            self.counts.filter(F.col("term").isNull())
            .withColumnRenamed("n", "n_docs")
            .drop("term")
        )

    @property
    def term_counts(self) -> DataFrame:
        """Term counts per class: ``label, term, n``."""
        return self.counts.filter(F.col("term").isNotNull())

    @cached_property
    def classes(self) -> Classes:
        return Classes.collect(
            summarize_class_counts(
                self.counts, ["version"] if "version" in self.counts.columns else []
            )
        )

    @cached_property
    def vocabulary_size(self) -> int:
        """The number of distinct terms across all classes."""
        return self.term_counts.select("term").distinct().count()

    def validate(self, strict: bool = False) -> Self:
        """Raise if the model is empty. Warn about classes that cannot be predicted, or raise if ``strict``."""
        if not any(stats.n_docs for stats in self.classes.stats):
            raise InvalidInputError("the training set is empty")
        empty_classes = {
            "terms": [
                stats.label for stats in self.classes.stats if not stats.vocab_size
            ],
            "documents": [
                stats.label for stats in self.classes.stats if not stats.n_docs
            ],
        }
        for missing, labels in empty_classes.items():
            if labels:
                message = f"classes without {missing} cannot be predicted: {', '.join(map(repr, sorted(labels)))}"
                if strict:
                    raise InvalidInputError(message)
                log.warning(message)
        return self


def class_priors(doc_counts: DataFrame) -> DataFrame:
    """Return the prior probability of each class as ``label, n_docs, prior``."""
    return doc_counts.withColumn(
        "prior", F.col("n_docs") / doc_counts.select(F.sum("n_docs")).scalar()
    )


def class_totals(term_counts: DataFrame) -> DataFrame:
    """Return ``label, n_tokens, vocab_size, denominator, p_unseen`` for each class that has terms."""
    totals = term_counts.groupBy("label").agg(
        F.sum("n").alias("n_tokens"), F.count("*").alias("vocab_size")
    )
    denominator = F.col("n_tokens") + F.col("vocab_size")
    return totals.withColumns({"denominator": denominator, "p_unseen": 1 / denominator})


def unseen_likelihoods(term_counts: DataFrame) -> DataFrame:
    """Return the smoothed likelihood of an unseen term in each class as ``label, p_unseen``."""
    return class_totals(term_counts).select("label", "p_unseen")


def term_likelihoods(term_counts: DataFrame) -> DataFrame:
    """Return ``label, term, n, p`` for each observed (label, term) pair. ``p`` sums to 1 within each class."""
    with_totals = term_counts.join(
        broadcast_if_few_rows(class_totals(term_counts)), "label"
    )
    return with_totals.select(
        "label", "term", "n", ((F.col("n") + 1) / F.col("denominator")).alias("p")
    )
