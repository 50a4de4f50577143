"""A discriminative baseline: multinomial logistic regression on the same terms as the count model.

Features are L2-normalized term presence indicators. Like the counts, the coefficients are stored in a table with one
row per term, so every term is used regardless of vocabulary size.

Each iteration scores all documents and takes a damped Newton step with momentum for all coefficients at once. The
curvature bound assumes that all terms in a document move together, which keeps the simultaneous updates from
overshooting. Damping limits updates for rare terms and, with the low iteration count, provides most of the
regularization.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.functions.scores import log_loss, posteriors
from termtally.operators.caching import cached_term_sets
from termtally.operators.classes import Classes, ClassStats, collect_per_class
from termtally.operators.counting import class_doc_counts
from termtally.operators.documents import key_columns, occurrences
from termtally.operators.scoring import Scorer
from termtally.operators.weights import (
    ROW_OVERHEAD_BYTES,
    WeightTable,
    class_sums,
    slot_of,
)
from termtally.sources.scratch import materialize
from termtally.sources.tables import read_parquet, write_parquet

# Intercepts are learned as the weights of a sentinel term that cannot occur in text and is added to every document.
# Its feature value is small enough to update it simultaneously with the other coefficients.
INTERCEPT_TERM = ""
_INTERCEPT_VALUE = 0.25

_PENALTY = 0.01
_DAMPING = 0.25
_MOMENTUM = 0.7

# Precise enough for any practical use, while rounding away floating-point noise caused by summation order.
_PROBABILITY_DIGITS = 10


def _explode_features(docs: DataFrame) -> DataFrame:
    """Explode distinct ``tokens`` into an intercept row and one row per term, with the feature value in ``tf``."""
    scaled = docs.withColumn("tf", 1 / F.sqrt(F.greatest(F.size("tokens"), F.lit(1))))
    terms = occurrences(
        scaled.withColumn(
            "tokens", F.array_prepend(F.coalesce("tokens", F.array()), INTERCEPT_TERM)
        )
    )
    return terms.withColumn(
        "tf", F.when(F.col("position") == 0, _INTERCEPT_VALUE).otherwise(F.col("tf"))
    )


def _presence_features(docs: DataFrame) -> DataFrame:
    return _explode_features(docs.withColumn("tokens", F.array_distinct("tokens")))


def _build_classes(doc_counts: DataFrame) -> Classes:
    """Build class statistics from document counts. Every class is a candidate, even if it has no terms."""
    class_sizes = dict(collect_per_class(doc_counts.select("label", "n_docs")))
    n_docs = sum(class_sizes.values())
    return Classes(
        [ClassStats(label, n, 0, 1, 0, n / n_docs) for label, n in class_sizes.items()]
    )


def _compute_gradients(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Aggregate ``(label, tokens, scores)`` rows into per-term sums: ``term, gradient, curvature, frequency, loss``."""
    indexed = scored.withColumn("own", slot_of(labels, F.col("label")))
    errors = F.transform(
        posteriors("scores"), lambda prob, i: (i == F.col("own")).cast("double") - prob
    )
    terms = _explode_features(
        indexed.select(
            "tokens", errors.alias("weights"), log_loss("scores", "own").alias("loss")
        )
    )
    derivative_exprs = {
        "gradient": "tf * {w}",
        "curvature": "abs({w}) * (1 - abs({w}))",
    }
    return class_sums(
        terms,
        ["term"],
        len(labels),
        derivative_exprs,
        {"frequency": F.lit(1.0), "loss": F.col("loss")},
    )


def _update_coefficients(state: DataFrame) -> DataFrame:
    """Apply one optimizer step using the gradients and previous ``weights`` and ``step``; materialize the result."""

    def compute_step(previous_step: Column, class_index: Column) -> Column:
        regularized_gradient = (
            F.col("gradient")[class_index] - _PENALTY * F.col("weights")[class_index]
        )
        return _MOMENTUM * previous_step + regularized_gradient / (
            F.col("curvature")[class_index] + _DAMPING
        )

    with_step = state.withColumn("step", F.transform("step", compute_step)).drop(
        "gradient", "curvature"
    )
    return materialize(
        with_step.withColumn(
            "weights", F.zip_with("weights", "step", lambda a, b: a + b)
        )
    )


def _loss_before_update(state: DataFrame) -> float:
    """Return the mean loss before the last update. Uses the intercept row, since every document contains that term."""
    return (
        state.filter(F.col("term") == INTERCEPT_TERM)
        .agg(F.sum("loss") / F.sum("frequency"))
        .first()[0]
    )


def _scorer(classes: Classes, coefficients: DataFrame) -> Scorer:
    """Build a scorer for documents whose ``tokens`` are already deduplicated."""
    vectors = coefficients.select("term", "weights", "frequency")
    row_bytes = F.octet_length("term") + 8 * len(classes.labels) + ROW_OVERHEAD_BYTES
    table = WeightTable.from_vectors(
        vectors, vectors.agg(F.sum(row_bytes)).first()[0] or 0
    )
    return Scorer(
        classes, table, slope=lambda _: 0.0, features=_explode_features, amount="tf"
    )


def _descend(
    docs: DataFrame, classes: Classes, max_iterations: int, tolerance: float
) -> DataFrame:
    zeros = dict.fromkeys(
        ("weights", "step"), F.array_repeat(F.lit(0.0), len(classes.labels))
    )
    with_prior_scores = docs.withColumn("scores", classes.vector(lambda c: c.log_prior))
    state = _update_coefficients(
        _compute_gradients(with_prior_scores, classes.labels).withColumns(zeros)
    )
    losses = [_loss_before_update(state)]
    while len(losses) < max_iterations:
        scores = _scorer(classes, state).score(docs.select("doc_id", "tokens"))
        gradients = _compute_gradients(
            docs.join(scores.hint("merge"), "doc_id"), classes.labels
        )
        state = _update_coefficients(
            gradients.join(state.select("term", "weights", "step"), "term")
        )
        losses.append(_loss_before_update(state))
        if abs(losses[-2] - losses[-1]) <= tolerance * losses[0]:
            break
    return state.select("term", "weights", "frequency")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted multinomial logistic regression model.

    ``doc_counts`` holds ``label, n_docs``, whose log priors initialize the intercepts. ``coefficients`` holds
    ``term, weights, frequency`` for every term.
    """

    doc_counts: DataFrame
    coefficients: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, max_iterations: int = 4, tolerance: float = 0.01
    ) -> Self:
        """Fit on a labelled document table with a unique ``doc_id``. Its terms are cached during training.

        Stops after ``max_iterations`` iterations, or earlier if the mean log loss changes by at most ``tolerance``
        times the initial loss from the class priors alone.
        """
        with cached_term_sets(docs.select("doc_id", "label", "tokens")) as term_sets:
            doc_counts = materialize(class_doc_counts(term_sets))
            classes = _build_classes(doc_counts)
            if not classes.labels:
                raise InvalidInputError("the training set is empty")
            return cls(
                doc_counts, _descend(term_sets, classes, max_iterations, tolerance)
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            *(
                read_parquet(spark, f"{model_dir}/{name}")
                for name in ("doc_counts", "coefficients")
            )
        )

    def save(self, model_dir: str) -> None:
        for name, df in vars(self).items():
            write_parquet(df, f"{model_dir}/{name}", f"logistic_{name}")

    def scorer(self) -> Scorer:
        return replace(
            _scorer(_build_classes(self.doc_counts), self.coefficients),
            features=_presence_features,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify documents, replacing ``tokens`` with the ``predicted`` class and its ``probability``."""
        scorer = self.scorer()
        rounded = F.round(F.array_max(posteriors("scores")), _PROBABILITY_DIGITS)
        probability = F.greatest(rounded, F.lit(1 / len(scorer.labels))).alias(
            "probability"
        )
        return scorer.with_winner(scorer.score(docs)).select(
            *key_columns(docs), "predicted", probability
        )
