"""Score documents against every class and predict the highest-scoring one.

Seen and unseen terms share the likelihood (n + 1) / (N + V), so a document's log score for a class is

    ln(prior) + sum of ln(n + 1) over its terms - its length * ln(N + V)

A term that the class has not seen adds nothing to the sum. A single join on the term therefore covers all classes,
and the rest are per-class constants. Every classifier in the library has this form, with different components.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.functions.numeric import evaluate_once
from termtally.functions.scores import (
    best_score_index,
    posteriors,
    ranked_score_indices,
)
from termtally.joins import KeyMatcher
from termtally.operators.classes import Classes, ClassStats
from termtally.operators.documents import (
    is_first_term_row,
    key_columns,
    occurrences,
    term_frequencies,
)
from termtally.operators.model import CountModel
from termtally.operators.weights import (
    JOIN_COLUMNS,
    WeightTable,
    label_array,
    slot_of,
    class_weight_at,
)

# SQL expressions for Scorer.amount.
EVERY_TERM = "if(term IS NULL, 0d, 1d)"
KNOWN_TERMS = "if(weights IS NULL, 0d, 1d)"
TERM_FREQUENCY = "coalesce(double(tf), 0d)"

_MIN_POSTERIOR = 1e-300
_WORKING_COLUMNS = {
    "position",
    "term",
    "tf",
    "amount",
    "evidence",
    "scores",
    "best",
    "ranking",
    *JOIN_COLUMNS,
}


@dataclass(frozen=True)
class Scorer:
    """A classifier whose score is ``intercept + sum(amount * (weight + slope + shared))`` over a document's terms.

    ``intercept`` and ``slope`` are per-class constants. ``features`` converts documents to term rows. ``amount``,
    ``weight`` and ``shared`` are SQL expressions evaluated on each term row after the join to ``table``. They give the
    feature value, the weight derived from a class's stored value ``{w}``, and a class-independent component.

    ``settings`` is a generator expression that adds columns for those expressions to reference. Each document is then
    scored once per generated row, using a single join for all of them.
    """

    classes: Classes
    table: WeightTable
    intercept: Callable[[ClassStats], float] = attrgetter("log_prior")
    slope: Callable[[ClassStats], float] = attrgetter("log_unseen")
    features: Callable[[DataFrame], DataFrame] = occurrences
    amount: str = EVERY_TERM
    weight: str = "{w}"
    shared: str = "0d"
    settings: Column | None = None

    @property
    def labels(self) -> Sequence[str]:
        return self.classes.labels

    @property
    def intercepts(self) -> Column:
        return self.classes.vector(self.intercept)

    @property
    def slopes(self) -> Column:
        return self.classes.vector(self.slope)

    def label_at(self, slot: Column | str) -> Column:
        return F.get(label_array(self.labels), slot)

    def slot_of(self, label_col: str) -> Column:
        return slot_of(self.labels, F.col(label_col))

    def narrowed_to(self, docs: DataFrame) -> Self:
        """Return a scorer filtered to a small batch's terms, to avoid shuffling a vocabulary too large to broadcast.

        If the batch has too many terms to broadcast, the scorer is returned unchanged. Filtering would need its own
        shuffle, after which Spark could no longer split a skewed term across tasks.
        """
        if self.table.tail is None:
            return self
        term_matcher = KeyMatcher(self.features(docs).select("term").distinct())
        if not term_matcher.is_broadcast:
            return self
        return replace(
            self, table=replace(self.table, tail=term_matcher.matching(self.table.tail))
        )

    def evidence(
        self, docs: DataFrame, extra_totals: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Replace ``tokens`` with ``evidence``, the per-class scores excluding the intercepts.

        Rows that match on all other columns are treated as parts of one document. The ``extra_totals`` expressions
        are summed over its term rows.
        """
        keys = key_columns(docs)
        if collisions := sorted(_WORKING_COLUMNS.intersection(map(str.lower, keys))):
            raise InvalidInputError(
                f"scoring needs these column names for itself: {', '.join(collisions)}"
            )
        # Reduce position to a first/non-first flag so that repeats of a rare term can be shuffled as one row.
        terms = self.features(docs).withColumn(
            "position", (F.col("position") > 0).cast("int")
        )
        internal_totals = {
            "total_amount": F.col("amount"),
            "total_shared": F.expr(f"amount * ({self.shared})"),
        }
        sums = self.table.sums(
            terms,
            keys,
            len(self.labels),
            per_class={"evidence": f"amount * ({self.weight})"},
            totals={**internal_totals, **(extra_totals or {})},
            derived={"amount": F.expr(self.amount)},
            settings=self.settings,
        )
        evidence = F.zip_with(
            "evidence",
            self.slopes,
            lambda total, slope: total
            + slope * F.col("total_amount")
            + F.col("total_shared"),
        )
        return sums.withColumn("evidence", evidence).drop(*internal_totals)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``scores``, an array with one slot per class.

        Rows that match on all other columns must be duplicates of one document, and produce one output row. Their
        evidence is summed and divided by the number of copies, which avoids shuffling the texts to deduplicate them.
        """
        scores = F.zip_with(
            "evidence",
            self.intercepts,
            lambda total, intercept: intercept + total / F.col("n_copies"),
        )
        evidence_df = self.evidence(docs, {"n_copies": is_first_term_row().cast("int")})
        return evidence_df.withColumn("scores", scores).drop("evidence", "n_copies")

    def with_winner(self, scored: DataFrame) -> DataFrame:
        """Add ``predicted`` and its ``log_score`` to rows with ``scores``. Both are null if no class is a candidate."""
        best = scored.withColumn("best", evaluate_once(best_score_index("scores")))
        return best.withColumns(
            {"predicted": self.label_at("best"), "log_score": F.get("scores", "best")}
        ).drop("best")

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``predicted`` and its ``log_score``. Ties go to the smallest label."""
        return self.with_winner(self.score(docs)).drop("scores")

    def decide(self, evidence_df: DataFrame) -> DataFrame:
        """Replace ``evidence``, already summed over a document's parts, with ``predicted`` and its ``log_score``."""
        scores = F.zip_with(
            "evidence", self.intercepts, lambda total, intercept: intercept + total
        )
        return self.with_winner(evidence_df.withColumn("scores", scores)).drop(
            "scores", "evidence"
        )


def add_one_scorer(term_counts: DataFrame, classes: Classes) -> Scorer:
    """Build the default scorer, which uses add-one (Laplace) smoothing.

    ``term_counts`` may omit terms that do not occur in the documents to be scored.
    """
    return Scorer(classes, WeightTable.from_cells(term_counts, classes, F.log1p("n")))


def scorer_for(model: CountModel) -> Scorer:
    """Build the default scorer for a model."""
    return add_one_scorer(model.term_counts, model.classes)


def _explode_candidates(classes: Classes) -> Column:
    return F.posexplode(label_array(classes.labels)).alias("slot", "candidate")


def candidate_classes(df: DataFrame, classes: Classes) -> DataFrame:
    """Repeat each row for every class that can be predicted, adding ``slot``, ``candidate`` and ``log_prior``."""
    log_priors = classes.vector(lambda c: c.log_prior)
    return df.select("*", _explode_candidates(classes)).withColumn(
        "log_prior", F.get(log_priors, "slot")
    )


def score_documents(docs: DataFrame, model: CountModel) -> DataFrame:
    """Replace ``tokens`` with one row of ``candidate, log_prior, log_score`` per class."""
    candidates = candidate_classes(scorer_for(model).score(docs), model.classes)
    return candidates.withColumn("log_score", F.get("scores", "slot")).drop(
        "scores", "slot"
    )


def lookup_likelihoods(docs: DataFrame, model: CountModel) -> DataFrame:
    """Replace ``tokens`` with one row of ``candidate, term, tf, seen, p`` per class and distinct term."""
    counts = WeightTable.from_cells(model.term_counts, model.classes, F.col("n"))
    terms = counts.attach(term_frequencies(docs).filter(F.col("position").isNotNull()))
    n = class_weight_at(F.col("slot"))
    p = (n + 1) / F.get(model.classes.vector(lambda c: c.denominator), "slot")
    return terms.select("*", _explode_candidates(model.classes)).select(
        *key_columns(docs),
        "candidate",
        "term",
        "tf",
        (n > 0).alias("seen"),
        p.alias("p"),
    )


def top_classes(docs: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Replace ``tokens`` with one row of ``rank, candidate, log_score, posterior`` per top-``k`` class."""
    ranked = (
        scorer.score(docs)
        .withColumn("posteriors", posteriors("scores"))
        .select(
            "*",
            F.posexplode(F.slice(ranked_score_indices("scores"), 1, k)).alias(
                "place", "slot"
            ),
        )
    )
    posterior = F.get("posteriors", "slot")
    return ranked.select(
        *key_columns(docs),
        (F.col("place") + 1).alias("rank"),
        scorer.label_at("slot").alias("candidate"),
        F.get("scores", "slot").alias("log_score"),
        F.when(posterior < _MIN_POSTERIOR, 0.0).otherwise(posterior).alias("posterior"),
    )


def top_two_classes(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace ``tokens`` with the top two class slots, ``first`` and ``second``, and their score ``margin``.

    ``margin`` is null if there is no second class.
    """
    ranked = scorer.score(docs).withColumn(
        "ranking", evaluate_once(ranked_score_indices("scores"))
    )
    top_two = ranked.withColumns(
        {"first": F.get("ranking", 0), "second": F.get("ranking", 1)}
    )
    return top_two.withColumn(
        "margin", F.get("scores", "first") - F.get("scores", "second")
    ).drop("scores", "ranking")
