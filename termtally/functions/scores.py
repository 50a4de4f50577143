"""Column expressions for a document's score array, which has one element per class in label order.

A null element means the class is not a candidate. Scores that differ only by floating-point error are tied, and ties
are broken by the lowest index (the smallest label). This makes results independent of term summation order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELATIVE_TOLERANCE = 1e-12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def _tolerance(max_score: Column) -> Column:
    return (F.abs(max_score) + 1) * _RELATIVE_TOLERANCE


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def best_score_index(scores: Column | str) -> Column:
    """Return the index of the highest score (argmax), or -1 if there are no candidates."""
    best = F.array_max(scores)
    is_tied = _let(
        best - _tolerance(best) / 2,
        lambda cutoff: F.transform(scores, lambda score: score >= cutoff),
    )
    return (F.array_position(is_tied, True) - 1).cast("int")


def ranked_score_indices(scores: Column | str) -> Column:
    """Return the indices of all candidates in descending score order."""

    def quantize_gaps(max_score: Column) -> Column:
        return F.transform(
            scores, lambda score: F.rint((max_score - score) / _tolerance(max_score))
        )

    quantized_gaps = _let(F.array_max(scores), quantize_gaps)
    entries = F.transform(
        quantized_gaps,
        lambda gap, index: F.struct(gap.alias("steps"), index.alias("slot")),
    )
    return F.sort_array(F.filter(entries, lambda entry: entry["steps"].isNotNull()))[
        "slot"
    ]


def subtract_max(scores: Column | str) -> Column:
    """Subtract the maximum from each score so that exponentiation is numerically stable for any document length."""
    return _let(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda score: score - max_score),
    )


def normalize(values: Column) -> Column:
    """Scale an array so that it sums to 1."""
    return _let(
        values,
        lambda arr: _let(
            array_sum(arr), lambda total: F.transform(arr, lambda x: x / total)
        ),
    )


def posteriors(scores: Column | str) -> Column:
    """Convert log scores to class probabilities with softmax. The array must not contain nulls."""
    return normalize(
        F.transform(subtract_max(scores), lambda shifted_score: F.exp(shifted_score))
    )


def log_loss(scores: Column | str, index: Column | str) -> Column:
    """Return the negative log probability of the class at ``index``, finite even if the probability underflows to 0."""
    return _let(
        subtract_max(scores),
        lambda logits: F.log(array_sum(F.transform(logits, F.exp)))
        - F.get(logits, index),
    )


def margins(scores: Column | str) -> Column:
    """Return each score minus the highest score among the other classes, or 0 if there is no other class."""

    def compute_margins(ranked: Column) -> Column:
        return F.transform(
            scores,
            lambda x: F.coalesce(
                x - F.when(x == ranked[0], F.get(ranked, 1)).otherwise(ranked[0]),
                F.lit(0.0),
            ),
        )

    return _let(F.sort_array(scores, asc=False), compute_margins)
