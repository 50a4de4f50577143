"""Measure and correct the calibration of the classifier's probabilities.

The iterative fits score the documents once. Each iteration reads only the materialized score arrays, never the texts.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import constant
from termtally.functions.scores import (
    array_sum,
    subtract_max,
    best_score_index,
    normalize,
    posteriors,
)
from termtally.operators.classes import collect_per_class
from termtally.operators.scoring import Scorer
from termtally.sources.scratch import materialize
from termtally.sources.tables import create_literal_df

_FIRST_PASS_POINTS = 9
_RELATIVE_TOLERANCE = 1e-9
_MIN_SHARE = 1e-12


def calibration_bins(docs: DataFrame, scorer: Scorer, n_bins: int) -> DataFrame:
    """Return ``bin, n_docs, mean_confidence, accuracy, coverage, covered_accuracy``, binned by top-class probability.

    The last two columns are the fraction of documents retained, and their accuracy, if all lower bins are rejected.
    """
    predictions = scorer.score(docs).select(
        F.round(F.array_max(posteriors("scores")), 9).alias("confidence"),
        (scorer.label_at(best_score_index("scores")) == F.col("label")).alias(
            "correct"
        ),
    )
    bin_number = F.least(F.floor(n_bins * F.col("confidence")), F.lit(n_bins - 1)).cast(
        "int"
    )
    bins = predictions.groupBy(bin_number.alias("bin")).agg(
        F.count("*").alias("n_docs"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if("correct").alias("n_correct"),
    )
    # Single-partition windows are safe here because there are at most n_bins rows.
    global_window = Window.partitionBy(F.lit(0))
    cumulative_window = global_window.orderBy(F.desc("bin"))
    n_covered = F.sum("n_docs").over(cumulative_window)
    return bins.select(
        "bin",
        "n_docs",
        "mean_confidence",
        (F.col("n_correct") / F.col("n_docs")).alias("accuracy"),
        (n_covered / F.sum("n_docs").over(global_window)).alias("coverage"),
        (F.sum("n_correct").over(cumulative_window) / n_covered).alias(
            "covered_accuracy"
        ),
    )


class TemperatureFit(NamedTuple):
    n_docs: int
    temperature: float
    loss_before: float
    loss_after: float


class _LossPoint(NamedTuple):
    """The mean log loss and its first two derivatives at one inverse temperature."""

    beta: float
    n_docs: int
    loss: float
    slope: float
    curvature: float


def _compute_loss_points(logits: DataFrame, betas: Sequence[float]) -> list[_LossPoint]:
    weighted = logits.withColumn(
        "beta", F.explode(constant(list(betas), "array<double>"))
    ).withColumn(
        "odds", F.transform("gaps", lambda logit: F.exp(F.col("beta") * logit))
    )
    moments = weighted.select(
        "beta",
        "own_gap",
        array_sum("odds").alias("total"),
        array_sum(
            F.zip_with("odds", "gaps", lambda weight, logit: weight * logit)
        ).alias("first"),
        array_sum(
            F.zip_with("odds", "gaps", lambda weight, logit: weight * logit * logit)
        ).alias("second"),
    )
    mean = F.col("first") / F.col("total")
    points = moments.groupBy("beta").agg(
        F.count("*"),
        F.avg(F.log("total") - F.col("beta") * F.col("own_gap")),
        F.avg(mean - F.col("own_gap")),
        F.avg(F.col("second") / F.col("total") - mean * mean),
    )
    return sorted(_LossPoint(*row) for row in points.collect())


def _minimize_loss(logits: DataFrame, low: _LossPoint, high: _LossPoint) -> _LossPoint:
    """Find the minimum bracketed by ``low`` and ``high`` with Newton's method, bisecting on out-of-bounds steps."""
    point = min(low, high, key=lambda p: p.loss)
    while high.beta - low.beta > _RELATIVE_TOLERANCE * low.beta:
        step = point.slope / point.curvature if point.curvature > 0 else math.inf
        if abs(step) <= _RELATIVE_TOLERANCE * point.beta:
            break
        beta = point.beta - step
        (point,) = _compute_loss_points(
            logits,
            [beta if low.beta < beta < high.beta else math.sqrt(low.beta * high.beta)],
        )
        low, high = (point, high) if point.slope <= 0 else (low, point)
    return point


def fit_temperature(
    docs: DataFrame, scorer: Scorer, min_temp: float, max_temp: float
) -> TemperatureFit:
    """Fit the softmax temperature that minimizes log loss on documents whose label the model can predict.

    The loss is convex in the inverse temperature. One pass over a coarse grid brackets its minimum.
    """
    label_index = scorer.slot_of("label")
    scored = scorer.score(docs.filter(label_index >= 0)).withColumn(
        "gaps", subtract_max("scores")
    )
    logits = materialize(
        scored.select("gaps", F.get("gaps", label_index).alias("own_gap"))
    )
    grid = [
        (max_temp / min_temp) ** (i / (_FIRST_PASS_POINTS - 1)) / max_temp
        for i in range(_FIRST_PASS_POINTS)
    ]
    points = {
        point.beta: point
        for point in _compute_loss_points(logits, sorted({*grid, 1.0}))
    }
    if not points:
        return TemperatureFit(0, 1.0, math.nan, math.nan)
    decreasing = [points[beta] for beta in grid if points[beta].slope <= 0]
    increasing = [points[beta] for beta in grid if points[beta].slope > 0]
    if all(
        math.isclose(point.loss, points[1.0].loss, rel_tol=1e-12)
        for point in points.values()
    ):
        best = points[1.0]
    elif decreasing and increasing:
        best = _minimize_loss(logits, decreasing[-1], increasing[0])
    else:
        best = decreasing[-1] if decreasing else increasing[0]
    return TemperatureFit(best.n_docs, 1 / best.beta, points[1.0].loss, best.loss)


def estimate_priors(docs: DataFrame, scorer: Scorer, n_iterations: int) -> DataFrame:
    """Return ``label, train_prior, feed_prior``: each class's training prior and its estimate for unlabelled documents.

    Runs expectation maximization on the priors only (Saerens et al., 2002). Changing the priors just rescales a
    document's posteriors, so only the posteriors under the training priors are materialized.
    """
    posterior_df = materialize(
        scorer.score(docs).select(posteriors("scores").alias("posteriors"))
    )
    train_priors = [c.share for c in scorer.classes.candidates]
    priors = train_priors
    for _ in range(n_iterations):
        factors = constant(
            [prior / train_prior for prior, train_prior in zip(priors, train_priors)],
            "array<double>",
        )
        scaled = normalize(
            F.zip_with("posteriors", factors, lambda p, factor: p * factor)
        )
        means = collect_per_class(
            posterior_df.select(F.posexplode(scaled).alias("slot", "p"))
            .groupBy("slot")
            .avg("p")
        )
        priors = [prior for _, prior in sorted(means)] or priors
    classes = create_literal_df(
        docs.sparkSession,
        F.posexplode(constant(priors, "array<double>")).alias("slot", "share"),
    )
    return classes.select(
        scorer.label_at("slot").alias("label"),
        F.get(constant(train_priors, "array<double>"), "slot").alias("train_prior"),
        F.when(F.col("share") < _MIN_SHARE, 0.0)
        .otherwise(F.col("share"))
        .alias("feed_prior"),
    )
